"""The per-stay, per-bin sepsis feature panel.

The panel joins a dozen binned blocks on (icustay_id, hour_offset); every
block is already aggregated to one row per grid row, so the joins are
one-to-one and co-partitioned on the stay. The assembled plan is deep, so
the panel is written once below the shared folder (lineage is cut there)
and every later job reads the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.impute import impute_carry
from vigil.plans.blood_gas import _blood_gas_features
from vigil.plans.cohort import grid
from vigil.plans.demographics import _demographics
from vigil.plans.fluids import _fluid_balance
from vigil.plans.gcs import _gcs_binned
from vigil.plans.labs import _labs_imputed, total_bilirubin_binned
from vigil.plans.scores import _sirs_binned, sepsis_cohort_day1, sofa_binned
from vigil.plans.treatments import _weights_binned
from vigil.plans.vitals import _vitals_imputed
from vigil.session import path_exists
from vigil.sources.tables import Tables, as_tables

BIN = ["icustay_id", "hour_offset"]

# Panel column names, in order, as the downstream trajectory recipes read them.
PANEL_COLUMNS = (
    "hadm_id", "icustay_id", "subject_id", "Age", "Death", "Gender", "race_asian", "race_black",
    "race_latino", "race_white", "race_other", "90D_Mortality", "Weight", "bin",
    "PH", "PaO2", "PaCO2", "PaO2/FiO2", "ArterialBE", "HCO3", "FiO2", "HGB", "Chloride", "Calcium",
    "Magnesium", "SGPT", "SGOT", "Temperature", "HR", "RR", "SBP", "DBP", "MBP", "ShockIndex", "SpO2",
    "AL", "BUN", "Creatinine", "Platelet", "WBC", "Potassium", "Sodium", "Glucose", "PTT", "PT", "INR",
    "TB", "CB", "TotalInput", "TotalOutput", "4hourlyOutput", "SOFA", "SIRS", "GCS",
)
# Glucose is reported in mmol/L: mg/dL divided by this factor.
GLUCOSE_MG_PER_MMOL = 18.016


def assemble_panel(t: Tables) -> DataFrame:
    """The panel as a lazy DataFrame: one row per grid row of the sepsis cohort's stays."""
    spark = t.spark
    sepsis = sepsis_cohort_day1(spark, t).select("icustay_id")
    g = grid(t).select("subject_id", "hadm_id", *BIN).join(sepsis, "icustay_id", "left_semi")
    # death at any time, from any source, not only in hospital
    ever_died = t["patients"].select("subject_id", F.col("expire_flag").alias("ever_died"))
    demo = t.stage("demographics", _demographics).select(
        "icustay_id", "age", "male", "race_asian", "race_black", "race_latino", "race_white",
        "race_other", "mortality_90d")
    weight = t.stage("weights_binned", _weights_binned).select(*BIN, "weight")
    bg = t.stage("blood_gas_features", _blood_gas_features).select(
        *BIN, "ph", "po2", "pco2", "pao2fio2", "baseexcess", "bicarbonate", "fio2", "hemoglobin", "chloride",
        "calcium", "magnesium", "alt", "ast")
    vit = t.stage("vitals_imputed", _vitals_imputed).select(
        *BIN, "temp", "hr", "rr", "sbp", "dbp", "mbp", "shock_index", "spo2")
    lab = t.stage("labs_imputed", _labs_imputed).select(
        *BIN, "lactate", "bun", "creatinine", "platelet", "wbc", "potassium", "sodium", "glucose", "ptt",
        "pt", "inr")
    tb = total_bilirubin_binned(spark, t).select(*BIN, "total_bilirubin")
    fb = t.stage("fluid_balance", _fluid_balance).select(
        *BIN, "cumulative_balance", "total_input_cumulative", "total_output_cumulative", "total_output_4hr")
    sofa = sofa_binned(spark, t).select(*BIN, "sofa")
    sirs = t.stage("sirs_binned", _sirs_binned).select(*BIN, "sirs")
    gcs = t.stage("gcs_binned", _gcs_binned).select(*BIN, "gcs_raw")
    p = (g.join(demo, "icustay_id", "inner").join(ever_died, "subject_id", "inner")
         .join(weight, BIN, "left").join(bg, BIN, "left").join(vit, BIN, "left")
         .join(lab, BIN, "left").join(tb, BIN, "left").join(fb, BIN, "left")
         .join(sofa, BIN, "left").join(sirs, BIN, "left").join(gcs, BIN, "left"))
    # the coma score is carried forward, then backward, then by means (unbounded)
    p = impute_carry(p, ["icustay_id"], "hour_offset", "gcs_raw", "gcs_filled", 15.0)
    c = F.col
    return p.select(
        "hadm_id", "icustay_id", "subject_id", c("age").alias("Age"), c("ever_died").alias("Death"),
        c("male").alias("Gender"), "race_asian", "race_black", "race_latino", "race_white", "race_other",
        c("mortality_90d").alias("90D_Mortality"), c("weight").alias("Weight"), c("hour_offset").alias("bin"),
        c("ph").alias("PH"), c("po2").alias("PaO2"), c("pco2").alias("PaCO2"),
        c("pao2fio2").alias("PaO2/FiO2"), c("baseexcess").alias("ArterialBE"),
        c("bicarbonate").alias("HCO3"), (c("fio2") / 100).alias("FiO2"), c("hemoglobin").alias("HGB"),
        c("chloride").alias("Chloride"), c("calcium").alias("Calcium"), c("magnesium").alias("Magnesium"),
        c("alt").alias("SGPT"), c("ast").alias("SGOT"), c("temp").alias("Temperature"), c("hr").alias("HR"),
        c("rr").alias("RR"), c("sbp").alias("SBP"), c("dbp").alias("DBP"), c("mbp").alias("MBP"),
        c("shock_index").alias("ShockIndex"), c("spo2").alias("SpO2"), c("lactate").alias("AL"),
        c("bun").alias("BUN"), c("creatinine").alias("Creatinine"), c("platelet").alias("Platelet"),
        c("wbc").alias("WBC"), c("potassium").alias("Potassium"), c("sodium").alias("Sodium"),
        (c("glucose") / GLUCOSE_MG_PER_MMOL).alias("Glucose"), c("ptt").alias("PTT"), c("pt").alias("PT"),
        c("inr").alias("INR"), c("total_bilirubin").alias("TB"), c("cumulative_balance").alias("CB"),
        c("total_input_cumulative").alias("TotalInput"), c("total_output_cumulative").alias("TotalOutput"),
        c("total_output_4hr").alias("4hourlyOutput"), c("sofa").alias("SOFA"), c("sirs").alias("SIRS"),
        c("gcs_filled").alias("GCS"))


def materialize_blocks(t: Tables) -> None:
    """Write the cohort, the grid and every panel block in dependency order,
    so each block's plan starts at the written tables it reads."""
    from vigil.plans.blood_gas import _binned_draws
    from vigil.plans.cohort import _cohort_grid, _infection_onset
    from vigil.plans.labs import _labs_binned, _total_bilirubin
    from vigil.plans.scores import _sofa_binned, _sofa_day1
    from vigil.plans.treatments import _vasopressor_rates
    from vigil.plans.urine import _urine_binned
    from vigil.plans.ventilation import _ventilation_binned
    from vigil.plans.vitals import _vitals_binned, _vitals_extremes

    order = [("infection_onset", _infection_onset), ("cohort_grid", _cohort_grid),
             ("vitals_binned", _vitals_binned), ("vitals_imputed", _vitals_imputed),
             ("vitals_extremes_imputed", _vitals_extremes),
             ("labs_binned", _labs_binned), ("labs_imputed", _labs_imputed),
             ("blood_gas_binned_draws", _binned_draws), ("blood_gas_features", _blood_gas_features),
             ("ventilation_binned", _ventilation_binned), ("vasopressor_rates_binned", _vasopressor_rates),
             ("urine_output_binned", _urine_binned), ("gcs_binned", _gcs_binned),
             ("total_bilirubin_binned", _total_bilirubin), ("weights_binned", _weights_binned),
             ("demographics", _demographics), ("fluid_balance", _fluid_balance),
             ("sofa_day1", _sofa_day1), ("sofa_binned_False_True", _sofa_binned),
             ("sirs_binned", _sirs_binned)]
    for name, build in order:
        t.materialize(name, build)


def write_panel(t: Tables, output: str | None = None) -> DataFrame:
    """Write the panel (replacing an earlier copy) clustered by stay and
    read it back; the read-back plan starts at the written files."""
    spark = t.spark
    out = output or t.stage_path("sepsis_feature_panel")
    if output or not path_exists(spark, out + "/_SUCCESS"):
        materialize_blocks(t)
        (assemble_panel(t).repartition("icustay_id").sortWithinPartitions("icustay_id", "bin")
         .write.mode("overwrite").parquet(out))
    return spark.read.parquet(out)


def panel(t: Tables) -> DataFrame:
    return t.stage("sepsis_feature_panel", write_panel)


def sepsis_feature_panel(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Assemble and export the sepsis feature panel: demographics, filled
    blood gas, vitals, labs, total bilirubin, fluid balance, SOFA, SIRS and
    the carried-forward coma score, one row per onset stay and bin (FiO2 as
    a fraction, glucose in mmol/L). Written below ``spark.checkpoint.dir``
    unless ``output`` is given."""
    t = as_tables(spark, source)
    if output:
        return write_panel(t, output)
    return panel(t)


# Columns summarised by the panel profile (all but identifiers and the bin).
PROFILE_COLUMNS = tuple(c for c in PANEL_COLUMNS if c not in ("hadm_id", "icustay_id", "subject_id", "bin"))


def panel_profile(spark: SparkSession, source) -> DataFrame:
    """Mean and population SD of every panel feature over all panel rows,
    one row per feature (one aggregation pass, then the single result row is
    turned into rows)."""
    p = panel(as_tables(spark, source))
    aggs = []
    for i, c in enumerate(PROFILE_COLUMNS):
        v = F.col(f"`{c}`").cast("double")
        aggs += [F.avg(v).alias(f"m{i}"), F.stddev_pop(v).alias(f"s{i}")]
    wide = p.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("sd"))
                     for i, c in enumerate(PROFILE_COLUMNS)])
    return wide.select(F.inline(rows))
