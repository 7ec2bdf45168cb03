"""Arterial blood gas: per-draw day-one panels with the latest SpO2 and FiO2,
an arterial-specimen model, P/F ratio and A-a gradient; binned draws with
the nearest SpO2 and FiO2; and the filled per-bin blood gas features.

A draw is the set of blood-gas lab rows of one admission at one chart
time, pivoted to one row (one shuffle on the admission and time).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.impute import Ladder, impute_ladder
from vigil.operators.temporal import (anchor_window, assign_bins, interval_join, latest_before,
                                      nearest_in_group)
from vigil.plans import concepts as C
from vigil.plans.cohort import day_one_stays, grid, stays
from vigil.plans.chart import chart_items
from vigil.sources.tables import Tables, as_tables

ADM = ["subject_id", "hadm_id"]
BIN = ["icustay_id", "hour_offset"]

# Blood-gas panel lab items and the column each one fills.
GAS_ITEMS = {
    50800: "specimen", 50801: "aado2", 50802: "baseexcess", 50803: "bicarbonate",
    50804: "totalco2", 50805: "carboxyhemoglobin", 50806: "chloride", 50808: "calcium",
    50809: "glucose", 50810: "hematocrit", 50811: "hemoglobin", 50812: "intubated",
    50813: "lactate", 50814: "methemoglobin", 50815: "o2flow", 50816: "fio2", 50817: "so2",
    50818: "pco2", 50819: "peep", 50820: "ph", 50821: "po2", 50822: "potassium",
    50823: "requiredo2", 50824: "sodium", 50825: "temperature", 50826: "tidalvolume",
    50827: "ventilationrate", 50828: "ventilator",
}
# Extra chemistry items read with the binned gases.
EXTRA_ITEMS = {50960: "magnesium", 50861: "alt", 50878: "ast"}

# Arterial-specimen model: intercept and (column, coefficient, fill mean, fill offset);
# a missing input contributes coefficient x mean + offset.
SPECIMEN_INTERCEPT = -0.02544
SPECIMEN_PO2_COEF = 0.04598
SPECIMEN_TERMS = (
    ("spo2", -0.15356, 97.49420, 0.13429),
    ("fio2_chartevents", 0.00621, 51.49550, -0.24958),
    ("hemoglobin", 0.10559, 10.32307, 0.05954),
    ("so2", 0.13251, 93.66539, -0.23172),
    ("pco2", -0.01511, 42.08866, -0.01630),
    ("fio2", 0.01480, 63.97836, -0.31142),
    ("aado2", -0.00200, 442.21186, -0.01328),
    ("bicarbonate", -0.03220, 22.96894, -0.06535),
    ("totalco2", 0.05384, 24.72632, -0.01405),
    ("lactate", 0.08202, 3.06436, 0.06038),
    ("ph", 0.10956, 7.36233, -0.00617),
    ("o2flow", 0.00848, 7.59362, -0.35803),
)
SPECIMEN_THRESHOLD = 0.75

# Binned features: the twelve averaged lab columns, and the fill constant of
# each filled column (P/F and FiO2 included).
FEATURE_ITEMS = {50820: "ph", 50821: "po2", 50818: "pco2", 50802: "baseexcess", 50803: "bicarbonate",
                 50816: "fio2", 50811: "hemoglobin", 50806: "chloride", 50808: "calcium",
                 50960: "magnesium", 50861: "alt", 50878: "ast"}
FEATURE_DEFAULTS = {"ph": 7.4, "po2": 95.0, "pco2": 40.0, "pao2fio2": 400.0, "baseexcess": 0.0,
                    "bicarbonate": 24.0, "fio2": 21.0, "hemoglobin": 12.0, "chloride": 102.0,
                    "calcium": 9.5, "magnesium": 1.9, "alt": 31.0, "ast": 38.0}


def clean_gas_value(itemid: Column, v: Column) -> Column:
    """Plausibility rules of blood-gas values: positive except base excess;
    hematocrit and SO2 <= 100, FiO2 in [20, 100], O2 flow <= 70, PO2 <= 800,
    magnesium in [0.5, 5], ALT and AST <= 1000. Invalid values become NULL."""
    bad = (((v <= 0) & (itemid != 50802))
           | ((itemid == 50810) & (v > 100)) | ((itemid == 50816) & ((v < 20) | (v > 100)))
           | ((itemid == 50817) & (v > 100)) | ((itemid == 50815) & (v > 70))
           | ((itemid == 50821) & (v > 800)) | ((itemid == 50960) & ((v < 0.5) | (v > 5.0)))
           | ((itemid.isin(50861, 50878)) & (v > 1000)))
    return F.when(~bad, v)


def charted_fio2(t: Tables) -> DataFrame:
    """Charted FiO2 in percent as (icustay_id, charttime, fio2_chart):
    fractions are scaled by 100, implausible values dropped."""
    v = F.col("valuenum")
    i = F.col("itemid")
    pct = (F.when(i == 223835, F.when((v > 0) & (v <= 1), v * 100).when((v >= 21) & (v <= 100), v))
           .when(i.isin(3420, 3422), v)
           .when((i == 190) & (v > 0.2) & (v < 1), v * 100))
    ce = (chart_items(t).select("icustay_id", "itemid", "charttime", "valuenum", "error")
          .where(F.col("itemid").isin(list(C.FIO2_CHART)) & F.col("icustay_id").isNotNull()
                 & (F.col("error").isNull() | (F.col("error") == 0))))
    return ce.select("icustay_id", "charttime", pct.alias("fio2_chart")).where(F.col("fio2_chart").isNotNull())


def charted_spo2(t: Tables, chart: DataFrame | None = None) -> DataFrame:
    """Valid SpO2 chart values (0, 100] as (icustay_id, charttime, spo2), around
    the onset unless another ``chart`` table is given."""
    v = F.col("valuenum")
    return ((chart_items(t) if chart is None else chart)
            .select("icustay_id", "itemid", "charttime", "valuenum", "error")
            .where(F.col("itemid").isin(list(C.SPO2_ITEMS)) & F.col("icustay_id").isNotNull()
                   & (F.col("error").isNull() | (F.col("error") == 0)) & (v > 0) & (v <= 100))
            .select("icustay_id", "charttime", v.alias("spo2")))


def gas_rows(t: Tables, items: dict[int, str]) -> DataFrame:
    """Blood-gas lab rows of an admission with cleaned values."""
    lab = (t["labevents"].select(*ADM, "itemid", "charttime", "value", "valuenum")
           .where(F.col("itemid").isin(list(items)) & F.col("hadm_id").isNotNull()))
    return lab.withColumn("valuenum", clean_gas_value(F.col("itemid"), F.col("valuenum")))


def pivot_draws(rows: DataFrame, keys: list[str], items: dict[int, str]) -> DataFrame:
    """One row per draw (keys + charttime): the specimen text and the
    largest cleaned value of each analyte."""
    aggs = []
    for item, name in items.items():
        if name == "specimen":
            aggs.append(F.max(F.when(F.col("itemid") == item, F.col("value"))).alias(name))
        else:
            aggs.append(F.max(F.when(F.col("itemid") == item, F.col("valuenum"))).alias(name))
    return rows.groupBy(*keys, "charttime").agg(*aggs)


def specimen_probability() -> Column:
    """Probability that a draw is arterial, from the fixed logistic model."""
    z = F.lit(SPECIMEN_INTERCEPT) + F.lit(SPECIMEN_PO2_COEF) * F.col("po2")
    for name, beta, mean, offset in SPECIMEN_TERMS:
        z = z + F.coalesce(F.lit(beta) * F.col(name), F.lit(beta * mean + offset))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def oxygenation(fio2: Column) -> dict[str, Column]:
    """A-a gradient and P/F ratio from PO2, PCO2 and an FiO2 in percent."""
    aa = F.when(F.col("po2").isNotNull() & F.col("pco2").isNotNull() & fio2.isNotNull(),
                fio2 / 100 * (760 - 47) - F.col("pco2") / 0.8 - F.col("po2"))
    pf = F.when(F.col("po2").isNotNull() & fio2.isNotNull(), F.try_divide(100 * F.col("po2"), fio2))
    return {"aado2_calc": aa, "pao2fio2": pf}


def gas_latest_spo2(spark: SparkSession, source) -> DataFrame:
    """Each arterial PO2 measurement (0 < PO2 <= 800) placed in the stays of
    its admission that contain it, with the latest valid SpO2 charted in the
    two hours before it (closed; the largest value on a tie in time).
    Copies of one lab row count once."""
    t = as_tables(spark, source)
    po2 = (t["labevents"].select("row_id", *ADM, "itemid", "charttime", "valuenum")
           .where((F.col("itemid") == C.LAB_PO2) & (F.col("valuenum") > 0) & (F.col("valuenum") <= 800)
                  & F.col("hadm_id").isNotNull()))
    draws = interval_join(po2, stays(t), ADM, "charttime", "intime", "outtime", keep=["icustay_id"])
    draws = (draws.select("row_id", "icustay_id", "charttime", F.col("valuenum").alias("po2"))
             .dropDuplicates(["row_id", "icustay_id"]))
    return latest_before(draws, charted_spo2(t, t["chartevents"]), ["icustay_id"], "charttime", "charttime", "spo2",
                         2.0, "spo2", "spo2_time")


def _blood_gas_day1(t: Tables) -> DataFrame:
    st = day_one_stays(t).select(*ADM, "icustay_id", "earliestOnset")
    rows = anchor_window(gas_rows(t, GAS_ITEMS), st, ADM, "charttime", "earliestOnset", 0, 24)
    draws = pivot_draws(rows, [*ADM, "icustay_id", "earliestOnset"], GAS_ITEMS).where(F.col("po2").isNotNull())
    draws = latest_before(draws, charted_spo2(t), ["icustay_id"], "charttime", "charttime", "spo2", 2.0,
                          "spo2", "_spo2_time")
    draws = latest_before(draws, charted_fio2(t), ["icustay_id"], "charttime", "charttime", "fio2_chart",
                          4.0, "fio2_chartevents", "_fio2_time")
    prob = specimen_probability()
    ox = oxygenation(F.coalesce(F.col("fio2"), F.col("fio2_chartevents")))
    out = draws.withColumns({"specimen_prob": prob, **ox})
    out = out.withColumn("specimen_pred", F.coalesce(
        F.col("specimen"), F.when(F.col("specimen_prob") > SPECIMEN_THRESHOLD, F.lit("ART"))))
    keep = (F.col("specimen") == "ART") | (F.col("specimen_prob") > SPECIMEN_THRESHOLD)
    values = [n for n in GAS_ITEMS.values() if n != "specimen"]
    return out.where(keep).select(*ADM, "icustay_id", "earliestOnset", "charttime", "specimen",
                                  "specimen_pred", "specimen_prob", "spo2", "fio2_chartevents",
                                  "aado2_calc", "pao2fio2", *values)


def blood_gas_day1(spark: SparkSession, source) -> DataFrame:
    """Arterial blood-gas draws over [onset, onset + 24 h] of stays holding
    their onset: 28 analytes per draw with a PO2, the latest SpO2 (2 h) and
    charted FiO2 (4 h) before it, the arterial probability from a fixed
    logistic model (draws kept if labelled arterial or probability > 0.75),
    the A-a gradient and P/F ratio (lab FiO2 preferred)."""
    return as_tables(spark, source).stage("blood_gas_day1", _blood_gas_day1)


def _binned_draws(t: Tables) -> DataFrame:
    g = grid(t)
    anchors = g.select(*ADM, "icustay_id", "earliestOnset").distinct()
    items = {**GAS_ITEMS, **EXTRA_ITEMS}
    rows = assign_bins(gas_rows(t, items), anchors, ADM, "charttime", "earliestOnset",
                       C.GRID_START, C.GRID_STOP, C.GRID_STEP)
    draws = pivot_draws(rows, [*BIN], items).where(F.col("po2").isNotNull())
    anchors1 = anchors.select("icustay_id", "earliestOnset")
    spo2 = assign_bins(charted_spo2(t), anchors1, ["icustay_id"], "charttime", "earliestOnset",
                       C.GRID_START, C.GRID_STOP, C.GRID_STEP)
    fio2 = assign_bins(charted_fio2(t), anchors1, ["icustay_id"], "charttime", "earliestOnset",
                       C.GRID_START, C.GRID_STOP, C.GRID_STEP)
    draws = nearest_in_group(draws, spo2, BIN, "charttime", "spo2", 120, "spo2", "spo2_time")
    draws = nearest_in_group(draws, fio2.withColumnRenamed("fio2_chart", "fio2c"), BIN, "charttime",
                             "fio2c", 240, "fio2_chartevents", "fio2_time")
    out = draws.withColumn("specimen_prob", specimen_probability())
    out = out.withColumns(oxygenation(F.coalesce(F.col("fio2"), F.col("fio2_chartevents"))))
    out = out.withColumn("specimen_pred", F.coalesce(
        F.col("specimen"), F.when(F.col("specimen_prob") > SPECIMEN_THRESHOLD, F.lit("ART"))))
    # labelled non-arterial draws below the threshold are dropped; unlabelled ones stay
    keep = (F.col("specimen").isNull() | (F.col("specimen") == "ART")
            | (F.col("specimen_prob") > SPECIMEN_THRESHOLD))
    return out.where(keep)


def blood_gas_binned(spark: SparkSession, source) -> DataFrame:
    """Per grid bin holding a draw with a PO2 (sparse): the number of draws and
    their first and last time, the share predicted arterial, and the mean, minimum
    and maximum of every measured value.

    Beside the lab values these are the nearest SpO2 (120 min) and charted FiO2
    (240 min) inside the same bin, the FiO2 from the lab or else the chart
    (fio2_any), the P/F ratio and the A-a gradient computed from it
    (aado2_calc). Unlabelled draws are kept."""
    t = as_tables(spark, source)
    draws = t.stage("blood_gas_binned_draws", _binned_draws).withColumn("fio2_any", F.coalesce("fio2", "fio2_chartevents"))
    lab = [name for name in (*GAS_ITEMS.values(), *EXTRA_ITEMS.values()) if name != "specimen"]
    values = [*lab, "spo2", "fio2_chartevents", "fio2_any", "pao2fio2", "aado2_calc"]
    return draws.groupBy(*BIN).agg(
        F.count(F.lit(1)).alias("n_draws"), F.min("charttime").alias("first_charttime"),
        F.max("charttime").alias("last_charttime"), F.max("specimen").alias("specimen"),
        F.max("specimen_pred").alias("specimen_pred"), F.avg("specimen_prob").alias("specimen_prob_mean"),
        F.avg(F.when(F.col("specimen_pred") == "ART", 1.0).otherwise(0.0)).alias("arterial_share"),
        *[figure(name).alias(f"{name}_{label}") for name in values
          for label, figure in (("mean", F.avg), ("min", F.min), ("max", F.max))])


def _blood_gas_features(t: Tables) -> DataFrame:
    g = grid(t)
    anchors = g.select(*ADM, "icustay_id", "earliestOnset").distinct()
    lab = (t["labevents"].select(*ADM, "itemid", "charttime", "valuenum")
           .where(F.col("itemid").isin(list(FEATURE_ITEMS)) & F.col("valuenum").isNotNull()
                  & F.col("hadm_id").isNotNull())
           .withColumn("valuenum", clean_gas_value(F.col("itemid"), F.col("valuenum")))
           .where(F.col("valuenum").isNotNull()))
    lab = assign_bins(lab, anchors, ADM, "charttime", "earliestOnset", C.GRID_START, C.GRID_STOP, C.GRID_STEP)
    means = lab.groupBy(*BIN).agg(*[F.avg(F.when(F.col("itemid") == i, F.col("valuenum"))).alias(f"{n}_avg")
                                    for i, n in FEATURE_ITEMS.items()])
    chart = assign_bins(charted_fio2(t), anchors.select("icustay_id", "earliestOnset"), ["icustay_id"],
                        "charttime", "earliestOnset", C.GRID_START, C.GRID_STOP, C.GRID_STEP)
    chart = chart.groupBy(*BIN).agg(F.avg("fio2_chart").alias("fio2_chartevents"))
    b = g.select(*BIN).join(means, BIN, "left").join(chart, BIN, "left")
    fio2_any = F.coalesce(F.col("fio2_avg"), F.col("fio2_chartevents"))
    b = b.withColumns({"fio2_any": fio2_any,
                       "pao2fio2_avg": F.when(F.col("po2_avg").isNotNull() & fio2_any.isNotNull(),
                                              F.try_divide(100 * F.col("po2_avg"), fio2_any))})
    core = F.col("ph_avg").isNotNull() | F.col("po2_avg").isNotNull() | F.col("pco2_avg").isNotNull()
    src = {n: f"{n}_avg" for n in FEATURE_DEFAULTS}
    src["fio2"] = "fio2_any"
    ladders = [Ladder(src[n], n, ("prev", "next", "entity", "population"), FEATURE_DEFAULTS[n],
                      flag=f"{n}_imputed", mean_rows=core) for n in FEATURE_DEFAULTS]
    filled = impute_ladder(b, ["icustay_id"], "hour_offset", ladders, C.GRID_STEP)
    return filled.select(*BIN, *FEATURE_DEFAULTS, *[f"{n}_imputed" for n in FEATURE_DEFAULTS])


def blood_gas_features(spark: SparkSession, source) -> DataFrame:
    """Per grid bin: twelve blood-gas lab means (no specimen filter), P/F as
    100 x mean PO2 / mean FiO2 (lab, else charted), each filled by the
    previous bin, next bin, stay mean, population mean (over bins with a
    pH, PO2 or PCO2) and a normal constant, with a was-missing flag."""
    return as_tables(spark, source).stage("blood_gas_features", _blood_gas_features)
