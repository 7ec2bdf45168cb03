"""Laboratory analytes: day-one extremes, binned statistics, imputation,
total bilirubin, per-analyte scaling and approximate quantiles.

Lab rows carry no stay id: they join stays through (subject_id, hadm_id),
so one lab row can land in the grids of two stays of one admission.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.impute import Ladder, impute_ladder
from vigil.operators.temporal import anchor_window, assign_bins, interval_join, trailing_minimum
from vigil.plans import concepts as C
from vigil.plans.cohort import _infection_onset, grid
from vigil.sources.tables import Tables, as_tables

ADM = ["subject_id", "hadm_id"]
BIN = ["icustay_id", "hour_offset"]
TOTAL_BILIRUBIN_ITEMS = (50838, 50883, 50884, 50885, 51012, 51028, 51049, 51464, 51465)


def lab_events(t: Tables) -> DataFrame:
    """Positive lab values of the 19 analytes as (subject_id, hadm_id,
    charttime, analyte, value, raw); value is NULL above the analyte's cap."""
    codes = sorted({c for _, ids, _ in C.LABS for c in ids})
    ev = (t["labevents"].select("subject_id", "hadm_id", "itemid", "charttime", "valuenum")
          .where(F.col("itemid").isin(codes) & (F.col("valuenum") > 0) & F.col("hadm_id").isNotNull()))
    analyte = None
    capped = None
    for name, ids, cap in C.LABS:
        hit = F.col("itemid").isin(list(ids))
        analyte = F.when(hit, F.lit(name)) if analyte is None else analyte.when(hit, F.lit(name))
        v = F.when(F.col("valuenum") <= F.lit(float(cap)), F.col("valuenum"))
        capped = F.when(hit, v) if capped is None else capped.when(hit, v)
    return ev.select(*ADM, "charttime", analyte.alias("analyte"), capped.alias("value"),
                     F.col("valuenum").alias("raw"))


def _per_analyte(keys_df: DataFrame) -> DataFrame:
    return keys_df.withColumn("analyte", F.explode(F.array(*[F.lit(n) for n in C.LAB_NAMES])))


def _labs_day1(t: Tables) -> DataFrame:
    onset = t.stage("infection_onset", _infection_onset)
    anchors = onset.select(*ADM, "icustay_id", "earliestOnset")
    ev = anchor_window(lab_events(t), anchors, ADM, "charttime", "earliestOnset", 6, 24)
    agg = ev.groupBy("icustay_id", "analyte").agg(F.min("value").alias("value_min"),
                                                  F.max("value").alias("value_max"))
    return _per_analyte(onset.select("icustay_id")).join(agg, ["icustay_id", "analyte"], "left")


def labs_day1(spark: SparkSession, source) -> DataFrame:
    """Min and max of 19 analytes from 6 h before to 24 h after onset
    (closed), one row per onset stay and analyte."""
    return as_tables(spark, source).stage("labs_day1", _labs_day1)


def _labs_binned(t: Tables) -> DataFrame:
    g = grid(t)
    anchors = g.select(*ADM, "icustay_id", "earliestOnset").distinct()
    ev = assign_bins(lab_events(t), anchors, ADM, "charttime", "earliestOnset",
                     C.GRID_START, C.GRID_STOP, C.GRID_STEP)
    agg = ev.groupBy(*BIN, "analyte").agg(
        F.min("value").alias("value_min"), F.max("value").alias("value_max"),
        F.avg("value").alias("value_mean"), F.count("raw").alias("n_measured"))
    out = _per_analyte(g.select(*BIN)).join(agg, [*BIN, "analyte"], "left")
    return out.withColumn("n_measured", F.coalesce(F.col("n_measured"), F.lit(0)).cast("long"))


def labs_binned(spark: SparkSession, source) -> DataFrame:
    """Per grid bin and analyte: min, max and mean of capped values and the
    number of positive measurements (including those above the cap)."""
    return as_tables(spark, source).stage("labs_binned", _labs_binned)


def _labs_wide(t: Tables) -> DataFrame:
    long = t.stage("labs_binned", _labs_binned)
    return long.groupBy(*BIN).agg(*[
        F.max(F.when(F.col("analyte") == n, F.col("value_mean"))).alias(f"{n}_mean")
        for n in C.LAB_NAMES])


def _labs_imputed(t: Tables) -> DataFrame:
    wide = _labs_wide(t)
    core = (F.col("lactate_mean").isNotNull() | F.col("creatinine_mean").isNotNull()
            | F.col("bilirubin_mean").isNotNull() | F.col("platelet_mean").isNotNull())
    ladders = [Ladder(f"{n}_mean", n, ("prev", "next", "entity", "population"), C.LAB_DEFAULTS[n],
                      flag=f"{n}_imputed", mean_rows=core) for n in C.LABS_WITH_NEIGHBOURS]
    ladders += [Ladder(f"{n}_mean", n, ("entity", "population"), C.LAB_DEFAULTS[n],
                       flag=f"{n}_imputed", mean_rows=core) for n in C.LABS_MEANS_ONLY]
    filled = impute_ladder(wide, ["icustay_id"], "hour_offset", ladders, C.GRID_STEP)
    names = [*C.LABS_WITH_NEIGHBOURS, *C.LABS_MEANS_ONLY]
    flags = {
        "lactate_high": F.col("lactate") > 4, "creatinine_high": F.col("creatinine") > 2,
        "platelet_low": F.col("platelet") < 100, "inr_high": F.col("inr") > 1.5,
    }
    return filled.select(*BIN, *names, *[f"{n}_imputed" for n in names],
                         *[F.when(c, 1).otherwise(0).alias(k) for k, c in flags.items()])


def labs_imputed(spark: SparkSession, source) -> DataFrame:
    """Binned lab means filled by the lab ladder: nine core analytes by the
    previous bin, next bin, stay mean, population mean and a normal constant;
    glucose, hemoglobin, sodium and potassium by the means and constant only.
    Means use bins where lactate, creatinine, bilirubin or platelets were
    measured. Flags mark lactate > 4, creatinine > 2, platelets < 100 and
    INR > 1.5."""
    return as_tables(spark, source).stage("labs_imputed", _labs_imputed)


def total_bilirubin_binned(spark: SparkSession, source) -> DataFrame:
    """Sum and count of positive bilirubin values over nine bilirubin items
    (all body fluids) per grid bin, then filled by the previous bin, next
    bin, stay mean and 12."""
    return as_tables(spark, source).stage("total_bilirubin_binned", _total_bilirubin)


def _total_bilirubin(t: Tables) -> DataFrame:
    g = grid(t)
    anchors = g.select(*ADM, "icustay_id", "earliestOnset").distinct()
    ev = (t["labevents"].select(*ADM, "itemid", "charttime", "valuenum")
          .where(F.col("itemid").isin(list(TOTAL_BILIRUBIN_ITEMS)) & (F.col("valuenum") > 0)))
    ev = assign_bins(ev, anchors, ADM, "charttime", "earliestOnset", C.GRID_START, C.GRID_STOP, C.GRID_STEP)
    agg = ev.groupBy(*BIN).agg(F.sum("valuenum").alias("total_bilirubin_raw"),
                               F.count("valuenum").alias("bilirubin_count"))
    binned = g.select(*BIN).join(agg, BIN, "left").withColumn(
        "bilirubin_count", F.coalesce(F.col("bilirubin_count"), F.lit(0)).cast("long"))
    lad = Ladder("total_bilirubin_raw", "total_bilirubin", ("prev", "next", "entity"), 12.0,
                 flag="total_bilirubin_imputed")
    return impute_ladder(binned, ["icustay_id"], "hour_offset", [lad], C.GRID_STEP)


def lab_scaler(spark: SparkSession, source) -> DataFrame:
    """Per lab item: count, mean and population SD (1 where it is 0) of its
    numeric values, and the extreme z-scores those statistics give.

    The z-score is monotone in the value, so the extremes come from the
    same single aggregation as the statistics."""
    t = as_tables(spark, source)
    v = t["labevents"].select("itemid", "valuenum").where(F.col("valuenum").isNotNull())
    stats = v.groupBy("itemid").agg(F.count(F.lit(1)).alias("n"), F.avg("valuenum").alias("mean"),
                                    F.stddev_pop("valuenum").alias("_sd"),
                                    F.min("valuenum").alias("_min"), F.max("valuenum").alias("_max"))
    sd = F.when(F.col("_sd") == 0, F.lit(1.0)).otherwise(F.col("_sd"))
    return stats.select("itemid", "n", "mean", sd.alias("sd"),
                        ((F.col("_min") - F.col("mean")) / sd).alias("z_min"),
                        ((F.col("_max") - F.col("mean")) / sd).alias("z_max"))


def approx_lab_quantiles(spark: SparkSession, source, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile per lab item.

    ``percentile_approx`` keeps a bounded, mergeable sketch per group (rank
    error about n / accuracy), so a dominant item costs no more memory than
    a rare one."""
    t = as_tables(spark, source)
    v = t["labevents"].select("itemid", "valuenum").where(F.col("valuenum").isNotNull())
    q = F.percentile_approx("valuenum", [0.5, 0.9], accuracy)
    return (v.groupBy("itemid").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("itemid", "n", F.col("_q")[0].alias("median_est"), F.col("_q")[1].alias("p90_est")))


#: creatinine item, its highest plausible value (mg/dL), and the hours over which lows count
CREATININE, CREATININE_MAX = 50912, 150
LOWS = {"low_48h": 48, "low_7d": 7 * 24}


def kidney_injury_stages(spark: SparkSession, source) -> DataFrame:
    """KDIGO stage (0 to 3) of acute kidney injury at every creatinine
    measurement within an ICU stay, against the patient's lowest values of the
    last 48 hours and 7 days, those before the stay included.

    A rise of 0.3 mg/dL within 48 hours or by half within 7 days is stage 1;
    double is stage 2; three times, or 4 mg/dL with stage 1 met, is stage 3."""
    t = as_tables(spark, source)
    values = (t["labevents"].where((F.col("itemid") == CREATININE) & (F.col("valuenum") > 0)
                                   & (F.col("valuenum") <= CREATININE_MAX))
              .groupBy("subject_id", "charttime").agg(F.max("valuenum").alias("creatinine")))
    rows = interval_join(trailing_minimum(values, ["subject_id"], "charttime", "creatinine", LOWS),
                         t["icustays"].select("subject_id", "icustay_id", "intime", "outtime"), ["subject_id"],
                         "charttime", "intime", "outtime", keep=["icustay_id"])
    rise = F.round(F.col("creatinine") - F.col("low_48h"), 3)
    ratio = F.round(F.col("creatinine") / F.col("low_7d"), 3)
    injured = (rise >= 0.3) | (ratio >= 1.5)
    stage = (F.when((ratio >= 3) | (injured & (F.col("creatinine") >= 4)), 3).when(ratio >= 2, 2)
             .when(injured, 1).otherwise(0))
    return rows.select("icustay_id", "charttime", "creatinine", *LOWS, stage.alias("stage")).distinct()
