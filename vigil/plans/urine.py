"""Urine output: day-one total, binned volume and rate with oliguria/anuria,
and rank-based volume classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.impute import Ladder, impute_ladder
from vigil.operators.rank import rank_level, rank_within
from vigil.operators.temporal import anchor_window, assign_bins
from vigil.plans import concepts as C
from vigil.plans.cohort import _infection_onset, day_one_stays, grid
from vigil.sources.tables import Tables, as_tables

BIN = ["icustay_id", "hour_offset"]


def urine_rows(t: Tables) -> DataFrame:
    """Urine volumes in mL; positive irrigant-in volumes count negated."""
    ev = (t["outputevents"].select("icustay_id", "itemid", "charttime", "value")
          .where(F.col("itemid").isin(list(C.URINE_ITEMS)) & F.col("value").isNotNull()
                 & F.col("icustay_id").isNotNull()))
    ml = F.when((F.col("itemid") == C.IRRIGANT_IN) & (F.col("value") > 0), -F.col("value")).otherwise(F.col("value"))
    return ev.select("icustay_id", "charttime", ml.alias("ml"))


def _urine_day1(t: Tables) -> DataFrame:
    st = day_one_stays(t).select("icustay_id", "earliestOnset")
    ev = anchor_window(urine_rows(t), st, ["icustay_id"], "charttime", "earliestOnset", 0, 24)
    tot = ev.groupBy("icustay_id").agg(F.sum("ml").alias("_ml"))
    return (st.select("icustay_id").join(tot, "icustay_id", "left")
            .select("icustay_id", F.coalesce(F.col("_ml"), F.lit(0.0)).alias("urine_ml")))


def urine_output_day1(spark: SparkSession, source) -> DataFrame:
    """Total urine output (mL) over [onset, onset + 24 h]; 0 if none charted."""
    return as_tables(spark, source).stage("urine_output_day1", _urine_day1)


def urine_output_binned(spark: SparkSession, source) -> DataFrame:
    """Urine volume per grid bin (0 if none), filled where not positive by
    the previous bin, next bin, stay mean, population mean of positive
    volumes, then 140 mL; hourly rate, oliguria (< 35 mL/h) and anuria
    (< 17 mL) flags are computed from the filled volume."""
    return as_tables(spark, source).stage("urine_output_binned", _urine_binned)


def _urine_binned(t: Tables) -> DataFrame:
    g = grid(t)
    anchors = t.stage("infection_onset", _infection_onset).select("icustay_id", "earliestOnset")
    ev = assign_bins(urine_rows(t), anchors, ["icustay_id"], "charttime", "earliestOnset",
                     C.GRID_START, C.GRID_STOP, C.GRID_STEP)
    agg = ev.groupBy(*BIN).agg(F.sum("ml").alias("urine_raw"))
    binned = g.select(*BIN).join(agg, BIN, "left").withColumn(
        "urine_raw", F.coalesce(F.col("urine_raw"), F.lit(0.0)))
    lad = Ladder("urine_raw", "urine", ("prev", "next", "entity", "population"), 140.0,
                 observed=F.col("urine_raw") > 0)
    out = impute_ladder(binned, ["icustay_id"], "hour_offset", [lad], C.GRID_STEP)
    rate = F.col("urine") / 4
    return out.select(*BIN, "urine_raw", "urine", rate.alias("rate"),
                      F.when(F.col("urine_raw") <= 0, 1).otherwise(0).alias("urine_imputed"),
                      F.when(rate < 35, 1).otherwise(0).alias("oliguria"),
                      F.when(F.col("urine") < 17, 1).otherwise(0).alias("anuria"))


def urine_rank_quintiles(spark: SparkSession, source) -> DataFrame:
    """Five equal-frequency classes of day-one urine output by ordinal rank
    (ties broken by stay id); ranks are exact and computed without moving
    all stays into one task."""
    t = as_tables(spark, source)
    day1 = t.stage("urine_output_day1", _urine_day1)
    ranked = rank_within(day1, [], ["urine_ml", "icustay_id"], "rank")
    n = day1.agg(F.count(F.lit(1))).scalar()
    return ranked.select("icustay_id", "urine_ml", "rank",
                         rank_level(F.col("rank"), n, 5).alias("level"))
