"""Glasgow Coma Scale: worst day-one score and the binned score with carry-over."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.operators.temporal import anchor_window, assign_bins, previous_within
from vigil.plans import concepts as C
from vigil.plans.cohort import _infection_onset, day_one_stays, grid
from vigil.plans.chart import chart_items
from vigil.sources.tables import Tables, as_tables

PARTS = ("motor", "verbal", "eyes")
BIN = ["icustay_id", "hour_offset"]


def gcs_rows(t: Tables) -> DataFrame:
    """Coma-scale chart rows as (icustay_id, charttime, part, score); a
    verbal answer recorded as intubated scores 0."""
    codes = [*C.GCS_MOTOR, *C.GCS_VERBAL, *C.GCS_EYES]
    ev = (chart_items(t).select("icustay_id", "itemid", "charttime", "value", "valuenum", "error")
          .where(F.col("itemid").isin(codes) & (F.col("error").isNull() | (F.col("error") == 0))
                 & F.col("icustay_id").isNotNull()))
    part = (F.when(F.col("itemid").isin(list(C.GCS_MOTOR)), "motor")
            .when(F.col("itemid").isin(list(C.GCS_VERBAL)), "verbal").otherwise("eyes"))
    intubated = (F.col("itemid").isin(list(C.GCS_VERBAL))
                 & F.lower(F.trim(F.col("value"))).isin(list(C.GCS_INTUBATED_TEXT)))
    score = F.when(intubated, F.lit(0.0)).otherwise(F.col("valuenum"))
    return ev.select("icustay_id", "charttime", part.alias("part"), score.alias("score"))


def _parts_wide(ev: DataFrame, keys) -> DataFrame:
    return ev.groupBy(*keys).agg(*[F.max(F.when(F.col("part") == p, F.col("score"))).alias(p)
                                   for p in PARTS])


def gcs_score(cur: dict[str, Column], prev: dict[str, Column]) -> Column:
    """Score with carry-over: 15 when intubated now (or verbal missing and
    intubated before); after an intubated previous row, the sum of current
    parts with defaults; otherwise each part falls back to its previous
    value, then its default."""
    d = C.GCS_DEFAULTS
    intubated = (cur["verbal"] == 0) | (cur["verbal"].isNull() & (prev["verbal"] == 0))
    after_tube = sum(F.coalesce(cur[p], F.lit(float(d[p]))) for p in PARTS)
    carried = sum(F.coalesce(cur[p], prev[p], F.lit(float(d[p]))) for p in PARTS)
    return (F.when(intubated, F.lit(15.0))
            .when(prev["verbal"] == 0, after_tube)
            .otherwise(carried))


def gcs_day1(spark: SparkSession, source) -> DataFrame:
    """Lowest coma score per stay over [onset, onset + 24 h]; parts carry
    over from the preceding chart time if it is under 6 h earlier; 15 for
    stays with nothing charted."""
    t = as_tables(spark, source)
    st = day_one_stays(t).select("icustay_id", "earliestOnset")
    ev = anchor_window(gcs_rows(t), st, ["icustay_id"], "charttime", "earliestOnset", 0, 24)
    wide = _parts_wide(ev, ["icustay_id", "charttime"])
    wide = previous_within(wide, ["icustay_id"], "charttime", list(PARTS), 6.0)
    score = gcs_score({p: F.col(p) for p in PARTS}, {p: F.col(f"prev_{p}") for p in PARTS})
    worst = wide.groupBy("icustay_id").agg(F.min(score).alias("_min"))
    return (st.select("icustay_id").join(worst, "icustay_id", "left")
            .select("icustay_id", F.coalesce(F.col("_min"), F.lit(15.0)).cast("int").alias("gcs_min")))


def _gcs_binned(t: Tables) -> DataFrame:
    g = grid(t)
    anchors = t.stage("infection_onset", _infection_onset).select("icustay_id", "earliestOnset")
    ev = assign_bins(gcs_rows(t), anchors, ["icustay_id"], "charttime", "earliestOnset",
                     C.GRID_START, C.GRID_STOP, C.GRID_STEP)
    wide = g.select(*BIN).join(_parts_wide(ev, BIN), BIN, "left")
    w = Window.partitionBy("icustay_id").orderBy("hour_offset")

    def prev_bin(c: str, n: int = 1) -> Column:
        return F.when(F.lag("hour_offset", n).over(w) == F.col("hour_offset") - C.GRID_STEP * n,
                      F.lag(c, n).over(w))

    any_part = F.col("motor").isNotNull() | F.col("verbal").isNotNull() | F.col("eyes").isNotNull()
    raw = F.when(any_part, gcs_score({p: F.col(p) for p in PARTS}, {p: prev_bin(p) for p in PARTS}))
    wide = wide.withColumn("gcs_raw", raw.cast("int"))
    filled = F.coalesce(F.col("gcs_raw"), prev_bin("gcs_raw"), prev_bin("gcs_raw", 2), F.lit(15))
    return wide.select(*BIN, "gcs_raw", filled.cast("int").alias("gcs"),
                       F.when(F.col("gcs_raw").isNull(), 1).otherwise(0).alias("gcs_imputed"))


def gcs_binned(spark: SparkSession, source) -> DataFrame:
    """Coma score per grid bin from the bin's highest part values, carrying
    parts over from the previous bin; missing scores take the previous or
    second previous bin's score, else 15."""
    return as_tables(spark, source).stage("gcs_binned", _gcs_binned)
