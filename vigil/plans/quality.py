"""Data-quality and profiling jobs over the raw chart, lab and stay tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.aggregate import box_stats, describe
from vigil.sources.tables import as_tables

EVENT_KEY = ["subject_id", "hadm_id", "icustay_id", "itemid", "charttime", "value", "valuenum"]


def item_value_profile(spark: SparkSession, source) -> DataFrame:
    """Per chart item: count, mean, population and sample SD, extremes and
    exact quartiles of error-free numeric values (repeats count each time).

    Quartiles are exact without collecting an item's values: rows are
    ranked by range partitioning and only the needed order statistics are
    kept (see ``vigil.operators.rank``)."""
    t = as_tables(spark, source)
    v = (t["chartevents"].select("itemid", "valuenum", "error")
         .where(F.col("valuenum").isNotNull() & (F.col("error").isNull() | (F.col("error") == 0))))
    d = describe(v, ["itemid"], "valuenum")
    return d.select("itemid", "n", "mean", "sd_pop", "sd_samp", "min", "q1", "median", "q3", "max")


def late_chart_report(spark: SparkSession, source) -> DataFrame:
    """Per chart day and item: rows, rows stored more than 24 h after their
    chart time, and the longest storage delay in whole hours."""
    t = as_tables(spark, source)
    c = t["chartevents"].select("itemid", "charttime", "storetime").where(F.col("storetime").isNotNull())
    late = F.col("storetime") > F.col("charttime") + F.expr("INTERVAL 24 HOURS")
    return (c.groupBy(F.to_date("charttime").alias("day"), "itemid")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(late).alias("n_late"),
                 F.max(F.timestamp_diff("HOUR", F.col("charttime"), F.col("storetime"))).alias("max_delay_hours")))


def dedupe_events(df: DataFrame, key=EVENT_KEY) -> DataFrame:
    """One row per charted event (key columns, NULLs equal): the copy stored
    first (NULL store time last), ties by smallest row_id, with the number
    of copies. ``min_by`` aggregates map-side, so a heavily repeated event
    is reduced before the shuffle."""
    order = F.struct(F.col("storetime").isNull(), F.col("storetime"), F.col("row_id"))
    keep = F.struct(F.col("row_id"), F.col("storetime"))
    return (df.groupBy(*key).agg(F.min_by(keep, order).alias("_k"), F.count(F.lit(1)).alias("n_copies"))
            .select(F.col("_k.row_id").alias("row_id"), *key[:5], F.col("_k.storetime").alias("storetime"),
                    "value", "valuenum", "n_copies"))


def dedupe_chartevents(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Remove re-sent and reloaded chart rows and write the deduplicated
    table (replacing an earlier copy); returns the written table.

    The output defaults to a folder below ``spark.checkpoint.dir`` keyed by
    the input path, so it is shared by all executors and survives them."""
    t = as_tables(spark, source)
    out = output or t.stage_path("dedupe_chartevents")
    deduped = dedupe_events(t["chartevents"])
    # range partitions on (stay, time) keep a busy stay from landing in one task
    (deduped.repartitionByRange("icustay_id", "charttime").sortWithinPartitions("icustay_id", "charttime")
     .write.mode("overwrite").parquet(out))
    return spark.read.parquet(out)


def approx_patients_per_item(spark: SparkSession, source, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct patients per chart item (HyperLogLog++, bounded
    and mergeable state per item)."""
    t = as_tables(spark, source)
    return (t["chartevents"].select("itemid", "subject_id")
            .groupBy("itemid").agg(F.approx_count_distinct("subject_id", rsd).alias("patients_est")))


def stay_length_box_stats(spark: SparkSession, source) -> DataFrame:
    """Box-plot statistics of ICU length of stay per first care unit: exact
    quartiles, whiskers at 1.5 IQR and the outlier count."""
    t = as_tables(spark, source)
    st = t["icustays"].select("first_careunit", "los").where(F.col("los").isNotNull())
    b = box_stats(st, ["first_careunit"], "los")
    return b.select("first_careunit", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")
