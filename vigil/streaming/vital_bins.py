"""Hourly vital-sign counts and means per stay, maintained from a stream.

Pipeline: ``readStream`` of chart rows -> validity filter -> drop
re-delivered rows (same row_id) -> tumbling one-hour windows per (stay,
concept) with count and sum -> ``foreachBatch`` upsert.

* Late rows: by default every row counts, whatever its lateness, and the state
  (row ids and hourly totals, in RocksDB) grows with the table. ``late_days``
  sets a watermark instead, which bounds the state and drops older rows.
* Upsert: in update mode each micro-batch emits the new totals of the
  groups it touched. They are written to ``updates/batch_id=<id>`` with
  overwrite, so a batch replayed after a crash rewrites the same files. The
  table is read by taking, per key, the row of the newest batch.
* Restart: offsets, state and commits live in the checkpoint folder below
  ``spark.checkpoint.dir``; a restarted query resumes without re-counting.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.time import epoch_micros
from vigil.plans import concepts as C
from vigil.session import path_exists, work_path
from vigil.sources.tables import as_tables

STREAM_CONCEPTS = ("hr", "sbp", "dbp", "mbp", "rr", "spo2")
KEY = ["icustay_id", "concept", "hour"]


def _concept_columns(df: DataFrame) -> DataFrame:
    v = F.col("valuenum")
    concept = None
    for k in C.VITALS:
        if k.name not in STREAM_CONCEPTS:
            continue
        hit = F.col("itemid").isin(list(k.codes)) & k.valid(v)
        concept = F.when(hit, F.lit(k.name)) if concept is None else concept.when(hit, F.lit(k.name))
    return df.withColumn("concept", concept).where(F.col("concept").isNotNull())


def vital_bins_stream(rows: DataFrame, late_days: int | None = None) -> DataFrame:
    """The streaming aggregation (usable on any streaming chart DataFrame)."""
    codes = sorted({c for k in C.VITALS if k.name in STREAM_CONCEPTS for c in k.codes})
    ev = (rows.select("row_id", "icustay_id", "itemid", "charttime", "valuenum", "error")
          .where(F.col("itemid").isin(codes) & (F.col("error").isNull() | (F.col("error") == 0))
                 & F.col("valuenum").isNotNull() & F.col("icustay_id").isNotNull()))
    ev = _concept_columns(ev)
    # An instant whose UTC reading equals the zone-less chart time.
    ev = ev.withColumn("_event", F.timestamp_micros(epoch_micros("charttime")))
    if late_days is None:
        ev = ev.dropDuplicates(["row_id"])
    else:
        ev = ev.withWatermark("_event", f"{late_days} days").dropDuplicates(["row_id", "_event"])
    return (ev.groupBy("icustay_id", "concept", F.window("_event", "1 hour").alias("_w"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("valuenum").alias("total")))


def _ntz(instant_col) -> Column:
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant_col),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def read_upserts(spark: SparkSession, table: str) -> DataFrame:
    """The current table: per key the row of the newest batch."""
    log = spark.read.parquet(os.path.join(table, "updates"))
    latest = F.max_by(F.struct("n", "total"), F.col("batch_id"))
    return (log.groupBy(*KEY).agg(latest.alias("_r"))
            .select(*KEY, F.col("_r.n").alias("n"), (F.col("_r.total") / F.col("_r.n")).alias("mean")))


def stream_vital_bins(spark: SparkSession, source, output: str | None = None,
                      checkpoint: str | None = None, files_per_trigger: int | None = None,
                      late_days: int | None = None) -> DataFrame:
    """Run the stream over everything available, then return the table.

    A batch takes all files that wait, or ``files_per_trigger`` of them.
    Output and checkpoint default to folders below ``spark.checkpoint.dir``
    keyed by the source, so a rerun resumes the same query."""
    t = as_tables(spark, source)
    base = work_path(spark, "stream_vital_bins", t.root)
    table = output or os.path.join(base, "table")
    ck = checkpoint or os.path.join(base, "checkpoint")
    schema = t["chartevents"].schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = t.path("chartevents")
    if "://" not in path and os.path.isfile(path):
        # a single-file table: watch its folder, restricted to that file name
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    rows = reader.parquet(path)
    agg = vital_bins_stream(rows, late_days)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("icustay_id", "concept", _ntz(F.col("_w.start")).alias("hour"), "n", "total")
        out.write.mode("overwrite").parquet(os.path.join(table, "updates", f"batch_id={batch_id}"))

    q = (agg.writeStream.outputMode("update").foreachBatch(upsert)
         .option("checkpointLocation", ck).trigger(availableNow=True).start())
    q.awaitTermination()
    if path_exists(spark, os.path.join(table, "updates")):
        return read_upserts(spark, table)
    # no file has arrived yet
    return spark.createDataFrame([], "icustay_id bigint, concept string, hour timestamp_ntz, n bigint, mean double")
