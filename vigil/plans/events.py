"""All events of a patient in one time-ordered log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.temporal import number_events
from vigil.session import path_exists
from vigil.sources.tables import Tables, as_tables


def event_time(table: str) -> Column:
    """When an event of the table happened."""
    if table in ("inputevents_mv", "procedureevents_mv"):
        return F.col("starttime")
    if table == "prescriptions":
        return F.col("startdate")
    if table in ("microbiologyevents", "noteevents"):
        return F.coalesce("charttime", F.col("chartdate").cast("timestamp_ntz"))
    return F.col("charttime")


TABLES = ("chartevents", "labevents", "outputevents", "inputevents_cv", "inputevents_mv", "procedureevents_mv",
          "prescriptions", "microbiologyevents", "noteevents")


#: events that one task numbers or sorts, on average, at most
TASK_EVENTS = 1_000_000


def _events(t: Tables) -> DataFrame:
    return reduce(DataFrame.unionByName, (
        t[table].select(F.lit(table).alias("source"), "row_id", "subject_id", "hadm_id",
                        event_time(table).cast("timestamp_ntz").alias("event_time")).where("event_time is not null")
        for table in TABLES))


def patient_event_log(spark: SparkSession, source) -> DataFrame:
    """Every event of the nine event tables, numbered per patient by time, with
    the seconds since the patient's previous event.

    Events without a time are left out and repeated rows count once. The log is
    written clustered by patient and time, so a reader of one patient skips most
    files while a busy patient still spans several; returns the written table.
    The number of tasks follows the number of events, so the memory of one does not."""
    t = as_tables(spark, source)
    out = t.stage_path("patient_event_log")
    if not path_exists(spark, out + "/_SUCCESS"):
        events = _events(t)
        partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-events.count() // TASK_EVENTS))
        log = number_events(events, ["subject_id"], "event_time", ["source", "row_id"], ["source", "row_id"],
                            "seq", "gap_seconds", partitions=partitions)
        (log.repartitionByRange(partitions, "subject_id", "seq").sortWithinPartitions("subject_id", "seq")
         .write.mode("overwrite").parquet(out))
    return spark.read.parquet(out)
