"""Typed ingestion: declared schemas, validation, quarantine and clustered writes.

Each table is read, every column is cast to its declared type with
``try_cast`` (a value that cannot take its type becomes a reason, not a
crash), not-null rules are checked, bad rows go to a quarantine table with
their reasons and good rows are written clustered by the entity key.
A small manifest written last marks a table as done, so a rerun after a
stop skips finished tables and redoes (overwrites) the unfinished one.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vigil.sources import schemas
from vigil.sources.tables import as_tables


def validate(df: DataFrame, table: str) -> DataFrame:
    """Cast to the declared schema and attach ``_reasons`` (array of
    'notnull:col' / 'type:col'); empty strings in nullable text become NULL."""
    sch = schemas.schema(table)
    present = set(df.columns)
    cols, reasons = [], []
    for f in sch.fields:
        if f.name not in present:
            raw = F.lit(None)
        else:
            raw = F.col(f.name)
            if isinstance(df.schema[f.name].dataType, StringType) and f.nullable:
                raw = F.nullif(raw, F.lit(""))
        typed = raw.try_cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)
        if f.name in present:
            reasons.append(F.when(raw.isNotNull() & typed.isNull(), F.lit(f"type:{f.name}")))
        if not f.nullable:
            reasons.append(F.when(typed.isNull(), F.lit(f"notnull:{f.name}")))
        cols.append(typed.alias(f.name))
    why = F.filter(F.array(*reasons), lambda r: r.isNotNull()) if reasons else F.array()
    return df.select(*cols, why.alias("_reasons"))


def ingest_table(spark: SparkSession, df: DataFrame, table: str, out_dir: str) -> dict:
    """Validate one table and write its typed and quarantine outputs."""
    checked = validate(df, table)
    good = checked.where(F.size("_reasons") == 0).drop("_reasons")
    bad = checked.where(F.size("_reasons") > 0).withColumn("reason", F.array_join("_reasons", ",")).drop("_reasons")
    keys = schemas.CLUSTER_BY.get(table, [])
    typed_path = os.path.join(out_dir, "tables", table)
    quarantine_path = os.path.join(out_dir, "quarantine", table)
    # range partitioning on (entity, time): files stay clustered by entity, and
    # an entity holding a large share of the rows spans several partitions
    writer = good.repartitionByRange(*keys).sortWithinPartitions(*keys) if keys else good
    writer.write.mode("overwrite").parquet(typed_path)
    bad.write.mode("overwrite").parquet(quarantine_path)
    # counts come from the written files, so they describe exactly what landed
    written = spark.read.parquet(typed_path).count()
    rejected = spark.read.parquet(quarantine_path).count()
    return {"table_name": table, "rows_in": written + rejected, "rows_bad": rejected,
            "rows_written": written}


def ingest_raw_tables(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Load the twelve raw tables with their declared schemas, quarantine bad
    rows and write typed tables; returns one row of counts per table.

    Restart-safe: a table whose manifest exists is not redone, and an
    interrupted table is rewritten from scratch (mode overwrite)."""
    t = as_tables(spark, source)
    out = output or t.stage_path("ingest")
    manifests = os.path.join(out, "manifests")
    rows = []
    for table in schemas.RAW_TABLES:
        mpath = os.path.join(manifests, table)
        done = _read_manifest(spark, mpath)
        if done is None:
            done = ingest_table(spark, t[table], table, out)
            spark.createDataFrame([done]).coalesce(1).write.mode("overwrite").json(mpath)
        rows.append(done)
    return spark.createDataFrame(
        [(r["table_name"], int(r["rows_in"]), int(r["rows_bad"]), int(r["rows_written"])) for r in rows],
        "table_name string, rows_in bigint, rows_bad bigint, rows_written bigint")


def _read_manifest(spark: SparkSession, path: str) -> dict | None:
    try:
        got = spark.read.json(path).collect()
    except Exception:
        return None
    if not got:
        return None
    return json.loads(json.dumps(got[0].asDict()))


def read_typed_csv(spark: SparkSession, path: str, table: str, escape: str = '"',
                   multiline: bool | None = None) -> DataFrame:
    """Read one raw CSV dump (header, comma, '"' quotes) with the table's
    declared schema and attach ``_reasons`` for bad rows; empty strings in
    nullable columns become NULL. Text is read as strings first so a bad
    value becomes a reason instead of failing the load. Notes span lines,
    so multi-line parsing defaults on for them only."""
    ml = (table == "noteevents") if multiline is None else multiline
    raw = (spark.read.option("header", True).option("quote", '"').option("escape", escape)
           .option("multiLine", ml).option("inferSchema", False).csv(path))
    return validate(raw, table)
