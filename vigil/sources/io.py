"""Readers and writers around the pipeline: feature CSVs, exports and training
loss logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOSS_LINE = r"Epoch\s+(\d+)\s*\|\s*Loss:\s*([-+0-9.eE]+|nan|inf)"


def read_loss_log(spark: SparkSession, path: str) -> DataFrame:
    """Loss series from text lines like 'Epoch 3 | Loss: 0.125'; lines that
    do not parse are skipped; ordered by epoch."""
    lines = spark.read.text(path)
    epoch = F.nullif(F.regexp_extract("value", LOSS_LINE, 1), F.lit("")).try_cast("int")
    loss = F.nullif(F.regexp_extract("value", LOSS_LINE, 2), F.lit("")).try_cast("double")
    return (lines.select(epoch.alias("epoch"), loss.alias("loss"))
            .where(F.col("epoch").isNotNull() & F.col("loss").isNotNull())
            .orderBy("epoch"))


def write_loss_log(history: DataFrame, path: str, epoch: str = "epoch", loss: str = "train_loss") -> None:
    """Write one 'Epoch n | Loss: x' line per epoch (replacing the log)."""
    (history.orderBy(epoch).select(F.format_string("Epoch %d | Loss: %.8f", F.col(epoch), F.col(loss)).alias("v"))
     .coalesce(1).write.mode("overwrite").text(path))


def read_features(spark: SparkSession, path: str, numeric: Sequence[str], required: Sequence[str] = (),
                  zero_if_absent: Sequence[str] = ()) -> DataFrame:
    """A feature CSV with a header: listed numeric columns are cast with
    try_cast (text such as 'NULL' or junk becomes NULL), absent rate
    columns become 0, and a missing required column raises ValueError."""
    df = spark.read.option("header", True).csv(path)
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    cols = {c: F.col(f"`{c}`").try_cast("double") for c in numeric if c in df.columns}
    cols.update({c: F.lit(0.0) for c in zero_if_absent if c not in df.columns})
    return df.withColumns(cols)


def export_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV with a header (replacing an earlier export)."""
    df.write.mode("overwrite").option("header", True).csv(path)
