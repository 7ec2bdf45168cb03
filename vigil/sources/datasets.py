"""Versioned datasets and metric tables that survive stopped and retried writes.

A dataset version is a folder of its own. Its manifest is written last, and
readers look for manifests only, so a run that stops halfway leaves the earlier
versions as they are. A metric table is a set of batches, each under the name
that its writer gives it: a retried batch replaces itself instead of counting twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.session import path_exists


def _folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names below a folder that begin with ``prefix``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []
    return sorted(name for name in names if name.startswith(prefix))


def versions(spark: SparkSession, path: str) -> list[int]:
    """The complete versions of a dataset, oldest first."""
    return sorted(int(name[8:]) for name in _folders(spark, path, "version-")
                  if path_exists(spark, f"{path}/{name}/manifest/_SUCCESS"))


def publish_dataset(rows: DataFrame, scaler: DataFrame, path: str, features: list[str], seed: int,
                    split: str = "split") -> int:
    """Write a new version: the rows, in one folder per split, the scaler's
    statistics, and a manifest with version, seed, features and row counts."""
    spark = rows.sparkSession
    version = max((int(name[8:]) for name in _folders(spark, path, "version-")), default=0) + 1
    out = f"{path}/version-{version}"
    rows.write.partitionBy(split).parquet(f"{out}/rows")
    scaler.write.parquet(f"{out}/scaler")
    written = spark.read.schema(rows.schema).parquet(f"{out}/rows")
    counts = written.groupBy(split).count().agg(F.map_from_entries(F.collect_list(F.struct(split, "count"))))
    manifest = counts.toDF("rows").select(F.lit(version).alias("version"), F.lit(seed).alias("seed"),
                                          F.array(*map(F.lit, features)).alias("features"), "rows")
    manifest.coalesce(1).write.json(f"{out}/manifest")
    return version


def read_dataset(spark: SparkSession, path: str, part: str = "rows", version: int | None = None,
                 split: str | None = None) -> DataFrame:
    """The rows or scaler of a version (default: the latest); one split reads its files only."""
    version = version or max(versions(spark, path))
    df = spark.read.parquet(f"{path}/version-{version}/{part}")
    return df if split is None else df.where(F.col("split") == split)


def read_manifest(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """One row: version, seed, features, and the number of rows per split."""
    schema = "version int, seed long, features array<string>, rows map<string, long>"
    return spark.read.schema(schema).json(f"{path}/version-{version or max(versions(spark, path))}/manifest")


def append_metrics(df: DataFrame, path: str, batch: str) -> None:
    """Add a batch of rows to a metric table, or replace the batch of that name."""
    df.write.mode("overwrite").parquet(f"{path}/batch-{batch}")


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """All complete batches of a metric table, their columns aligned by name."""
    batches = [f"{path}/{name}" for name in _folders(spark, path, "batch-")
               if path_exists(spark, f"{path}/{name}/_SUCCESS")]
    return spark.read.option("mergeSchema", True).parquet(*batches)
