"""Written intermediate tables of one run."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from vigil.session import shared_dir


class Scratch:
    """Tables of one run of a job, written below the shared folder.

    Reading a written table starts a new plan at files that every executor
    can reach, so lost executors cost a re-read and nothing is computed twice.
    The tables last as long as the session: Spark's JVM removes them when it
    ends, since a lazy result may still read them until then.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{shared_dir(spark)}/vigil-{job}-{uuid4().hex}"
        self._made = False

    def _locate(self, path: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def path(self, name: str) -> str:
        """Where this run may write ``name``."""
        if not self._made:
            files, root = self._locate(self.root)
            self._made = files.mkdirs(root) and files.deleteOnExit(root)
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
        path = self.path(name)
        df.write.option("compression", compression).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Remove a table that this run has written and no longer reads."""
        files, path = self._locate(f"{self.root}/{name}")
        files.delete(path, True)
