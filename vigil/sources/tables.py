"""Named tables of one dataset folder.

``Tables`` loads ``<root>/<name>.parquet`` lazily and memoises derived stages
by name, so a plan that needs the cohort in five places builds one logical
sub-plan; Spark then reuses its exchanges instead of recomputing them.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


# Small stages read by many plans: written once, so each later plan reads them
# instead of embedding their whole lineage again.
SHARED_STAGES = frozenset({"infection_onset", "infection_cohort", "cohort_grid", "chart_items", "vitals_binned",
                           "vitals_imputed", "vitals_extremes_imputed",
                           "labs_binned", "blood_gas_binned_draws", "gcs_binned", "ventilation_binned",
                           "urine_output_binned", "vasopressor_rates_binned"})


class Tables:
    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self._raw: dict[str, DataFrame] = {}
        self._stages: dict[str, DataFrame] = {}
        self._written: set[str] = set()
        self._fingerprint: str | None = None

    @property
    def fingerprint(self) -> str:
        """Digest of the input files and of this package's code."""
        if self._fingerprint is None:
            from vigil.session import code_digest, input_fingerprint

            self._fingerprint = f"{input_fingerprint(self.spark, self.root)}-{code_digest()}"
        return self._fingerprint

    def stage_path(self, job: str, *keys: str) -> str:
        """Folder below the shared directory for a job over these inputs."""
        from vigil.session import work_path

        return work_path(self.spark, job, self.root, self.fingerprint, *keys)

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.{self.fmt}")

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = self.spark.read.format(self.fmt).load(self.path(name))
        return self._raw[name]

    def stage(self, name: str, build: Callable[["Tables"], DataFrame]) -> DataFrame:
        """Build a derived stage once per Tables instance."""
        if name in SHARED_STAGES and name not in self._written:
            return self.materialize(name, build)
        if name not in self._stages:
            self._stages[name] = build(self)
        return self._stages[name]

    def materialize(self, name: str, build: Callable[["Tables"], DataFrame]) -> DataFrame:
        """Build a stage, write it below the shared folder (replacing an
        earlier copy) and use the written table from then on.

        Later stages that read this one start their plan at the written
        files, which keeps deep pipelines small to analyse. The folder is
        keyed by the input fingerprint, so a rerun (after a stop, or another
        job over the same inputs) reads a finished stage instead of
        rebuilding it.
        """
        from vigil.session import path_exists

        if name not in self._written:
            self._written.add(name)
            out = self.stage_path("stages", name)
            if not path_exists(self.spark, out + "/_SUCCESS"):
                df = self._stages[name] if name in self._stages else build(self)
                df.write.mode("overwrite").parquet(out)
            self._stages[name] = self.spark.read.parquet(out)
        return self._stages[name]


def as_tables(spark: SparkSession, source) -> Tables:
    """Accept a folder path or an existing Tables."""
    if isinstance(source, Tables):
        return source
    return Tables(spark, str(source))
