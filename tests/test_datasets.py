"""Versioned datasets, metric tables, the published training set and the
baseline table. Small rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vigil.plans import baseline, scores, trajectories
from vigil.sources import datasets


def test_a_stopped_write_leaves_the_last_version(spark, tmp_path):
    path = str(tmp_path / "set")
    rows = spark.createDataFrame([("train", 1), ("train", 2), ("val", 3)], "split string, x int")
    scaler = spark.createDataFrame([("x", 1.5)], "feature string, mean double")
    assert datasets.publish_dataset(rows, scaler, path, ["x"], 7) == 1
    rows.write.parquet(f"{path}/version-2/rows")  # a run that stopped before its manifest
    assert datasets.versions(spark, path) == [1]
    assert datasets.publish_dataset(rows.limit(0), scaler, path, ["x"], 7) == 3
    assert datasets.versions(spark, path) == [1, 3]
    old = datasets.read_dataset(spark, path, version=1, split="val")
    assert [row.x for row in old.collect()] == [3] and all("split=val" in file for file in old.inputFiles()[:1])
    plan = old._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(split" in plan
    manifest = datasets.read_manifest(spark, path, 1).first()
    assert (manifest.seed, manifest.features, manifest.rows) == (7, ["x"], {"train": 2, "val": 1})
    assert datasets.read_dataset(spark, path, "scaler").first().mean == 1.5


def test_a_retried_batch_of_metrics_counts_once(spark, tmp_path):
    path = str(tmp_path / "metrics")
    first = spark.createDataFrame([("a", 1.0)], "run string, loss double")
    datasets.append_metrics(first, path, "one")
    datasets.append_metrics(spark.createDataFrame([(0.5, "b")], "agreement double, run string"), path, "two")
    datasets.append_metrics(first, path, "one")
    rows = {row.run: (row.loss, row.agreement) for row in datasets.read_metrics(spark, path).collect()}
    assert rows == {"a": (1.0, None), "b": (None, 0.5)} and datasets.read_metrics(spark, path).count() == 2


def test_published_training_set(spark, sf001, tmp_path):
    path = str(tmp_path / "published")
    rows = trajectories.publish_training_set(spark, sf001, output=path).collect()
    steps = trajectories.transitions_recipe_b(spark, sf001)
    n = steps.select("icustay_id").distinct().count()
    held = -(-n // 5)
    want = {"train": n - held, "test": -(-held // 2), "val": held // 2}
    assert len(rows) == 3 * len(trajectories.STATE_COLUMNS_B)
    for row in rows:
        assert row.n_episodes == want[row.split] and row.n_steps == 20 * row.n_episodes
        if row.split == "train" and row.n_values:
            assert row.mean == pytest.approx(0, abs=1e-9) and row.sd == pytest.approx(1) or row.sd == 0
    assert datasets.read_manifest(spark, path).first().rows["train"] == 20 * want["train"]


def test_baseline_by_outcome(spark, sf001):
    rows = {row.feature: row for row in baseline.baseline_by_outcome(spark, sf001).collect()}
    cohort = scores.sepsis_cohort_day1(spark, sf001)
    died = spark.read.parquet(f"{sf001}/patients.parquet").select("subject_id", (F.col("expire_flag") == 1).alias("d"))
    want = {row.d: row for row in cohort.join(died, "subject_id").groupBy("d").agg(
        F.count("sofa").alias("n"), F.avg("sofa").alias("mean"), F.stddev_pop("sofa").alias("sd")).collect()}
    assert len(rows) == 33 and want
    for group, flag in (("died", True), ("survived", False)):
        got = [rows["sofa"][f"{figure}_{group}"] for figure in ("n", "mean", "sd")]
        assert got == ([want[flag].n, pytest.approx(want[flag].mean), pytest.approx(want[flag].sd)] if flag in want
                       else [0, None, None])
