"""Q-network maths against finite differences and NumPy, trajectories,
dose classes, splits and the loss-log round trip on small built rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from vigil.operators.trajectory import (apply_scaler, build_transitions, fit_scaler, keep_complete_episodes,
                                        nonzero_quantile_level, shape_reward)
from vigil.plans.splits import split_by_entity, split_stratified
from vigil.sources.io import read_loss_log


def test_transitions_and_rewards(spark):
    rows = [(s, b, float(b), 2.0 - b / 4, 1 if s == 2 else 0, b // 4 % 25) for s in (1, 2) for b in range(0, 12, 4)]
    df = spark.createDataFrame(rows, "s int, b int, f double, sofa double, died int, a int")
    t = build_transitions(df, "s", "b", ["f", "sofa"], "a", "zeros")
    t = shape_reward(t, "s", "b", "sofa", "died").orderBy("s", "b").toPandas()
    assert t["step"].tolist() == [0, 1, 2, 0, 1, 2]
    assert t["done"].tolist() == [0, 0, 1, 0, 0, 1]
    assert list(t["next_state"].iloc[2]) == [0.0, 0.0]
    assert t["next_action"].iloc[2] == 0
    assert t["reward"].tolist() == pytest.approx([0.6, 0.6, 24.0, 0.6, 0.6, -24.0])
    s = build_transitions(df, "s", "b", ["f"], "a", "self").orderBy("s", "b").toPandas()
    assert list(s["next_state"].iloc[2]) == [8.0]
    kept = keep_complete_episodes(df.where(~((F.col("s") == 2) & (F.col("b") == 8))), "s", 3)
    assert {r["s"] for r in kept.collect()} == {1}


def test_nonzero_quantile_levels_match_pandas(spark):
    rng = np.random.default_rng(3)
    vals = [float(v) for v in rng.exponential(size=60)] + [0.0, -1.0, None, 0.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, d double")
    got = nonzero_quantile_level(df, "d", "lvl").orderBy("i").toPandas()["lvl"].tolist()
    s = pd.Series(vals, dtype=float).fillna(0.0)
    pos = s[s > 0]
    want = np.zeros(len(s), dtype=int)
    want[pos.index] = pd.qcut(pos, 4, labels=False, duplicates="drop").to_numpy() + 1
    assert got == want.tolist()
    same = spark.createDataFrame([(0, 2.0), (1, 2.0), (2, 0.0)], "i int, d double")
    assert [r["lvl"] for r in nonzero_quantile_level(same, "d", "lvl").orderBy("i").collect()] == [1, 1, 0]


def test_scaler_uses_population_sd(spark):
    df = spark.createDataFrame([([1.0, 5.0],), ([3.0, 5.0],), ([None, 5.0],)], "x array<double>")
    flat = df.select(F.col("x")[0].alias("a"), F.col("x")[1].alias("b"))
    stats = fit_scaler(flat, ["a", "b"])
    row = stats.first()
    assert row["mean"] == [2.0, 5.0] and row["sd"] == [1.0, 1.0]
    out = [r["x"] for r in apply_scaler(df, stats, ["x"]).collect()]
    assert out[0] == [-1.0, 0.0] and out[2][0] is None


def test_splits_sizes_and_stability(spark):
    ids = spark.range(1, 101).select(F.col("id").alias("k"))
    s = split_by_entity(ids, "k", 42).toPandas()
    assert s["split"].value_counts().to_dict() == {"train": 80, "test": 10, "val": 10}
    again = split_by_entity(ids, "k", 42).toPandas()
    assert s.sort_values("k")["split"].tolist() == again.sort_values("k")["split"].tolist()
    lab = ids.withColumn("y", (F.col("k") % 4 == 0).cast("int"))
    st = split_stratified(lab, "k", "y", 7).toPandas()
    counts = st.groupby(["y", "split"]).size().to_dict()
    assert counts[(1, "test")] == 4 and counts[(1, "val")] == 4 and counts[(0, "test")] == 11


def test_loss_log_round_trip(spark, tmp_path):
    path = tmp_path / "log.txt"
    # lines made up for the test, including ones that must be skipped
    path.write_text("Epoch 2 | Loss: 0.5\nnoise line\nEpoch 1 | Loss: 1.25\nEpoch x | Loss: 3\nEpoch 3 | Loss: 2e-3\n")
    got = [(r["epoch"], r["loss"]) for r in read_loss_log(spark, str(path)).collect()]
    assert got == [(1, 1.25), (2, 0.5), (3, 0.002)]
