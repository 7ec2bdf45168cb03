"""The best logged treatment per group of states, and returns of other policies."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigil.plans import baselines
from vigil.sources.tables import as_tables

POLICIES = ["clinician", "agent", "no_treatment", "random"]


def test_logged_values_equal_repeated_updates():
    rng = np.random.default_rng(5)
    logged = [(c, int(a), 4, float(rng.normal())) for c in (0, 2, 3, 7) for a in rng.choice(25, 3, replace=False)]
    logged.append((9, 3, 4, None))  # no reward known, and only ever the last step
    moves = [(c, a, int(rng.choice([0, 2, 3, 7, 9])), 3) for c, a, _, _ in logged if c != 9]
    follows = {(c, a): (following, n / 4) for c, a, following, n in moves}
    best, usual = dict.fromkeys((0, 2, 3, 7, 9), 0.0), dict.fromkeys((0, 2, 3, 7, 9), 0.0)

    def options(values: dict, cluster: int) -> dict:
        return {a: (r or 0.0) + 0.9 * sum(p * values[f] for f, p in [follows.get((c, a), (c, 0.0))])
                for c, a, _, r in logged if c == cluster}

    for _ in range(300):
        best = {c: max(options(best, c).values()) for c in best}
        usual = {c: np.mean(list(options(usual, c).values())) for c in usual}
    for cluster, n, action, value, most, acting in baselines.logged_values(logged, moves, 0.9):
        own = options(best, cluster)
        assert (value, acting) == (pytest.approx(best[cluster]), pytest.approx(usual[cluster]))
        assert own[action] == pytest.approx(max(own.values()))
        assert (n, most) == (4 * len(own), min(own))  # all actions are equally frequent
    assert baselines.logged_values([], [], 0.9) == []


def test_tabular_policy_covers_the_training_steps(spark, sf001):
    t = as_tables(spark, sf001)
    rows = baselines.tabular_policy(spark, t).collect()
    steps = baselines._episodes(t).where("split = 'train'")
    assert sum(r.n_steps for r in rows) == steps.count() > 0
    assert all(r.clinician_value <= r.value + 1e-6 for r in rows)
    again = baselines.assign_clusters(t, steps)  # the kept centres give new states the same numbers
    assert {r.cluster: r.n_steps for r in rows} == {r.cluster: r["count"] for r in again.groupBy("cluster").count().collect()}


def test_chances_of_clinicians(spark):
    steps = spark.createDataFrame([(0, 3)] * 8 + [(0, 4)] * 2 + [(5, 4)], "cluster int, action int")
    rows = {(r.cluster, r.action): r.chance for r in baselines.behaviour(steps).collect()}
    assert rows.keys() == {(c, a) for c in (-1, 0, 5) for a in range(25)} and min(rows.values()) > 0
    for cluster in (-1, 0, 5):
        assert sum(rows[cluster, a] for a in range(25)) == pytest.approx(1)
    assert rows[0, 3] == pytest.approx((8 + 10 * 9 / 36) / 20) and rows[-1, 4] == pytest.approx(4 / 36)


def test_weighted_returns(spark):
    n = 400
    rows = spark.range(n).select(F.col("id").alias("icustay_id"), (F.col("id") % 7).cast("double").alias("ret"), F.explode(
        F.array(F.struct(F.lit("clinician").alias("policy"), F.lit(0.0).alias("log_weight")),
                # weights far below what a double can hold before they are scaled
                F.struct(F.lit("agent").alias("policy"), (F.log(F.col("id") + 1.0) - 2000).alias("log_weight")))).alias("w")).select(
        "icustay_id", "ret", "w.*")
    got = {r.policy: r for r in baselines.weighted_returns(rows, POLICIES).collect()}
    returns, weights = np.arange(n) % 7, np.arange(n) + 1.0
    plain, agent = got["clinician"], got["agent"]
    assert (plain.n_episodes, plain.value, plain.effective_n) == (n, pytest.approx(returns.mean()), pytest.approx(n))
    assert agent.value == pytest.approx(np.average(returns, weights=weights))
    assert agent.effective_n == pytest.approx(weights.sum() ** 2 / (weights ** 2).sum())
    error = 1.96 * returns.std() / np.sqrt(n)
    assert plain.value - plain.ci_low == pytest.approx(error, rel=0.15)
    assert plain.ci_high - plain.value == pytest.approx(error, rel=0.15)
    assert tuple(got["random"])[1:] == (0, None, None, None, None)
    assert {tuple(r)[1:] for r in baselines.weighted_returns(rows.limit(0), POLICIES).collect()} == {(0, None, None, None, None)}


def test_resamples_of_few_episodes_are_drawn_by_all_tasks(spark):
    rows = spark.range(3).selectExpr("id AS icustay_id", "'agent' AS policy", "0D AS log_weight", "1D AS ret")
    plan = baselines.weighted_returns(rows, POLICIES)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan


def test_value_of_policies_on_held_out_episodes(spark, sf001):
    t = as_tables(spark, sf001)
    rows = {r.policy: r for r in baselines.off_policy_value(spark, t, epochs=2).collect()}
    test = baselines._episodes(t).where("split = 'test'")
    returns = [r[0] for r in test.groupBy("icustay_id").agg(F.sum(F.col("reward") * F.pow(F.lit(0.99), "step"))).drop(
        "icustay_id").collect()]
    assert list(rows) and set(rows) == set(POLICIES)
    assert rows["clinician"].value == pytest.approx(np.mean(returns))
    for row in rows.values():
        assert row.n_episodes == len(returns) and 1 <= row.effective_n + 1e-9 and row.effective_n <= len(returns) + 1e-9
        assert min(returns) - 1e-9 <= row.value <= max(returns) + 1e-9
