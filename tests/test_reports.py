"""Policy reports and statistics against plain pandas versions of them."""

from __future__ import annotations

import numpy as np
import pytest
from vigil.plans import labs, panel, policy, quality, trajectories
from vigil.sources.tables import as_tables

EPOCHS = 2


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return as_tables(spark, sf001)


@pytest.fixture(scope="module")
def steps(tables):
    return policy.transitions(tables).toPandas().sort_values(["icustay_id", "step"]).reset_index(drop=True)


@pytest.fixture(scope="module")
def held_out(spark, tables):
    return policy.evaluate_policy(spark, tables, EPOCHS).toPandas().sort_values(["icustay_id", "step"])


def ordered(df):
    return df.toPandas().sort_values(["icustay_id", "step"]).reset_index(drop=True)


def test_evaluation_covers_the_held_out_steps(spark, tables, steps, held_out):
    test = steps[steps["split"] == "test"]
    assert len(held_out) == len(test) > 0
    assert np.allclose(held_out["reward"], test["reward"])
    assert (held_out["physician_action"].values == test["action"].values).all()
    weighted = ordered(policy.evaluate_policy(spark, tables, EPOCHS, last_weight=0.5))
    assert np.allclose(weighted["reward"], test["reward"] - 0.5 * test["done"] * test["sofa"].fillna(0))


def test_summaries_of_the_policy(spark, tables, steps, held_out):
    same = held_out["agent_action"] == held_out["physician_action"]
    agreement = policy.action_agreement(spark, tables, EPOCHS).first()
    per_episode = same.groupby(held_out["icustay_id"]).mean()
    assert (agreement.overall, agreement.episode_mean) == (pytest.approx(same.mean()), pytest.approx(per_episode.mean()))
    assert agreement.episode_sd == pytest.approx(per_episode.std(ddof=0))
    discounted = (held_out["reward"] * 0.99 ** held_out["step"]).groupby(held_out["icustay_id"]).sum()
    first = held_out[held_out["step"] == 0].set_index("icustay_id")["agent_q"]
    for row in policy.value_summary(spark, tables, EPOCHS).collect():
        assert row.discounted_return == pytest.approx(discounted[row.icustay_id])
        assert row.agent_value == pytest.approx(first[row.icustay_id])
        assert row.mean_return == pytest.approx(discounted.mean()) and row.sd_return == pytest.approx(discounted.std(ddof=0))
    for row in policy.expected_return(spark, tables).collect():
        own = steps[steps["split"] == row.split]
        assert row.mean_reward == pytest.approx(own["reward"].mean())
        ends = own[own["done"] == 1]["died"]
        assert row.outcome_mean == pytest.approx((24 - 48 * ends).mean())


def test_actions_of_clinicians_and_agent(spark, tables, held_out):
    shares = policy.policy_action_distribution(spark, tables, EPOCHS).toPandas()
    survival = policy.policy_outcome_by_action(spark, tables, EPOCHS).toPandas()
    for source, column in (("clinician", "physician_action"), ("agent", "agent_action")):
        counts = held_out[column].value_counts().reindex(range(25), fill_value=0)
        own = shares[shares["source"] == source].set_index("action").sort_index()
        assert (own["count"] == counts).all() and np.allclose(own["share"], counts / len(held_out))
        assert np.allclose(own["vaso_share"], own.groupby("vaso_level")["share"].transform("sum"))
        alive = (1 - held_out["died"]).groupby(held_out[column]).mean().reindex(range(25))
        assert np.allclose(survival[survival["source"] == source].set_index("action").sort_index()["survival"], alive,
                           equal_nan=True)


def test_rows_of_recipe_a(spark, tables):
    rows = trajectories.transitions_recipe_a(spark, tables).toPandas()
    train = np.stack(rows[rows["split"] == "train"]["state"])
    assert np.allclose(train.mean(axis=0), 0, atol=1e-9) and set(train.std(axis=0).round(6)) <= {0.0, 1.0}
    assert (rows["reward"] == np.where(rows["died"] == 1, -24, 24)).all()
    assert rows["action"].value_counts().max() - rows["action"].value_counts().min() <= 2  # equal-frequency classes


def test_profile_of_the_panel(spark, tables):
    p = panel.sepsis_feature_panel(spark, tables).toPandas()
    rows = {row[0]: row for row in panel.panel_profile(spark, tables).collect()}
    for name in ("HR", "SOFA", "TotalInput"):
        known = p[name].astype(float)
        assert rows[name]["mean"] == pytest.approx(known.mean()) and rows[name]["sd"] == pytest.approx(known.std(ddof=0))


def test_approximate_figures_are_close(spark, sf001):
    chart = spark.read.parquet(f"{sf001}/chartevents.parquet").select("itemid", "subject_id").toPandas()
    exact = chart.groupby("itemid")["subject_id"].nunique()
    for row in quality.approx_patients_per_item(spark, sf001).collect():
        assert row.patients_est == pytest.approx(exact[row.itemid], rel=0.05, abs=1)
    values = spark.read.parquet(f"{sf001}/labevents.parquet").select("itemid", "valuenum").toPandas().dropna()
    groups = {item: sorted(own["valuenum"]) for item, own in values.groupby("itemid")}
    rows = labs.approx_lab_quantiles(spark, sf001).collect()
    assert {row.itemid for row in rows} == groups.keys()
    for row in rows:  # fewer values than the sketch holds, so the order statistics are exact
        own = groups[row.itemid]
        assert (row.n, row.median_est, row.p90_est) == (len(own), own[-(-len(own) // 2) - 1], own[-(-len(own) * 9 // 10) - 1])
