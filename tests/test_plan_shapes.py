"""Physical plans of the main jobs: no cartesian products or nested-loop
joins, no row-at-a-time Python UDFs, and no window without a partition key."""

from __future__ import annotations

import re

import pytest

from vigil.plans import (blood_gas, cohort, fluids, gcs, labs, quality, scores, trajectories, treatments,
                         urine, ventilation, vitals)
from vigil.sources.tables import Tables

JOBS = {
    "gap_exclusions": cohort.gap_exclusions, "infection_onset": cohort.infection_onset,
    "vitals_imputed": vitals.vitals_imputed, "labs_imputed": labs.labs_imputed,
    "blood_gas_day1": blood_gas.blood_gas_day1, "blood_gas_binned": blood_gas.blood_gas_binned,
    "gas_latest_spo2": blood_gas.gas_latest_spo2, "gcs_day1": gcs.gcs_day1,
    "urine_output_binned": urine.urine_output_binned, "ventilation_episodes": ventilation.ventilation_episodes,
    "ventilation_binned": ventilation.ventilation_binned, "stay_bin_actions": treatments.stay_bin_actions,
    "fluid_balance": fluids.fluid_balance, "sofa_binned": scores.sofa_binned, "sirs_binned": scores.sirs_binned,
    "item_value_profile": quality.item_value_profile, "episode_transitions": trajectories.episode_transitions,
}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def unpartitioned_windows(plan: str) -> list[str]:
    """Window specs whose first argument is an ordering or a frame, i.e.
    specs with no partition key."""
    firsts = [m.group(1) for m in re.finditer(r"windowspecdefinition\(([^,)]*)", plan)]
    return [f for f in firsts if " ASC " in f + " " or " DESC " in f + " " or f.startswith("specifiedwindowframe")]


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, sf001, name):
    plan = plan_text(JOBS[name](spark, Tables(spark, sf001)))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    assert not unpartitioned_windows(plan), f"window without partition keys in {name}"


def test_detector_sees_a_global_window(spark, sf001):
    plan = plan_text(vitals.fewest_bins_stays(spark, Tables(spark, sf001)))
    assert unpartitioned_windows(plan)  # the final top-10 ranking: ten rows only


def test_scans_prune_columns_and_push_item_filters(spark, sf001):
    from vigil.plans.chart import _chart_items

    plan = plan_text(_chart_items(Tables(spark, sf001)))
    scan = [line for line in plan.split("\n") if "chartevents.parquet" in line][0]
    assert "PushedFilters: [In(itemid" in scan
    read = re.search(r"FileScan parquet \[([^\]]*)\]", scan).group(1)
    assert len(read.split(",")) == 6


def test_domains_read_the_shared_chart_stage(spark, sf001):
    plan = plan_text(vitals.vitals_binned(spark, Tables(spark, sf001)))
    assert "chartevents.parquet" not in plan


def test_the_chart_stage_holds_the_time_around_the_onset(spark):
    from vigil.plans.chart import CHART_COLUMNS, _chart_items

    t = Tables(spark, "none")  # heart rates (item 211) of stay 1 every hour for 20 days, its onset after ten, and of stay 2
    time = "timestampadd(HOUR, int({}), TIMESTAMP_NTZ '2150-01-01 00:00:00')"
    t._raw["chartevents"] = spark.range(960).selectExpr(
        "id % 2 + 1 AS icustay_id", "211 AS itemid", time.format("id div 2") + " AS charttime", "'80' AS value",
        "80.0D AS valuenum", "0 AS error").select(*CHART_COLUMNS)
    t._stages["infection_onset"] = spark.range(1, 2).selectExpr("id AS icustay_id", time.format(240) + " AS earliestOnset")
    t._written.add("infection_onset")
    hours = [(r.charttime.day - 1) * 24 + r.charttime.hour for r in _chart_items(t).collect() if r.icustay_id == 1]
    assert sorted(hours) == list(range(240 - 24, 240 + 56 + 1))
    assert _chart_items(t).where("icustay_id = 2").count() == 0
