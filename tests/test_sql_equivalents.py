"""Every plan with a SQL statement of its result returns the same rows as
that statement run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.compare import check_against_sql
from vigil.plans import (blood_gas, cohort, demographics, events, gcs, labs, notes, quality, shock, splits, treatments,
                         urine, vitals)
from vigil.plans.sql_equivalents import BY_QUERY
from vigil.sources import constraints

PLANS = {
    "lookahead_audit": vitals.lookahead_audit,
    "vasopressor_courses": shock.vasopressor_courses,
    "septic_shock_onset": shock.septic_shock_onset,
    "patient_event_log": events.patient_event_log,
    "kidney_injury_stages": labs.kidney_injury_stages,
    "eligible_admissions": cohort.eligible_admissions,
    "antibiotic_events": cohort.antibiotic_events,
    "infection_onset": cohort.infection_onset,
    "cohort_grid": cohort.cohort_grid,
    "vitals_day1": vitals.vitals_day1,
    "vitals_binned": vitals.vitals_binned,
    "vitals_imputed": vitals.vitals_imputed,
    "stay_coverage": vitals.stay_coverage,
    "urine_output_day1": urine.urine_output_day1,
    "weights_binned": treatments.weights_binned,
    "vasopressor_rates_binned": treatments.vasopressor_rates_binned,
    "fluid_dose_levels": treatments.fluid_dose_levels,
    "stay_bin_actions": treatments.stay_bin_actions,
    "demographics": demographics.demographics,
    "gas_latest_spo2": blood_gas.gas_latest_spo2,
    "heart_rate_histogram": vitals.heart_rate_histogram,
    "item_value_profile": quality.item_value_profile,
    "late_chart_report": quality.late_chart_report,
    "lab_scaler": labs.lab_scaler,
    "stay_length_box_stats": quality.stay_length_box_stats,
    "withdrawal_phrase_counts": notes.withdrawal_phrase_counts,
    "gap_exclusions": cohort.gap_exclusions,
    "labs_day1": labs.labs_day1,
    "labs_binned": labs.labs_binned,
    "dedupe_chartevents": quality.dedupe_chartevents,
    "infection_cohort": cohort.infection_cohort,
    "fewest_bins_stays": vitals.fewest_bins_stays,
    "urine_output_binned": urine.urine_output_binned,
    "urine_rank_quintiles": urine.urine_rank_quintiles,
    "gcs_day1": gcs.gcs_day1,
    "gcs_binned": gcs.gcs_binned,
    "survival_by_episode": demographics.survival_by_episode,
    "outcome_by_action": demographics.outcome_by_action,
    "action_distribution": demographics.action_distribution,
    "modal_action_by_outcome": demographics.modal_action_by_outcome,
    "compare_source_profiles": vitals.compare_source_profiles,
    "split_by_stay": splits.split_by_stay,
    "stratified_split": splits.stratified_split,
    "vasopressor_dose_quartiles": treatments.vasopressor_dose_quartiles,
    "echo_reports": notes.echo_reports,
    "check_constraints": constraints.check_constraints,
}


def test_every_statement_has_a_plan():
    assert set(BY_QUERY) == set(PLANS)


@pytest.mark.parametrize("name", sorted(PLANS))
def test_plan_matches_sql(spark, sf001, name):
    check_against_sql(PLANS[name](spark, sf001), sf001, BY_QUERY[name])


@pytest.mark.parametrize("name", sorted(PLANS))
def test_plan_matches_sql_on_odd_rows(spark, odd, name):
    # nulls, repeated rows and repeated keys
    check_against_sql(PLANS[name](spark, odd), odd, BY_QUERY[name])
