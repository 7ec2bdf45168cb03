"""Carevue infusion charts beside metavision infusions, and fluids counted once."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from vigil.plans import cohort, fluids, scores, treatments

RATES = ["rate_norepinephrine", "rate_epinephrine", "rate_dopamine", "rate_dobutamine"]


def by_bin(df):
    return {(r.icustay_id, r.hour_offset): r for r in df.collect()}


def test_vasopressor_export_merges_both_systems(spark, sf001, tmp_path):
    for name in os.listdir(sf001):
        if name != "inputevents_cv.parquet":
            os.symlink(os.path.join(sf001, name), tmp_path / name)
    onset = cohort.infection_onset(spark, sf001).select("icustay_id", "earliestOnset")
    # charted rates made up for the test: one hour after the onset of every stay
    given = [(30120, 900.0), (30047, 50.0), (30044, 70.0), (30307, 0.0), (30042, None), (1, 5000.0)]
    rows = onset.crossJoin(spark.createDataFrame(given, "itemid int, rate double")).select(
        "icustay_id", "itemid", (F.col("earliestOnset") + F.expr("INTERVAL '1' HOUR")).alias("charttime"), "rate")
    rows.write.parquet(str(tmp_path / "inputevents_cv.parquet"))
    infused = by_bin(treatments.vasopressor_rates_binned(spark, sf001))
    weights = {r.icustay_id: r.weight for r in treatments.weights_day1(spark, sf001).collect()}
    got = {(r.icustay_id, r.bin): r for r in treatments.vasopressor_export(spark, str(tmp_path)).collect()}
    assert any(weights.values())
    for key, row in infused.items():
        want = {name: row[name] for name in RATES}
        if key[1] == 0:
            weight = weights.get(key[0])
            charted = {"rate_norepinephrine": 900.0, "rate_dopamine": 0.0,
                       "rate_epinephrine": 70.0 / weight if weight else None}
            for name, rate in charted.items():
                want[name] = max((r for r in (rate, want[name]) if r is not None), default=None)
        elif key not in got:
            assert not any(want.values())
            continue
        for name in RATES:
            assert (got[key][name] or None) == (pytest.approx(want[name]) if want[name] else None), (key, name)


# item, rate and the cardiovascular score of such a rate; a stay gets the case that its number gives
RATE_CASES = [(30120, 0.2, 4), (30119, 0.05, 3), (30307, 6.0, 3), (30042, 1.0, 2), (30043, 16.0, 4), (30047, 1e6, 4)]
VOLUMES = [
    (30179, 350.0, "ml", None), (30001, None, "ml", "Stopped"), (30004, None, "ml", None),  # blood: 350
    (30005, 200.0, "ml", None), (30180, 0.0, "ml", None),  # plasma: 200
    (30018, 500.4, "ML", None), (30018, 248.0, "ml", None), (30021, 2001.0, "ml", None),  # crystalloid: 500
    (30008, 150.0, "ml", None), (30008, 100.0, "ml", None), (30012, 2000.0, "ml", None),  # colloid: 150
    (1, 10.0, "cc", None), (1, 0.5, "L", None), (1, 6.0, "L", None), (1, -5.0, "ml", None), (1, 7.0, "mg", None)]


@pytest.fixture(scope="module")
def without_and_with_charts(spark, sf001, tmp_path_factory):
    """Copies of the tables: one with an empty carevue input chart, one whose
    chart holds made-up rates and volumes an hour after the onset of every stay."""
    onset = cohort.infection_onset(spark, sf001).select(
        "icustay_id", (F.col("earliestOnset") + F.expr("INTERVAL '1' HOUR")).alias("charttime"))
    rates = [(case, item, rate, None, None, None) for case, (item, rate, _) in enumerate(RATE_CASES)]
    volumes = [(None, item, None, amount, unit, stopped) for item, amount, unit, stopped in VOLUMES]
    given = spark.createDataFrame(rates + volumes, "n int, itemid int, rate double, amount double, amountuom string, "
                                                   "stopped string")
    case = F.col("n").isNull() | (F.col("n") == F.col("icustay_id") % len(RATE_CASES))
    folders = []
    for name, rows in (("without", given.limit(0)), ("with", given)):
        folder = tmp_path_factory.mktemp(name)
        for file in os.listdir(sf001):
            if file != "inputevents_cv.parquet":
                os.symlink(os.path.join(sf001, file), folder / file)
        onset.join(rows, case).drop("n").write.parquet(str(folder / "inputevents_cv.parquet"))
        folders.append(str(folder))
    return folders


def test_charted_rates_count_in_sofa(spark, without_and_with_charts):
    none, some = without_and_with_charts
    before, after = by_bin(scores.sofa_binned(spark, none)), by_bin(scores.sofa_binned(spark, some))
    assert before.keys() == after.keys()
    for key, row in after.items():
        own, score = before[key].cardiovascular, RATE_CASES[key[0] % len(RATE_CASES)][2]
        assert row.cardiovascular == (max(own, score) if key[1] == 0 else own)
        assert row.sofa - row.cardiovascular == before[key].sofa - own
    assert by_bin(scores.sofa_binned(spark, some, charted=False)) == before


def test_charted_rates_count_on_day_one(spark, without_and_with_charts):
    before, after = ({r.icustay_id: r for r in scores.sofa_day1(spark, tables).collect()}
                     for tables in without_and_with_charts)
    assert before.keys() == after.keys()
    weights = {r.icustay_id: r.weight for r in treatments.weights_day1(spark, without_and_with_charts[0]).collect()}
    for stay, row in after.items():
        item, _, score = RATE_CASES[stay % len(RATE_CASES)]
        own = before[stay].cardiovascular
        known = item != 30047 or weights[stay]  # a rate per minute needs a weight
        assert row.cardiovascular == (max(own or 0, score) if known else own)
        assert row.sofa - (row.cardiovascular or 0) == before[stay].sofa - (own or 0)


def test_charted_volumes_by_class(spark, without_and_with_charts):
    before, after = (by_bin(fluids.fluid_events(spark, tables)) for tables in without_and_with_charts)
    want = {"blood": 350, "plasma": 200, "crystalloid": 500, "colloid": 150, "other": 510, "output": 0}
    for key, row in after.items():
        added = {kind: row[f"{kind}_ml"] - before[key][f"{kind}_ml"] for kind in fluids.CLASSES}
        assert added == pytest.approx(want if key[1] == 0 else dict.fromkeys(want, 0))


def test_fluid_balance_can_count_each_input_once(spark, sf01):
    twice, once = by_bin(fluids.fluid_balance(spark, sf01)), by_bin(fluids.fluid_balance(spark, sf01, True))
    events = by_bin(fluids.fluid_events(spark, sf01, True))
    assert twice.keys() == once.keys()
    assert sum(r.total_input_4hr for r in once.values()) < sum(r.total_input_4hr for r in twice.values())
    for key, row in once.items():
        parts = [events[key][f"{kind}_ml"] for kind in fluids.CLASSES if kind != "output"]
        assert row.total_input_4hr == pytest.approx(sum(parts))


def test_both_layouts_of_the_actions(spark):
    levels = spark.range(25).select((F.col("id") % 5).alias("fluid"), F.floor(F.col("id") / 5).alias("vaso"))
    for fluid_major, want in ((True, "5 * fluid + vaso"), (False, "fluid + 5 * vaso")):
        action = treatments.encode_action(F.col("fluid"), F.col("vaso"), fluid_major)
        fluid, vaso = treatments.decode_action(action, fluid_major)
        rows = levels.select((action == F.expr(want)) & (fluid == F.col("fluid")) & (vaso == F.col("vaso"))).collect()
        assert len(rows) == 25 and all(r[0] for r in rows)
