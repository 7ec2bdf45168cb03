"""Properties of the clinical plans on the smallest tables and on the odd
tables (nulls, repeated rows and keys), and worked examples for the rules
that have no SQL statement."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vigil.plans import blood_gas, fluids, panel, policy, scores, trajectories, ventilation
from vigil.plans.ventilation import sessionize_ventilation
from vigil.sources.tables import Tables

T0 = dt.datetime(2150, 3, 1)


def h(x: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=x)


def test_ventilation_sessions_example(spark):
    # (stay, time, ventilated, oxygen, extubated, self-extubated)
    rows = [(1, h(0), 1, 0, 0, 0), (1, h(2), 1, 0, 0, 0), (1, h(3), 0, 0, 1, 0),   # episode 1, ends extubated
            (1, h(4), 1, 0, 0, 0), (1, h(6), 1, 0, 0, 0),                          # new after extubation
            (1, h(15), 1, 0, 0, 0), (1, h(16), 1, 0, 0, 0),                        # new after a gap over 8 h
            (1, h(30), 1, 0, 0, 0),                                                # single row: zero length
            (2, h(0), 0, 1, 0, 0), (2, h(1), 0, 0, 1, 0)]                          # no ventilated row
    df = spark.createDataFrame(rows, "icustay_id int, charttime timestamp_ntz, mechvent int, oxygen int, "
                                     "extubated int, self_extubated int")
    got = [(r["icustay_id"], r["ventnum"], r["starttime"], r["endtime"])
           for r in sessionize_ventilation(df).orderBy("icustay_id", "ventnum").collect()]
    assert got == [(1, 1, h(0), h(3)), (1, 2, h(4), h(6)), (1, 3, h(15), h(16))]


@pytest.fixture(scope="module", params=["sf001", "odd"])
def tables(request, spark, sf001, odd):
    return Tables(spark, sf001 if request.param == "sf001" else odd)


def test_scores_in_range(spark, tables):
    s = scores.sofa_binned(spark, tables)
    agg = s.agg(F.min("sofa"), F.max("sofa"), F.count("*")).first()
    assert agg[2] == 0 or (0 <= agg[0] and agg[1] <= 24)
    r = scores.sirs_binned(spark, tables).agg(F.min("sirs"), F.max("sirs")).first()
    assert r[0] is None or (0 <= r[0] and r[1] <= 4)
    d1 = scores.sofa_day1(spark, tables)
    assert d1.where((F.col("sofa") < 0) | (F.col("sofa") > 24)).count() == 0
    assert scores.sepsis_cohort_day1(spark, tables).where(F.col("sofa") < 2).count() == 0


def test_grid_blocks_have_twenty_bins(spark, tables):
    for df in (ventilation.ventilation_binned(spark, tables), fluids.fluid_balance(spark, tables),
               blood_gas.blood_gas_features(spark, tables)):
        per = df.groupBy("icustay_id").agg(F.count("*").alias("n"), F.min("hour_offset").alias("lo"),
                                          F.max("hour_offset").alias("hi"))
        assert per.where((F.col("n") != 20) | (F.col("lo") != -24) | (F.col("hi") != 52)).count() == 0


def test_fluid_balance_conserves_volumes(spark, tables):
    ev = fluids.fluid_events(spark, tables)
    fb = fluids.fluid_balance(spark, tables)
    j = ev.join(fb, ["icustay_id", "hour_offset"])
    total = sum(F.col(f"{c}_ml") for c in fluids.CLASSES if c != "output")
    assert j.where(F.abs(total - F.col("total_input_4hr")) > 1e-6).count() == 0
    last = fb.where(F.col("hour_offset") == 52).join(
        fb.groupBy("icustay_id").agg(F.sum("total_input_4hr").alias("s")), "icustay_id")
    assert last.where(F.abs(F.col("s") - F.col("total_input_cumulative")) > 1e-6).count() == 0


def test_feature_flags_follow_missing_values(spark, tables):
    f = blood_gas.blood_gas_features(spark, tables)
    assert f.where(F.col("ph").isNull()).count() == 0
    v = ventilation.ventilation_binned(spark, tables)
    bad = v.where(((F.col("mechvent") == 1) & (F.col("vent_status") != "Mechanical_Ventilation"))
                  | ((F.col("vent_start") == 1) & (F.col("mechvent") == 0)))
    assert bad.count() == 0


def test_panel_and_recipes(spark, sf001):
    t = Tables(spark, sf001)
    p = panel.sepsis_feature_panel(spark, t)
    assert tuple(p.columns) == panel.PANEL_COLUMNS
    assert p.groupBy("icustay_id", "bin").count().where(F.col("count") > 1).count() == 0
    b = trajectories.transitions_recipe_b(spark, t)
    per = b.groupBy("icustay_id").agg(F.sum("done").alias("d"), F.count("*").alias("n"),
                                      F.countDistinct("split").alias("s"))
    assert per.where((F.col("d") != 1) | (F.col("n") != 20) | (F.col("s") != 1)).count() == 0
    assert b.where((F.col("action") < 0) | (F.col("action") > 24)).count() == 0
    c = trajectories.transitions_recipe_c(spark, t)
    assert c.select(F.size("state")).distinct().count() <= 1
    ret = policy.discounted_returns(spark, t)
    assert ret.count() == b.select("icustay_id").distinct().count()


def test_filling_keeps_observed_values(spark, tables):
    binned = {(r["icustay_id"], r["hour_offset"]): r for r in vitals_binned_rows(spark, tables)}
    from vigil.plans import vitals
    for r in vitals.vitals_imputed(spark, tables).collect():
        b = binned[(r["icustay_id"], r["hour_offset"])]
        for c in ("hr", "sbp", "dbp", "mbp", "rr", "temp", "spo2", "glucose"):
            if b[f"{c}_mean"] is not None:
                assert r[c] == pytest.approx(b[f"{c}_mean"]) and r[f"{c}_imputed"] == 0
            else:
                assert r[c] is not None and r[f"{c}_imputed"] == 1


def vitals_binned_rows(spark, tables):
    from vigil.plans import vitals
    return vitals.vitals_binned(spark, tables).collect()


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from vigil.operators.rank import exact_quantiles
    from vigil.operators.temporal import assign_bins, latest_before, pair_onsets
    from vigil.plans.cohort import _cultures

    t = Tables(spark, sf001)
    chart = t["chartevents"].select("icustay_id", "charttime", "valuenum").where(F.col("icustay_id").isNotNull())
    micro = _cultures(t).select("icustay_id", F.col("charttime").alias("t"))
    abx = t["inputevents_mv"].select("icustay_id", F.col("starttime").alias("t")).where(F.col("icustay_id").isNotNull())
    anchors = chart.groupBy("icustay_id").agg(F.min("charttime").alias("a"))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    got = []
    try:
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            onset = sorted(tuple(r) for r in pair_onsets(micro, abx, ["icustay_id"], "t", 72, 24).collect())
            binned = sorted(tuple(r) for r in assign_bins(chart, anchors, ["icustay_id"], "charttime", "a")
                            .groupBy("icustay_id", "hour_offset").agg(F.count("*"), F.sum("valuenum")).collect())
            asof = sorted(tuple(r) for r in latest_before(anchors, chart, ["icustay_id"], "a", "charttime", "valuenum",
                                                          2.0, "v", "vt").collect())
            q = sorted(tuple(r) for r in exact_quantiles(chart, ["icustay_id"], "valuenum", {"m": 0.5}).collect())
            got.append((onset, binned, asof, q))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert got[0][0] == got[1][0] and got[0][2] == got[1][2] and got[0][3] == got[1][3]
    for (k1, *a), (k2, *b) in zip(got[0][1], got[1][1]):
        assert k1 == k2 and a[0] == b[0] and a[1] == b[1] and a[2] == pytest.approx(b[2])
