"""Ranks on many rows, the stream over widely spread times, filled vital
extremes, selection steps, the panel's stays and returns by outcome."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vigil.operators.rank import exact_quantiles, rank_within
from vigil.plans import concepts as C
from vigil.plans import panel, policy, scores, vitals
from vigil.streaming import vital_bins


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranks_with_other_columns(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        rows = spark.range(400_000).select(
            "id", F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.hash("id") % 5000).alias("v"),
            F.sha2(F.col("id").cast("string"), 256).alias("other"))
        got = rank_within(rows, [], ["v", "id"], "r").agg(
            F.count_distinct("r"), F.min("r"), F.max("r")).first()
        assert tuple(got) == (400_000, 1, 400_000)
        halves = exact_quantiles(rows.withColumn("all", F.lit(1)), ["all"], "v", {"low": 0.25, "half": 0.5})
        want = rows.agg(F.percentile("v", F.lit(0.25)), F.percentile("v", F.lit(0.5))).first()
        assert tuple(halves.select("low", "half").first()) == tuple(want)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_ranks_keep_null_keys(spark):
    rows = spark.createDataFrame([(None, 3), (None, 1), (1, 2), (1, None)], "k int, v int")
    assert sorted(map(str, rank_within(rows, ["k"], ["v"], "r").select("k", "v", "r").collect())) == sorted(
        f"Row(k={k}, v={v}, r={r})" for k, v, r in [(None, 1, 1), (None, 3, 2), (1, None, 1), (1, 2, 2)])


def test_stream_counts_rows_of_any_age(spark, sf001, tmp_path):
    chart = spark.read.parquet(f"{sf001}/chartevents.parquet").where("itemid in (211, 220045)")
    source = str(tmp_path / "tables")

    def add(years: int, number: int) -> None:
        shifted = (chart.withColumn("charttime", F.col("charttime") - F.expr(f"INTERVAL '{years}' YEAR"))
                   .withColumn("row_id", F.col("row_id") + number * 10 ** 12))
        shifted.coalesce(1).write.mode("append").parquet(f"{source}/chartevents.parquet")

    def run():
        return vital_bins.stream_vital_bins(spark, source, output=str(tmp_path / "out"),
                                            checkpoint=str(tmp_path / "marks"), files_per_trigger=1)

    add(0, 0)
    add(40, 1)
    once = run().agg(F.sum("n")).first()[0]
    add(30, 2)
    total = run().agg(F.sum("n")).first()[0]  # resumed: two files are not counted again
    assert once > 0 and 2 * total == 3 * once


def test_vital_extremes(spark, sf001):
    names = [f"{c}_{side}" for c in C.VITAL_NAMES for side in ("min", "max")]
    seen = {(r.icustay_id, r.hour_offset): r for r in vitals.vitals_binned(spark, sf001).collect()}
    filled = vitals.vitals_extremes_imputed(spark, sf001).collect()
    assert len(filled) == len(seen)
    for row in filled:
        raw = seen[row.icustay_id, row.hour_offset]
        before = seen.get((row.icustay_id, row.hour_offset - 4))
        for name in names:
            if raw[name] is not None:
                assert row[name] == raw[name]
            elif before is not None and before[name] is not None:
                assert row[name] == before[name]
            assert row[name] is not None


def test_selection_steps(spark, sf001):
    rows = scores.cohort_attrition(spark, sf001).orderBy("step").collect()
    assert [r.name for r in rows] == ["all", "infection", "eligible", "no_gap", "onset_in_stay", "sepsis"]
    for before, after in zip(rows, rows[1:]):
        assert after.n_stays <= before.n_stays and after.stays_lost == before.n_stays - after.n_stays
        assert after.n_patients <= before.n_patients and after.n_admissions <= before.n_admissions
    assert rows[0].n_stays == spark.read.parquet(f"{sf001}/icustays.parquet").count()


def test_panel_holds_the_sepsis_cohort(spark, sf01):
    rows = panel.sepsis_feature_panel(spark, sf01)
    want = {r.icustay_id for r in scores.sepsis_cohort_day1(spark, sf01).collect()}
    assert {r.icustay_id for r in rows.select("icustay_id").distinct().collect()} == want and want
    patients = spark.read.parquet(f"{sf01}/patients.parquet").select("subject_id", "expire_flag")
    assert rows.join(patients, "subject_id").where("Death <> expire_flag").count() == 0


def test_returns_by_survival(spark, sf01):
    got = {r.died: r for r in policy.returns_by_survival(spark, sf01).collect()}
    episodes = policy.discounted_returns(spark, sf01).toPandas()
    for died, part in episodes.groupby("died"):
        assert got[died].n_episodes == len(part)
        assert got[died].mean_return == pytest.approx(part.discounted_return.mean())
        assert got[died].median == pytest.approx(part.discounted_return.median())
