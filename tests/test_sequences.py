"""Numbering, trailing minima and ranks of one very busy entity."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vigil.operators.courses import join_courses
from vigil.operators.rank import rank_within
from vigil.operators.temporal import number_events, trailing_minimum

START = "TIMESTAMP_NTZ '2150-01-01 00:00:00'"


@pytest.fixture
def busy(spark):
    """20,000 events of patient 1 over 40 days, most of them copied, and one of patient 2."""
    minutes = F.col("id") * 173 % 57_600
    ids = spark.range(20_000).select(F.lit(1).alias("p"), "id", F.timestamp_add("MINUTE", minutes, F.expr(START)).alias("t"))
    other = spark.range(1).select(F.lit(2).alias("p"), "id", F.expr(START).alias("t"))
    return ids.union(ids.where("id % 3 > 0")).union(other)


def test_a_busy_entity_is_numbered_by_many_tasks(spark, busy):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        log = number_events(busy, ["p"], "t", ["id"], ["id"], "seq", "gap").withColumn("task", F.spark_partition_id())
        rows = sorted(log.collect(), key=lambda row: (row.p, row.seq))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len({row.task for row in rows if row.p == 1}) > 4
    assert [row.seq for row in rows] == [*range(1, 20_001), 1]
    assert all((a.t, a.id) < (b.t, b.id) and b.gap == (b.t - a.t).total_seconds()
               for a, b in zip(rows, rows[1:-1]))
    assert rows[0].gap is None and rows[-1].gap is None


def test_more_parts_hold_fewer_events_each(spark, busy):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        log = number_events(busy, ["p"], "t", ["id"], ["id"], "seq", "gap", width_hours=1, partitions=90)
        sizes = [row["count"] for row in log.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(sizes) == 20_001 and len(sizes) > 60 and max(sizes) < 1_000


def test_trailing_minimum_equals_a_scan(spark, busy):
    points = busy.dropDuplicates(["p", "t"]).where("p = 2 or id % 40 = 0").withColumn("v", F.hash("id") % 1000)
    lows = trailing_minimum(points, ["p"], "t", "v", {"day": 24, "week": 168}).collect()
    assert len(lows) == points.count()
    for row in lows[::7]:
        for name, hours in (("day", 24), ("week", 168)):
            assert row[name] == min(o.v for o in lows if o.p == row.p and 0 <= (row.t - o.t).total_seconds() <= hours * 3600)


def test_ranks_over_many_ranges(spark):
    rows = spark.range(3000).select((F.col("id") % 2).alias("k"), (F.col("id") * 7919 % 3001).alias("v"))
    ranked = rank_within(rows, ["k"], ["v"], "r", num_partitions=500).collect()
    for key in (0, 1):
        assert [row.r for row in sorted((r for r in ranked if r.k == key), key=lambda r: r.v)] == list(range(1, 1501))


def test_courses_equal_a_scan_of_every_hour(spark):
    # (drug, first hour, last hour, rate); one run lasts four days, copies and empty runs change nothing
    runs = [("a", 0, 3, 1.0), ("a", 2, 5, 4.0), ("a", 2, 5, 4.0), ("a", 5, 6, None), ("a", 7, 7, 9.0), ("a", 8, 9, None),
            ("a", 20, 116, 2.0), ("a", 30, 31, 3.0), ("a", 40, 41, None), ("b", 6, 8, 5.0)]
    given = spark.createDataFrame(runs, "drug string, first int, last int, rate double").select(
        "drug", F.timestamp_add("HOUR", "first", F.expr(START)).alias("s"),
        F.timestamp_add("HOUR", "last", F.expr(START)).alias("e"), "rate")
    got = {(r.drug, r.course): r for r in join_courses(given, ["drug"], "s", "e", "rate").collect()}
    zero = min(r.s for r in got.values())
    found = {key: ((r.s - zero).total_seconds() / 3600, (r.e - zero).total_seconds() / 3600, r.rate_max, r.rate_mean)
             for key, r in got.items()}
    want, number = {}, {"a": 0, "b": 0}
    for drug in number:
        hours = {h: [r for d, a, b, r in runs if d == drug and a <= h < b] for h in range(120)}
        for start in [h for h in hours if hours[h] and not hours.get(h - 1)]:
            end = next(h for h in range(start, 121) if not hours.get(h))
            known = [max(r for r in hours[h] if r is not None) for h in range(start, end) if any(hours[h])]
            number[drug] += 1
            want[drug, number[drug]] = (start, end, max(known, default=None),
                                        pytest.approx(sum(known) / len(known)) if known else None)
    assert found == want
    assert join_courses(given.limit(0), ["drug"], "s", "e", "rate").count() == 0


def test_courses_of_many_keys_are_computed_together(spark):
    # key k runs for k hours from midnight at rate k, and again over the next midnight; key NULL counts as a key
    hours = F.col("id") % 20 + 1
    base = spark.range(400).select(F.when(F.col("id") > 0, F.col("id")).alias("k"), hours.cast("int").alias("h"))
    runs = [base.select("k", F.timestamp_add("HOUR", F.lit(start), F.expr(START)).alias("s"),
                        F.timestamp_add("HOUR", F.lit(start) + length, F.expr(START)).alias("e"), F.col("h").cast("double").alias("rate"))
            for start, length in ((0, F.col("h")), (47, F.lit(2)))]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")  # batches end within days
    try:
        courses = join_courses(runs[0].union(runs[1]), ["k"], "s", "e", "rate")
        rows = courses.collect()
        plan = courses._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert "FlatMapGroupsIn" not in plan  # no call per key and day
    found = {(r.k, r.course): ((r.e - r.s).total_seconds() / 3600, r.rate_max, r.rate_mean) for r in rows}
    assert len(rows) == 800
    assert found == {((k or None), course): (length, k % 20 + 1, k % 20 + 1)
                     for k in range(400) for course, length in ((1, k % 20 + 1), (2, 2))}
