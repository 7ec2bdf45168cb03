"""Generic operators against brute-force versions on small built rows,
including NULLs, ties and repeated rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from vigil.functions.numeric import bin_fixed
from vigil.functions.text import match_lexicon
from vigil.operators.episodes import largest_gaps
from vigil.operators.impute import Ladder, impute_ladder
from vigil.operators.rank import exact_quantiles, rank_level, rank_within
from vigil.operators.temporal import latest_before, nearest_in_group, pair_onsets, previous_within

T0 = dt.datetime(2150, 1, 1)


def ts(minutes) -> dt.datetime:
    return T0 + dt.timedelta(minutes=float(minutes))


def _events(rng, n_keys=6, n=40, span_h=200):
    rows = []
    for k in range(n_keys):
        for _ in range(int(rng.integers(0, n))):
            rows.append((k, ts(int(rng.integers(0, span_h * 60)))))
    return rows


def _hours(x, y) -> int:
    return int((y - x).total_seconds() // 3600)


def test_pair_onsets_matches_all_pairs(spark):
    rng = np.random.default_rng(1)
    a = _events(rng)
    b = _events(rng)
    a += a[:3]  # repeated rows
    df_a = spark.createDataFrame(a, "k int, t timestamp_ntz")
    df_b = spark.createDataFrame(b, "k int, t timestamp_ntz")
    got = {r["k"]: r["onset"] for r in pair_onsets(df_a, df_b, ["k"], "t", 72, 24).collect()}
    want = {}
    for ka, ta in a:
        for kb, tb in b:
            if ka != kb:
                continue
            if (ta < tb and _hours(ta, tb) <= 72) or (tb < ta and _hours(tb, ta) <= 24):
                o = min(ta, tb)
                want[ka] = min(want.get(ka, o), o)
    assert got == want


def test_latest_before_matches_scan(spark):
    rng = np.random.default_rng(2)
    left = [(i, int(k), ts(m)) for i, (k, m) in enumerate(zip(rng.integers(0, 4, 60), rng.integers(0, 3000, 60)))]
    right = [(int(k), ts(m), float(v)) for k, m, v in zip(rng.integers(0, 4, 80), rng.integers(0, 3000, 80),
                                                          rng.integers(0, 100, 80))]
    right.append((0, None, 5.0))
    right.append((1, ts(100), None))
    ldf = spark.createDataFrame(left, "id int, k int, t timestamp_ntz")
    rdf = spark.createDataFrame(right, "k int, rt timestamp_ntz, v double")
    got = {r["id"]: (r["val"], r["vt"]) for r in
           latest_before(ldf, rdf, ["k"], "t", "rt", "v", 2.0, "val", "vt").collect()}
    for i, k, t in left:
        cands = [(rt, v) for kk, rt, v in right if kk == k and rt is not None and v is not None
                 and t - dt.timedelta(hours=2) <= rt <= t]
        if cands:
            best_t = max(c[0] for c in cands)
            best_v = max(v for rt, v in cands if rt == best_t)
            assert got[i] == (best_v, best_t)
        else:
            assert got[i] == (None, None)


def test_nearest_in_group_matches_scan(spark):
    rng = np.random.default_rng(3)
    left = [(i, int(g), ts(m)) for i, (g, m) in enumerate(zip(rng.integers(0, 3, 50), rng.integers(0, 600, 50)))]
    right = [(int(g), ts(m), float(v)) for g, m, v in zip(rng.integers(0, 3, 60), rng.integers(0, 600, 60),
                                                          rng.integers(0, 50, 60))]
    ldf = spark.createDataFrame(left, "id int, g int, t timestamp_ntz")
    rdf = spark.createDataFrame(right, "g int, t timestamp_ntz, v double")
    got = {r["id"]: (r["val"], r["vt"]) for r in
           nearest_in_group(ldf, rdf, ["g"], "t", "v", 120, "val", "vt").collect()}
    for i, g, t in left:
        best = None
        for gg, rt, v in right:
            if gg != g:
                continue
            d = abs(int((rt - t).total_seconds() // 60)) if rt >= t else int((t - rt).total_seconds() // 60)
            if d > 120:
                continue
            key = (d, rt, -v)
            if best is None or key < best[0]:
                best = (key, v, rt)
        want = (best[1], best[2]) if best else (None, None)
        assert got[i] == want


def test_largest_gaps_matches_scan(spark):
    rng = np.random.default_rng(4)
    stays = [(k, ts(0), ts(60 * 24 * 6)) for k in range(5)]
    ev = [(int(k), ts(m)) for k, m in zip(rng.integers(0, 4, 40), rng.integers(0, 60 * 24 * 6, 40))]
    sdf = spark.createDataFrame(stays, "k int, a timestamp_ntz, b timestamp_ntz")
    edf = spark.createDataFrame(ev, "k int, t timestamp_ntz")
    got = {r["k"]: r["max_gap_seconds"] for r in largest_gaps(edf, sdf, ["k"], "t", "a", "b", 86400).collect()}
    for k, a, b in stays:
        pts = sorted([a, b] + [t for kk, t in ev if kk == k])
        gaps = [int((y - x).total_seconds()) for x, y in zip(pts, pts[1:])]
        g = max(gaps)
        if g > 86400:
            assert got[k] == g
        else:
            assert got[k] <= 86400


def test_previous_within_gap(spark):
    rows = [(1, ts(0), 1.0), (1, ts(300), 2.0), (1, ts(700), 3.0), (2, ts(10), 4.0)]
    df = spark.createDataFrame(rows, "k int, t timestamp_ntz, v double")
    got = {(r["k"], r["t"]): r["prev_v"] for r in previous_within(df, ["k"], "t", ["v"], 6.0).collect()}
    assert got[(1, ts(0))] is None
    assert got[(1, ts(300))] == 1.0
    assert got[(1, ts(700))] is None  # 400 minutes is not under 6 h
    assert got[(2, ts(10))] is None


def test_rank_within_and_quantiles(spark):
    rng = np.random.default_rng(5)
    vals = [(int(g), float(v)) for g, v in zip(rng.integers(0, 3, 300), rng.normal(size=300))]
    vals.append((0, None))
    df = spark.createDataFrame(vals, "g int, v double").withColumn("id", F.monotonically_increasing_id())
    ranked = rank_within(df, ["g"], ["v", "id"], "r").toPandas()
    for g, part in ranked.groupby("g"):
        assert sorted(part["r"].tolist()) == list(range(1, len(part) + 1))
    q = exact_quantiles(df, ["g"], "v", {"q1": 0.25, "med": 0.5, "q3": 0.75}).toPandas().set_index("g")
    pdf = pd.DataFrame(vals, columns=["g", "v"]).dropna()
    for g, part in pdf.groupby("g"):
        for name, p in (("q1", 0.25), ("med", 0.5), ("q3", 0.75)):
            assert q.loc[g, name] == pytest.approx(np.percentile(part["v"], p * 100))


def test_rank_level_example(spark):
    df = spark.range(1, 8).select(F.col("id").alias("r"))
    got = [r["lvl"] for r in df.select(rank_level(F.col("r"), F.lit(7), 5).alias("lvl")).orderBy("r").collect()]
    assert got == [0, 0, 1, 2, 3, 4, 4]


def test_bin_fixed_edges(spark):
    df = spark.createDataFrame([(0.0,), (50.0,), (50.1,), (530.0,), (531.0,), (-3.0,), (None,)], "x double")
    got = [r[0] for r in df.select(bin_fixed(F.col("x"), (50.0, 180.0, 530.0))).collect()]
    assert got == [0, 1, 2, 3, 4, 1, 4]


def test_impute_ladder_rungs(spark):
    rows = [(1, 0, 10.0), (1, 4, None), (1, 8, None), (1, 12, None), (1, 16, 30.0),
            (2, 0, None), (2, 4, None)]
    df = spark.createDataFrame(rows, "k int, o int, v double")
    out = impute_ladder(df, ["k"], "o", [Ladder("v", "f", ("prev", "next", "entity", "population"), 99.0,
                                                flag="m")], 4)
    got = {(r["k"], r["o"]): (r["f"], r["m"]) for r in out.collect()}
    assert got[(1, 0)] == (10.0, 0)
    assert got[(1, 4)] == (10.0, 1)       # previous bin
    assert got[(1, 8)] == (20.0, 1)       # stay mean
    assert got[(1, 12)] == (30.0, 1)      # next bin
    assert got[(2, 0)] == (20.0, 1)       # population mean


def test_phrases_are_found_without_a_regex(spark):
    texts = [("Family chose Comfort Care.",), ("amoxicillin and\nclavulanate",), ("none of it \\Q",), (None,)]
    df = spark.createDataFrame(texts, "text string")  # invented notes
    plain = df.select("text", match_lexicon("text", ["comfort care", "a.b"]).alias("plain"))
    found = plain.select("plain", match_lexicon("text", ["x", "Amoxicillin%clavulanate"]).alias("wild"))
    assert [tuple(r) for r in found.collect()] == [(True, False), (False, True), (False, False), (None, None)]
    assert "RLIKE" not in plain._jdf.queryExecution().analyzed().toString().upper()
