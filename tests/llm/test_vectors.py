"""Whitening and clustering of small made-up vectors against NumPy."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from vigil.llm.centroids import cluster, orchard_search
from vigil.llm.embedding_dedup import BEAM, ShardLinks, near_duplicates
from vigil.llm.whitening import leading_eigenpairs, negative_pivots, whiten

VECTORS = "vec_id long, embedding array<float>, x int, id string, cluster int"  # the last three only clash in name


def table(spark, rows):
    return spark.createDataFrame([(i, v, 1, "a", 2) for i, v in rows], VECTORS)


def odd_rows(width):
    nan, inf = float("nan"), float("inf")
    return [(900, None), (901, []), (902, [None] * width), (903, [nan] * width), (904, [inf] + [0.0] * (width - 1)),
            (905, [3e38] * width)]


def test_negative_pivots_count_eigenvalues():
    rng = np.random.default_rng(1)
    for size in (1, 2, 5, 40):
        for _ in range(20):
            half = rng.integers(-3, 4, (size, size)).astype(float)
            matrix = half + half.T
            values = np.linalg.eigvalsh(matrix)
            if np.abs(values).min() > 1e-9:
                assert negative_pivots(matrix) == (values < 0).sum()
    assert negative_pivots(np.array([[0.0, 1.0], [1.0, 0.0]])) == 1
    assert negative_pivots(np.zeros((3, 3))) == 0


@pytest.mark.parametrize("values", [
    [9, 5, 4, 1], [7, 7, 7, 2, 1], [3, 3 - 1e-9, 3 - 2e-9, 1], [5, 1e-7, 0, 0], [1e9, 1, 1e-3], [2.0], [0.0, 0.0]])
def test_leading_eigenpairs(values):
    rng = np.random.default_rng(len(values))
    basis = np.linalg.qr(rng.normal(size=(len(values), len(values))))[0]
    matrix = basis @ np.diag(values).astype(float) @ basis.T
    matrix = (matrix + matrix.T) / 2
    pairs = leading_eigenpairs(matrix, 3)
    want = [v for v in values if v > 1e-13 * max(values)][:3]
    assert [value for value, _ in pairs] == pytest.approx(want, rel=1e-6, abs=1e-14 * max(values))
    axes = np.array([vector for _, vector in pairs]).reshape(-1, len(values))
    assert np.abs(axes @ axes.T - np.eye(len(axes))).max(initial=0) < 1e-9
    for value, vector in pairs:
        assert np.linalg.norm(matrix @ vector - value * vector) <= 1e-13 * max(values) * len(values)


def test_whitening_matches_numpy(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 12)) * np.arange(12, 0, -1) / 4 + rng.normal(size=12)
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    rows += [(400 + i, rows[0][1]) for i in range(50)] + [(5, rows[5][1]), (None, rows[6][1])]  # repeated vectors
    got = whiten(table(spark, rows + odd_rows(12)).repartition(5), components=4).collect()
    x = {i: np.floor(64 * np.array(v)).astype(int) + 1_000_000 for i, v in rows}
    fit = np.unique(np.array(list(x.values())), axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov((fit - 1_000_000).T, bias=True))
    assert len(got) == 4 * len(rows)
    signs = {}
    for row in sorted(got, key=lambda r: r.vec_id or 0):
        assert row.n == n and row.identity_error < 1e-9
        assert row.deviation == sum(int(v) ** 2 for v in n * x[row.vec_id] - total)
        value, axis = values[-row.component], axes[:, -row.component]
        assert row.explained == pytest.approx(value / values.sum(), rel=1e-9)
        want = (x[row.vec_id] - total / n) @ axis / math.sqrt(value)
        sign = signs.setdefault(row.component, np.sign(row.whitened * want))
        assert row.whitened * sign == pytest.approx(want, abs=1e-6)


def test_whitening_of_few_vectors(spark):
    assert whiten(table(spark, odd_rows(3))).count() == 0
    assert whiten(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0  # no variance
    rows = whiten(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 3.0]), (3, [1.0]), (4, [5.0])])).collect()
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 9), r.explained) for r in rows) == [
        (i, 1, 1.0, 1.0) for i in (1, 2, 3, 4)]  # each length has a fit of its own


def test_orchard_search_is_exact():
    rng = np.random.default_rng(8)
    for count in (1, 2, 9, 60):
        centroids = rng.integers(-6, 7, (count, 2))  # equal centroids and ties occur
        rows = rng.integers(-8, 9, (500, 2))
        gaps = ((rows[:, None] - centroids[None]) ** 2).sum(axis=2)
        nearest, distance = orchard_search(centroids)(rows)
        assert (nearest == gaps.argmin(axis=1)).all() and (distance == gaps.min(axis=1)).all()


def lloyd(rows, clusters, rounds):
    """Plain rounds over (id, vector) rows."""
    x = [[math.floor(1024 * c) for c in v] for _, v in rows]
    order = sorted((hashlib.sha256(f"3:{i}".encode()).hexdigest(), v) for (i, _), v in zip(rows, x))
    centroids = [v for _, v in order[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for v in x]

    for _ in range(rounds):
        nearest = [k for _, k in assign()]
        for k in range(len(centroids)):
            members = [v for v, near in zip(x, nearest) if near == k]
            if members:
                centroids[k] = [sum(column) // len(members) for column in zip(*members)]
    return centroids, assign()


def test_clusters_match_plain_rounds(spark):
    rng = np.random.default_rng(9)
    rows = [(i, (rng.normal(size=6) + 3 * (i % 5)).astype(np.float32).tolist()) for i in range(200)]
    rows += [(500 + i, rows[0][1]) for i in range(80)] + [(7, rows[7][1])]
    got = cluster(table(spark, rows + odd_rows(6) + [(906, [1.0] * 5)]).repartition(4), width=6).collect()
    centroids, nearest = lloyd(rows, 8, 10)
    inertia = [sum(d for d, near in nearest if near == k) for k in range(8)]
    want = sorted((i, k, d, inertia[k], sum(inertia), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
                  for (i, _), (d, k) in zip(rows, nearest))
    assert sorted(map(tuple, got)) == want


def test_few_vectors_make_fewer_clusters(spark):
    assert cluster(table(spark, odd_rows(2)), width=2).count() == 0
    rows = cluster(table(spark, [(1, [0.0, 0.0]), (None, [9.0, 9.0])]), width=2).collect()
    assert sorted((str(r.vec_id), r.distance, r.inertia) for r in rows) == [("1", 0, 0), ("None", 0, 0)]
    far = [(i, [6e4 * (-1) ** i] * 64) for i in range(40)]
    assert {r.inertia for r in cluster(table(spark, far), clusters=1).collect()} == {None}  # no long holds it


def near_copies(count, width, groups, seed):
    """Random unit vectors; the first ones form groups of near copies of the given sizes."""
    rng = np.random.default_rng(seed)
    x, start = rng.normal(size=(count, width)), 0
    for size in groups:
        x[start:start + size] = x[start] + 0.05 * rng.normal(size=(size, width))
        start += size
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def test_large_groups_of_near_copies_need_no_wider_search():
    x = near_copies(1500, 32, [600, 5], seed=4)
    shard, widths = ShardLinks(np.arange(len(x)), np.hstack([np.ones((len(x), 1)), x])), []
    search = shard.graph.search
    shard.graph.search = lambda queries, beam: widths.append(beam) or search(queries, beam)
    links = shard.linked(x[:700], 0.9, 0.99)
    assert [sorted(rows) for rows in links] == [np.flatnonzero(row).tolist() for row in x[:700] @ x.T >= 0.9]
    assert set(widths) == {BEAM}


@pytest.mark.parametrize("shards", [1, 4, 5])
def test_near_duplicates_over_shards(spark, shards):
    x = near_copies(400, 16, [60, 7, 2], seed=5)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000 + i, x[3].tolist()) for i in range(5)]
    close = np.array([v for _, v in rows]) @ np.array([v for _, v in rows]).T >= 0.9
    got = near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), least_shards=shards).collect()
    assert {r.vec_id: r.n_links for r in got} == {i: int(near.sum()) - 1 for (i, _), near in zip(rows, close)}
    reach = np.linalg.matrix_power(close.astype(float), 8) > 0
    assert {r.vec_id: r.component_id for r in got} == {i: rows[int(near.argmax())][0] for (i, _), near in zip(rows, reach)}
