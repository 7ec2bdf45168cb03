"""Exact top-k search by inner product with ball trees."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.by_shard import SHARD_ROWS, answer_by_shard, finite, home_shard, shards_for
from vigil.sources.scratch import Scratch

LEAF = 128
RESULT = "query_id long, vec_id long, score long"


class BallTree:
    """Nested balls over integer vectors; each node covers a slice of rows."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray):
        order = np.arange(len(ids))
        self.nodes: list[tuple[np.ndarray, float, int, int, int, int]] = []
        self._split(matrix, order, 0, len(ids))
        self.ids, self.rows = ids[order], matrix[order]

    def _split(self, matrix: np.ndarray, order: np.ndarray, start: int, stop: int) -> int:
        """Add the node over order[start:stop] and return its number."""
        points = matrix[order[start:stop]]
        centre = points.mean(axis=0)
        distance = np.sqrt(((points - centre) ** 2).sum(axis=1))
        here = len(self.nodes)
        self.nodes.append((centre, float(distance.max()), start, stop, -1, -1))
        if stop - start > LEAF:
            far = points[distance.argmax()]
            other = points[((points - far) ** 2).sum(axis=1).argmax()]
            middle = (stop - start) // 2
            order[start:stop] = order[start:stop][np.argpartition(points @ (far - other), middle)]
            left = self._split(matrix, order, start, start + middle)
            right = self._split(matrix, order, start + middle, stop)
            self.nodes[here] = (*self.nodes[here][:4], left, right)
        return here

    def search(self, own_id: int, query: np.ndarray, k: int, floor: float) -> list[tuple[int, int]]:
        """The k best (score, -id) of rows other than ``own_id``.

        Nodes are opened in order of their largest possible inner product, and
        the search ends at the first that cannot reach the k-th score so far;
        ``floor`` is a k-th score already known from other rows.
        """
        length = float(np.sqrt(query @ query))

        def bound(node: int) -> float:
            centre, radius = self.nodes[node][:2]
            at, reach = float(centre @ query), radius * length
            return at + reach + 1e-9 * (abs(at) + reach) + 1e-6  # above any rounding

        best: list[tuple[int, int]] = []
        waiting = [(-bound(0), 0)]
        while waiting and -waiting[0][0] >= floor:
            _, _, start, stop, left, right = self.nodes[heapq.heappop(waiting)[1]]
            if left >= 0:
                for node in (left, right):
                    heapq.heappush(waiting, (-bound(node), node))
                continue
            scores, ids = self.rows[start:stop] @ query, self.ids[start:stop]
            for i in np.flatnonzero((scores >= floor) & (ids != own_id)):
                entry = (int(scores[i]), -int(ids[i]))
                if len(best) < k:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)
            if len(best) == k:
                floor = max(floor, best[0][0])
        return best


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, least_shards: int = 12,
          shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Each query's k highest integer inner products over all other vectors.

    Both inputs have vec_id and embedding; components are turned into
    floor(scale * x). Returns query_id, rank (from 1), vec_id and score, ties
    to the smaller vec_id, and fewer rows where there are fewer candidates.
    Vectors that are null, or hold a null or non-finite component, take no
    part; rows that repeat the query's id are not its candidates, and vectors
    of another length are not comparable. Scores are exact below 2**53.

    Every shard builds its ball tree and answers all queries in blocks. First
    each query searches one shard; its k-th score there is the floor with
    which the other shards are searched. A task indexes about ``shard_rows``
    vectors at most, so the number of shards grows with the table.
    """
    scratch = Scratch(vectors.sparkSession, "topk")
    shards = shards_for(vectors, least_shards, shard_rows)

    def whole(df: DataFrame) -> DataFrame:
        return df.where(finite("embedding")).select(
            F.col("vec_id").alias("id"), home_shard("vec_id", shards).alias("shard"),
            F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))

    def answer(tree, ids, floors, matrix):
        found = [(int(own), -vec, score) for own, floor, query in zip(ids, floors, matrix)
                 for score, vec in tree.search(int(own), query, k, floor)]
        columns = zip(*found) if found else [()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                         names=["query_id", "vec_id", "score"])

    indexed = whole(vectors).withColumn("value", F.lit(0.0))
    asked = whole(queries).dropDuplicates(["id"]).withColumn("value", F.lit(float("-inf")))
    first = scratch.write(answer_by_shard(indexed, asked, shards, BallTree, answer, RESULT), "first")
    floors = (first.groupBy(F.col("query_id").alias("id"))
              .agg(F.when(F.count("*") == k, F.min("score")).cast("double").alias("floor")))
    rest = (asked.join(floors, "id", "left").withColumn("value", F.coalesce("floor", "value"))
            .withColumn("home", F.col("shard"))
            .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("shard <> home"))
    found = first.union(answer_by_shard(indexed, rest, shards, BallTree, answer, RESULT))
    ranked = found.withColumn("rank", F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
