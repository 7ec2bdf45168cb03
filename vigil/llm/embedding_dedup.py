"""Embedding near-duplicates: a small-world graph per shard, every pair of shards searched once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.by_shard import BLOCK, SHARD_ROWS, answer_by_shard, finite, home_shard, shards_for
from vigil.llm.components import connected_components
from vigil.llm.hnsw import Hnsw
from vigil.sources.scratch import Scratch

#: first beam width, and the share of queries audited against all rows of a shard
BEAM, AUDITED = 32, 1 / 16


class ShardLinks:
    """The vectors of one shard, and the groups that its links have joined."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray):
        self.ids, self.copies, self.unit = ids, matrix[:, 0], matrix[:, 1:]
        self.graph = Hnsw(self.unit)
        self.group = np.arange(len(ids))
        self.owed = np.zeros(len(ids), dtype=np.int64)  # links to vectors of other shards
        self.beam = BEAM

    def linked(self, queries: np.ndarray, threshold: float, recall: float) -> list[np.ndarray]:
        """Rows with cosine >= threshold, per query.

        More links may follow where the whole beam is linked, so such a query is
        then compared with every row of the shard: its cost does not depend on how
        many vectors are alike. The beam is doubled for all queries until those
        audited by brute force show the wanted recall.
        """
        audited = np.arange(0, len(queries), int(1 / AUDITED))
        truth = (queries[audited] @ self.unit.T >= threshold).sum()
        while True:
            found = self.graph.search(queries, self.beam)
            close = np.zeros(found.shape, bool)
            for i in range(0, len(queries), 64):
                some = found[i:i + 64]
                cosine = np.einsum("bkd,bd->bk", self.unit[some], queries[i:i + 64])
                close[i:i + 64] = (some >= 0) & (cosine >= threshold)
            links = [rows[near] for rows, near in zip(found, close)]
            if self.beam >= len(self.ids):
                return links
            full = np.flatnonzero(close.all(axis=1))
            for i in range(0, len(full), 64):
                for query, near in zip(full[i:i + 64], queries[full[i:i + 64]] @ self.unit.T >= threshold):
                    links[query] = np.flatnonzero(near)
            if sum(len(links[i]) for i in audited) >= recall * truth:
                return links
            self.beam *= 2  # later blocks start as wide

    def join(self, rows: np.ndarray) -> np.ndarray:
        """One row for each group among the linked rows, which become one group."""
        groups = self.group[rows]
        if (groups == groups[0]).all():
            return groups[:1]
        groups = np.unique(groups)
        self.group[np.isin(self.group, groups)] = groups[0]
        return groups


def near_duplicates(vectors: DataFrame, threshold: float = 0.9, recall: float = 0.99, least_shards: int = 6,
                    shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Link vectors by cosine and group them: one row per row of ``vectors``.

    Takes vec_id and embedding; returns vec_id, n_links (other vectors with
    cosine >= ``threshold``), component_id (smallest vec_id reachable over
    links, itself included) and kept (vec_id is the component's). Vectors that
    are null, zero, or hold null or non-finite components link with nothing.
    Vectors of different lengths never link. Rows that share an
    id count as one member of the groups.

    Equal vectors are searched once and weighted by their number. Each shard
    builds a graph of its vectors. A vector is searched in its own shard and in
    half of the others, whose vectors are not searched in its own, and every
    candidate is verified in double precision. A shard reports the number of
    links of both sides and only as many links as join its groups.
    A task indexes about ``shard_rows`` vectors, at most twice as many, so the
    number of shards grows with the table and the memory of a task does not.
    """
    scratch = Scratch(vectors.sparkSession, "embeddings")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    units = (vectors.select("vec_id", F.when(finite("embedding"), F.transform(
                 "embedding", lambda x: x.cast("double"))).alias("vector"))
             .withColumn("norm", norm)
             .select("vec_id", F.when((F.col("norm") > 0) & (F.col("norm") < float("inf")), F.transform(
                 "vector", lambda x: x / F.col("norm"))).alias("unit")))
    same = scratch.write(units.where("unit is not null").groupBy("unit").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct")
    shards, tasks = shards_for(same, least_shards, shard_rows), vectors.sparkSession.sparkContext.defaultParallelism
    if shards > tasks:  # all tasks end together
        shards -= shards % tasks
    rows = same.select("id", home_shard("id", shards).alias("shard"), F.lit(0.0).alias("value"),
                       F.concat(F.array(F.col("copies").cast("double")), "unit").alias("vector"))
    # value is how many shards further a vector is searched; of two opposite shards, the first asks the second
    further = F.floor((F.lit(shards) - F.when(F.col("shard") < shards // 2, 0).otherwise(1)) / 2).cast("int")
    asked = (rows.withColumn("value", F.explode(F.sequence(F.lit(0), further)))
             .withColumns({"shard": F.pmod(F.col("shard") + F.col("value"), F.lit(shards)), "value": F.col("value").cast("double")}))

    def counted(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * 3
        kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["id", "n", "linked"])

    def answer(index: ShardLinks, ids, steps, matrix):
        out = []
        for own, step, copies, rows in zip(ids.tolist(), steps, matrix[:, 0], index.linked(matrix[:, 1:], threshold, recall)):
            rows = rows[index.ids[rows] != own]
            if len(rows):
                if step:
                    index.owed[rows] += int(copies)
                joined = index.join(rows)
                out.append((own, int(index.copies[rows].sum()), index.ids[joined].tolist()))
        yield counted(out)

    def others(index: ShardLinks):
        linked = np.flatnonzero(index.owed)
        for start in range(0, len(linked), BLOCK):
            some = linked[start:start + BLOCK]
            yield counted([(own, n, []) for own, n in zip(index.ids[some].tolist(), index.owed[some].tolist())])

    found = scratch.write(answer_by_shard(rows, asked, shards, ShardLinks, answer,
                                          "id long, n long, linked array<long>", others), "found")
    groups = connected_components(found.select("id", F.explode("linked").alias("other")), scratch)
    totals = found.groupBy("id").agg(F.sum("n").alias("n"))
    named = (same.join(totals, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select("unit", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    return (units.join(named, "unit", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
