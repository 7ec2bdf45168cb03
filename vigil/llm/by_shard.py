"""Answer query vectors from an index per shard, in one streamed pass."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: query rows answered at a time
BLOCK = 1024
#: vectors that one task indexes at most, on average
SHARD_ROWS = 50_000


def finite(vector: str) -> F.Column:
    """True for a vector that is not null and holds only finite numbers."""
    unusable = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & ~unusable, F.lit(False))


def shards_for(vectors: DataFrame, least: int, shard_rows: int) -> int:
    """As many shards as keep each near ``shard_rows`` vectors, but at least ``least``."""
    return max(least, -(-vectors.count() // shard_rows))


def home_shard(key: str, shards: int) -> F.Column:
    """The shard that indexes a vector, by a hash of its id."""
    return F.pmod(F.xxhash64(key), F.lit(shards)).cast("int")


def answer_by_shard(indexed: DataFrame, queries: DataFrame, shards: int,
                    build: Callable[[np.ndarray, np.ndarray], object],
                    answer: Callable[[object, np.ndarray, np.ndarray, np.ndarray], Iterator[pa.RecordBatch]],
                    schema: str, last: Callable[[object], Iterator[pa.RecordBatch]] = lambda index: iter(())) -> DataFrame:
    """Index each shard's vectors and stream that shard's queries past them.

    Both inputs have columns shard (int), id (long), value (double) and vector
    (array<double>). One task holds the index of one shard and one block of
    queries, never all queries; its rows arrive sorted, index rows first.
    ``build`` gets (ids, matrix); ``answer`` gets (index, ids, values, matrix);
    ``last`` gets the index when all its queries are answered.
    Vectors are compared only with vectors of their own length.
    """
    def tagged(df: DataFrame, role: int) -> DataFrame:
        return df.select("shard", F.size("vector").alias("width"), F.lit(role).alias("role"), "id", "value", "vector")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, index, waiting = None, None, []
        for batch in batches:
            heads = np.stack([batch.column(i).to_numpy() for i in range(3)], axis=1)
            cuts = np.flatnonzero((heads[1:] != heads[:-1]).any(axis=1)) + 1
            for start, stop in zip([0, *cuts], [*cuts, len(heads)]):
                shard, width, role = map(int, heads[start])
                if at != (shard, width):
                    if index is not None:
                        yield from last(index)
                    at, index, waiting = (shard, width), None, []
                part = batch.slice(start, stop - start)
                ids, values = part.column(3).to_numpy(), part.column(4).to_numpy()
                matrix = part.column(5).flatten().to_numpy().reshape(len(ids), width)
                if role == 0:
                    waiting.append((ids, matrix))
                    continue
                if waiting:
                    index, waiting = build(*map(np.concatenate, zip(*waiting))), []
                if index is not None:
                    for i in range(0, len(ids), BLOCK):
                        yield from answer(index, ids[i:i + BLOCK], values[i:i + BLOCK], matrix[i:i + BLOCK])
        if index is not None:
            yield from last(index)

    return (tagged(indexed, 0).union(tagged(queries, 1))
            .repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "width", "role", "id")
            .mapInArrow(run, schema))
