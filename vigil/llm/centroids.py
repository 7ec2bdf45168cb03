"""Clustering around centroids in exact integers.

Each round gives every vector to its nearest centroid and moves the centroids
to the means of their vectors. The nearest centroid is found by Orchard's
search: every centroid lists the others by distance, a vector walks the list
of the closest centroid known so far, jumps to the list of any closer one, and
stops where the list goes beyond twice its current distance. Rounds read the
written vectors; only sums per centroid reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vigil.llm.by_shard import finite
from vigil.sources.scratch import Scratch

#: vector components at or beyond this make distances that no long can hold, and count as not finite
LARGEST = 2.0 ** 16


def orchard_search(centroids: np.ndarray) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """A function that gives the nearest centroid of each row (the smaller
    number in a tie) and the squared distance, for whole numbers."""
    gaps = np.array([((centroids - one) ** 2).sum(axis=1) for one in centroids]).reshape(2 * [len(centroids)])
    lists = np.argsort(gaps, axis=1, kind="stable")
    ordered = np.take_along_axis(gaps, lists, axis=1)

    def nearest(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        current = np.zeros(len(rows), dtype=np.int64)
        distance = ((rows - centroids[0]) ** 2).sum(axis=1)
        visited = np.zeros((len(rows), len(centroids)), dtype=bool)
        visited[:, 0] = True
        place = np.zeros(len(rows), dtype=np.int64)
        active = np.arange(len(rows))
        while True:
            active = active[place[active] < len(centroids)]
            active = active[ordered[current[active], place[active]] <= 4 * distance[active]]
            if not len(active):
                return current, distance
            other = lists[current[active], place[active]]
            place[active] += 1
            fresh = ~visited[active, other]
            walkers, other = active[fresh], other[fresh]
            visited[walkers, other] = True
            found = ((rows[walkers] - centroids[other]) ** 2).sum(axis=1)
            better = (found < distance[walkers]) | ((found == distance[walkers]) & (other < current[walkers]))
            movers = walkers[better]
            current[movers], distance[movers], place[movers] = other[better], found[better], 0

    return nearest


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, width)


def _means(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids moved to the rounded-down means of their nearest vectors; those without any stay."""
    width = centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = orchard_search(centroids)
        sums = np.zeros((len(centroids), width + 1), dtype=np.int64)
        for batch in batches:
            rows = _matrix(batch.column(0), width)
            np.add.at(sums, nearest(rows)[0], np.column_stack([rows, np.ones(len(rows), dtype=np.int64)]))
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(range(len(sums)), pa.int32()),
                                          "numbers": pa.array(list(sums))})

    sums = (points.select("x").mapInArrow(run, "cluster int, numbers array<long>")
            .select("cluster", F.posexplode("numbers")).groupBy("cluster", "pos")
            .agg(F.sum(F.col("col").cast("decimal(38, 0)"))).orderBy("cluster", "pos").collect())
    totals = [[int(row[2]) for row in sums[at:at + width + 1]] for at in range(0, len(sums), width + 1)]
    return np.array([[total // count for total in line] if count else old
                     for (*line, count), old in zip(totals, centroids.tolist())], dtype=np.int64)


def cluster(vectors: DataFrame, clusters: int = 8, rounds: int = 10, width: int = 64, steps: int = 1024, seed: int = 3,
            id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The nearest centroid of each vector after ``rounds`` rounds.

    Only vectors of ``width`` components take part, none null, non-finite or
    huge (``LARGEST``); they are rounded down to 1/``steps``. The vectors whose
    ids have the smallest SHA-256 hash under the seed are the first centroids
    (fewer, if there are fewer vectors). Repeated rows each count and are each
    returned; a row without an id counts, but starts a centroid only if others
    don't suffice. No usable vectors: no rows.

    Columns: the id; cluster; distance (squared); cluster_inertia and inertia,
    the sums of distance over the cluster and over all vectors
    (null beyond a long); centroid_sha256, the hash of the centroid's
    components joined by commas.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "centroids")
    usable = (F.size(vector_column) == width) & F.forall(vector_column, lambda x: F.abs(x) < LARGEST)
    whole = F.transform(vector_column, lambda x: F.floor(x.cast("double") * steps))
    points = scratch.write(vectors.where(finite(vector_column)).where(usable)
                           .select(F.col(id_column).alias("id"), whole.alias("x")), "points")
    first = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    centroids = np.array([row.x for row in points.orderBy(first.asc_nulls_last(), "x").limit(clusters).collect()],
                         dtype=np.int64).reshape(-1, width)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _means(points, centroids)

    schema = StructType.fromDDL(f"{id_column} {points.schema['id'].dataType.simpleString()}, "
                                "cluster int, distance long")
    types = [field.type for field in to_arrow_schema(schema)]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = orchard_search(centroids)
        for batch in batches:
            columns = [batch.column(0), *map(pa.array, nearest(_matrix(batch.column(1), width)))]
            yield pa.RecordBatch.from_arrays([c.cast(t) for c, t in zip(columns, types)], names=schema.names)

    assigned = scratch.write(points.mapInArrow(assign, schema), "assigned")
    inertia = dict(assigned.rollup("cluster").agg(F.try_sum("distance")).collect())  # under None: of all
    about = spark.createDataFrame(
        [(number, inertia.get(number), inertia[None], ",".join(map(str, centroid)))
         for number, centroid in enumerate(centroids.tolist())],
        "cluster int, cluster_inertia long, inertia long, components string")
    return (assigned.join(F.broadcast(about), "cluster")  # one row per centroid
            .select(id_column, "cluster", "distance", "cluster_inertia", "inertia",
                    F.sha2("components", 256).alias("centroid_sha256")))
