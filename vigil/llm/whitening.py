"""Whitening of vectors along the leading eigenvectors of their covariance.

Vectors are rounded down to steps of 1/64, and the covariance is taken over the
distinct ones. Its leading eigenvalues are found by slicing the spectrum: the
negative pivots of the LDLᵀ factors of a shifted matrix count the eigenvalues
below the shift. Bisection by such counts isolates one eigenvalue after the
other, Rayleigh quotient iteration sharpens it, and two more counts certify
its number. Only d x d sums over all vectors reach the driver.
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

#: steps per unit, and the offset of the rounded numbers
STEPS, OFFSET = 64, 1_000_000
#: components at or beyond this can't be held in exact sums, and count as not finite
LARGEST = 2.0 ** 20
EPSILON = np.finfo(float).eps


def negative_pivots(matrix: np.ndarray) -> int:
    """How many eigenvalues of a symmetric matrix are negative, by the signs
    of its LDLᵀ factors with pivots of one or two rows."""
    negative = 0
    while len(matrix):
        sizes = np.abs(matrix)
        single = int(np.argmax(sizes.diagonal()))
        pair = np.unravel_index(int(np.argmax(np.triu(sizes, 1))), matrix.shape)
        if not max(sizes[single, single], sizes[pair]):
            break
        # this ratio keeps the entries that remain small; a pair then has one negative eigenvalue
        alone = sizes[single, single] >= (1 + 17 ** 0.5) / 8 * sizes[pair]
        pivot = [single] if alone else list(pair)
        negative += int(not alone or matrix[single, single] < 0)
        rest = np.delete(np.arange(len(matrix)), pivot)
        linked = matrix[np.ix_(rest, pivot)]
        matrix = matrix[np.ix_(rest, rest)] - linked @ np.linalg.solve(matrix[np.ix_(pivot, pivot)], linked.T)
    return negative


def _refine(matrix: np.ndarray, near: float, found: list[np.ndarray]) -> tuple[float, np.ndarray]:
    """An eigenpair close to ``near``, orthogonal to those found."""
    scale, identity = np.abs(matrix).sum(axis=1).max(), np.eye(len(matrix))
    vector = np.random.default_rng(len(found)).normal(size=len(matrix))
    value, best = near, (np.inf, near, vector)
    for step in range(40):
        try:
            vector = np.linalg.solve(matrix - value * identity, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            value += EPSILON * scale
            continue
        for _ in range(2):
            for other in found:
                vector = vector - (other @ vector) * other
            vector = vector / np.linalg.norm(vector)
        quotient = float(vector @ matrix @ vector)
        error = float(np.linalg.norm(matrix @ vector - quotient * vector))
        if step > 3 and error >= best[0]:
            break
        best = min(best, (error, quotient, vector), key=lambda pair: pair[0])
        value = quotient if step > 1 else near  # first steps pull towards the isolated eigenvalue
    return best[1:]


def leading_eigenpairs(matrix: np.ndarray, most: int) -> list[tuple[float, np.ndarray]]:
    """Up to ``most`` positive eigenvalues of a covariance, largest first,
    with unit eigenvectors; equal eigenvalues get orthogonal vectors."""
    size, identity = len(matrix), np.eye(len(matrix))
    scale = float(np.abs(matrix).sum(axis=1).max(initial=0))
    narrow = 8 * size * EPSILON * scale
    counts: dict[float, int] = {-narrow: size, scale + narrow: 0}

    def above(shift: float) -> int:
        if shift not in counts:
            counts[shift] = size - negative_pivots(matrix - shift * identity)
        return counts[shift]

    pairs: list[tuple[float, np.ndarray]] = []
    while len(pairs) < min(most, above(narrow)):
        number = len(pairs) + 1
        low = max(shift for shift, count in counts.items() if count >= number)
        high = min(shift for shift, count in counts.items() if count < number)
        while True:
            middle = (low + high) / 2
            if high - low <= narrow or (above(low), above(high)) == (number, number - 1):
                value, vector = _refine(matrix, middle, [vector for _, vector in pairs])
                certain = above(value - narrow) >= number > above(value + narrow)
                if certain or high - low <= narrow:
                    pairs.append((value, vector))
                    break
            low, high = (middle, high) if above(middle) >= number else (low, middle)
    return pairs


def _matrices(batch: pa.RecordBatch, column: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, matrix) for each vector length in a batch."""
    vectors = batch.column(column)
    widths = vectors.value_lengths().to_numpy()
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        yield rows, vectors.take(pa.array(rows)).flatten().to_numpy().reshape(-1, width)


def _total(fit: DataFrame, kind: str, part: Callable[[np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """The sum of a matrix that ``part`` makes from each block of vectors, per vector length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, matrix in _matrices(batch, 0):
                width = matrix.shape[1]
                sums[width] = sums.get(width, 0) + part(matrix)
        for width, matrix in sums.items():
            yield pa.RecordBatch.from_pydict({
                "width": pa.array([width] * len(matrix), pa.int32()), "line": pa.array(range(len(matrix)), pa.int32()),
                "numbers": pa.array(list(matrix))})

    lines = fit.mapInArrow(run, f"width int, line int, numbers array<{kind}>")
    sums = (lines.select("width", "line", F.posexplode("numbers")).groupBy("width", "line", "pos")
            .agg(F.sum("col")).orderBy("width", "line", "pos").collect())
    widths: dict[int, dict[int, list]] = {}
    for width, line, _, number in sums:
        widths.setdefault(width, {}).setdefault(line, []).append(number)
    return {width: np.array(list(lines.values())) for width, lines in widths.items()}


def whiten(vectors: DataFrame, components: int = 16, id_column: str = "vec_id",
           vector_column: str = "embedding") -> DataFrame:
    """Each vector's whitened coordinates, one row per vector and component.

    Vectors that are null or empty or hold null, non-finite or huge
    (``LARGEST``) components are left out. Repeated rows are all returned but
    count once in the fit, as do equal vectors. Null ids are kept. Vectors of
    each length have a fit of their own. Directions without variance have no
    component, so a table with fewer than two distinct vectors gives no rows.

    Columns: the id; component (from 1, by falling variance); n, the distinct
    vectors; deviation, the squared distance of n x vector from their sum in
    steps (null beyond a long); whitened; explained, the component's share of
    the variance; identity_error, the largest difference between the
    covariance of the whitened distinct vectors and the identity.
    """
    small = F.forall(vector_column, lambda x: F.abs(x) < LARGEST)
    steps = F.transform(vector_column, lambda x: F.floor(x.cast("double") * STEPS) + OFFSET)
    rows = (vectors.where(finite(vector_column)).where(small & (F.size(vector_column) > 0))
            .select(F.col(id_column).alias("id"), steps.alias("x")))
    fit = Scratch(vectors.sparkSession, "whitening").write(rows.select("x").distinct(), "fit")

    sums = {width: (int(total[0, -1]), total[0, :-1]) for width, total in _total(
        fit, "long", lambda x: np.append(x.sum(axis=0), len(x))[None]).items()}

    def centred(x: np.ndarray) -> np.ndarray:
        """n times the difference from the mean, exact."""
        n, total = sums[x.shape[1]]
        return n * x - total

    def products(x: np.ndarray) -> np.ndarray:
        differences = centred(x) / sums[x.shape[1]][0]
        return differences.T @ differences

    fits = {}
    for width, total in _total(fit, "double", products).items():
        covariance = total / sums[width][0]
        pairs = leading_eigenpairs((covariance + covariance.T) / 2, components)
        values = np.array([value for value, _ in pairs])
        axes = np.array([vector for _, vector in pairs]).reshape(-1, width).T
        fits[width] = axes / np.sqrt(values), values / np.trace(covariance)

    def project(x: np.ndarray) -> np.ndarray:
        return centred(x) / sums[x.shape[1]][0] @ fits[x.shape[1]][0]

    def whitened_products(x: np.ndarray) -> np.ndarray:
        z = project(x)
        return z.T @ z

    errors = {width: float(np.abs(total / sums[width][0] - np.eye(len(total))).max())
              for width, total in _total(fit, "double", whitened_products).items()}
    schema = StructType.fromDDL(
        f"{id_column} {rows.schema['id'].dataType.simpleString()}, component int, n long, deviation long, "
        "whitened double, explained double, identity_error double")
    types = [field.type for field in to_arrow_schema(schema)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, x in _matrices(batch, 1):
                width = x.shape[1]
                shares = fits[width][1]
                count, differences = len(shares), centred(x)
                if not count:
                    continue
                fits_long = (differences.astype(float) ** 2).sum(axis=1) < 2.0 ** 63
                deviations = pa.array((differences ** 2).sum(axis=1), mask=~fits_long)
                each = np.repeat(np.arange(len(x)), count)
                columns = [batch.column(0).take(pa.array(places[each])), np.tile(np.arange(1, count + 1), len(x)),
                           np.full(len(each), sums[width][0]), deviations.take(pa.array(each)),
                           project(x).ravel(), np.tile(shares, len(x)), np.full(len(each), errors[width])]
                yield pa.RecordBatch.from_arrays([pa.array(c).cast(t) for c, t in zip(columns, types)],
                                                 names=schema.names)

    return rows.mapInArrow(run, schema)
