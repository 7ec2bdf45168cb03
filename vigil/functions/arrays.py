"""Array helpers for action-value vectors (0-based, first maximum wins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def array_max_value(arr) -> Column:
    return F.array_max(_col(arr))


def argmax(arr) -> Column:
    """0-based index of the first maximum of a numeric array."""
    a = _col(arr)
    return (F.array_position(a, F.array_max(a)) - 1).cast("int")


def softmax_of(arr, index) -> Column:
    """Softmax probability of element `index` (0-based column or int):
    exp(q_i - max) / sum_j exp(q_j - max), computed stably."""
    a = _col(arr)
    m = F.array_max(a)
    idx = F.lit(index) if isinstance(index, int) else _col(index)
    denom = F.aggregate(a, F.lit(0.0), lambda acc, x: acc + F.exp(x - m))
    return F.exp(F.get(a, idx) - m) / denom
