"""Numeric helpers: guarded ratios, fixed bins, point ladders, logistic models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def bounded_ratio(num, den, min_den: float | None = None, cap: float | None = None,
                  scale: int | None = None) -> Column:
    """num / den; NULL when den is NULL, zero or not above min_den; capped
    at cap and rounded half away from zero to scale places."""
    n, d = _col(num), _col(den)
    ok = d.isNotNull() if min_den is None else d > F.lit(min_den)
    r = F.when(ok, F.try_divide(n, d))
    if cap is not None:
        r = F.when(r.isNotNull(), F.least(r, F.lit(float(cap))))
    if scale is not None:
        r = F.round(r, scale)
    return r


def bin_fixed(col, edges: Sequence[float]) -> Column:
    """Dose class: exactly 0 gives 0; negative values and (0, e1] give 1;
    (e_i, e_i+1] gives i + 1; above the last edge, or NULL, gives
    len(edges) + 1. Bins are right-closed, unlike a left-closed bucketizer.
    """
    c = _col(col)
    expr = F.when(c.isNull(), F.lit(len(edges) + 1)).when(c == 0, F.lit(0)).when(c < 0, F.lit(1))
    for i, e in enumerate(edges):
        expr = expr.when(c <= F.lit(float(e)), F.lit(i + 1))
    return expr.otherwise(F.lit(len(edges) + 1)).cast("int")


def first_match(rules: Sequence[tuple[Column, int]], default=None) -> Column:
    """Ordered point ladder: the points of the first rule whose condition is
    true. A NULL condition falls through to the next rule."""
    expr = None
    for cond, points in rules:
        expr = F.when(cond, F.lit(points)) if expr is None else expr.when(cond, F.lit(points))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default)) if default is not None else expr


def sum_treating_null_as_zero(cols: Sequence) -> Column:
    """Row-wise total where NULL components count as 0."""
    total = F.lit(0)
    for c in cols:
        total = total + F.coalesce(_col(c), F.lit(0))
    return total


def threshold_flag(cond: Column) -> Column:
    """1 where cond is true, else 0 (NULL input gives 0)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def logistic(intercept: float, terms: Sequence[tuple[str, float, float | None]]) -> Column:
    """1 / (1 + exp(-z)) with z = intercept + sum(beta * x). A missing x
    contributes beta * fill (its population mean), or nothing when fill is None."""
    z = F.lit(float(intercept))
    for name, beta, fill in terms:
        x = F.col(name) if fill is None else F.coalesce(F.col(name), F.lit(float(fill)))
        z = z + F.coalesce(F.lit(float(beta)) * x, F.lit(0.0))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
