"""Layered imputation over per-entity time grids.

Grids hold a bounded number of rows per entity (e.g. 20 bins), so windows
partitioned by the entity are cheap; population statistics are scalar
subqueries evaluated once and inlined as literals, not joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Ladder:
    """How to fill one column.

    rungs, tried in order after the observed value:
      'prev'  - the previous bin's observed value (offset - step)
      'prev2' - the observed value two bins back
      'next'  - the next bin's observed value (offset + step)
      'entity' - mean of the entity's observed bin values
      'population' - mean of all observed bin values
    then ``const`` if given. ``observed`` optionally narrows which values
    count as observed (e.g. only positive volumes); ``mean_rows`` narrows
    which rows feed the two means. ``flag`` names a 0/1 column that marks filled
    values, ``filled_by`` one that tells the rung: 'observed', one of the above
    or 'const'.
    """
    source: str
    out: str
    rungs: Sequence[str] = ("prev", "next", "entity", "population")
    const: float | None = None
    flag: str | None = None
    observed: Column | None = None
    mean_rows: Column | None = None
    filled_by: str | None = None


def impute_ladder(df: DataFrame, keys: Sequence[str], order: str, ladders: Sequence[Ladder],
                  step: int = 4) -> DataFrame:
    """Apply several ladders in one select over one window specification."""
    w = Window.partitionBy(*keys).orderBy(order)
    whole = Window.partitionBy(*keys)

    def observed(lad: Ladder) -> Column:
        return F.col(lad.source) if lad.observed is None else F.when(lad.observed, F.col(lad.source))

    def mean_source(lad: Ladder) -> Column:
        obs = observed(lad)
        return obs if lad.mean_rows is None else F.when(lad.mean_rows, obs)

    # All population means in one scalar subquery (one extra job, not one per column).
    pop_idx = [i for i, lad in enumerate(ladders) if "population" in lad.rungs]
    pop = None
    if pop_idx:
        pop = df.agg(F.struct(*[F.avg(mean_source(ladders[i])).alias(f"m{i}") for i in pop_idx])).scalar()
    new_cols: dict[str, Column] = {}
    for i, lad in enumerate(ladders):
        obs = observed(lad)
        parts: list[Column] = [obs]
        for r in lad.rungs:
            if r == "prev":
                parts.append(F.when(F.lag(order, 1).over(w) == F.col(order) - step, F.lag(obs, 1).over(w)))
            elif r == "prev2":
                parts.append(F.when(F.lag(order, 2).over(w) == F.col(order) - 2 * step, F.lag(obs, 2).over(w)))
            elif r == "next":
                parts.append(F.when(F.lead(order, 1).over(w) == F.col(order) + step, F.lead(obs, 1).over(w)))
            elif r == "entity":
                parts.append(F.avg(mean_source(lad)).over(whole))
            elif r == "population":
                parts.append(pop[f"m{i}"])
            else:
                raise ValueError(f"unknown rung {r!r}")
        if lad.const is not None:
            parts.append(F.lit(float(lad.const)))
        new_cols[lad.out] = F.coalesce(*parts)
        if lad.flag:
            new_cols[lad.flag] = F.when(obs.isNull(), F.lit(1)).otherwise(F.lit(0))
        if lad.filled_by:
            new_cols[lad.filled_by] = F.coalesce(*[F.when(part.isNotNull(), F.lit(name)) for name, part in
                                                   zip(["observed", *lad.rungs, "const"], parts)])
    # one projection for every filled column: the plan is analysed once
    return df.withColumns(new_cols)


def impute_carry(df: DataFrame, keys: Sequence[str], order: str, col: str, out: str,
                 default: float = 15.0) -> DataFrame:
    """Unbounded forward fill, then backward fill, then the entity mean, then
    the mean of the already-filled column, then ``default``.

    The backward fill is a running ``last`` over the descending order, so
    each row reads an incremental frame (linear), never an unbounded-
    following frame recomputed per row. Adds ``<out>_step``: which rung
    filled the row (observed, forward, backward, entity, population, default).
    """
    fwd_w = Window.partitionBy(*keys).orderBy(F.col(order).asc()).rowsBetween(Window.unboundedPreceding, 0)
    bwd_w = Window.partitionBy(*keys).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    v = F.col(col)
    staged = df.withColumns({"_fwd": F.last(v, ignorenulls=True).over(fwd_w),
                             "_bwd": F.last(v, ignorenulls=True).over(bwd_w),
                             "_ent": F.avg(v).over(whole)})
    partial = F.coalesce(F.col("_fwd"), F.col("_bwd"), F.col("_ent"))
    pop = staged.select(partial.alias("_p")).agg(F.avg("_p")).scalar()
    step = (F.when(v.isNotNull(), F.lit("observed")).when(F.col("_fwd").isNotNull(), F.lit("forward"))
            .when(F.col("_bwd").isNotNull(), F.lit("backward"))
            .when(F.col("_ent").isNotNull(), F.lit("entity"))
            .when(pop.isNotNull(), F.lit("population")).otherwise(F.lit("default")))
    return (staged.withColumns({out: F.coalesce(partial, pop, F.lit(float(default))), f"{out}_step": step})
            .drop("_fwd", "_bwd", "_ent"))
