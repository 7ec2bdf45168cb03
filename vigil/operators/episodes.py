"""Gaps, sessions and state changes over per-entity event streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.time import epoch_micros


def largest_gaps(events: DataFrame, intervals: DataFrame, keys: Sequence[str], ts: str,
                 start: str, end: str, threshold_seconds: int) -> DataFrame:
    """Largest gap in whole seconds per interval, counting the gap from the
    interval start to its first event, between consecutive events, and from
    the last event to the interval end (an interval with no event has one
    gap equal to its length). Only the gap value matters above the
    threshold, and the result is exact for every gap > threshold.

    Events are first reduced to (interval, time bucket of threshold width):
    first and last time. No gap inside one bucket can exceed the threshold,
    so the consecutive-event gaps that matter are between the last time of
    one non-empty bucket and the first time of the next. That is a plain
    aggregation with map-side combine (a busy interval costs nothing extra)
    followed by a window over at most span/threshold rows per interval.
    Events must already lie inside their interval.
    """
    width = int(threshold_seconds) * 1_000_000
    buckets = (events.withColumn("_b", F.floor(epoch_micros(ts) / F.lit(width)))
               .groupBy(*keys, "_b").agg(F.min(ts).alias("_first"), F.max(ts).alias("_last")))
    w = Window.partitionBy(*keys).orderBy("_b")
    inner = (buckets.withColumn("_prev_last", F.lag("_last").over(w))
             .groupBy(*keys)
             .agg(F.max(F.timestamp_diff("SECOND", F.col("_prev_last"), F.col("_first"))).alias("_inner"),
                  F.min("_first").alias("_t0"), F.max("_last").alias("_t1")))
    iv = intervals.select(*keys, start, end)
    joined = iv.join(inner, list(keys), "left")
    lead_gap = F.timestamp_diff("SECOND", F.col(start), F.coalesce(F.col("_t0"), F.col(end)))
    tail_gap = F.timestamp_diff("SECOND", F.coalesce(F.col("_t1"), F.col(start)), F.col(end))
    return joined.select(*keys, start, end,
                         F.greatest(lead_gap, tail_gap, F.col("_inner")).alias("max_gap_seconds"))


def sessionize(df: DataFrame, keys: Sequence[str], ts: str, new_session: Column,
               member: Column, session_col: str = "session") -> DataFrame:
    """Gaps-and-islands numbering: a running count of ``new_session`` rows
    per entity in time order; only rows where ``member`` holds keep a
    session number (others get NULL)."""
    w = Window.partitionBy(*keys).orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(session_col, F.when(member, F.sum(F.when(new_session, 1).otherwise(0)).over(w)))


def state_changes(df: DataFrame, keys: Sequence[str], order: str, flag: str,
                  step_hours: float, prefix: str) -> DataFrame:
    """Start and end markers of a 0/1 state along a dense grid, cumulative
    hours in the state and the running number of episodes."""
    w = Window.partitionBy(*keys).orderBy(order)
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    prev = F.coalesce(F.lag(flag).over(w), F.lit(0))
    nxt = F.coalesce(F.lead(flag).over(w), F.lit(0))
    started = F.when((F.col(flag) == 1) & (prev == 0), 1).otherwise(0)
    return df.withColumns({
        f"{prefix}_start": started,
        f"{prefix}_end": F.when((F.col(flag) == 1) & (nxt == 0), 1).otherwise(0),
        f"{prefix}_hours": F.sum(F.col(flag) * F.lit(float(step_hours))).over(run),
        f"{prefix}_episodes": F.sum(started).over(run)})
