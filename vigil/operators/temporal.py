"""Temporal joins and anchor-relative binning.

Every operator here is an equi-join on entity keys plus arithmetic on time,
so Spark can hash-partition by the entity key; none compares an event with
every bin or every other event of its entity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vigil.functions.time import MICROS_PER_HOUR, add_hours, epoch_micros, hour_bucket


def time_grid(anchors: DataFrame, anchor: str, start: int = -24, stop: int = 52,
              step: int = 4, offset_col: str = "hour_offset",
              start_col: str = "bin_start_time", end_col: str = "bin_end_time") -> DataFrame:
    """One row per anchor and bin offset start, start+step, ..., stop (hours).

    Bins are half-open [anchor + offset, anchor + offset + step). The offsets
    come from ``explode(sequence(...))``, a per-row generator, not a join.
    """
    exploded = anchors.select("*", F.explode(F.sequence(F.lit(start), F.lit(stop), F.lit(step))).alias(offset_col))
    return exploded.withColumns({start_col: add_hours(anchor, F.col(offset_col)),
                                 end_col: add_hours(anchor, F.col(offset_col) + F.lit(step))})


def assign_bins(events: DataFrame, anchors: DataFrame, keys: Sequence[str], ts: str,
                anchor: str, start: int = -24, stop: int = 52, step: int = 4,
                offset_col: str = "hour_offset") -> DataFrame:
    """Attach to each event the offset of the half-open bin holding it.

    The anchor is joined once per event on the entity keys and the bin is
    computed arithmetically (floor of the exact microsecond difference), so
    an event is never compared with all bins. Events outside
    [anchor + start, anchor + stop + step) are dropped.
    """
    joined = events.join(anchors, list(keys), "inner")
    off = hour_bucket(ts, anchor, step)
    return (joined.withColumn(offset_col, off)
            .where((F.col(offset_col) >= start) & (F.col(offset_col) <= stop)))


def anchor_window(events: DataFrame, anchors: DataFrame, keys: Sequence[str], ts: str,
                  anchor: str, before_hours: int = 0, after_hours: int = 24) -> DataFrame:
    """Events in the closed range [anchor - before, anchor + after]; the
    anchors' other columns (e.g. a stay id for admission-level events) are
    carried along."""
    joined = events.join(anchors, list(keys), "inner")
    return joined.where(F.col(ts).between(add_hours(anchor, -before_hours),
                                          add_hours(anchor, after_hours)))


def interval_join(points: DataFrame, intervals: DataFrame, keys: Sequence[str], ts: str,
                  start: str, end: str, how: str = "inner",
                  keep: Sequence[str] = ()) -> DataFrame:
    """Points inside closed [start, end] intervals of the same keys.

    Returns the point columns plus the interval columns listed in ``keep``.
    A NULL bound never contains a point. ``how='left'`` keeps every point.
    """
    p = points.alias("_p")
    i = intervals.select(*keys, start, end, *[c for c in keep if c not in keys]).alias("_i")
    cond = [F.col(f"_p.{k}") == F.col(f"_i.{k}") for k in keys]
    cond.append(F.col(f"_p.{ts}").between(F.col(f"_i.{start}"), F.col(f"_i.{end}")))
    out = p.join(i, cond, how)
    cols = [F.col(f"_p.{c}") for c in points.columns]
    cols += [F.col(f"_i.{c}") for c in keep if c not in keys and c not in points.columns]
    return out.select(*cols)


def pair_onsets(first: DataFrame, second: DataFrame, keys: Sequence[str], ts: str,
                first_then_second_hours: int, second_then_first_hours: int,
                onset_col: str = "onset") -> DataFrame:
    """Earliest onset per key of an asymmetric pair of event kinds.

    A ``first`` event at t1 and a ``second`` event at t2 pair if t1 < t2 and
    whole hours (truncated) from t1 to t2 <= first_then_second_hours, or
    t2 < t1 and whole hours from t2 to t1 <= second_then_first_hours; equal
    times never pair. The pair's onset is the earlier time.

    Instead of emitting all pairs, each event only looks at the nearest later
    event of the other kind: if that one is too far, every later one is too.
    Events are bucketed by time (bucket width = longest reach) and the
    window runs per (key, bucket), so one busy entity is split across many
    tasks; the first event of the next bucket closes the boundary.
    """
    reach_h = max(first_then_second_hours, second_then_first_hours) + 1
    width = reach_h * MICROS_PER_HOUR
    ev = (first.select(*keys, F.col(ts).alias("_t"), F.lit(0).alias("_kind"))
          .unionByName(second.select(*keys, F.col(ts).alias("_t"), F.lit(1).alias("_kind")))
          .where(F.col("_t").isNotNull())
          .distinct()
          .withColumns({"_us": epoch_micros("_t"),
                        "_bucket": F.floor(epoch_micros("_t") / F.lit(width))}))
    # Frame over strictly later times: order by -t and stop one microsecond short.
    strictly_later = (Window.partitionBy(*keys, "_bucket").orderBy(-F.col("_us"))
                      .rangeBetween(Window.unboundedPreceding, -1))
    ev = ev.withColumns({
        "_next0": F.min(F.when(F.col("_kind") == 0, F.col("_us"))).over(strictly_later),
        "_next1": F.min(F.when(F.col("_kind") == 1, F.col("_us"))).over(strictly_later)})
    heads = (ev.groupBy(*keys, "_bucket")
             .agg(F.min(F.when(F.col("_kind") == 0, F.col("_us"))).alias("_head0"),
                  F.min(F.when(F.col("_kind") == 1, F.col("_us"))).alias("_head1"))
             .withColumn("_bucket", F.col("_bucket") - 1))
    ev = ev.join(heads, [*keys, "_bucket"], "left")
    nxt0 = F.coalesce(F.col("_next0"), F.col("_head0"))
    nxt1 = F.coalesce(F.col("_next1"), F.col("_head1"))

    def within(next_us: Column, hours: int) -> Column:
        # whole hours truncated <= h  <=>  difference < (h + 1) hours
        return next_us.isNotNull() & ((next_us - F.col("_us")) < F.lit((hours + 1) * MICROS_PER_HOUR))

    pair = (((F.col("_kind") == 0) & within(nxt1, first_then_second_hours))
            | ((F.col("_kind") == 1) & within(nxt0, second_then_first_hours)))
    return (ev.where(pair).groupBy(*keys).agg(F.min("_t").alias(onset_col)))


def latest_before(left: DataFrame, right: DataFrame, keys: Sequence[str], left_ts: str,
                  right_ts: str, value: str, tolerance_hours: float,
                  out_value: str, out_ts: str) -> DataFrame:
    """As-of join: for each left row, the right value with the latest time in
    [t - tolerance, t] (closed) of the same keys; ties at one time take the
    largest value. Left rows without a match get NULLs; none are dropped.

    Left and right rows are unioned into one time-ordered stream and a
    running ``last`` finds the latest candidate, so no left row is paired with
    every right row. Time is bucketed at the tolerance width and the window
    runs per (key, bucket): a candidate lies in the row's bucket or in the
    one before, whose latest right row is joined from a small per-bucket
    aggregate. A busy entity is thereby spread over many tasks.
    """
    tol = int(round(tolerance_hours * MICROS_PER_HOUR))
    width = max(tol, 1)
    lcols = left.columns
    row_type = StructType(list(left.schema.fields))
    right_pts = (right.where(F.col(right_ts).isNotNull() & F.col(value).isNotNull())
                 .groupBy(*keys, F.col(right_ts).alias("_t"))
                 .agg(F.max(F.col(value).cast("double")).alias("_rv")))
    stream = (left.select(*keys, F.col(left_ts).alias("_t"), F.struct(*lcols).alias("_row"),
                          F.lit(None).cast("double").alias("_rv"), F.lit(1).alias("_side"))
              .unionByName(right_pts.select(*keys, "_t", F.lit(None).cast(row_type).alias("_row"), "_rv",
                                            F.lit(0).alias("_side")),
                           allowMissingColumns=False)
              .withColumn("_bucket", F.floor(epoch_micros("_t") / F.lit(width))))
    # right rows sort before left rows of the same time, so they are visible to them.
    running = (Window.partitionBy(*keys, "_bucket").orderBy("_t", "_side")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    point = F.struct(F.col("_t").alias("t"), F.col("_rv").alias("v"))
    stream = stream.withColumn(
        "_in", F.last(F.when(F.col("_side") == 0, point), ignorenulls=True).over(running))
    tails = (right_pts.withColumn("_bucket", F.floor(epoch_micros("_t") / F.lit(width)) + 1)
             .groupBy(*keys, "_bucket")
             .agg(F.max_by(F.struct(F.col("_t").alias("t"), F.col("_rv").alias("v")),
                           F.col("_t")).alias("_prev")))
    lefts = stream.where(F.col("_side") == 1).join(tails, [*keys, "_bucket"], "left")
    cand = F.coalesce(F.col("_in"), F.col("_prev"))
    ok = (cand.isNotNull()
          & (F.timestamp_diff("MICROSECOND", cand["t"], F.col("_t")) <= F.lit(tol)))
    return lefts.select(*[F.col("_row")[c].alias(c) for c in lcols],
                        F.when(ok, cand["v"]).alias(out_value),
                        F.when(ok, cand["t"]).alias(out_ts))


def previous_within(df: DataFrame, keys: Sequence[str], ts: str, cols: Sequence[str],
                    max_gap_hours: float, prefix: str = "prev_") -> DataFrame:
    """Attach the previous row's ``cols`` (same keys, latest earlier ``ts``)
    when it is strictly less than ``max_gap_hours`` earlier; else NULLs.
    Rows must be unique per (keys, ts).

    The lag runs per (key, time bucket of the gap width); the first row of a
    bucket takes the last row of the bucket before, from a small aggregate.
    A long, dense entity is therefore processed by many tasks.
    """
    gap = int(round(max_gap_hours * MICROS_PER_HOUR))
    rec = F.struct(F.col(ts).alias("_ts"), *[F.col(c) for c in cols])
    b = df.withColumn("_bucket", F.floor(epoch_micros(ts) / F.lit(gap)))
    w = Window.partitionBy(*keys, "_bucket").orderBy(ts)
    b = b.withColumn("_lag", F.lag(rec).over(w))
    tails = (b.groupBy(*keys, "_bucket").agg(F.max_by(rec, F.col(ts)).alias("_tail"))
             .withColumn("_bucket", F.col("_bucket") + 1))
    b = b.join(tails, [*keys, "_bucket"], "left")
    prev = F.coalesce(F.col("_lag"), F.col("_tail"))
    ok = prev.isNotNull() & (F.timestamp_diff("MICROSECOND", prev["_ts"], F.col(ts)) < F.lit(gap))
    return b.select(*df.columns, *[F.when(ok, prev[c]).alias(prefix + c) for c in cols])


def nearest_in_group(left: DataFrame, right: DataFrame, keys: Sequence[str], ts: str,
                     value: str, tolerance_minutes: int, out_value: str, out_ts: str) -> DataFrame:
    """For each left row, the right value of the same ``keys`` group (e.g.
    stay and bin) whose time is nearest in whole minutes, within the
    tolerance; ties go to the earlier time, then the larger value. Left
    rows without a match get NULLs.

    Left and right rows are unioned and each left row reads the latest
    right point at or before it and the earliest at or after it, from two
    running frames (one ascending, one descending) - a linear pass per
    group instead of pairing every left row with every right row.
    """
    lcols = left.columns
    row_type = StructType(list(left.schema.fields))
    pts = (right.where(F.col(ts).isNotNull() & F.col(value).isNotNull())
           .groupBy(*keys, F.col(ts).alias("_t")).agg(F.max(F.col(value).cast("double")).alias("_rv")))
    stream = (left.select(*keys, F.col(ts).alias("_t"), F.struct(*lcols).alias("_row"),
                          F.lit(None).cast("double").alias("_rv"), F.lit(1).alias("_side"))
              .unionByName(pts.select(*keys, "_t", F.lit(None).cast(row_type).alias("_row"), "_rv",
                                      F.lit(0).alias("_side"))))
    point = F.when(F.col("_side") == 0, F.struct(F.col("_t").alias("t"), F.col("_rv").alias("v")))
    up = (Window.partitionBy(*keys).orderBy(F.col("_t").asc(), F.col("_side").asc())
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    down = (Window.partitionBy(*keys).orderBy(F.col("_t").desc(), F.col("_side").asc())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    s = stream.withColumns({"_before": F.last(point, ignorenulls=True).over(up),
                            "_after": F.last(point, ignorenulls=True).over(down)})
    s = s.where(F.col("_side") == 1)
    d_before = F.timestamp_diff("MINUTE", F.col("_before.t"), F.col("_t"))
    d_after = F.timestamp_diff("MINUTE", F.col("_t"), F.col("_after.t"))
    ok_b = F.col("_before").isNotNull() & (d_before <= tolerance_minutes)
    ok_a = F.col("_after").isNotNull() & (d_after <= tolerance_minutes)
    # the earlier point wins a tie in whole minutes
    pick = (F.when(ok_b & ok_a, F.when(d_before <= d_after, F.col("_before")).otherwise(F.col("_after")))
            .when(ok_b, F.col("_before")).when(ok_a, F.col("_after")))
    return s.select(*[F.col("_row")[c].alias(c) for c in lcols],
                    pick["v"].alias(out_value), pick["t"].alias(out_ts))


def number_events(events: DataFrame, keys: Sequence[str], ts: str, order: Sequence[str], identity: Sequence[str],
                  number_col: str, gap_col: str, width_hours: int = 24, partitions: int | None = None) -> DataFrame:
    """Number each entity's events from 1 by (ts, order) and add the whole
    seconds since its event before (NULL for the first). Rows that share their
    ``identity`` are copies and count once; times must not be NULL.

    Events are shuffled once, by entity and time bucket, so a busy entity is
    spread over many tasks. What a bucket needs from earlier ones, their number
    of events and last time, comes from one row per entity and bucket. A task
    holds one of ``partitions`` parts (default: the session's shuffle partitions).
    """
    bucket = F.floor(epoch_micros(ts) / F.lit(width_hours * MICROS_PER_HOUR))
    parts = [] if partitions is None else [partitions]
    rows = (events.withColumn("_bucket", bucket).repartition(*parts, *keys, "_bucket")
            .dropDuplicates([*keys, "_bucket", *identity]))
    within = Window.partitionBy(*keys, "_bucket").orderBy(ts, *order)
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"), F.max(ts).alias("_end"))
              .select(*keys, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
                      F.max("_end").over(earlier).alias("_last")))
    numbered = rows.withColumns({"_row": F.row_number().over(within), "_previous": F.lag(ts).over(within)})
    return numbered.join(before, [*keys, "_bucket"]).select(
        *events.columns, (F.col("_row") + F.col("_before")).cast("long").alias(number_col),
        F.timestamp_diff("SECOND", F.coalesce("_previous", "_last"), F.col(ts)).alias(gap_col))


def trailing_minimum(points: DataFrame, keys: Sequence[str], ts: str, value: str,
                     hours: dict[str, int]) -> DataFrame:
    """The lowest value of the last hours up to each point, both ends included,
    one column per entry of ``hours``.

    Each point goes to its own time bucket, as wide as the longest reach, and as
    context to the next, so a window never holds more than two buckets of an entity.
    """
    width = max(hours.values()) * MICROS_PER_HOUR
    own = points.withColumn("_us", epoch_micros(ts)).withColumn("_own", F.floor(F.col("_us") / F.lit(width)))
    rows = own.withColumn("_bucket", F.explode(F.array("_own", F.col("_own") + 1)))
    order = Window.partitionBy(*keys, "_bucket").orderBy("_us")
    lows = {name: F.min(value).over(order.rangeBetween(-reach * MICROS_PER_HOUR, 0)) for name, reach in hours.items()}
    return rows.withColumns(lows).where(F.col("_bucket") == F.col("_own")).select(*points.columns, *hours)
