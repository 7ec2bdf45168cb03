"""Exact ordinal ranks and quantiles without a single-task window.

A window with no PARTITION BY (or one partitioned by a hot key) moves a
whole group into one task. ``rank_within`` sorts the rows by (group, order)
across tasks instead and writes them with their place: the range that held
them and their position in it. A rank is then that position plus the counts of
the group's earlier ranges, a table of at most ranges + groups rows. The work
per row does not depend on the number of ranges, and since places are written,
every pass over the rows sees the same ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.sources.scratch import Scratch

# monotonically_increasing_id() holds the partition above its lower 33 bits
POSITION_BITS = 33


def _placed(df: DataFrame, columns: Sequence[str], ranges: int | None) -> DataFrame:
    """The rows in written ranges of ``columns``, with _range and _position."""
    ranges = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.monotonically_increasing_id()
    rows = (df.repartitionByRange(ranges, *columns).sortWithinPartitions(*columns)
            .withColumn("_place", place))
    return (Scratch(df.sparkSession, "ranges").write(rows, "rows")
            .withColumns({"_range": F.shiftright("_place", POSITION_BITS),
                          "_position": F.col("_place").bitwiseAND(F.lit((1 << POSITION_BITS) - 1))})
            .drop("_place"))


def _running(df: DataFrame, keys: Sequence[str], order: Sequence[str], amount: str | None, out: str,
             ranges: int | None = None) -> DataFrame:
    """The sum of ``amount`` (None: the number of rows) over a group's rows up
    to and including each row."""
    rows = _placed(df, [*keys, *order], ranges)
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = (rows.groupBy(*keys, "_range")
            .agg(F.sum(amount or F.lit(1)).alias("_sum"), F.min("_position").alias("_first"))
            .withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
            .select(*(F.col(key).alias(f"_key{i}") for i, key in enumerate(keys)),
                    F.col("_range").alias("_of"), "_before", "_first"))
    same = F.col("_range") == F.col("_of")
    for i, key in enumerate(keys):
        same = same & F.col(key).eqNullSafe(F.col(f"_key{i}"))
    if amount is None:
        within = F.col("_position") - F.col("_first") + 1
    else:
        rows = rows.withColumn("_within", F.sum(amount).over(
            Window.partitionBy(*keys, "_range").orderBy("_position").rowsBetween(Window.unboundedPreceding, 0)))
        within = F.col("_within")
    return (rows.join(sums, same).withColumn(out, (within + F.col("_before")).cast("long"))
            .select(*df.columns, out))


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[str], rank_col: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """1-based ordinal rank of each row within its ``keys`` group by ``order``.

    ``order`` should be a total order (add a unique tie-breaker); tied rows
    otherwise receive consecutive ranks in an arbitrary order.
    """
    return _running(df, keys, order, None, rank_col, num_partitions)


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                    probs: dict[str, float]) -> DataFrame:
    """Exact percentiles with linear interpolation between order statistics
    (the definition of numpy's default, Spark's ``percentile`` and DuckDB's
    ``quantile_cont``), one row per group with one column per name in probs.

    Equal values are counted first, so a value that most rows share is one
    row, and only the two order statistics around each position are kept.
    """
    base = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    distinct = base.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    ranked = _running(distinct, keys, ["_v"], "_c", "_end")
    names = list(probs)
    targets = (distinct.groupBy(*keys).agg(F.sum("_c").alias("_n"))
               .withColumn("_q", F.explode(F.array(*[
                   F.struct(F.lit(k).alias("name"), F.lit(float(p)).alias("p")) for k, p in probs.items()])))
               .withColumn("_h", (F.col("_n") - 1) * F.col("_q.p"))
               .select(*keys, F.col("_q.name").alias("_name"), (F.floor("_h") + 1).alias("_lo"),
                       (F.ceil("_h") + 1).alias("_hi"), (F.col("_h") - F.floor("_h")).alias("_frac")))
    holds = lambda rank: (F.col(rank) <= F.col("_end")) & (F.col(rank) > F.col("_end") - F.col("_c"))
    picked = ranked.join(targets, list(keys)).where(holds("_lo") | holds("_hi"))
    agg = (picked.groupBy(*keys, "_name")
           .agg(F.max(F.when(holds("_lo"), F.col("_v"))).alias("_vlo"),
                F.max(F.when(holds("_hi"), F.col("_v"))).alias("_vhi"), F.first("_frac").alias("_frac")))
    agg = agg.withColumn("_val", F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo")))
    return agg.groupBy(*keys).agg(*[F.max(F.when(F.col("_name") == k, F.col("_val"))).alias(k) for k in names])


def rank_level(rank: Column, n: Column, k: int) -> Column:
    """Equal-frequency level from ordinal rank r of n:
    max(0, ceil(k (r - 1) / (n - 1)) - 1), and 0 when n = 1; exact integers."""
    num = F.lit(k) * (rank - 1)
    den = n - 1
    ceil = F.floor((num + den - 1) / F.when(den > 0, den))
    return F.when(n <= 1, F.lit(0)).otherwise(F.greatest(F.lit(0), ceil - 1)).cast("int")


def hash_order(seed, key) -> Column:
    """Pseudo-random but repeatable sort key: md5 of 'seed:key'."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string")))
