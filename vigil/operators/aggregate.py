"""Grouped summaries: long-to-wide pivots, profiles, histograms, box stats, modes.

All of these are declarative aggregations, so Spark combines map-side before
shuffling; a key holding a third of the rows costs one partial aggregate
per input partition, not one overloaded task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.operators.rank import exact_quantiles

STATS = {
    "min": F.min, "max": F.max, "mean": F.avg, "sum": F.sum,
    "count": lambda c: F.count(c),
}


def pivot_concepts(df: DataFrame, keys: Sequence[str], concept: str, value: str,
                   concepts: Sequence[str], stats: Sequence[str] = ("min", "max", "mean"),
                   name: str = "{concept}_{stat}") -> DataFrame:
    """Long to wide by conditional aggregation over a fixed concept list:
    one column per (concept, stat), e.g. ``hr_min``. One pass, no pivot
    discovery job, and the output schema does not depend on the data."""
    aggs = []
    for c in concepts:
        v = F.when(F.col(concept) == F.lit(c), F.col(value))
        for s in stats:
            aggs.append(STATS[s](v).alias(name.format(concept=c, stat=s)))
    return df.groupBy(*keys).agg(*aggs)


def profile(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Mean and population SD per group (NULLs ignored)."""
    return df.groupBy(*keys).agg(F.avg(value).alias("mean"), F.stddev_pop(value).alias("sd"))


def describe(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Count, mean, population and sample SD, min, exact quartiles and max."""
    base = df.where(F.col(value).isNotNull())
    moments = base.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"),
        F.stddev_pop(value).alias("sd_pop"), F.stddev_samp(value).alias("sd_samp"),
        F.min(value).alias("min"), F.max(value).alias("max"))
    quart = exact_quantiles(base, keys, value, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    return moments.join(quart, list(keys), "left") if keys else moments.join(quart, how="left")


def equal_width_histogram(df: DataFrame, value: str, bins: int = 30) -> DataFrame:
    """Counts in ``bins`` equal-width bins over [min, max]; the last bin is
    closed; zero counts included; if min = max every value is in bin 1.

    The bounds are scalar subqueries, the bin of each value is arithmetic
    corrected against the exact edges, and the bin list comes from range().
    """
    spark = df.sparkSession
    vals = df.select(F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    lo = vals.agg(F.min("v")).scalar()
    hi = vals.agg(F.max("v")).scalar()
    width = (hi - lo) / F.lit(float(bins))
    guess = F.floor((F.col("v") - lo) / width).cast("int") + 1
    b = (F.when(hi == lo, F.lit(1))
         .otherwise(F.when(F.col("v") < lo + (guess - 1) * width, guess - 1)
                    .when(F.col("v") >= lo + guess * width, guess + 1)
                    .otherwise(guess)))
    b = F.least(F.greatest(b, F.lit(1)), F.lit(bins))
    counts = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    domain = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (domain.join(counts, "bin", "left")
            .select("bin",
                    (lo + (F.col("bin") - 1) * width).alias("bin_low"),
                    (lo + F.col("bin") * width).alias("bin_high"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def box_stats(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Exact quartiles, IQR whiskers at 1.5 IQR and the outlier count."""
    base = df.where(F.col(value).isNotNull())
    q = exact_quantiles(base, keys, value, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = (q.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")))
          .withColumn("_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))))
    v = F.col(value)
    w = (base.join(q, list(keys), "inner")
         .groupBy(*keys)
         .agg(F.min(F.when(v >= F.col("_lo"), v)).alias("whisker_low"),
              F.max(F.when(v <= F.col("_hi"), v)).alias("whisker_high"),
              F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("n_outliers")))
    return q.drop("_lo", "_hi").join(w, list(keys), "inner")


def group_mode(df: DataFrame, keys: Sequence[str], value: str, out: str = "mode") -> DataFrame:
    """Most frequent value per group; the smallest value wins ties.

    Counted as (group, value) pairs first, so a group's values are never
    collected together."""
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    best = F.min_by(F.col(value), F.struct(-F.col("_c"), F.col(value)))
    return counts.groupBy(*keys).agg(best.alias(out))


def zero_filled(domain: DataFrame, counts: DataFrame, on: Sequence[str],
                fill: dict[str, object]) -> DataFrame:
    """Left-join counts onto a fixed domain, filling missing measures."""
    out = domain.join(counts, list(on), "left")
    for c, v in fill.items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
    return out


def distinct_count(df: DataFrame, keys: Sequence[str], cols: Sequence[str], out: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count_distinct(*[F.col(c) for c in cols]).alias(out))


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each group under ``order`` (row_number() = 1, which
    Spark executes as a per-group limit)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
