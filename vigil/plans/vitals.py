"""Vital signs: day-one and binned summaries, the imputed panel block, coverage
reports, system comparison and the heart-rate histogram."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.time import add_hours
from vigil.operators.aggregate import equal_width_histogram, pivot_concepts
from vigil.operators.impute import Ladder, impute_ladder
from vigil.operators.temporal import anchor_window, assign_bins
from vigil.plans import concepts as C
from vigil.plans.cohort import day_one_stays, grid, stays
from vigil.plans.chart import chart_items
from vigil.sources.tables import Tables, as_tables

STAY = ["icustay_id"]
BIN = ["icustay_id", "hour_offset"]


def no_error(col: str = "error"):
    return F.col(col).isNull() | (F.col(col) == 0)


def vital_events(t: Tables, concepts=C.VITALS, chart: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Chart rows of the vital concepts with a valid value, as
    (icustay_id, charttime, concept, value); temperatures in Celsius.

    The item filter is one IN list, pushed into the Parquet scan. The shared
    rows around the onset are read unless another ``chart`` table is given;
    ``keep`` adds columns of that table."""
    codes = sorted({c for k in concepts for c in k.codes})
    ev = ((chart_items(t) if chart is None else chart)
          .select("icustay_id", "itemid", "charttime", "valuenum", "error", *keep)
          .where(F.col("itemid").isin(codes) & no_error() & F.col("valuenum").isNotNull()
                 & F.col("icustay_id").isNotNull()))
    v = F.col("valuenum")
    concept = None
    value = None
    for k in concepts:
        hit = F.col("itemid").isin(list(k.codes)) & k.valid(v)
        name = C.VITAL_OUTPUT.get(k.name, k.name)
        concept = F.when(hit, F.lit(name)) if concept is None else concept.when(hit, F.lit(name))
        value = F.when(hit, k.value(v)) if value is None else value.when(hit, k.value(v))
    return (ev.select("icustay_id", "charttime", concept.alias("concept"), value.alias("value"), *keep)
            .where(F.col("concept").isNotNull()))


def _vitals_day1(t: Tables) -> DataFrame:
    st = day_one_stays(t).select("icustay_id", "earliestOnset")
    ev = anchor_window(vital_events(t), st, STAY, "charttime", "earliestOnset", 0, 24)
    wide = pivot_concepts(ev, STAY, "concept", "value", C.VITAL_NAMES)
    return st.select("icustay_id").join(wide, STAY, "left")


def vitals_day1(spark: SparkSession, source) -> DataFrame:
    """Min, max and mean of eight vital signs over [onset, onset + 24 h] for
    onset stays that contain their onset; NULL where a sign is unmeasured."""
    return as_tables(spark, source).stage("vitals_day1", _vitals_day1)


def _vitals_binned(t: Tables) -> DataFrame:
    g = grid(t)
    ev = assign_bins(vital_events(t), g.select("icustay_id", "earliestOnset").distinct(), STAY,
                     "charttime", "earliestOnset", C.GRID_START, C.GRID_STOP, C.GRID_STEP)
    wide = pivot_concepts(ev, BIN, "concept", "value", C.VITAL_NAMES)
    return g.select(*BIN).join(wide, BIN, "left")


def vitals_binned(spark: SparkSession, source) -> DataFrame:
    """Min, max and mean of eight vital signs per four-hour grid bin; empty
    bins stay as rows with NULL statistics."""
    return as_tables(spark, source).stage("vitals_binned", _vitals_binned)


def _filled_means(t: Tables) -> DataFrame:
    """Binned means filled by the ladder of the panel, with what filled them."""
    binned = t.stage("vitals_binned", _vitals_binned)
    ladders = [Ladder(f"{c}_mean", c, ("prev", "next", "entity", "population"),
                      C.VITAL_DEFAULTS[c], flag=f"{c}_imputed", filled_by=f"{c}_by") for c in C.VITAL_NAMES]
    return impute_ladder(binned, STAY, "hour_offset", ladders, C.GRID_STEP)


def _vitals_imputed(t: Tables) -> DataFrame:
    filled = _filled_means(t)
    shock = F.when(F.col("sbp") > 30, F.round(F.least(F.col("hr") / F.col("sbp"), F.lit(5.0)), 3))
    return filled.select(*BIN, *C.VITAL_NAMES, *[f"{c}_imputed" for c in C.VITAL_NAMES],
                         shock.alias("shock_index"))


def vitals_imputed(spark: SparkSession, source) -> DataFrame:
    """Binned vital means filled by: previous bin, next bin, stay mean,
    population mean, then a normal constant; a flag marks each filled value,
    and the shock index is heart rate over systolic pressure."""
    return as_tables(spark, source).stage("vitals_imputed", _vitals_imputed)


#: what a value rests on, by the rung of the ladder that filled it
KNOWLEDGE = {"n_carried": ("prev",), "n_future": ("next", "entity"), "n_default": ("population", "const")}


def lookahead_audit(spark: SparkSession, source) -> DataFrame:
    """How many values of ``vitals_imputed`` rest on what nobody could know when
    their bin ended, per vital sign.

    A value is known (all its chart rows were stored by the end of the bin), late
    (a row was stored later, or nobody knows when), carried from the bin before,
    taken from the future (the next bin or the stay's mean) or a default.
    lookahead_share is the share of late and future values."""
    t = as_tables(spark, source)
    rows = vital_events(t, chart=t["chartevents"], keep=("storetime",))
    rows = assign_bins(rows, grid(t).select("icustay_id", "earliestOnset").distinct(), STAY, "charttime", "earliestOnset",
                       C.GRID_START, C.GRID_STOP, C.GRID_STEP)
    in_time = F.col("storetime") <= add_hours("earliestOnset", F.col("hour_offset") + C.GRID_STEP)
    late = rows.where(~F.coalesce(in_time, F.lit(False))).groupBy(*BIN).agg(F.collect_set("concept").alias("late"))
    bins = _filled_means(t).join(late, BIN, "left")
    counts = []
    for name in C.VITAL_NAMES:
        by, stored_late = F.col(f"{name}_by"), F.coalesce(F.array_contains("late", name), F.lit(False))
        counts.append(F.struct(
            F.lit(name).alias("concept"), F.count(F.lit(1)).alias("n"),
            F.count_if((by == "observed") & ~stored_late).alias("n_known"),
            F.count_if((by == "observed") & stored_late).alias("n_late"),
            *[F.count_if(by.isin(*rungs)).alias(column) for column, rungs in KNOWLEDGE.items()]))
    share = F.try_divide(F.col("n_late") + F.col("n_future"), "n")
    return bins.agg(F.array(*counts).alias("counts")).select(F.inline("counts")).withColumn("lookahead_share", share)


def _vitals_extremes(t: Tables) -> DataFrame:
    binned = t.stage("vitals_binned", _vitals_binned)
    names = [f"{c}_{side}" for c in C.VITAL_NAMES for side in ("min", "max")]
    consts = [const for c in C.VITAL_NAMES for const in C.VITAL_RANGE_DEFAULTS[c]]
    ladders = [Ladder(name, f"filled_{name}", const=const) for name, const in zip(names, consts)]
    filled = (impute_ladder(binned.select(*BIN, *names), STAY, "hour_offset", ladders, C.GRID_STEP)
              .select(*BIN, *(F.col(f"filled_{name}").alias(name) for name in names)))

    def shock(hr: str, sbp: str) -> Column:
        return F.when(F.col(sbp) > 30, F.round(F.least(F.col(hr) / F.col(sbp), F.lit(5.0)), 3))

    return filled.withColumns({"shock_index_min": shock("hr_min", "sbp_max"),
                               "shock_index_max": shock("hr_max", "sbp_min")})


def vitals_extremes_imputed(spark: SparkSession, source) -> DataFrame:
    """Binned minimum and maximum of each vital sign, each filled from its own
    values like the means of ``vitals_imputed``, with the range of the shock
    index. Severity scores read these, so an empty bin next to a low pressure
    counts as low."""
    return as_tables(spark, source).stage("vitals_extremes_imputed", _vitals_extremes)


def _stay_coverage(t: Tables) -> DataFrame:
    imp = t.stage("vitals_imputed", _vitals_imputed)
    observed = F.col("hr_imputed") == 0
    return imp.groupBy("icustay_id").agg(
        F.count(F.lit(1)).alias("n_bins"),
        F.count_if(observed).alias("n_observed"),
        F.min(F.when(observed, F.col("hour_offset"))).alias("min_offset"),
        F.max(F.when(observed, F.col("hour_offset"))).alias("max_offset"),
        (F.avg("hr_imputed") * 100).alias("imputed_pct"))


def stay_coverage(spark: SparkSession, source) -> DataFrame:
    """Per onset stay: grid bins, bins with a heart rate, the offset range of
    observed bins and the share of imputed bins in percent."""
    return as_tables(spark, source).stage("stay_coverage", _stay_coverage)


def fewest_bins_stays(spark: SparkSession, source, k: int = 10) -> DataFrame:
    """The k stays with the fewest observed heart-rate bins (ties by stay id).

    ``orderBy().limit()`` runs as a per-partition top-k plus one small merge."""
    cov = stay_coverage(spark, source)
    top = cov.orderBy("n_observed", "icustay_id").limit(k)
    # the window runs over the k rows that survive the limit
    rows = top.withColumn("rank", F.row_number().over(Window.orderBy("n_observed", "icustay_id")))
    return rows.select(F.col("rank").cast("int"), "icustay_id", "n_observed", "imputed_pct")


def compare_source_profiles(spark: SparkSession, source) -> DataFrame:
    """Mean and population SD of each vital concept under each charting
    system, side by side (full outer join on concept), with differences
    rounded half to even to two places."""
    t = as_tables(spark, source)
    ev = vital_events(t, chart=t["chartevents"]).join(stays(t).select("icustay_id", "dbsource"), STAY, "inner")
    prof = ev.groupBy("concept").agg(
        F.avg(F.when(F.col("dbsource") == "carevue", F.col("value"))).alias("mean_carevue"),
        F.stddev_pop(F.when(F.col("dbsource") == "carevue", F.col("value"))).alias("sd_carevue"),
        F.count(F.when(F.col("dbsource") == "carevue", F.col("value"))).alias("_ncv"),
        F.avg(F.when(F.col("dbsource") == "metavision", F.col("value"))).alias("mean_metavision"),
        F.stddev_pop(F.when(F.col("dbsource") == "metavision", F.col("value"))).alias("sd_metavision"),
        F.count(F.when(F.col("dbsource") == "metavision", F.col("value"))).alias("_nmv"))
    prof = prof.where((F.col("_ncv") > 0) | (F.col("_nmv") > 0))
    return prof.select(
        "concept", "mean_carevue", "sd_carevue", "mean_metavision", "sd_metavision",
        F.bround(F.col("mean_metavision") - F.col("mean_carevue"), 2).alias("mean_diff"),
        F.bround(F.col("sd_metavision") - F.col("sd_carevue"), 2).alias("sd_diff"))


def heart_rate_histogram(spark: SparkSession, source, bins: int = 30) -> DataFrame:
    """Thirty equal-width bins over all valid heart-rate values, zero-filled."""
    t = as_tables(spark, source)
    hr = [k for k in C.VITALS if k.name == "hr"][0]
    vals = (t["chartevents"].select("itemid", "valuenum", "error")
            .where(F.col("itemid").isin(list(hr.codes)) & no_error() & hr.valid(F.col("valuenum"))))
    return equal_width_histogram(vals, "valuenum", bins)
