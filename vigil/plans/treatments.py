"""Treatments per grid bin: vasopressor rates, infused fluid volume, body
weight, dose classes and the 25 combined treatment actions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.numeric import bin_fixed
from vigil.operators.impute import Ladder, impute_ladder
from vigil.operators.rank import exact_quantiles
from vigil.operators.temporal import anchor_window, assign_bins
from vigil.plans import concepts as C
from vigil.plans.cohort import _infection_onset, day_one_stays, grid
from vigil.plans.chart import chart_items
from vigil.plans.notes import echo_reports
from vigil.sources.io import export_csv
from vigil.sources.tables import Tables, as_tables

BIN = ["icustay_id", "hour_offset"]
RATE_COLS = [f"rate_{d}" for d in C.VASOPRESSORS]


def _anchors(t: Tables) -> DataFrame:
    return t.stage("infection_onset", _infection_onset).select("icustay_id", "earliestOnset")


def _bin(t: Tables, ev: DataFrame, ts: str) -> DataFrame:
    return assign_bins(ev, _anchors(t), ["icustay_id"], ts, "earliestOnset",
                       C.GRID_START, C.GRID_STOP, C.GRID_STEP)


def _vasopressor_rates(t: Tables) -> DataFrame:
    items = list(C.VASOPRESSORS.values())
    ev = (t["inputevents_mv"].select("icustay_id", "itemid", "starttime", "rate", "statusdescription")
          .where(F.col("itemid").isin(items) & (F.col("statusdescription") != "Rewritten")
                 & (F.col("rate") > 0) & F.col("icustay_id").isNotNull()))
    agg = _bin(t, ev, "starttime").groupBy(*BIN).agg(*[
        F.max(F.when(F.col("itemid") == i, F.col("rate"))).alias(f"rate_{d}")
        for d, i in C.VASOPRESSORS.items()])
    return grid(t).select(*BIN).join(agg, BIN, "left")


def vasopressor_rates_binned(spark: SparkSession, source) -> DataFrame:
    """Highest rate of norepinephrine, epinephrine, dopamine and dobutamine
    per grid bin from metavision infusions (by start time; superseded
    'Rewritten' rows dropped); NULL where not given."""
    return as_tables(spark, source).stage("vasopressor_rates_binned", _vasopressor_rates)


def _fluid_dose(t: Tables) -> DataFrame:
    cats = t["d_items"].where(F.col("category").isin(list(C.FLUID_CATEGORIES))).select("itemid")
    ev = (t["inputevents_mv"].select("icustay_id", "itemid", "starttime", "amount", "amountuom",
                                     "statusdescription")
          .where((F.lower(F.col("amountuom")) == "ml") & (F.col("statusdescription") != "Rewritten")
                 & F.col("icustay_id").isNotNull())
          .join(cats, "itemid", "left_semi"))
    agg = _bin(t, ev, "starttime").groupBy(*BIN).agg(F.sum("amount").alias("_in"))
    out = grid(t).select(*BIN).join(agg, BIN, "left")
    total = F.coalesce(F.col("_in"), F.lit(0.0))
    return out.select(*BIN, total.alias("total_input"), bin_fixed(total, C.FLUID_EDGES).alias("fluid_level"))


def fluid_dose_levels(spark: SparkSession, source) -> DataFrame:
    """Infused fluid and blood-product volume (mL) per grid bin and its
    five-level class: 0 for none, then right-closed at 50, 180 and 530 mL."""
    return as_tables(spark, source).stage("fluid_dose_levels", _fluid_dose)


def max_rate(cols=RATE_COLS) -> Column:
    return F.greatest(*[F.coalesce(F.col(c), F.lit(0.0)) for c in cols])


def sum_rate(cols=RATE_COLS) -> Column:
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(F.col(c), F.lit(0.0))
    return total


def encode_action(fluid_level: Column, vaso_level: Column, fluid_major: bool = True) -> Column:
    """One of 25 actions: 5 x fluid level + vasopressor level, or the other way
    round without ``fluid_major``."""
    major, minor = (fluid_level, vaso_level) if fluid_major else (vaso_level, fluid_level)
    return (major * 5 + minor).cast("int")


def decode_action(action: Column, fluid_major: bool = True) -> tuple[Column, Column]:
    """(fluid level, vasopressor level) of an action in the same layout."""
    major, minor = F.floor(action / 5).cast("int"), F.pmod(action, F.lit(5)).cast("int")
    return (major, minor) if fluid_major else (minor, major)


def _stay_bin_actions(t: Tables) -> DataFrame:
    fluid = t.stage("fluid_dose_levels", _fluid_dose)
    vaso = t.stage("vasopressor_rates_binned", _vasopressor_rates)
    joined = fluid.join(vaso, BIN, "inner").withColumn("vaso_dose", max_rate())
    vlevel = bin_fixed(F.col("vaso_dose"), C.VASO_EDGES)
    return joined.select(*BIN, "fluid_level", "vaso_dose", vlevel.alias("vaso_level"),
                         encode_action(F.col("fluid_level"), vlevel).alias("action"))


def stay_bin_actions(spark: SparkSession, source) -> DataFrame:
    """Treatment action per grid bin: the fluid class and the class of the
    highest vasopressor rate (0, then right-closed at 0.08, 0.22, 0.45)
    combined as 5 x fluid + vasopressor."""
    return as_tables(spark, source).stage("stay_bin_actions", _stay_bin_actions)


def vasopressor_dose_quartiles(spark: SparkSession, source) -> DataFrame:
    """Zero plus quartile classes of the summed vasopressor rate per bin.

    Edges are the exact 0, 25, 50, 75 and 100 % quantiles of all positive
    doses (duplicates dropped); a positive dose's class is 1 + the number of
    inner edges strictly below it."""
    t = as_tables(spark, source)
    vaso = t.stage("vasopressor_rates_binned", _vasopressor_rates).withColumn("dose", sum_rate())
    pos = vaso.where(F.col("dose") > 0).withColumn("_all", F.lit(1))
    q = exact_quantiles(pos, ["_all"], "dose", {"q0": 0.0, "q25": 0.25, "q50": 0.5, "q75": 0.75,
                                                 "q100": 1.0})
    edges = q.select(F.array_distinct(F.array("q0", "q25", "q50", "q75", "q100")).alias("e")).scalar()
    # inner edges are positions 2 .. size-1 (at most three of them)
    below = F.lit(0)
    for pos in (2, 3, 4):
        inner = (F.size(edges) > pos) & (F.element_at(edges, pos) < F.col("dose"))
        below = below + F.when(inner, F.lit(1)).otherwise(F.lit(0))
    level = F.when(F.col("dose") <= 0, F.lit(0)).otherwise(F.lit(1) + below)
    return vaso.select(*BIN, "dose", level.cast("int").alias("level"))


def weight_rows(t: Tables) -> DataFrame:
    kg = list(C.WEIGHT_KG)
    ev = (chart_items(t).select("icustay_id", "itemid", "charttime", "valuenum", "error")
          .where(F.col("itemid").isin([*kg, *C.WEIGHT_LB, *C.WEIGHT_OZ])
                 & (F.col("error").isNull() | (F.col("error") == 0))
                 & F.col("valuenum").isNotNull() & (F.col("valuenum") != 0)
                 & F.col("icustay_id").isNotNull()))
    w = (F.when(F.col("itemid").isin(list(C.WEIGHT_LB)), F.col("valuenum") * C.LB_TO_KG)
         .when(F.col("itemid").isin(list(C.WEIGHT_OZ)), F.col("valuenum") * C.OZ_TO_KG)
         .otherwise(F.col("valuenum")))
    return ev.select("icustay_id", "charttime", w.alias("kg"))


def _weights_binned(t: Tables) -> DataFrame:
    agg = _bin(t, weight_rows(t), "charttime").groupBy(*BIN).agg(F.avg("kg").alias("weight_raw"))
    binned = grid(t).select(*BIN).join(agg, BIN, "left")
    lad = Ladder("weight_raw", "weight", ("entity",))
    return impute_ladder(binned, ["icustay_id"], "hour_offset", [lad], C.GRID_STEP).select(
        *BIN, "weight_raw", "weight")


def weights_binned(spark: SparkSession, source) -> DataFrame:
    """Mean charted body weight (kg; pounds and ounces converted) per grid
    bin, filled by the stay mean of bin weights (may stay NULL)."""
    return as_tables(spark, source).stage("weights_binned", _weights_binned)


def _weights_day1(t: Tables) -> DataFrame:
    st = day_one_stays(t).select("icustay_id", "hadm_id", "earliestOnset")
    charted = (anchor_window(weight_rows(t), st.drop("hadm_id"), ["icustay_id"], "charttime", "earliestOnset")
               .groupBy("icustay_id").agg(F.avg("kg").alias("weight_chart")))
    reports = echo_reports(t.spark, t).select("hadm_id", "charttime", (F.col("weight") * C.LB_TO_KG).alias("kg"))
    echo = (anchor_window(reports, st, ["hadm_id"], "charttime", "earliestOnset")
            .groupBy("icustay_id").agg(F.avg("kg").alias("weight_echo")))
    return (st.select("icustay_id").join(charted, "icustay_id", "left").join(echo, "icustay_id", "left")
            .select("icustay_id", "weight_chart", "weight_echo",
                    F.coalesce("weight_chart", "weight_echo").alias("weight")))


def weights_day1(spark: SparkSession, source) -> DataFrame:
    """Mean body weight (kg) over [onset, onset + 24 h] of onset stays that
    contain their onset: charted at the bedside, else from the admission's echo
    reports; NULL without either."""
    return as_tables(spark, source).stage("weights_day1", _weights_day1)


#: all items of each vasopressor, metavision first
VASOPRESSOR_ITEMS = {drug: (item, *C.VASOPRESSORS_CV[drug]) for drug, item in C.VASOPRESSORS.items()}
#: kg of a patient whose weight nobody has charted, where a rate per kg is needed
USUAL_WEIGHT = 80.0


def vasopressor_rows(t: Tables) -> DataFrame:
    """Rates of the four vasopressors as given in both charting systems:
    icustay_id, itemid, t, rate (carevue rates may be per minute only)."""
    charted = t["inputevents_cv"].where("rate is not null").select(
        "icustay_id", "itemid", F.col("charttime").alias("t"), "rate")
    infused = t["inputevents_mv"].where("statusdescription <> 'Rewritten'").select(
        "icustay_id", "itemid", F.col("starttime").alias("t"), "rate")
    items = [item for drug in VASOPRESSOR_ITEMS.values() for item in drug]
    return charted.unionByName(infused).where(F.col("itemid").isin(items) & F.col("icustay_id").isNotNull())


def highest_rates(rows: DataFrame, keys: list[str], weights: DataFrame, weight_keys: list[str]) -> DataFrame:
    """The highest rate of each vasopressor per kg and minute, per group."""
    # the largest rate per item needs no weight, so rows are reduced before that join
    most = rows.groupBy(*keys, "itemid").agg(F.max("rate").alias("rate"))
    per_kg = (F.when(F.col("itemid").isin(list(C.VASOPRESSORS_CV_PER_MINUTE)), F.try_divide("rate", "weight"))
              .otherwise(F.col("rate")))
    return (most.join(weights.select(*weight_keys, "weight"), weight_keys, "left").groupBy(*keys)
            .agg(*[F.max(F.when(F.col("itemid").isin(list(items)), per_kg)).alias(f"rate_{drug}")
                   for drug, items in VASOPRESSOR_ITEMS.items()]))


def _bin_weights(t: Tables) -> DataFrame:
    """Body weight per grid bin: charted and filled, else from an echo report
    of the bin, else the usual weight."""
    stays = t.stage("infection_onset", _infection_onset).select("icustay_id", "hadm_id", "earliestOnset")
    reports = echo_reports(t.spark, t).select("hadm_id", "charttime", (F.col("weight") * C.LB_TO_KG).alias("kg"))
    echo = (assign_bins(reports, stays, ["hadm_id"], "charttime", "earliestOnset", C.GRID_START, C.GRID_STOP,
                        C.GRID_STEP).groupBy(*BIN).agg(F.avg("kg").alias("weight_echo")))
    return (t.stage("weights_binned", _weights_binned).join(echo, BIN, "left")
            .select(*BIN, F.coalesce("weight", "weight_echo", F.lit(USUAL_WEIGHT)).alias("weight")))


def _vasopressor_rates_given(t: Tables) -> DataFrame:
    rows = _bin(t, vasopressor_rows(t).where("rate > 0"), "t")
    return highest_rates(rows, BIN, _bin_weights(t), BIN)


def _vasopressor_export(t: Tables) -> DataFrame:
    return (highest_rates(_bin(t, vasopressor_rows(t), "t"), BIN, t.stage("weights_day1", _weights_day1), ["icustay_id"])
            .withColumnRenamed("hour_offset", "bin"))


def vasopressor_export(spark: SparkSession, source) -> DataFrame:
    """Highest rate of each vasopressor (per kg and minute) per grid bin over
    carevue charts and metavision infusions, exported as CSV.

    Carevue rates per minute are divided by the stay's day-one weight, and are
    NULL without one. Bins in which none of the drugs is listed are absent; a
    rate of 0 stays 0. Returns the rows of the exported file."""
    t = as_tables(spark, source)
    rows, path = _vasopressor_export(t), t.stage_path("exports", "vasopressors")
    export_csv(rows, path)
    return spark.read.schema(rows.schema).option("header", True).csv(path)
