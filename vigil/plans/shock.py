"""Vasopressor courses over both charting systems, and the onset of septic shock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.time import add_hours, whole_seconds
from vigil.operators.courses import join_courses
from vigil.operators.temporal import latest_before
from vigil.plans import concepts as C
from vigil.plans.cohort import day_one_stays
from vigil.plans.demographics import _demographics
from vigil.plans.treatments import VASOPRESSOR_ITEMS, _weights_day1
from vigil.sources.tables import Tables, as_tables

#: a charted rate holds this long unless another entry follows
CHARTED_HOURS = 4
STOPPED = ("Stopped", "D/C'd")
LACTATE = 50813
#: lactate above this (mmol/L) under a vasopressor is septic shock
SHOCK_LACTATE = 2.0
LACTATE_HOURS = 24


def vasopressor_runs(t: Tables) -> DataFrame:
    """(icustay_id, drug, starttime, endtime, rate) of every time a vasopressor
    runs, in mcg per kg and minute; NULL where that needs a missing weight."""
    drug = F.coalesce(*[F.when(F.col("itemid").isin(list(items)), name) for name, items in VASOPRESSOR_ITEMS.items()])
    weights = t.stage("weights_day1", _weights_day1).select("icustay_id", "weight")
    infused = (t["inputevents_mv"].where("statusdescription <> 'Rewritten' and rate > 0")
               .select("icustay_id", drug.alias("drug"), "starttime", "endtime", "rate").where("drug is not null")
               .join(weights, "icustay_id", "left_semi"))
    rate = F.when(F.col("stopped").isin(*STOPPED), 0.0).otherwise(F.col("rate"))
    per_kg = (F.when(F.col("itemid").isin(list(C.VASOPRESSORS_CV_PER_MINUTE)), F.try_divide("rate", "weight"))
              .otherwise(F.col("rate")))
    entries = (t["inputevents_cv"].select("icustay_id", "itemid", drug.alias("drug"), F.col("charttime").alias("starttime"),
                                          rate.alias("rate"))
               .where("drug is not null and rate is not null").join(weights, "icustay_id")
               .groupBy("icustay_id", "drug", "starttime")
               .agg(F.max(F.col("rate") > 0).alias("runs"), F.max(F.when(F.col("rate") > 0, per_kg)).alias("rate")))
    following = F.lead("starttime").over(Window.partitionBy("icustay_id", "drug").orderBy("starttime"))
    charted = (entries.withColumn("endtime", F.least(following, add_hours("starttime", CHARTED_HOURS))).where("runs")
               .select("icustay_id", "drug", "starttime", "endtime", "rate"))
    return infused.unionByName(charted)


def _vasopressor_courses(t: Tables) -> DataFrame:
    courses = join_courses(vasopressor_runs(t), ["icustay_id", "drug"], "starttime", "endtime", "rate")
    return courses.select("icustay_id", "drug", "course", "starttime", "endtime",
                          (whole_seconds("starttime", "endtime") / 3600).alias("hours"), "rate_max", "rate_mean")


def vasopressor_courses(spark: SparkSession, source) -> DataFrame:
    """Continuous courses of each vasopressor per onset stay that contains its
    onset, at any time of the stay, with duration and dose per kg and minute.

    A metavision infusion runs from its start to its end, a carevue rate until the
    drug's next entry, at most four hours. Runs of one drug that overlap or touch
    are one course. Rates that lack the patient's weight are unknown: their time
    counts, but not for rate_max and rate_mean."""
    return as_tables(spark, source).stage("vasopressor_courses", _vasopressor_courses)


def _septic_shock(t: Tables) -> DataFrame:
    stays = day_one_stays(t).select("icustay_id", "subject_id", "hadm_id", "earliestOnset", "outtime").distinct()
    courses = t.stage("vasopressor_courses", _vasopressor_courses).select("icustay_id", "starttime", "endtime")
    lactate = (t["labevents"].where(f"itemid = {LACTATE} and valuenum > 0 and valuenum <= 50")
               .select("subject_id", "hadm_id", "charttime", "valuenum"))
    # shock can only begin at the onset, with a course, or with a new lactate
    moments = (stays.select("icustay_id", F.col("earliestOnset").alias("t"))
               .union(courses.select("icustay_id", "starttime"))
               .union(lactate.join(stays, ["subject_id", "hadm_id"]).select("icustay_id", "charttime")))
    so_far = Window.partitionBy("icustay_id").orderBy("t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    treated = (moments.distinct().join(courses.withColumnRenamed("starttime", "t").groupBy("icustay_id", "t")
                                       .agg(F.max("endtime").alias("endtime")), ["icustay_id", "t"], "left")
               .withColumn("runs_to", F.max("endtime").over(so_far)).where("runs_to > t")
               .join(stays, "icustay_id").where("t between earliestOnset and outtime")
               .select("icustay_id", "subject_id", "hadm_id", "t"))
    known = latest_before(treated, lactate, ["subject_id", "hadm_id"], "t", "charttime", "valuenum", LACTATE_HOURS,
                          "lactate", "measured")
    first = (known.where(F.col("lactate") > SHOCK_LACTATE).groupBy("icustay_id")
             .agg(F.min("t").alias("shock_time"), F.min_by("lactate", "t").alias("lactate")))
    died = t.stage("demographics", _demographics).groupBy("icustay_id").agg(F.max("died").alias("died"))
    return (stays.join(first, "icustay_id", "left").join(died, "icustay_id", "left")
            .select("icustay_id", "earliestOnset", "shock_time",
                    (whole_seconds("earliestOnset", "shock_time") / 3600).alias("hours_to_shock"), "lactate", "died"))


def septic_shock_onset(spark: SparkSession, source) -> DataFrame:
    """When each infected stay first is in septic shock: the earliest moment from
    its onset to its end at which a vasopressor runs and the latest lactate of the
    past 24 hours is above 2 mmol/L. Stays without shock keep a row of NULLs."""
    return as_tables(spark, source).stage("septic_shock_onset", _septic_shock)
