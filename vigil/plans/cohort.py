"""Cohort selection: antibiotic events, suspected-infection onset, eligibility,
charting-gap exclusions and the anchor-relative time grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.text import match_lexicon
from vigil.functions.time import whole_seconds
from vigil.operators.episodes import largest_gaps
from vigil.operators.temporal import interval_join, pair_onsets, time_grid
from vigil.plans import concepts as C
from vigil.sources.tables import Tables, as_tables

ONE_DAY_SECONDS = 86_400


def stays(t: Tables) -> DataFrame:
    return t["icustays"].select("subject_id", "hadm_id", "icustay_id", "intime", "outtime",
                                "dbsource", "first_careunit", "los")


def _antibiotic_items(t: Tables) -> DataFrame:
    # d_items is a fixed dictionary (it does not grow with the data).
    d = t["d_items"]
    is_abx = F.lower(F.col("category")).contains("antibiotic") | match_lexicon("label", C.ANTIBIOTIC_PATTERNS)
    return d.where(F.coalesce(is_abx, F.lit(False))).select("itemid", "label")


def _antibiotic_events(t: Tables) -> DataFrame:
    st = stays(t)
    rx = (t["prescriptions"]
          .where(match_lexicon("drug", C.ANTIBIOTIC_PATTERNS) & F.col("startdate").isNotNull())
          .select("subject_id", "hadm_id", F.col("startdate").alias("admin_time"),
                  F.col("drug").alias("drug_name"), F.lit("Prescription").alias("source")))
    mv = (t["inputevents_mv"].select("subject_id", "hadm_id", "itemid", "starttime")
          .join(_antibiotic_items(t), "itemid", "inner")
          .where(F.col("starttime").isNotNull())
          .select("subject_id", "hadm_id", F.col("starttime").alias("admin_time"),
                  F.col("label").alias("drug_name"), F.lit("MV").alias("source")))
    events = rx.unionByName(mv)
    placed = interval_join(events, st, ["subject_id", "hadm_id"], "admin_time", "intime", "outtime",
                           keep=["icustay_id"])
    return (placed.select("subject_id", "hadm_id", "icustay_id", "admin_time", "drug_name", "source")
            .distinct())


def antibiotic_events(spark: SparkSession, source) -> DataFrame:
    """Antibiotic administrations placed inside ICU stays.

    A prescription counts when its drug name matches the antibiotic lexicon;
    a metavision input when its item's category mentions antibiotics or its
    label matches the lexicon. Each is assigned to every stay of the same
    patient and admission whose closed [intime, outtime] holds the
    administration time. Rows are distinct.
    """
    t = as_tables(spark, source)
    return t.stage("antibiotic_events", _antibiotic_events)


def _cultures(t: Tables) -> DataFrame:
    micro = (t["microbiologyevents"].where(F.col("charttime").isNotNull())
             .select("subject_id", "hadm_id", "charttime"))
    return interval_join(micro, stays(t), ["subject_id", "hadm_id"], "charttime", "intime", "outtime",
                         keep=["icustay_id"])


def _infection_onset(t: Tables) -> DataFrame:
    cultures = _cultures(t).select("subject_id", "hadm_id", "icustay_id", F.col("charttime").alias("t"))
    abx = t.stage("antibiotic_events", _antibiotic_events).select(
        "subject_id", "hadm_id", "icustay_id", F.col("admin_time").alias("t"))
    per_stay = pair_onsets(cultures, abx, ["subject_id", "hadm_id", "icustay_id"], "t",
                           first_then_second_hours=72, second_then_first_hours=24)
    per_adm = per_stay.groupBy("subject_id", "hadm_id").agg(F.min("onset").alias("earliestOnset"))
    return (per_stay.join(per_adm, ["subject_id", "hadm_id"], "inner")
            .select("subject_id", "hadm_id", "icustay_id", "earliestOnset"))


def infection_onset(spark: SparkSession, source) -> DataFrame:
    """Suspected-infection onset per ICU stay.

    A culture (with a chart time, inside the stay) and an antibiotic of the
    same stay pair when the antibiotic follows within 72 whole hours, or
    precedes within 24 whole hours; equal times never pair. A stay with a
    pair gets the earliest pair onset of its whole admission.
    """
    t = as_tables(spark, source)
    return t.stage("infection_onset", _infection_onset)


def _eligible_admissions(t: Tables) -> DataFrame:
    adm = t["admissions"].select("subject_id", "hadm_id", "admittime", "discharge_location")
    pat = t["patients"].select("subject_id", "dob")
    years = whole_seconds("dob", "admittime") / F.lit(365.25 * ONE_DAY_SECONDS)
    adults = (adm.join(pat, "subject_id", "inner")
              .withColumn("_age", years)
              .where(F.col("_age") >= 18)
              .where(~F.upper(F.ltrim(F.col("discharge_location"))).startswith("HOSPICE")))
    withdrawn = (t["noteevents"].select("hadm_id", "text")
                 .where(F.col("hadm_id").isNotNull() & match_lexicon("text", C.WITHDRAWAL_PHRASES))
                 .select("hadm_id").distinct())
    return (adults.join(withdrawn, "hadm_id", "left_anti")
            .select("subject_id", "hadm_id", F.round("_age", 2).alias("age")))


def eligible_admissions(spark: SparkSession, source) -> DataFrame:
    """Adult admissions (age >= 18 at admission, tested before rounding) not
    discharged to a hospice and without any note that mentions withdrawing
    care (comfort measures, terminal extubation, ...)."""
    t = as_tables(spark, source)
    return t.stage("eligible_admissions", _eligible_admissions)


def _event_times(t: Tables) -> DataFrame:
    """(icustay_id, t) of every charted time inside its stay."""
    st = stays(t).where(F.col("outtime").isNotNull())
    direct = (t["chartevents"].select("icustay_id", F.col("charttime").alias("t"))
              .unionByName(t["outputevents"].select("icustay_id", F.col("charttime").alias("t")))
              .unionByName(t["inputevents_mv"].select("icustay_id", F.col("starttime").alias("t")))
              .unionByName(t["prescriptions"].select("icustay_id", F.col("startdate").alias("t")))
              .where(F.col("icustay_id").isNotNull() & F.col("t").isNotNull()))
    direct = interval_join(direct, st, ["icustay_id"], "t", "intime", "outtime")
    labs = t["labevents"].select("subject_id", "hadm_id", F.col("charttime").alias("t"))
    labs = interval_join(labs, st, ["subject_id", "hadm_id"], "t", "intime", "outtime", keep=["icustay_id"])
    return direct.unionByName(labs.select("icustay_id", "t"))


def _gap_exclusions(t: Tables) -> DataFrame:
    st = stays(t).where(F.col("outtime").isNotNull())
    gaps = largest_gaps(_event_times(t), st.select("icustay_id", "intime", "outtime"),
                        ["icustay_id"], "t", "intime", "outtime", ONE_DAY_SECONDS)
    return (gaps.where(F.col("max_gap_seconds") > ONE_DAY_SECONDS)
            .join(st.select("icustay_id", "subject_id"), "icustay_id", "inner")
            .groupBy("subject_id").agg(F.max("max_gap_seconds").cast("long").alias("max_gap_seconds")))


def gap_exclusions(spark: SparkSession, source) -> DataFrame:
    """Patients with an ICU stay holding a charting gap over one day.

    Event times come from chart, output, input and prescription rows of the
    stay and from lab rows of the stay's admission, inside the closed stay
    interval. Gaps count from intime to the first event, between
    consecutive events and from the last event to outtime (whole seconds).
    """
    t = as_tables(spark, source)
    return t.stage("gap_exclusions", _gap_exclusions)


def _infection_cohort(t: Tables) -> DataFrame:
    onset = t.stage("infection_onset", _infection_onset)
    eligible = t.stage("eligible_admissions", _eligible_admissions).select("hadm_id")
    excluded = t.stage("gap_exclusions", _gap_exclusions).select("subject_id")
    return (onset.join(eligible, "hadm_id", "left_semi")
            .join(excluded, "subject_id", "left_anti")
            .select("subject_id", "hadm_id", "icustay_id", "earliestOnset"))


def infection_cohort(spark: SparkSession, source) -> DataFrame:
    """Onset stays of eligible adult admissions whose patient has no long
    charting gap."""
    t = as_tables(spark, source)
    return t.stage("infection_cohort", _infection_cohort)


def onset_stays(t: Tables) -> DataFrame:
    """Onset rows with their stay bounds (for day-one windows)."""
    return (t.stage("infection_onset", _infection_onset)
            .join(stays(t).select("icustay_id", "intime", "outtime", "dbsource"), "icustay_id", "inner"))


def day_one_stays(t: Tables) -> DataFrame:
    """Onset stays whose own interval holds the onset (intime <= onset <= outtime)."""
    return onset_stays(t).where(F.col("earliestOnset").between(F.col("intime"), F.col("outtime")))


def _cohort_grid(t: Tables) -> DataFrame:
    return time_grid(t.stage("infection_onset", _infection_onset), "earliestOnset",
                     C.GRID_START, C.GRID_STOP, C.GRID_STEP)


def grid(t: Tables) -> DataFrame:
    return t.stage("cohort_grid", _cohort_grid)


def cohort_grid(spark: SparkSession, source) -> DataFrame:
    """Twenty half-open four-hour bins per onset stay, from 24 h before the
    onset to 56 h after it (offsets -24, -20, ..., 52)."""
    return grid(as_tables(spark, source))
