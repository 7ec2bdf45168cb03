"""Per-stay demographics and outcomes, and reports that tie outcomes to actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.time import whole_seconds
from vigil.operators.aggregate import group_mode
from vigil.plans.cohort import _infection_onset, grid
from vigil.plans.treatments import _stay_bin_actions, decode_action
from vigil.sources.tables import Tables, as_tables

# Race flags: ethnicity substrings (case-insensitive) per flag.
RACE_FLAGS = {"race_asian": ("ASIAN",), "race_black": ("BLACK",),
              "race_latino": ("HISPANIC", "LATINO"), "race_white": ("WHITE",)}


def _demographics(t: Tables) -> DataFrame:
    onset = t.stage("infection_onset", _infection_onset)
    adm = t["admissions"].select("hadm_id", "admittime", "deathtime", "ethnicity", "hospital_expire_flag")
    pat = t["patients"].select("subject_id", "gender", "dob")
    j = onset.join(adm, "hadm_id", "inner").join(pat, "subject_id", "inner")
    eth = F.upper(F.col("ethnicity"))
    flags = {}
    for k, subs in RACE_FLAGS.items():
        hit = F.lit(False)
        for s in subs:
            hit = hit | F.coalesce(eth.contains(s), F.lit(False))
        flags[k] = hit
    any_race = F.lit(False)
    for f in flags.values():
        any_race = any_race | f
    age = F.round(whole_seconds("dob", "admittime") / F.lit(365.25 * 86_400), 2)
    died90 = F.col("deathtime").isNotNull() & (F.col("deathtime") <= F.col("earliestOnset") + F.expr("INTERVAL 90 DAYS"))
    return j.select("icustay_id", "subject_id", "hadm_id", age.alias("age"),
                    F.when(F.upper(F.col("gender")) == "M", 1).otherwise(0).alias("male"),
                    *[F.when(f, 1).otherwise(0).alias(k) for k, f in flags.items()],
                    F.when(any_race, 0).otherwise(1).alias("race_other"),
                    F.when(died90, 1).otherwise(0).alias("mortality_90d"),
                    F.col("hospital_expire_flag").cast("int").alias("died"))


def demographics(spark: SparkSession, source) -> DataFrame:
    """Age at admission, male flag, race flags from the ethnicity text,
    death within 90 days of onset (admission death time) and in-hospital
    death, per onset stay."""
    return as_tables(spark, source).stage("demographics", _demographics)


def survival_by_episode(spark: SparkSession, source) -> DataFrame:
    """Share of onset stays surviving the hospital stay, per stay and per
    grid row (each stay weighted by its bins)."""
    t = as_tables(spark, source)
    demo = t.stage("demographics", _demographics)
    per_stay = demo.agg(F.count(F.lit(1)).alias("n"), F.avg(1 - F.col("died")).alias("survival"))
    per_row = (grid(t).select("icustay_id").join(demo.select("icustay_id", "died"), "icustay_id", "inner")
               .agg(F.count(F.lit(1)).alias("n"), F.avg(1 - F.col("died")).alias("survival")))
    return (per_stay.select(F.lit("episode").alias("level"), "n", F.col("survival").cast("double"))
            .unionByName(per_row.select(F.lit("row").alias("level"), "n", F.col("survival").cast("double"))))


def _action_domain(spark: SparkSession) -> DataFrame:
    return spark.range(25).select(F.col("id").cast("int").alias("action"))


def outcome_by_action(spark: SparkSession, source) -> DataFrame:
    """Survival rate over grid rows per clinician action, NULL for unused
    actions."""
    t = as_tables(spark, source)
    rows = (t.stage("stay_bin_actions", _stay_bin_actions).select("icustay_id", "action")
            .join(t.stage("demographics", _demographics).select("icustay_id", "died"), "icustay_id", "inner"))
    agg = rows.groupBy("action").agg(F.count(F.lit(1)).alias("n_rows"),
                                     F.avg(1 - F.col("died")).alias("survival"))
    return (_action_domain(spark).join(agg, "action", "left")
            .select("action", F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
                    F.col("survival").cast("double")))


def action_distribution(spark: SparkSession, source) -> DataFrame:
    """Counts and shares of the 25 clinician actions over grid rows
    (zero-filled), with the share of each fluid and vasopressor level."""
    t = as_tables(spark, source)
    acts = t.stage("stay_bin_actions", _stay_bin_actions)
    counts = acts.groupBy("action").agg(F.count(F.lit(1)).alias("count"))
    total = acts.agg(F.count(F.lit(1))).scalar()
    fl, vl = decode_action(F.col("action"))
    d = (_action_domain(spark).join(counts, "action", "left")
         .withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("long"))
         .withColumns({"share": F.try_divide("count", total), "fluid_level": fl, "vaso_level": vl}))
    # the windows run over the 25 domain rows only
    return (d.withColumns({"fluid_share": F.sum("share").over(Window.partitionBy("fluid_level")),
                           "vaso_share": F.sum("share").over(Window.partitionBy("vaso_level"))})
             .select("action", "count", "share", "fluid_level", "vaso_level", "fluid_share", "vaso_share"))


def modal_action_by_outcome(spark: SparkSession, source) -> DataFrame:
    """Stays per (outcome, modal action): the modal action of a stay is its
    most frequent bin action, smallest on ties; zero-filled over 2 x 25."""
    t = as_tables(spark, source)
    modal = group_mode(t.stage("stay_bin_actions", _stay_bin_actions), ["icustay_id"], "action", "modal")
    j = modal.join(t.stage("demographics", _demographics).select("icustay_id", "died"), "icustay_id", "inner")
    agg = j.groupBy("died", F.col("modal").alias("action")).agg(F.count(F.lit(1)).alias("n_stays"))
    domain = (_action_domain(spark)
              .withColumn("died", F.explode(F.array(F.lit(0), F.lit(1)))))
    return (domain.join(agg, ["died", "action"], "left")
            .select(F.col("died").cast("int"), F.col("action").cast("int"),
                    F.coalesce(F.col("n_stays"), F.lit(0)).cast("long").alias("n_stays")))
