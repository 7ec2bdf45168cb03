"""Baseline characteristics of the sepsis cohort by outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.plans import concepts as C
from vigil.plans.demographics import _demographics
from vigil.plans.gcs import gcs_day1
from vigil.plans.labs import _labs_day1
from vigil.plans.scores import sepsis_cohort_day1
from vigil.plans.treatments import _weights_day1
from vigil.plans.urine import _urine_day1
from vigil.plans.vitals import _vitals_day1
from vigil.sources.tables import as_tables

VITAL_MEANS = tuple(f"{name}_mean" for name in C.VITAL_NAMES)
PER_STAY = ("age", "male", "sofa", "gcs_min", "urine_ml", "weight", *VITAL_MEANS)


def baseline_by_outcome(spark: SparkSession, source) -> DataFrame:
    """Day-one characteristics of the sepsis cohort, compared between stays of
    patients who died and of those who survived: one row per feature with the
    number of known values, mean and population SD of each group, and the
    difference of the means. Labs count with their highest value."""
    t = as_tables(spark, source)
    died = t["patients"].select("subject_id", F.coalesce(F.col("expire_flag") == 1, F.lit(False)).alias("died"))
    stays = sepsis_cohort_day1(spark, t).select("subject_id", "icustay_id", "sofa").join(died, "subject_id")
    wide = stays
    for block, columns in ((t.stage("demographics", _demographics), ("age", "male")), (gcs_day1(spark, t), ("gcs_min",)),
                           (t.stage("urine_output_day1", _urine_day1), ("urine_ml",)),
                           (t.stage("weights_day1", _weights_day1), ("weight",)),
                           (t.stage("vitals_day1", _vitals_day1), VITAL_MEANS)):
        wide = wide.join(block.select("icustay_id", *columns), "icustay_id", "left")
    value = F.explode(F.array(*(F.struct(F.lit(name).alias("feature"), F.col(name).cast("double").alias("value"))
                                for name in PER_STAY)))
    labs = (t.stage("labs_day1", _labs_day1).join(stays.select("icustay_id", "died"), "icustay_id")
            .select("died", F.col("analyte").alias("feature"), F.col("value_max").alias("value")))
    values = wide.select("died", value.alias("v")).select("died", "v.*").unionByName(labs)
    figures = []
    for group, member in (("survived", ~F.col("died")), ("died", F.col("died"))):
        own = F.when(member, F.col("value"))
        figures += [F.count(own).alias(f"n_{group}"), F.avg(own).alias(f"mean_{group}"),
                    F.stddev_pop(own).alias(f"sd_{group}")]
    features = spark.createDataFrame([(name,) for name in (*PER_STAY, *C.LAB_NAMES)], "feature string")
    return (features.join(values.groupBy("feature").agg(*figures), "feature", "left")
            .fillna(0, ["n_survived", "n_died"])
            .withColumn("mean_diff", F.col("mean_died") - F.col("mean_survived")))
