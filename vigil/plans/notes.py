"""Free-text notes: echo report header fields and care-withdrawal phrase counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.text import line_after, number_after
from vigil.plans import concepts as C
from vigil.sources.tables import as_tables

ECHO_TEXT_FIELDS = {"indication": "Indication:", "bp": "BP (mm Hg):", "status": "Status:",
                    "test": "Test:", "doppler": "Doppler:", "contrast": "Contrast:",
                    "quality": "Technical Quality:"}
ECHO_NUMBER_FIELDS = {"height": "Height: (in)", "weight": "Weight (lb):", "bsa": "BSA (m2):",
                      "hr": "HR (bpm):"}
ECHO_TIME = r"Date/Time: \[\*\*(\d{1,4})-(\d{1,2})-(\d{1,2})\*\*\] at (\d{1,2}):(\d{2})"


def echo_reports(spark: SparkSession, source) -> DataFrame:
    """Typed header fields of echocardiography reports (category 'Echo').

    Text fields are the rest of the line after their label; numbers the
    first number on it; blood pressure splits into systolic and diastolic.
    The study time comes from the 'Date/Time:' line, else chart date + 12 h.
    Whole texts are scanned; the first occurrence of a label wins."""
    t = as_tables(spark, source)
    n = (t["noteevents"].select("row_id", "subject_id", "hadm_id", "chartdate", "category", "text")
         .where(F.trim(F.col("category")) == "Echo"))
    txt = F.col("text")
    parts = [F.regexp_extract(txt, ECHO_TIME, i).try_cast("int") for i in range(1, 6)]
    stamped = F.try_make_timestamp_ntz(parts[0], parts[1], parts[2], parts[3], parts[4], F.lit(0))
    fallback = F.col("chartdate").cast("timestamp_ntz") + F.expr("INTERVAL 12 HOURS")
    fields = {k: line_after(txt, lab) for k, lab in ECHO_TEXT_FIELDS.items()}
    nums = {k: number_after(txt, lab) for k, lab in ECHO_NUMBER_FIELDS.items()}
    bp = fields["bp"]
    sys_ = F.regexp_extract(bp, r"^\s*(\d+)\s*/", 1)
    dia = F.regexp_extract(bp, r"/\s*(\d+)", 1)
    return n.select(
        "row_id", "subject_id", "hadm_id", F.coalesce(stamped, fallback).alias("charttime"),
        fields["indication"].alias("indication"), nums["height"].alias("height"),
        nums["weight"].alias("weight"), nums["bsa"].alias("bsa"), bp.alias("bp"),
        F.nullif(sys_, F.lit("")).try_cast("int").alias("systolic"),
        F.nullif(dia, F.lit("")).try_cast("int").alias("diastolic"),
        nums["hr"].alias("hr"), fields["status"].alias("status"), fields["test"].alias("test"),
        fields["doppler"].alias("doppler"), fields["contrast"].alias("contrast"),
        fields["quality"].alias("quality"))


def withdrawal_phrase_counts(spark: SparkSession, source) -> DataFrame:
    """Notes and distinct admissions whose text contains each
    care-withdrawal phrase (case-insensitive), zero counts included.

    Each note is lowered once and tested against all phrases; matches are
    exploded (at most one row per phrase) and counted per phrase."""
    t = as_tables(spark, source)
    phrases = F.array(*[F.lit(p) for p in C.WITHDRAWAL_PHRASES])
    # lower the text once per note; the phrase test then reads the column
    notes = (t["noteevents"].select("hadm_id", "text").where(F.col("text").isNotNull())
             .select("hadm_id", F.lower(F.col("text")).alias("low")))
    hits = notes.select("hadm_id", F.explode(F.filter(phrases, lambda p: F.instr(F.col("low"), p) > 0))
                        .alias("phrase"))
    agg = hits.groupBy("phrase").agg(F.count(F.lit(1)).alias("n_notes"),
                                     F.count_distinct("hadm_id").alias("n_admissions"))
    domain = spark.createDataFrame([(p,) for p in C.WITHDRAWAL_PHRASES], "phrase string")
    return (domain.join(agg, "phrase", "left")
            .select("phrase", F.coalesce(F.col("n_notes"), F.lit(0)).cast("long").alias("n_notes"),
                    F.coalesce(F.col("n_admissions"), F.lit(0)).cast("long").alias("n_admissions")))
