"""Ingestion, constraint checks, typed CSV reading and the vital-sign stream."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.compare import duck
from vigil.plans import concepts as C
from vigil.sources import constraints, ingest, schemas
from vigil.sources.tables import Tables
from vigil.streaming import vital_bins


def test_ingest_counts_and_rerun(spark, odd, tmp_path):
    out = str(tmp_path / "ingest")
    first = {r["table_name"]: r for r in ingest.ingest_raw_tables(spark, odd, out).collect()}
    con = duck(odd)
    for name, r in first.items():
        if os.path.exists(os.path.join(odd, f"{name}.parquet")):
            assert r["rows_in"] == con.execute(f"SELECT count(*) FROM {name}").fetchone()[0]
        assert r["rows_in"] == r["rows_bad"] + r["rows_written"]
    again = {r["table_name"]: tuple(r) for r in ingest.ingest_raw_tables(spark, odd, out).collect()}
    assert again == {k: tuple(v) for k, v in first.items()}
    typed = spark.read.parquet(os.path.join(out, "tables", "chartevents"))
    assert typed.count() == first["chartevents"]["rows_written"]


def test_primary_key_rule_matches_sql(spark, odd):
    got = {r["rule"]: r["violations"] for r in constraints.check_constraints(spark, odd).collect()}
    want = duck(odd).execute("""
        SELECT count(*) FROM chartevents
        WHERE row_id IN (SELECT row_id FROM chartevents GROUP BY row_id HAVING count(*) > 1)""").fetchone()[0]
    assert got["pk:chartevents.row_id"] == want
    orphans = duck(odd).execute("""
        SELECT count(*) FROM chartevents c WHERE c.icustay_id IS NOT NULL
          AND c.icustay_id NOT IN (SELECT icustay_id FROM icustays)""").fetchone()[0]
    assert got["fk:chartevents.icustay_id"] == orphans


def test_read_typed_csv_quarantines_bad_values(spark, tmp_path):
    path = tmp_path / "d_items.csv"
    # rows made up for the test: a non-numeric id, a missing required source, a quoted comma
    path.write_text('row_id,itemid,label,abbreviation,dbsource,linksto,category,unitname,param_type,conceptid\n'
                    '1,211,"Heart Rate, bpm",HR,carevue,chartevents,,bpm,Numeric,\n'
                    '2,abc,Bad,B,carevue,chartevents,,,Numeric,\n'
                    '3,212,Missing source,M,,chartevents,,,Numeric,\n')
    rows = {r["row_id"]: r for r in ingest.read_typed_csv(spark, str(path), "d_items").collect()}
    assert rows[1]["label"] == "Heart Rate, bpm" and rows[1]["_reasons"] == [] and rows[1]["category"] is None
    assert "type:itemid" in rows[2]["_reasons"]
    assert "notnull:dbsource" in rows[3]["_reasons"]


def test_stream_equals_batch(spark, sf001, tmp_path):
    got = vital_bins.stream_vital_bins(spark, sf001, output=str(tmp_path / "table"),
                                       checkpoint=str(tmp_path / "ck")).toPandas()
    t = Tables(spark, sf001)
    rules = [k for k in C.VITALS if k.name in ("hr", "sbp", "dbp", "mbp", "rr", "spo2")]
    ce = t["chartevents"].dropDuplicates(["row_id"]).where(
        (F.col("error").isNull() | (F.col("error") == 0)) & F.col("valuenum").isNotNull()
        & F.col("icustay_id").isNotNull())
    concept = None
    for k in rules:
        hit = F.col("itemid").isin(list(k.codes)) & k.valid(F.col("valuenum"))
        concept = F.when(hit, k.name) if concept is None else concept.when(hit, k.name)
    want = (ce.withColumn("concept", concept).where(F.col("concept").isNotNull())
            .groupBy("icustay_id", "concept", F.date_trunc("hour", "charttime").cast("timestamp_ntz").alias("hour"))
            .agg(F.count("*").alias("n"), F.avg("valuenum").alias("mean")).toPandas())
    key = ["icustay_id", "concept", "hour"]
    g = got.sort_values(key).reset_index(drop=True)
    w = want.sort_values(key).reset_index(drop=True)
    assert len(g) == len(w)
    assert (g["n"].to_numpy() == w["n"].to_numpy()).all()
    assert abs(g["mean"] - w["mean"]).max() < 1e-9
    # a rerun on the same checkpoint finds nothing new and counts nothing twice
    again = vital_bins.stream_vital_bins(spark, sf001, output=str(tmp_path / "table"),
                                         checkpoint=str(tmp_path / "ck")).toPandas()
    assert again.sort_values(key)["n"].tolist() == g["n"].tolist()


def test_constraints_scan_each_table_once(spark, sf001):
    plan = constraints.check_constraints(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == len(schemas.RAW_TABLES) + 4  # and the four parent tables for their keys
