"""Integrity report: primary-key, unique, not-null and foreign-key violations.

Each table is scanned once: a row gives one (rule, key) pair per rule, and the
pairs are counted in a single aggregation that combines on the map side. Only
keys that may break a rule go on to be compared with the parent tables. NULL
foreign keys pass."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.sources import schemas
from vigil.sources.tables import as_tables

PARENTS = {"subject_id": ("patients", "subject_id"), "hadm_id": ("admissions", "hadm_id"),
           "icustay_id": ("icustays", "icustay_id")}
ITEM_CHILDREN = ("chartevents", "outputevents", "inputevents_mv", "procedureevents_mv")
#: what a pair means: a key that must be unique, a missing value, or a key that a parent table must hold
UNIQUE, MISSING = "unique", "missing"


def table_rules(table: str, columns: list[str]) -> list[tuple[str, str, str]]:
    """(rule, column, meaning) of a table; for foreign keys the meaning is the parent table."""
    rules = [(f"pk:{table}.row_id", "row_id", UNIQUE)]
    rules += [(f"unique:{table}.{c}", c, UNIQUE) for c in schemas.UNIQUE_KEYS.get(table, [])]
    rules += [(f"notnull:{table}.{c}", c, MISSING) for c in schemas.NOT_NULL.get(table, [])]
    rules += [(f"fk:{table}.{c}", c, parent) for c, (parent, _) in PARENTS.items() if c in columns and parent != table]
    if table in ITEM_CHILDREN:
        rules.append((f"fk:{table}.itemid", "itemid", "d_items"))
    return rules


def check_constraints(spark: SparkSession, source) -> DataFrame:
    """One row per rule with its violation count (zero counts listed)."""
    t = as_tables(spark, source)
    rules, pairs = [], []
    for table in schemas.RAW_TABLES:
        own = table_rules(table, t[table].columns)
        entries = []
        for number, (_, column, meaning) in enumerate(own, len(rules)):
            key = F.lit(None).cast("long") if meaning == MISSING else F.col(column).cast("long")
            pair = F.struct(F.lit(number).alias("rule"), key.alias("key"))
            applies = {UNIQUE: F.lit(True), MISSING: F.col(column).isNull()}.get(meaning, F.col(column).isNotNull())
            entries.append(F.when(applies, pair))
        pairs.append(t[table].select(F.inline(F.array_compact(F.array(*entries)))))
        rules += own
    names = spark.createDataFrame([(i, rule, meaning) for i, (rule, _, meaning) in enumerate(rules)],
                                  "rule int, name string, meaning string")
    counts = (reduce(DataFrame.union, pairs).groupBy("rule", "key").agg(F.count(F.lit(1)).alias("n"))
              .join(F.broadcast(names), "rule")  # as many rows as there are rules
              .where((F.col("meaning") != UNIQUE) | (F.col("n") > 1)))
    parents = reduce(DataFrame.union, (
        t[table].select(F.lit(table).alias("meaning"), F.col(column).cast("long").alias("key"))
        for table, column in (*PARENTS.values(), ("d_items", "itemid"))))
    broken = counts.join(parents, ["meaning", "key"], "left_anti").groupBy("rule").agg(F.sum("n").alias("n"))
    return (names.join(broken, "rule", "left")
            .select(F.col("name").alias("rule"), F.coalesce("n", F.lit(0)).cast("long").alias("violations")))
