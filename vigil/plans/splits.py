"""Repeatable train / validation / test splits of whole stays or admissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.rank import hash_order, rank_within
from vigil.plans.cohort import _infection_onset
from vigil.sources.tables import as_tables


def split_by_entity(df: DataFrame, key: str, seed: int, test_frac: float = 0.1,
                    val_frac: float = 0.1, round_test: str = "up") -> DataFrame:
    """Whole entities to 'test' (test_frac x n, rounded up, or to nearest
    with ``round_test='nearest'``), 'val' (ceil of val_frac x n, from the
    rest) and 'train'. Entities are ordered by
    md5(seed:key), so the assignment depends only on seed and key and a new
    entity shifts the others by at most one place."""
    ents = df.select(key).distinct()
    ranked = rank_within(ents.withColumn("_h", hash_order(seed, key)), [], ["_h", key], "_r")
    n = ents.agg(F.count(F.lit(1))).scalar()
    n_test = F.ceil(n * F.lit(test_frac)) if round_test == "up" else F.round(n * F.lit(test_frac))
    n_val = F.least(F.ceil(n * F.lit(val_frac)), F.greatest(n - n_test, F.lit(0)))
    split = (F.when(F.col("_r") <= n_test, "test").when(F.col("_r") <= n_test + n_val, "val")
             .otherwise("train"))
    return ranked.select(key, split.alias("split"))


def split_by_stay(spark: SparkSession, source, seed: int = 42) -> DataFrame:
    """Onset stays to train / val / test with exact sizes (10 % test, 10 %
    validation, rounded up)."""
    t = as_tables(spark, source)
    onset = t.stage("infection_onset", _infection_onset)
    return split_by_entity(onset, "icustay_id", seed)


def split_stratified(df: DataFrame, key: str, label: str, seed: int, test_frac: float = 0.15,
                     val_frac: float = 0.15) -> DataFrame:
    """Row split keeping class shares: within each label class of size m,
    'test' and 'val' get round(frac x m) rows each (half away from zero),
    chosen by md5(seed:key) order."""
    ranked = rank_within(df.select(key, label).withColumn("_h", hash_order(seed, key)), [label],
                         ["_h", key], "_r")
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_m"))
    ranked = ranked.join(sizes, label, "inner")
    # round half away from zero of frac x m, on integers (frac given in percent steps)
    def part(frac):
        pct = int(round(frac * 100))
        return F.floor((F.col("_m") * pct + 50) / 100)
    n_test, n_val = part(test_frac), part(val_frac)
    split = (F.when(F.col("_r") <= n_test, "test").when(F.col("_r") <= n_test + n_val, "val")
             .otherwise("train"))
    return ranked.select(key, label, split.alias("split"))


def stratified_split(spark: SparkSession, source, seed: int = 42) -> DataFrame:
    """Admissions 70/15/15 with the in-hospital death share kept per split."""
    t = as_tables(spark, source)
    adm = t["admissions"].select("hadm_id", F.col("hospital_expire_flag").cast("int"))
    return split_stratified(adm, "hadm_id", "hospital_expire_flag", seed)
