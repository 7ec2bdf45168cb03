"""Offline reinforcement-learning datasets from the sepsis feature panel.

Two recipes are offered:

* B (default): input-volume fluid classes and maximum-vasopressor classes,
  action = 5 x fluid + vasopressor, SOFA-difference reward with a terminal
  +-24 by 90-day mortality, complete 20-step episodes only, zero next
  state at the end, 80/10/10 split of whole episodes.
* C: output-volume and summed-vasopressor classes by non-zero quartiles,
  action = fluid + 5 x vasopressor, next state falls back to the current
  one, 80/20 split of whole episodes, states z-scored with training
  statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.numeric import bin_fixed
from vigil.operators.trajectory import (apply_scaler, build_transitions, episode_index, fit_scaler,
                                        keep_complete_episodes, nonzero_quantile_level, shape_reward)
from vigil.plans import concepts as C
from vigil.plans.panel import PANEL_COLUMNS, panel
from vigil.operators.rank import hash_order, rank_level, rank_within
from vigil.plans.splits import split_by_entity, split_stratified
from vigil.plans.treatments import _vasopressor_rates, encode_action, max_rate, sum_rate
from vigil.sources.datasets import publish_dataset, read_dataset
from vigil.sources.tables import Tables, as_tables

EPISODE_LENGTH = 20

# State columns of recipe B, in order.
STATE_COLUMNS_B = (
    "Age", "Gender", "race_asian", "race_black", "race_latino", "race_white",
    "race_other", "Weight", "PH", "PaO2", "PaCO2",
    "PaO2/FiO2", "ArterialBE", "HCO3", "FiO2", "HGB", "Chloride", "Calcium",
    "Magnesium", "SGPT", "SGOT", "Temperature", "HR", "RR", "SBP", "DBP",
    "MBP", "ShockIndex", "SpO2", "AL", "BUN", "Creatinine", "Platelet",
    "WBC", "Potassium", "Sodium", "Glucose", "PTT", "PT", "INR", "TB", "CB",
    "TotalInput", "TotalOutput", "4hourlyOutput", "SOFA", "SIRS", "GCS",
)
# Columns never used as recipe C state; the 43-feature set also drops HCO3 and race.
NOT_STATE_C = ("hadm_id", "icustay_id", "subject_id", "bin", "SOFA", "Action", "Reward", "Done",
               "90D_Mortality", "Death")
RACE_COLUMNS = ("race_asian", "race_black", "race_latino", "race_white", "race_other")


def _vaso(t: Tables) -> DataFrame:
    v = t.stage("vasopressor_rates_binned", _vasopressor_rates)
    return v.select(F.col("icustay_id"), F.col("hour_offset").alias("bin"), max_rate().alias("vaso_max"),
                    sum_rate().alias("vaso_total"))


def _episode_steps_b(t: Tables) -> DataFrame:
    p = panel(t).join(_vaso(t), ["icustay_id", "bin"], "left")
    p = p.withColumns({"vaso_max": F.coalesce(F.col("vaso_max"), F.lit(0.0)),
                       "fluid_level": bin_fixed(F.col("TotalInput"), C.FLUID_EDGES),
                       "vaso_level": bin_fixed(F.coalesce(F.col("vaso_max"), F.lit(0.0)), C.VASO_EDGES)})
    p = p.withColumn("action", encode_action(F.col("fluid_level"), F.col("vaso_level")))
    p = build_transitions(p, "icustay_id", "bin", STATE_COLUMNS_B, "action", terminal_next="zeros")
    return shape_reward(p, "icustay_id", "bin", "SOFA", "90D_Mortality")


def episode_transitions(spark: SparkSession, source) -> DataFrame:
    """Per stay and bin: state vector (48 panel features), action (5 x
    fluid class of cumulative input + class of the highest vasopressor
    rate), next state and action (zeros and 0 at the end), reward
    (0.6 x SOFA drop, +-24 at the end by 90-day mortality) and done."""
    t = as_tables(spark, source)
    s = t.stage("episode_steps_b", _episode_steps_b)
    return s.select("icustay_id", "bin", "step", "state", "action", "next_state", "next_action", "reward",
                    "done", F.col("SOFA").alias("sofa"), F.col("90D_Mortality").alias("died"))


def _recipe_b(t: Tables, seed: int = 42) -> DataFrame:
    s = keep_complete_episodes(episode_transitions(t.spark, t), "icustay_id", EPISODE_LENGTH)
    s = episode_index(s, "icustay_id", "bloc")
    split = split_by_entity(s, "icustay_id", seed, test_frac=0.1, val_frac=0.1)
    return s.join(split, "icustay_id", "inner")


def transitions_recipe_b(spark: SparkSession, source, seed: int = 42) -> DataFrame:
    """Training transitions of complete 20-step episodes with a 0-based
    episode index (bloc) and a whole-episode split: 10 % test, 10 %
    validation (both rounded up), the rest train."""
    t = as_tables(spark, source)
    return t.stage(f"transitions_recipe_b_{seed}", lambda tt: _recipe_b(tt, seed))


def state_columns_c(feature_set: int = 45, clean_state: bool = False) -> list[str]:
    """Recipe C state columns: every panel column but ids, bin, score,
    outcome and training columns; set 43 also drops HCO3 and race. By
    default the helper columns vaso_total and next_same_patient stay in the
    state (the default 45-feature set); ``clean_state`` drops them."""
    drop = set(NOT_STATE_C)
    if feature_set == 43:
        drop.update(["HCO3", *RACE_COLUMNS])
    elif feature_set != 45:
        raise ValueError("feature_set must be 43 or 45")
    cols = [c for c in PANEL_COLUMNS if c not in drop]
    if not clean_state:
        cols += ["vaso_total", "next_same_patient"]
    return cols


def _dose_levels_c(t: Tables) -> DataFrame:
    p = panel(t).join(_vaso(t), ["icustay_id", "bin"], "left")
    p = p.withColumn("vaso_total", F.coalesce(F.col("vaso_total"), F.lit(0.0)))
    p = nonzero_quantile_level(p, "4hourlyOutput", "fluid_level")
    p = nonzero_quantile_level(p, "vaso_total", "vaso_level")
    return p.withColumn("action", encode_action(F.col("fluid_level"), F.col("vaso_level"), fluid_major=False))


def _recipe_c(t: Tables, feature_set: int, seed: int, clean_state: bool) -> DataFrame:
    # the quartile edges are global statistics: write the classed panel once
    p = t.materialize("recipe_c_dose_levels", _dose_levels_c)
    cols = state_columns_c(feature_set, clean_state)
    if not clean_state:
        nxt = F.lead("bin").over(Window.partitionBy("icustay_id").orderBy("bin"))
        p = p.withColumn("next_same_patient", F.when(nxt.isNotNull(), 1).otherwise(0))
    p = build_transitions(p, "icustay_id", "bin", cols, "action", terminal_next="self")
    # death is the negative terminal reward; a missing SOFA difference counts 0
    p = shape_reward(p, "icustay_id", "bin", "SOFA", "90D_Mortality", null_difference_as_zero=True)
    split = split_by_entity(p, "icustay_id", seed, test_frac=0.2, val_frac=0.0, round_test="nearest")
    p = p.join(split, "icustay_id", "inner")
    stats = fit_scaler(p.where(F.col("split") == "train"), cols)
    p = apply_scaler(p, stats, ["state", "next_state"])
    return p.select("icustay_id", "bin", "step", "split", "state", "action", "reward", "next_state", "done",
                    F.col("90D_Mortality").alias("died"))


def transitions_recipe_c(spark: SparkSession, source, feature_set: int = 45, seed: int = 42,
                         clean_state: bool = False) -> DataFrame:
    """Recipe C training set: quartile dose classes of output volume and
    summed vasopressor rate, z-scored states (training mean and population
    SD, NULLs kept) and an 80/20 whole-episode split."""
    t = as_tables(spark, source)
    return t.stage(f"recipe_c_{feature_set}_{seed}_{clean_state}",
                   lambda tt: _recipe_c(tt, feature_set, seed, clean_state))


# Columns never used as recipe A state.
NOT_STATE_A = ("hadm_id", "icustay_id", "subject_id", "HCO3", *RACE_COLUMNS, "90D_Mortality", "Death")


def _recipe_a(t: Tables, seed: int) -> DataFrame:
    p = panel(t)
    cols = [c for c in PANEL_COLUMNS if c not in NOT_STATE_A]
    # missing features take the whole-table column mean (one aggregate row)
    means = p.agg(*[F.avg(F.col(f"`{c}`").cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    p = p.withColumns({c: F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(means[f"m{i}"]))
                       for i, c in enumerate(cols)})
    ranked = rank_within(p, [], ["TotalInput", "icustay_id", "bin"], "_r")
    n = p.select(F.count(F.lit(1))).scalar()
    p = ranked.withColumn("action", rank_level(F.col("_r"), n, 5)).drop("_r")
    p = build_transitions(p, "icustay_id", "bin", cols, "action", terminal_next="self")
    p = p.withColumns({"reward": F.when(F.col("90D_Mortality") == 1, -24.0).otherwise(24.0),
                       "_row": F.concat_ws(":", F.col("icustay_id").cast("string"), F.col("bin").cast("string"))})
    split = split_stratified(p.select("_row", F.col("90D_Mortality").alias("_y")), "_row", "_y", seed)
    p = p.join(split.select("_row", "split"), "_row", "inner")
    stats = fit_scaler(p.where(F.col("split") == "train"), cols)
    p = apply_scaler(p, stats, ["state", "next_state"])
    return p.select("icustay_id", "bin", "split", "state", "action", "reward", "next_state", "done",
                    F.col("90D_Mortality").alias("died"))


def transitions_recipe_a(spark: SparkSession, source, seed: int = 42) -> DataFrame:
    """Recipe A: rows (not episodes) split 70/15/15 keeping the death share,
    missing features filled with column means, fluid class = equal-frequency
    quintile of cumulative input by rank (no vasopressor class), reward +-24
    on every row by 90-day mortality, next state taken within the same stay
    (the stay's last row repeats itself), states z-scored with training
    statistics."""
    t = as_tables(spark, source)
    return t.stage(f"recipe_a_{seed}", lambda tt: _recipe_a(tt, seed))


def _standardised_episodes(t: Tables, seed: int) -> tuple[DataFrame, DataFrame]:
    """Recipe B steps with 'train', 'val' and 'test' episodes and z-scored
    states, and the mean and SD of each feature in the training steps."""
    steps = transitions_recipe_b(t.spark, t).drop("split")
    stays = steps.select("icustay_id").distinct().withColumn("_h", hash_order(seed, "icustay_id"))
    n = stays.select(F.count(F.lit(1))).scalar()
    held_out, place = F.ceil(n / 5), F.col("_r")
    split = F.when(place <= F.ceil(held_out / 2), "test").when(place <= held_out, "val").otherwise("train")
    rows = steps.join(rank_within(stays, [], ["_h", "icustay_id"], "_r").select("icustay_id", split.alias("split")),
                      "icustay_id")
    flat = rows.where("split = 'train'").select(*(F.get("state", F.lit(i)).alias(c) for i, c in enumerate(STATE_COLUMNS_B)))
    stats = fit_scaler(flat, STATE_COLUMNS_B)
    scaler = (stats.select(F.posexplode(F.arrays_zip("mean", "sd")).alias("place", "v"))
              .select("place", F.element_at(F.array(*map(F.lit, STATE_COLUMNS_B)), F.col("place") + 1).alias("feature"),
                      "v.mean", "v.sd"))
    return apply_scaler(rows, stats, ["state", "next_state"]), scaler


def publish_training_set(spark: SparkSession, source, output: str | None = None, seed: int = 42) -> DataFrame:
    """Publish the standardised episodes of recipe B as a new dataset version
    and profile what was published, per split and feature.

    A fifth of the episodes is held out, half of it (rounded up) as 'test' and
    the rest as 'val'. Earlier versions stay readable, see
    ``vigil.sources.datasets``."""
    t = as_tables(spark, source)
    path = output or t.stage_path("training_set", str(seed))
    rows, scaler = _standardised_episodes(t, seed)
    version = publish_dataset(rows, scaler, path, list(STATE_COLUMNS_B), seed)
    published = read_dataset(spark, path, version=version)
    sizes = published.groupBy("split").agg(F.count_distinct("icustay_id").alias("n_episodes"),
                                           F.count(F.lit(1)).alias("n_steps"))
    values = (published.select("split", F.posexplode("state").alias("place", "value")).groupBy("split", "place")
              .agg(F.count("value").alias("n_values"), F.avg("value").alias("mean"), F.stddev_pop("value").alias("sd")))
    every = spark.createDataFrame([(split, i, name) for split in ("train", "val", "test")
                                   for i, name in enumerate(STATE_COLUMNS_B)], "split string, place int, feature string")
    return (every.join(sizes, "split", "left").join(values, ["split", "place"], "left")
            .fillna(0, ["n_episodes", "n_steps", "n_values"])
            .select("split", "feature", "n_episodes", "n_steps", "n_values", "mean", "sd"))
