"""Offline policy learning and evaluation on the recipe-B transitions.

Scoring, targets and evaluation are DataFrame jobs (array expressions and
Arrow-batched NumPy); training keeps only weight-sized vectors on the
driver. Trained weights are written below the shared folder so a later
evaluation (or a rerun) reads them instead of training again.
"""

from __future__ import annotations

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.operators.aggregate import box_stats
from vigil.operators.qnet import (TrainConfig, fit_q, greedy_columns, history_frame, score_q,
                                  target_name)
from vigil.plans.trajectories import STATE_COLUMNS_B, _recipe_b
from vigil.sources.io import read_loss_log, write_loss_log
from vigil.sources.tables import Tables, as_tables

D = len(STATE_COLUMNS_B)
# Final-model settings and the one-at-a-time sweep around them.
BASE = TrainConfig("base", gamma=0.99, lr=1e-5, seed=42, tau=0.005)
SWEEP = (BASE, TrainConfig("gamma_0.95", gamma=0.95, lr=1e-5, seed=42, tau=0.005),
         TrainConfig("lr_5e-5", gamma=0.99, lr=5e-5, seed=42, tau=0.005),
         TrainConfig("seed_7", gamma=0.99, lr=1e-5, seed=7, tau=0.005),
         TrainConfig("heads_256", gamma=0.99, lr=1e-5, seed=42, tau=0.005, head=256),
         TrainConfig("squared_loss", gamma=0.99, lr=1e-5, seed=42, tau=0.005, loss="squared"))
# Discount used by the evaluation reports.
REPORT_GAMMA = 0.99
TERMINAL = 24.0


def transitions(t: Tables) -> DataFrame:
    """Recipe-B transitions, written once (training reads them every epoch)."""
    return t.materialize("transitions_recipe_b_42", lambda tt: _recipe_b(tt, 42))


def _weights_path(t: Tables, name: str, epochs: int) -> str:
    return t.stage_path("q_weights", name, str(epochs))


def _exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    try:
        spark.read.format(fmt).load(path).limit(1).count()
        return True
    except AnalysisException:
        return False


def _save(spark: SparkSession, path: str, w: dict) -> None:
    """Weights as a small table: one row per layer with its shape and values."""
    rows = [(k, list(np.asarray(v).shape), np.asarray(v, dtype=float).ravel().tolist()) for k, v in w.items()]
    (spark.createDataFrame(rows, "layer string, shape array<int>, values array<double>")
     .coalesce(1).write.mode("overwrite").parquet(path))


def _load(spark: SparkSession, path: str) -> dict | None:
    if not _exists(spark, path):
        return None
    return {r["layer"]: np.asarray(r["values"], dtype=float).reshape(r["shape"])
            for r in spark.read.parquet(path).collect()}


def _train_base(t: Tables, epochs: int) -> tuple[dict, list]:
    """Fit the base configuration and keep its online and target networks."""
    tr = transitions(t)
    weights, hist = fit_q(tr.where(F.col("split") == "train"), tr.where(F.col("split") == "val"), D,
                          [BASE], epochs)
    for name, w in weights.items():
        _save(t.spark, _weights_path(t, name, epochs), w)
    return weights, hist


def trained_weights(t: Tables, name: str = BASE.name, epochs: int = 100) -> dict:
    """The kept network of that name, trained first if there is none."""
    w = _load(t.spark, _weights_path(t, name, epochs))
    return w if w is not None else _train_base(t, epochs)[0][name]


def score_q_values(spark: SparkSession, source, weights: dict | None = None) -> DataFrame:
    """The 25 action values of each transition's state under the given
    dueling-network weights (by default those that training has kept)."""
    t = as_tables(spark, source)
    w = weights or trained_weights(t)
    tr = transitions(t).select("icustay_id", "step", "split", "state", "action")
    return score_q(tr, w, D)


def greedy_policy(spark: SparkSession, source, weights: dict | None = None) -> DataFrame:
    """Per step under the trained network: best action (first maximum), its value,
    its softmax probability and the value of the logged clinician action."""
    t = as_tables(spark, source)
    q = score_q_values(spark, t, weights)
    return q.select("icustay_id", "step", "split", "action", *[c.alias(k) for k, c in greedy_columns().items()])


def td_targets(spark: SparkSession, source, gamma: float = 0.99, weights: dict | None = None,
               target_weights: dict | None = None, sofa_switch: float = 4.0) -> DataFrame:
    """TD targets per step under both rules: y_max = r + gamma max T(s')
    (1 - done) and y_weighted, which mixes the target values of the online
    and target greedy actions with weights from softmax(T), or takes the
    logged next action's value when SOFA < 4. Without given weights, both
    networks are those that training has kept."""
    t = as_tables(spark, source)
    online = weights or trained_weights(t)
    target = target_weights or weights or trained_weights(t, target_name(BASE.name))
    tr = transitions(t).select("icustay_id", "step", "reward", "done", "next_action", "sofa", "next_state")
    s = score_q(score_q(tr, target, D, "next_state", "t_next"), online, D, "next_state", "q_next")
    tn = F.col("t_next")
    a1 = F.array_position(F.col("q_next"), F.array_max("q_next")) - 1
    a2 = F.array_position(tn, F.array_max(tn)) - 1
    t1, t2 = F.get(tn, a1.cast("int")), F.get(tn, a2.cast("int"))
    w1 = F.lit(1.0) / (F.lit(1.0) + F.exp(t2 - t1))
    mixed = w1 * t1 + (F.lit(1.0) - w1) * t2
    v_w = F.when(F.col("sofa") < sofa_switch, F.get(tn, F.col("next_action"))).otherwise(mixed)
    cont = F.lit(gamma) * (F.lit(1) - F.col("done"))
    return s.select("icustay_id", "step", "reward", "done",
                    (F.col("reward") + cont * F.array_max(tn)).alias("y_max"),
                    (F.col("reward") + cont * v_w).alias("y_weighted"))


def fit_q_network(spark: SparkSession, source, epochs: int = 100) -> DataFrame:
    """Train the offline Q-function on the training episodes (Huber TD loss
    under the max rule, full-batch epochs, gradient norm clipped to 1,
    Adam, soft target updates with tau 0.005), keep the weights with the
    lowest validation loss and return the loss series per epoch."""
    t = as_tables(spark, source)
    _, hist = _train_base(t, epochs)
    hf = history_frame(spark, hist)
    write_loss_log(hf, _log_path(t, epochs))
    return hf


def _log_path(t: Tables, epochs: int) -> str:
    return t.stage_path("q_logs", BASE.name, str(epochs))


def training_loss_series(spark: SparkSession, source, epochs: int = 100) -> DataFrame:
    """The training loss series parsed back from the text log that training
    writes ('Epoch n | Loss: x' per line); trains first if no log exists."""
    t = as_tables(spark, source)
    path = _log_path(t, epochs)
    if not _exists(spark, path, "text"):
        fit_q_network(spark, t, epochs).count()
    return read_loss_log(spark, path)


def run_experiments(spark: SparkSession, source, epochs: int = 100) -> DataFrame:
    """Sweep discount (0.95), learning rate (5e-5), seed (7), heads (a hidden
    layer of 256 units) and loss (squared) one at a time around the base
    settings; all runs train in the same passes. Returns one summary row per run
    (best validation loss, final training loss, held-out agreement with
    clinicians) and writes the loss series beside it."""
    t = as_tables(spark, source)
    tr = transitions(t)
    weights, hist = fit_q(tr.where(F.col("split") == "train"), tr.where(F.col("split") == "val"), D,
                         list(SWEEP), epochs)
    hf = history_frame(spark, hist)
    hf.write.mode("overwrite").parquet(t.stage_path("experiments", str(epochs), "loss_series"))
    test = tr.where(F.col("split") == "test").select("icustay_id", "step", "state", "action")
    rows = None
    for c in SWEEP:
        agree = (score_q(test, weights[c.name], D)
                 .select((F.array_position("q", F.array_max("q")) - 1 == F.col("action")).cast("double").alias("a"))
                 .agg(F.avg("a").alias("test_agreement"))
                 .select(F.lit(c.name).alias("config"), F.lit(c.gamma).alias("gamma"), F.lit(c.lr).alias("lr"),
                         F.lit(c.seed).alias("seed"), "test_agreement"))
        rows = agree if rows is None else rows.unionByName(agree)
    summary = hf.groupBy("config").agg(F.min("val_loss").alias("best_val_loss"),
                                        F.max_by("train_loss", "epoch").alias("final_train_loss"))
    return rows.join(summary, "config", "left")


def _evaluate(t: Tables, epochs: int, last_weight: float = 0.0) -> DataFrame:
    w = trained_weights(t, BASE.name, epochs)
    tr = transitions(t).where(F.col("split") == "test").select(
        "icustay_id", "step", "state", "action", "done", "died",
        (F.col("reward") - last_weight * F.col("done") * F.coalesce("sofa", F.lit(0))).alias("reward"))
    s = score_q(tr, w, D)
    g = greedy_columns()
    return s.select("icustay_id", "step", "died", "reward", g["agent_action"].alias("agent_action"),
                    F.col("action").alias("physician_action"), g["agent_q"].alias("agent_q"),
                    g["physician_q"].alias("physician_q"), g["agent_prob"].alias("agent_prob"))


def evaluate_policy(spark: SparkSession, source, epochs: int = 100, last_weight: float = 0.0) -> DataFrame:
    """Per held-out step: outcome, reward, agent and clinician actions, their
    values under the trained network, and the agent's softmax confidence.
    Episodes are the stays themselves. ``last_weight`` times the last SOFA score
    is taken off an episode's terminal reward."""
    t = as_tables(spark, source)
    return t.stage(f"evaluate_policy_{epochs}_{last_weight}", lambda tt: _evaluate(tt, epochs, last_weight))


def discounted_returns(spark: SparkSession, source, gamma: float = REPORT_GAMMA) -> DataFrame:
    """Per episode: sum of gamma^step x reward from step 0, with its outcome."""
    t = as_tables(spark, source)
    tr = transitions(t)
    return tr.groupBy("icustay_id").agg(
        F.sum(F.col("reward") * F.pow(F.lit(gamma), F.col("step"))).alias("discounted_return"),
        F.max("died").alias("died"), F.count(F.lit(1)).alias("n_steps"))


def returns_by_survival(spark: SparkSession, source, gamma: float = REPORT_GAMMA) -> DataFrame:
    """Discounted returns of episodes that ended in survival (died = 0) and in
    death (died = 1): count, mean, population SD and box-plot statistics."""
    returns = discounted_returns(spark, source, gamma)
    spread = returns.groupBy("died").agg(F.count(F.lit(1)).alias("n_episodes"),
                                         F.avg("discounted_return").alias("mean_return"),
                                         F.stddev_pop("discounted_return").alias("sd_return"))
    return spread.join(box_stats(returns, ["died"], "discounted_return"), "died", "left")


def value_summary(spark: SparkSession, source, epochs: int = 100, gamma: float = REPORT_GAMMA) -> DataFrame:
    """Per held-out episode: the agent's value of the first step beside the
    discounted return; with the mean and population SD of both over
    episodes, and of the clinician's values over all steps."""
    t = as_tables(spark, source)
    ev = evaluate_policy(spark, t, epochs)
    per_ep = ev.groupBy("icustay_id").agg(
        F.min_by("agent_q", "step").alias("agent_value"),
        F.sum(F.col("reward") * F.pow(F.lit(gamma), F.col("step"))).alias("discounted_return"))
    stats = {
        "mean_agent_value": per_ep.select(F.avg("agent_value")).scalar(),
        "sd_agent_value": per_ep.select(F.stddev_pop("agent_value")).scalar(),
        "mean_return": per_ep.select(F.avg("discounted_return")).scalar(),
        "sd_return": per_ep.select(F.stddev_pop("discounted_return")).scalar(),
        "mean_physician_q": ev.select(F.avg("physician_q")).scalar(),
        "sd_physician_q": ev.select(F.stddev_pop("physician_q")).scalar(),
    }
    return per_ep.withColumns(stats)


def action_agreement(spark: SparkSession, source, epochs: int = 100) -> DataFrame:
    """Share of held-out steps where the agent's action equals the
    clinician's, and the mean and population SD of per-episode shares."""
    ev = evaluate_policy(spark, source, epochs)
    same = (F.col("agent_action") == F.col("physician_action")).cast("double")
    per_ep = ev.groupBy("icustay_id").agg(F.avg(same).alias("rate"))
    overall = ev.agg(F.avg(same).alias("overall"), F.count(F.lit(1)).alias("n_steps"))
    return overall.select("overall", "n_steps",
                          per_ep.select(F.avg("rate")).scalar().alias("episode_mean"),
                          per_ep.select(F.stddev_pop("rate")).scalar().alias("episode_sd"),
                          per_ep.select(F.count(F.lit(1))).scalar().alias("n_episodes"))


def expected_return(spark: SparkSession, source) -> DataFrame:
    """Per split: mean reward, rescaled as (r + 24) / 48 when the largest
    absolute reward is at least 20 (terminal rewards dominate), and the
    mean of the plain +-24 outcome of each episode."""
    t = as_tables(spark, source)
    tr = transitions(t)
    agg = tr.groupBy("split").agg(F.avg("reward").alias("mean_reward"),
                                  F.max(F.abs("reward")).alias("max_abs_reward"),
                                  F.avg(F.when(F.col("done") == 1, F.when(F.col("died") == 1, -TERMINAL)
                                               .otherwise(TERMINAL))).alias("outcome_mean"))
    scaled = F.when(F.col("max_abs_reward") >= 20, (F.col("mean_reward") + TERMINAL) / (2 * TERMINAL)) \
        .otherwise(F.col("mean_reward"))
    return agg.select("split", "mean_reward", scaled.alias("expected_return"), "outcome_mean")



def _distribution(df: DataFrame, action: str, source: str) -> DataFrame:
    spark = df.sparkSession
    counts = df.groupBy(F.col(action).alias("action")).agg(F.count(F.lit(1)).alias("count"))
    total = df.select(F.count(F.lit(1))).scalar()
    domain = spark.range(25).select(F.col("id").cast("int").alias("action"))
    d = (domain.join(counts, "action", "left")
         .withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("long"))
         .withColumns({"share": F.try_divide("count", total),
                       "fluid_level": F.floor(F.col("action") / 5).cast("int"),
                       "vaso_level": F.pmod(F.col("action"), F.lit(5)).cast("int")}))
    # these windows run over the 25 domain rows
    return d.select(F.lit(source).alias("source"), "action", "count", "share", "fluid_level", "vaso_level",
                    F.sum("share").over(Window.partitionBy("fluid_level")).alias("fluid_share"),
                    F.sum("share").over(Window.partitionBy("vaso_level")).alias("vaso_share"))


def policy_action_distribution(spark: SparkSession, source, epochs: int = 100) -> DataFrame:
    """Zero-filled counts and shares of the 25 actions over held-out steps,
    for the clinicians' and the agent's actions, with the share of each
    fluid and vasopressor level (the share of an action is the joint share
    of its two levels)."""
    ev = evaluate_policy(spark, source, epochs)
    return (_distribution(ev, "physician_action", "clinician")
            .unionByName(_distribution(ev, "agent_action", "agent")))


def policy_outcome_by_action(spark: SparkSession, source, epochs: int = 100) -> DataFrame:
    """Survival share of held-out steps per action, for the clinicians' and
    the agent's actions; NULL where an action is never chosen."""
    ev = evaluate_policy(spark, source, epochs)
    domain = spark.range(25).select(F.col("id").cast("int").alias("action"))
    out = None
    for col, name in (("physician_action", "clinician"), ("agent_action", "agent")):
        agg = ev.groupBy(F.col(col).alias("action")).agg(F.count(F.lit(1)).alias("n_rows"),
                                                         F.avg(1 - F.col("died")).alias("survival"))
        part = (domain.join(agg, "action", "left")
                .select(F.lit(name).alias("source"), "action",
                        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
                        F.col("survival").cast("double")))
        out = part if out is None else out.unionByName(part)
    return out
