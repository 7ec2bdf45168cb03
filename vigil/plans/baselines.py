"""What the learned policy has to beat: the best logged treatment of similar
patients, and the returns of simple policies on held-out episodes.

Steps are grouped by k-means over their standardised states. All that leaves
Spark are tables whose size follows from the number of groups and actions.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.operators.forest import bag_weight
from vigil.operators.qnet import greedy_columns, score_q
from vigil.plans.policy import BASE, D, REPORT_GAMMA, trained_weights, transitions
from vigil.plans.trajectories import _standardised_episodes
from vigil.session import path_exists
from vigil.sources.tables import Tables, as_tables

ACTIONS = 25
CLUSTERS = 100
SEED = 42
#: how many steps with the overall shares of actions are added to each cluster's own
PRIOR_STEPS = 10.0
#: chance that a fixed policy takes its own action; the others share the rest
FIRM = 0.99
RESAMPLES = 1000


def _episodes(t: Tables) -> DataFrame:
    return t.materialize("standardised_episodes", lambda tt: _standardised_episodes(tt, SEED)[0])


def _features(steps: DataFrame) -> DataFrame:
    return steps.withColumn("features", array_to_vector(F.transform("state", lambda x: F.coalesce(x, F.lit(0.0)))))


def _clusters(t: Tables) -> KMeansModel | None:
    """The cluster centres of the training states, kept for new states; None
    without training steps."""
    path = t.stage_path("state_clusters", str(CLUSTERS))
    if not path_exists(t.spark, path + "/data/_SUCCESS"):
        train = _features(_episodes(t).where("split = 'train'")).select("features")
        if train.isEmpty():
            return None
        # the row solver also takes fewer distinct states than clusters
        KMeans(k=CLUSTERS, seed=SEED, solver="row").fit(train).write().overwrite().save(path)
    return KMeansModel.load(path)


def assign_clusters(t: Tables, steps: DataFrame) -> DataFrame:
    """Each step with the number of its nearest centre, as ``cluster``."""
    model = _clusters(t)
    if model is None:
        return steps.withColumn("cluster", F.lit(0))
    return model.setPredictionCol("cluster").transform(_features(steps)).drop("features")


def _train_steps(t: Tables) -> DataFrame:
    return assign_clusters(t, _episodes(t).where("split = 'train'")).select(
        "icustay_id", "step", "cluster", "action", "reward")


def logged_values(steps: list, moves: list, gamma: float) -> list[tuple]:
    """Best and usual treatment of each cluster, solved exactly.

    ``steps`` holds (cluster, action, n, mean reward), ``moves`` (cluster, action,
    next cluster, n). Returns (cluster, n, best action, its value, most frequent
    action, value of acting as logged). Only logged actions are considered.
    """
    place = {c: i for i, c in enumerate(sorted({row[0] for row in steps}))}
    size = len(place)
    count, reward = np.zeros((size, ACTIONS)), np.zeros((size, ACTIONS))
    chance = np.zeros((size, ACTIONS, size))
    for cluster, action, n, mean in steps:
        count[place[cluster], action], reward[place[cluster], action] = n, mean or 0.0
    for cluster, action, following, n in moves:
        chance[place[cluster], action, place[following]] = n / count[place[cluster], action]
    rows = np.arange(size)

    def value(shares: np.ndarray) -> np.ndarray:
        follow = np.einsum("ca,can->cn", shares, chance)
        return np.linalg.solve(np.eye(size) - gamma * follow, (shares * reward).sum(axis=1))

    # each improvement of the policy raises its value, so this ends at the best one
    chosen = count.argmax(axis=1)
    while True:
        best = value(np.eye(ACTIONS)[chosen])
        options = np.where(count > 0, reward + gamma * chance @ best, -np.inf)
        better = options.max(axis=1) > options[rows, chosen] + 1e-9
        if not better.any():
            break
        chosen = np.where(better, options.argmax(axis=1), chosen)
    action = (options >= options.max(axis=1, keepdims=True) - 1e-9).argmax(axis=1)
    usual = value(count / count.sum(axis=1, keepdims=True)) if size else best
    return [(c, int(count[i].sum()), int(action[i]), float(best[i]), int(count[i].argmax()), float(usual[i]))
            for c, i in place.items()]


def tabular_policy(spark: SparkSession, source, gamma: float = REPORT_GAMMA) -> DataFrame:
    """The best logged treatment for each group of similar patient states.

    Training states form up to 100 k-means clusters. In a cluster, an action earns
    its mean logged reward and leads on as often as logged; ``value`` is the highest
    expected return from there and ``action`` the choice that reaches it, beside the
    clinicians' most frequent action and the return of acting as they did. Where
    improving steps lead back to their own cluster, a value can exceed the return
    of any 20-step episode. The clusters of the steps and the centres are written below the shared folder."""
    t = as_tables(spark, source)
    steps = t.materialize("train_step_clusters", _train_steps)
    taken = steps.groupBy("cluster", "action").agg(F.count(F.lit(1)), F.avg("reward"))
    following = F.lead("cluster").over(Window.partitionBy("icustay_id").orderBy("step"))
    moves = (steps.withColumn("following", following).where("following is not null")
             .groupBy("cluster", "action", "following").count())
    # at most clusters x actions and clusters x actions x clusters rows, however many steps there are
    rows = logged_values([tuple(r) for r in taken.collect()], [tuple(r) for r in moves.collect()], gamma)
    return spark.createDataFrame(rows, "cluster int, n_steps long, action int, value double, clinician_action int, "
                                       "clinician_value double")


def behaviour(steps: DataFrame) -> DataFrame:
    """(cluster, action, chance): how likely clinicians take each action in each
    cluster of the training steps, never 0. Clusters with few steps lean on the
    shares over all steps, which count each action once more than logged."""
    spark = steps.sparkSession
    every = spark.range(ACTIONS).select(F.col("id").cast("int").alias("action"))
    n = steps.select(F.count(F.lit(1))).scalar()
    overall = (every.join(steps.groupBy("action").agg(F.count(F.lit(1)).alias("n")), "action", "left")
               .select("action", ((F.coalesce("n", F.lit(0)) + 1) / (n + ACTIONS)).alias("share")))
    own = steps.groupBy("cluster", "action").agg(F.count(F.lit(1)).alias("n"))
    # the last cluster, -1, stands for those without training steps
    sizes = steps.groupBy("cluster").agg(F.count(F.lit(1)).alias("total")).union(spark.range(1).selectExpr("-1", "0L"))
    grid = sizes.withColumn("action", F.explode(F.sequence(F.lit(0), F.lit(ACTIONS - 1))))
    return (grid.join(overall, "action").join(own, ["cluster", "action"], "left")
            .select("cluster", "action", ((F.coalesce("n", F.lit(0)) + PRIOR_STEPS * F.col("share"))
                                          / (F.col("total") + PRIOR_STEPS)).alias("chance")))


def weighted_returns(episodes: DataFrame, policies: list[str], resamples: int = RESAMPLES, seed: int = SEED) -> DataFrame:
    """Value of each policy from (icustay_id, policy, log_weight, ret) rows, one per
    episode and policy: the weighted mean return, a 95 % interval from resampled
    episodes, and the number of equally weighted episodes that would tell as much.

    A resample takes an episode as often as a Poisson count drawn from its id says,
    so every task draws alike. Each episode becomes ``resamples`` rows, so the few
    and small episodes are first dealt to all tasks."""
    spark = episodes.sparkSession
    top = episodes.groupBy("policy").agg(F.max("log_weight").alias("top"))
    rows = episodes.join(F.broadcast(top), "policy").withColumn("w", F.exp(F.col("log_weight") - F.col("top")))
    value = F.try_divide(F.sum(F.col("w") * F.col("ret")), F.sum("w"))
    whole = rows.groupBy("policy").agg(F.count(F.lit(1)).alias("n_episodes"), value.alias("value"),
                                       (F.pow(F.sum("w"), 2) / F.sum(F.col("w") * F.col("w"))).alias("effective_n"))
    # one draw serves all policies of an episode
    draws = (rows.groupBy("icustay_id").agg(F.collect_list(F.struct("policy", "w", "ret")).alias("own"))
             .repartition(spark.sparkContext.defaultParallelism, "icustay_id")
             .withColumn("resample", F.explode(F.sequence(F.lit(1), F.lit(resamples))))
             .withColumn("times", bag_weight(["icustay_id", "resample"], 0, seed)).where("times > 0")
             .select("resample", "times", F.inline("own")).withColumn("w", F.col("w") * F.col("times")).where("w > 0")
             .groupBy("policy", "resample").agg(value.alias("value")))
    spread = draws.groupBy("policy").agg(F.percentile("value", F.array(F.lit(0.025), F.lit(0.975))).alias("ci"))
    every = spark.createDataFrame([(p,) for p in policies], "policy string")
    return (every.join(whole, "policy", "left").join(spread, "policy", "left").fillna(0, ["n_episodes"])
            .select("policy", "n_episodes", "value", F.get("ci", F.lit(0)).alias("ci_low"),
                    F.get("ci", F.lit(1)).alias("ci_high"), "effective_n"))


def off_policy_value(spark: SparkSession, source, epochs: int = 100, gamma: float = REPORT_GAMMA) -> DataFrame:
    """Return that the learned policy would earn on held-out episodes, beside
    clinicians, no treatment and random choice.

    Each episode's logged return counts by how much likelier the policy makes its
    actions than clinicians do in similar states (weighted importance sampling with
    weights that add up to 1). The network has seen none of these episodes."""
    t = as_tables(spark, source)
    test = assign_clusters(t, _episodes(t).where("split = 'test'").select("icustay_id", "step", "state", "action", "reward"))
    chances = behaviour(t.materialize("train_step_clusters", _train_steps))
    known = chances.select("cluster").distinct().withColumn("known", F.col("cluster"))
    agent = (score_q(transitions(t).select("icustay_id", "step", "state", "action")
                     .join(test.select("icustay_id").distinct(), "icustay_id", "left_semi"),
                     trained_weights(t, BASE.name, epochs), D)
             .select("icustay_id", "step", greedy_columns()["agent_action"].alias("agent_action")))
    steps = (test.join(known, "cluster", "left").withColumn("cluster", F.coalesce("known", F.lit(-1)))
             .join(chances, ["cluster", "action"]).join(agent, ["icustay_id", "step"]))

    def firm(own: Column) -> Column:
        return F.when(F.col("action") == own, FIRM).otherwise((1 - FIRM) / (ACTIONS - 1))

    policies = {"clinician": F.col("chance"), "agent": firm(F.col("agent_action")), "no_treatment": firm(F.lit(0)),
                "random": F.lit(1 / ACTIONS)}
    ratio = {name: F.sum(F.log(chance / F.col("chance"))) for name, chance in policies.items()}
    episodes = steps.groupBy("icustay_id").agg(
        F.sum(F.col("reward") * F.pow(F.lit(gamma), F.col("step"))).alias("ret"),
        F.array(*[F.struct(F.lit(name).alias("policy"), total.alias("log_weight")) for name, total in ratio.items()])
        .alias("weights"))
    return weighted_returns(episodes.select("icustay_id", "ret", F.inline("weights")), list(policies))
