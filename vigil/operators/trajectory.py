"""Decision trajectories from a per-entity time panel: (state, action,
reward, next state) rows, dose classes, episode ids and scaling.

Every step here is a window over one entity's rows (at most the grid
length), so entities are processed in parallel and no entity's rows move to
the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.operators.rank import exact_quantiles, rank_within


def pack_state(cols: Sequence[str]) -> Column:
    """The state vector as array<double> in the given column order."""
    return F.array(*[F.col(f"`{c}`").cast("double") for c in cols])


def build_transitions(df: DataFrame, episode: str, order: str, state_cols: Sequence[str], action: str,
                      terminal_next: str = "zeros") -> DataFrame:
    """Add state, next_state, next_action, step (0-based) and done.

    ``terminal_next`` is 'zeros' (the last next state is all zeros and the
    last next action 0) or 'self' (the last next state repeats the state,
    and any NULL next value falls back to the current one).
    """
    w = Window.partitionBy(episode).orderBy(order)
    state = pack_state(state_cols)
    staged = df.withColumns({"state": state, "_next_order": F.lead(order).over(w),
                             "step": (F.row_number().over(w) - 1).cast("int")})
    nxt = F.lead("state").over(w)
    done = F.col("_next_order").isNull()
    if terminal_next == "zeros":
        next_state = F.when(done, F.array_repeat(F.lit(0.0), len(state_cols))).otherwise(nxt)
        next_action = F.coalesce(F.lead(action).over(w), F.lit(0))
    elif terminal_next == "self":
        next_state = F.when(done, F.col("state")).otherwise(
            F.zip_with(nxt, F.col("state"), lambda n, s: F.coalesce(n, s)))
        next_action = F.coalesce(F.lead(action).over(w), F.col(action))
    else:
        raise ValueError("terminal_next must be 'zeros' or 'self'")
    return (staged.withColumns({"next_state": next_state, "next_action": next_action.cast("int"),
                                "done": F.when(done, 1).otherwise(0)})
            .drop("_next_order"))


def shape_reward(df: DataFrame, episode: str, order: str, score: str, died: str, step_weight: float = 0.6,
                 terminal: float = 24.0, null_difference_as_zero: bool = False, last_weight: float = 0.0) -> DataFrame:
    """reward = step_weight x (score - next score) on inner steps; on the
    last step -terminal if died else +terminal, less last_weight x score (plus the inner term when
    ``null_difference_as_zero`` adds a zero difference, as one recipe does)."""
    w = Window.partitionBy(episode).orderBy(order)
    diff = F.lit(step_weight) * (F.col(score) - F.lead(score).over(w))
    last = F.lead(order).over(w).isNull()
    term = F.when(F.col(died) == 1, F.lit(-terminal)).otherwise(F.lit(terminal))
    if last_weight:
        term = term - F.lit(last_weight) * F.coalesce(F.col(score), F.lit(0))
    if null_difference_as_zero:
        reward = F.coalesce(diff, F.lit(0.0)) + F.when(last, term).otherwise(F.lit(0.0))
    else:
        reward = F.when(last, term).otherwise(diff)
    return df.withColumn("reward", reward.cast("double"))


def keep_complete_episodes(df: DataFrame, episode: str, length: int) -> DataFrame:
    """Only episodes with exactly ``length`` rows."""
    n = F.count(F.lit(1)).over(Window.partitionBy(episode))
    return df.withColumn("_n", n).where(F.col("_n") == length).drop("_n")


def episode_index(df: DataFrame, episode: str, out: str = "bloc") -> DataFrame:
    """0-based index of each episode in key order, joined back to its rows.
    The ranking runs over distinct keys with range partitioning, not one
    global window."""
    keys = df.select(episode).distinct()
    ranked = rank_within(keys, [], [episode], "_r").select(episode, (F.col("_r") - 1).cast("long").alias(out))
    return df.join(ranked, episode, "inner")


def nonzero_quantile_level(df: DataFrame, dose: str, out: str) -> DataFrame:
    """0 for NULL or non-positive doses; positive doses get 1 + the number
    of inner quartile edges (of all positive doses, duplicates dropped)
    strictly below them; 1 if all positive doses are equal."""
    pos = df.where(F.col(dose) > 0).select(F.col(dose).alias("_d")).withColumn("_all", F.lit(1))
    q = exact_quantiles(pos, ["_all"], "_d", {"q0": 0.0, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q100": 1.0})
    edges = q.select(F.array_distinct(F.array("q0", "q25", "q50", "q75", "q100")).alias("e")).scalar()
    below = F.lit(0)
    for pos_i in (2, 3, 4):
        inner = (F.size(edges) > pos_i) & (F.element_at(edges, pos_i) < F.col(dose))
        below = below + F.when(inner, F.lit(1)).otherwise(F.lit(0))
    level = F.when(F.coalesce(F.col(dose), F.lit(0.0)) <= 0, F.lit(0)).otherwise(F.lit(1) + below)
    return df.withColumn(out, level.cast("int"))


def fit_scaler(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: mean and population SD (0 -> 1) of each column, NULLs
    ignored, as arrays in column order."""
    means = [F.avg(F.col(f"`{c}`").cast("double")) for c in cols]
    sds = [F.stddev_pop(F.col(f"`{c}`").cast("double")) for c in cols]
    row = train.agg(F.array(*means).alias("mean"), F.array(*sds).alias("_sd"))
    return row.select("mean", F.transform("_sd", lambda s: F.when(s.isNull() | (s == 0), F.lit(1.0))
                                          .otherwise(s)).alias("sd"))


def apply_scaler(df: DataFrame, stats: DataFrame, arrays: Sequence[str]) -> DataFrame:
    """z-score array columns element-wise with the fitted statistics.

    The statistics are one mean and one SD per feature - a vector whose
    size is the number of features, not the data - so they are read once
    and applied as literal arrays."""
    row = stats.first()
    pairs = F.arrays_zip(F.array(*[F.lit(float(m) if m is not None else None).cast("double")
                                   for m in row["mean"]]).alias("m"),
                         F.array(*[F.lit(float(v)) for v in row["sd"]]).alias("s"))
    return df.withColumns({a: F.zip_with(F.col(a), pairs, lambda x, p: (x - p["m"]) / p["s"])
                           for a in arrays})
