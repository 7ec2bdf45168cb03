"""Runs of a rate over time, joined into continuous courses."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.time import MICROS_PER_HOUR, epoch_micros, from_epoch_micros

DAY = 24 * MICROS_PER_HOUR


def _stretches(runs: pd.DataFrame) -> pd.DataFrame:
    """The uninterrupted stretches of the runs, with the time and the rate x time
    that have a known rate."""
    edges = np.unique(np.concatenate([runs["_from"], runs["_to"]]))
    rate = np.full(len(edges) - 1, -1.0)  # nothing runs
    runs = runs.sort_values("rate", na_position="first")
    places = np.searchsorted(edges, runs[["_from", "_to"]].to_numpy())
    for (first, last), value in zip(places, runs["rate"].to_numpy(float)):
        rate[first:last] = value  # the larger rates come later and stay
    spans = pd.DataFrame({"_from": edges[:-1], "_to": edges[1:], "rate": rate})[rate != -1.0]
    spans["known"] = (spans["_to"] - spans["_from"]).where(spans["rate"].notna(), 0)
    spans["amount"] = (spans["rate"] * spans["known"]).fillna(0.0)
    number = (spans["_from"] != spans["_to"].shift()).cumsum()
    return spans.groupby(number).agg({"_from": "min", "_to": "max", "rate": "max", "known": "sum", "amount": "sum"})


def _stretches_by_day(rows: pa.Table) -> pa.Table:
    """The stretches of whole days, each beginning with a row marked in the last column.

    All days are computed together: they are laid one after another on one time
    line, with a day's gap between them, and their stretches moved back."""
    first = np.flatnonzero(rows.column("_first").to_numpy())
    place = np.repeat(np.arange(len(first)), np.diff([*first, len(rows)]))
    shift = 2 * DAY * np.arange(len(first)) - DAY * rows.column("_day").to_numpy()[first]
    out = _stretches(pd.DataFrame({"_from": rows.column("_from").to_numpy() + shift[place],
                                   "_to": rows.column("_to").to_numpy() + shift[place],
                                   "rate": rows.column("rate").to_numpy()}))
    place = out["_from"].to_numpy() // (2 * DAY)
    out["_from"], out["_to"] = out["_from"] - shift[place], out["_to"] - shift[place]
    found = pa.Table.from_pandas(out, preserve_index=False)
    keys = rows.drop_columns(["_day", "_from", "_to", "rate", "_first"]).take(first[place])
    return pa.Table.from_arrays([*keys.columns, *found.columns], names=[*keys.column_names, *found.column_names])


def _whole_days(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of sorted rows; a day that a batch cuts is kept for the next one."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        first = np.flatnonzero(batch.column("_first").to_numpy(zero_copy_only=False))
        if len(first):
            held.append(batch.slice(0, first[-1]))
            if sum(map(len, held)):
                yield from _stretches_by_day(pa.Table.from_batches(held)).to_batches()
            held = [batch.slice(first[-1])]
        else:
            held.append(batch)
    if sum(map(len, held)):
        yield from _stretches_by_day(pa.Table.from_batches(held)).to_batches()


def join_courses(runs: DataFrame, keys: Sequence[str], start: str, end: str, rate: str) -> DataFrame:
    """Join runs of the same keys that overlap or touch into courses.

    Where runs overlap, the largest rate holds; a NULL rate is unknown, but its
    run counts. Returns keys, course (from 1 by time), start, end, rate_max and
    the time-weighted rate_mean over the times with a known rate. Runs that don't
    end after their start are left out.

    Runs are cut at midnight and each day of a key is a group of its own, so a
    busy key is spread over many tasks, which compute many days at a time; copies
    of a run count once.
    """
    day = F.explode(F.sequence(F.floor(F.col("_from") / F.lit(DAY)), F.floor((F.col("_to") - 1) / F.lit(DAY))))
    pieces = (runs.where(F.col(start) < F.col(end)).groupBy(*keys, epoch_micros(start).alias("_from"),
                                                            epoch_micros(end).alias("_to"))
              .agg(F.max(F.col(rate).cast("double")).alias("rate")).withColumn("_day", day)
              .withColumns({"_from": F.greatest("_from", F.col("_day") * DAY),
                            "_to": F.least("_to", (F.col("_day") + 1) * DAY)}))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in runs.select(*keys).schema]
    in_day = Window.partitionBy(*keys, "_day").orderBy("_from", "_to")
    stretches = (pieces.select(*keys, "_day", "_from", "_to", "rate", (F.row_number().over(in_day) == 1).alias("_first"))
                 .mapInArrow(_whole_days, ", ".join([*fields, "_from long, _to long, rate double, known long, amount double"])))
    order = Window.partitionBy(*keys).orderBy("_from")
    apart = F.when(F.col("_from") == F.lag("_to").over(order), 0).otherwise(1)
    return (stretches.withColumn("_new", apart).withColumn("course", F.sum("_new").over(order).cast("int"))
            .groupBy(*keys, "course")
            .agg(from_epoch_micros(F.min("_from")).alias(start), from_epoch_micros(F.max("_to")).alias(end),
                 F.max(F.when(F.col("known") > 0, F.col("rate"))).alias("rate_max"),
                 F.try_divide(F.sum("amount"), F.sum("known")).alias("rate_mean")))
