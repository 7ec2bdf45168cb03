"""Connected components of a graph of links, computed with joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.sources.scratch import Scratch


def _pull(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link every node's neighbours to the smallest node around it.

    ``links`` holds each link once as (high, low). Both ways, a node hands the
    smallest neighbour to its larger ones (large star); one way, to all its
    smaller ones and to itself (small star).
    """
    seen = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    if both_ways:
        seen = seen.union(links.select("low", "high"))
    least = seen.groupBy("node").agg(F.min("other").alias("least"))
    if both_ways:
        moved = (seen.join(least, "node").where("other > node")
                 .select(F.col("other").alias("high"), F.least("node", "least").alias("low")))
    else:
        moved = (seen.join(least, "node").where("other <> least")
                 .select(F.col("other").alias("high"), F.col("least").alias("low"))
                 .union(least.select("node", "least")))
    return moved.distinct()


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest reachable node of every linked node: (node, component).

    ``links`` has two long columns; direction, repeats, self-links and nulls do
    not matter. Nodes that are the smallest of their component, or have no
    link, are not listed. Alternates large-star and small-star steps, which
    turn every component into a star around its smallest node after a number
    of steps logarithmic in its size. A node with very many links is split
    over tasks by the joins; no component is ever gathered in one place.
    """
    a, b = links.columns
    current = scratch.write(
        links.where(f"{a} <> {b}").select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(),
        "links-0")
    mark = None
    for step in range(1, 100):
        digest = current.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if digest == mark:
            return current.select(F.col("high").alias("node"), F.col("low").alias("component"))
        mark = digest
        following = scratch.write(_pull(_pull(current, True), False), f"links-{step}")
        scratch.drop(f"links-{step - 1}")
        current = following
    raise RuntimeError("components did not settle")
