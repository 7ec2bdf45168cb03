"""SimHash near-duplicates found by meet-in-the-middle ball hashing."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.components import connected_components
from vigil.llm.shared import per_text
from vigil.sources.scratch import Scratch

SEED = 42
#: the eight bits of every byte value, lowest first
BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def fingerprint(text: str, shingle_words: int) -> int:
    """The 64-bit SimHash of a text, as a signed integer.

    Words are runs between ASCII white space with A-Z in lower case. A bit is
    set where more than half of the shingles' XXH64 values have it; shorter
    texts form one shingle, and a text without words has fingerprint zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(joined, SEED)]
    else:
        ends = np.cumsum([len(word) + 1 for word in words]) - 1
        starts = np.concatenate(([0], ends[:-shingle_words] + 1))
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[i:j], SEED) for i, j in zip(starts.tolist(), ends[shingle_words - 1:].tolist())]
    planes = np.array(hashes, "<u8").view("u1").reshape(-1, 8)
    counts = np.concatenate([np.bincount(planes[:, i], minlength=256) @ BITS for i in range(8)])
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint) of every document; a null text counts as empty."""
    return per_text(docs, "fingerprint long", lambda: lambda text: (fingerprint(text, shingle_words),))


def close_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``max_bits`` apart.

    Every fingerprint emits all values within half that distance. Two
    fingerprints in reach of each other emit a common value, and whatever
    meets at a value is in reach, so linking each meeting to its smallest
    member loses no connection and makes no pair list. A value gathers at most
    as many distinct fingerprints as one fingerprint emits.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: each side covers half of it")
    masks = [sum(1 << bit for bit in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(64), n)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    meeting = (distinct.select("fingerprint", F.explode(F.array(*map(F.lit, signed))).alias("mask"))
               .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"))
               .withColumn("least", F.min("fingerprint").over(Window.partitionBy("variant"))))
    return (meeting.where("fingerprint <> least")
            .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("least"))) <= max_bits)
            .select("fingerprint", "least").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in few bits.

    Returns one row per input row: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id reachable over links of at most
    ``max_bits`` differing bits, itself included. Documents without words
    share fingerprint zero and are linked like any others. Repeated rows each
    get their row; a null doc_id gets the component of its fingerprint and
    never names one. Columns other than doc_id and text are ignored.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    prints = scratch.write(fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(close_fingerprints(distinct.select("fingerprint"), max_bits), scratch)
    rooted = (distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("component", F.coalesce("component", "fingerprint")))
    least = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(least, "component").select("fingerprint", "component_id")
    return (prints.join(named, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
