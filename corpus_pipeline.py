"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before has kept and returns
documents with the same columns; the last one returns the packed pieces. A
stage is written before the next reads it, so a lost executor never repeats
more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import packing, secrets, simhash, toxicity
from vigil.llm.queries import TOXIC_FROM, read, tokenizer_file, toxicity_model
from vigil.sources.scratch import Scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold; the model learns from the folder's labels."""
    model = toxicity_model(docs, read(spark, sf_dir, "labels"))
    return docs.where(toxicity.score(F.col("text"), model) < TOXIC_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row, the one with the smallest id, of each group of near copies.

    Rows may share an id or have none, so each gets a key of its own, which is
    written with it: computed again, it could differ.
    """
    whole = F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row")  # no name can clash with the key
    rows = Scratch(spark, "rows").write(docs.select(whole, F.monotonically_increasing_id().alias("place")), "rows")
    key = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), "row.doc_id", "place")
    groups = simhash.near_duplicates(rows.select(key.alias("doc_id"), "row.text"), shingle_words=3, max_bits=2)
    copies = groups.where("doc_id.place <> component_id.place").select("doc_id.place")
    return rows.join(copies, "place", "left_anti").select("row.*")


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by their kind."""
    return secrets.mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their token ids and places in sequences of 1024 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scan", mask_credentials),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    scratch = Scratch(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.write(stage(spark, docs, sf_dir), name)
    return docs
