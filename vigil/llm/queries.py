"""The corpus operators applied to a folder of tables.

Each function takes (spark, folder) and reads whole tables: documents (doc_id,
text), labels (doc_id, toxic), embeddings (vec_id, embedding) or pages (page_id,
url, html). Tokenizer files lie in the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import (bpe, centroids, embedding_dedup, html_text, packing, pii, secrets, simhash, token_counts,
                       token_files, topk, toxicity, whitening)
from vigil.llm.shared import per_text, per_texts

#: score from which a document counts as toxic
TOXIC_FROM = 0.3


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors linked by a cosine of 0.9 or more."""
    return embedding_dedup.near_duplicates(read(spark, folder, "embeddings"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens."""
    return packing.pack_documents(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                  with_ids=False)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 3-word SimHash fingerprints differ in at most 2 bits."""
    return simhash.near_duplicates(read(spark, folder, "documents"), shingle_words=3, max_bits=2)


def held_out(doc_id: str) -> Column:
    """The quarter of documents whose labels no model sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> tuple[float, dict[str, float]]:
    return toxicity.train(docs, labels.where(~held_out("doc_id")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, and whether its label was held out of training."""
    docs = read(spark, folder, "documents")
    model = toxicity_model(docs, read(spark, folder, "labels"))
    return (docs.select("doc_id", held_out("doc_id").alias("held_out"),
                        toxicity.score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers of every document, disguised ones included."""
    counts = ", ".join(f"n_{kind} long" for kind in pii.KINDS)

    def make():
        find = pii.pii_finder()

        def row(text: str) -> tuple:
            *numbers, plain, spans = find(text)
            return *numbers, hashlib.sha256(plain.encode()).hexdigest(), spans

        return row

    return per_text(read(spark, folder, "documents"), f"{counts}, base_sha256 string, spans string", make)


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written to token files and read back."""
    return token_files.encode_to_files(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded by byte-level BPE ranks and decoded again, as digests."""
    rank_file = tokenizer_file("byte_bpe_multi_50k.tiktoken")

    def make():
        encode, decode = bpe.bpe_encoder(rank_file), bpe.bpe_decoder(rank_file)

        def rows(texts: list[str]) -> list[tuple]:
            return [(len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decode(ids)).hexdigest())
                    for ids in encode(texts)]

        return rows

    return per_texts(read(spark, folder, "documents"), "n_tokens long, ids_sha256 string, decoded_sha256 string", make)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best inner products of every fiftieth vector with all others."""
    vectors = read(spark, folder, "embeddings")
    return topk.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts per kind and all spans as text."""
    found = secrets.find_secrets(read(spark, folder, "documents"))
    kinds = [rule.kind for rule in secrets.RULES]
    name = F.array(*map(F.lit, kinds))
    joined = F.array_join(F.transform("spans", lambda s: F.concat_ws(
        ":", F.element_at(name, s["rule"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")
    counts = [F.size(F.filter("spans", lambda s: s["rule"] == i)).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(kinds)]
    return found.select("doc_id", *counts, F.sha2(joined, 256).alias("base_sha256"), joined.alias("spans"))


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and tokens of every document, under a unigram model estimated from all of them."""
    docs = read(spark, folder, "documents")
    scores = tuple(token_counts.unigram_scores(docs, tokenizer_file("piece_bpe_32k.model")).items())
    return per_text(docs, "n_words long, n_tokens long", lambda: token_counts.unigram_counter(scores))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors along the 16 directions of largest variance, each scaled to variance one."""
    return whitening.whiten(read(spark, folder, "embeddings"), components=16)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors of 64 components in 8 clusters."""
    return centroids.cluster(read(spark, folder, "embeddings"), clusters=8, rounds=10)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.main_text(read(spark, folder, "pages"))
