"""The corpus jobs over small folders of tables made up for the tests: odd rows,
repeated rows, columns with clashing names, and tables without rows."""

from __future__ import annotations

import hashlib
import re

import pytest
import tiktoken

import corpus_pipeline
from vigil.llm import bpe, queries

TEXTS = {
    1: "mail 1.2.3.4@mail.example.com or call +1 988 555 2485", 2: "card 4111 1111 1111 1111\nand 10.0.0.1",
    3: 'password = "hunter2222", key AKIA' + "B" * 20 + " " + "0a" * 20, 4: "", 5: None, 6: "écoute 中文 \U0001f600  x\n\n",
    7: "word " * 9000, 8: "bob (at) example (dot) com", 9: "you blockhead", 10: "a calm river"}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("corpus")
    texts = [(i, text, "s", 1, "x") for i, text in TEXTS.items()] + [(6, TEXTS[6], "s", 1, "x"), (None, "no id", "s", 1, "x")]
    numbers = [0.5, -0.25] + [0.125] * 62
    vectors = [(i, [x * (1 + i % 7) + i % 3 for x in numbers]) for i in range(60)] + [(60, None), (61, [None] * 64)]
    pages = [(1, "http://a.example/1", "<article>a</article>", "x"), (None, None, None, "x")]
    tables = {"documents": (texts, "doc_id long, text string, score string, spans int, _row string"),
              "labels": ([(9, 1, 0.5), (10, 0, 0.5), (1, None, 0.5)], "doc_id long, toxic int, text double"),
              "embeddings": (vectors + vectors[:1], "vec_id long, embedding array<float>"),
              "pages": (pages, "page_id long, url string, html string, text string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/full/{name}.parquet")
        spark.createDataFrame([], schema).write.parquet(f"{root}/empty/{name}.parquet")
    return f"{root}/full", f"{root}/empty"


JOBS = {"documents": [queries.packed_sequences, queries.simhash_groups, queries.toxicity_scores, queries.personal_data,
                      queries.token_file_contents, queries.byte_bpe_round_trip, queries.secret_spans,
                      queries.unigram_token_counts],
        "embeddings": [queries.embedding_groups, queries.nearest_vectors, queries.whitened_vectors,
                       queries.vector_clusters],
        "pages": [queries.page_texts]}


@pytest.mark.parametrize("table, job", [(table, job) for table, jobs in JOBS.items() for job in jobs])
def test_jobs_take_tables_without_rows(spark, folders, table, job):
    assert job(spark, folders[1]).count() == 0


@pytest.mark.parametrize("job", [job for job in JOBS["documents"] if job != queries.packed_sequences])
def test_jobs_return_each_document_once(spark, folders, job):
    ids = [row.doc_id for row in job(spark, folders[0]).select("doc_id").collect()]
    assert sorted(map(str, ids)) == sorted([*map(str, TEXTS), "6", "None"])


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def digests(spans, kinds):
    return sha(",".join(f"{kinds[kind]}:{start}:{end}" for start, kind, end in sorted(spans)))


def test_digests_of_plain_personal_data(spark, folders):
    rules = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+){3}", r"4111 1111 1111 1111",
             r"\+1 988 555 2485"]
    rows = {row.doc_id: row for row in queries.personal_data(spark, folders[0]).collect()}
    for i, text in TEXTS.items():
        want = [(m.start(), kind, m.end()) for kind, rule in enumerate(rules) for m in re.finditer(rule, text or "")]
        assert rows[i].base_sha256 == digests(want, ["email", "ip", "card", "phone"]), i
    assert (rows[1].n_email, rows[1].n_ip, rows[1].n_phone, rows[2].n_card) == (1, 1, 1, 1)
    assert rows[8].spans == "email:0:26" and rows[8].n_email == 1  # only the disguised address


def test_digests_of_secrets(spark, folders):
    rows = {row.doc_id: row for row in queries.secret_spans(spark, folders[0]).collect()}
    text = TEXTS[3]
    assign, access, digits = text.index("password"), text.index("AKIA"), text.index("0a")
    want = [(assign, 0, text.index('",')), (access, 1, access + 24), (digits, 2, digits + 40)]
    assert rows[3].base_sha256 == digests(want, ["assign", "access", "hex"])
    assert {rows[i].base_sha256 for i in (4, 5, 10)} == {sha("")}


def test_secrets_are_counted_by_kind_in_any_order(spark, tmp_path):
    token, key, digits = "token=abcdef", "AKIA" + "B" * 16, "0a" * 12  # made up for the test
    texts = [f"{digits} {key} {token}", f"{token} {digits}", f"{key} {key} {token}", digits]
    rows = list(enumerate(texts))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    counts = {row.doc_id: (row.n_assign, row.n_access, row.n_hex)
              for row in queries.secret_spans(spark, str(tmp_path)).collect()}
    assert counts == {0: (1, 1, 1), 1: (1, 0, 1), 2: (1, 2, 0), 3: (0, 0, 1)}


def test_digests_of_token_ids(spark, folders):
    ranks = bpe.read_ranks(queries.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    whole = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = {row.doc_id: row for row in queries.byte_bpe_round_trip(spark, folders[0]).collect()}
    for i, text in TEXTS.items():
        ids = whole.encode_ordinary(text or "")
        assert rows[i].n_tokens == len(ids)
        assert rows[i].ids_sha256 == hashlib.sha256(b"".join(x.to_bytes(4, "little") for x in ids)).hexdigest()
        assert rows[i].decoded_sha256 == sha(text or "")


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_the_columns_of_documents(spark, folders, stage):
    docs = spark.read.parquet(f"{folders[0]}/documents.parquet")
    kept = stage(spark, docs, folders[0])
    assert kept.columns == docs.columns
    assert {row._row for row in kept.collect()} == {"x"}
