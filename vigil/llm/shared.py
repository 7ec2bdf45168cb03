"""Computations with one row per document, shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def per_text(docs: DataFrame, fields: str, make: Callable[[], Callable[[str], tuple]]) -> DataFrame:
    """One row per document: its doc_id and the fields computed from its whole text.

    ``make`` runs once per task and returns the function of one text; a null
    text counts as an empty one. Only doc_id and text are read from ``docs``.
    """
    def make_all():
        compute = make()
        return lambda texts: map(compute, texts)

    return per_texts(docs, fields, make_all)


def per_texts(docs: DataFrame, fields: str, make: Callable[[], Callable[[list[str]], Iterable[tuple]]],
              block: int = 256) -> DataFrame:
    """Like ``per_text``, for functions that take up to ``block`` texts at a time."""
    schema = StructType.fromDDL(f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {fields}")
    types = [field.type for field in to_arrow_schema(schema)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            texts = batch.column(1)
            rows = [row for at in range(0, len(texts), block)
                    for row in compute([text or "" for text in texts.slice(at, block).to_pylist()])]
            columns = zip(*rows) if rows else [()] * (len(types) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(values, kind) for values, kind in zip(columns, types[1:]))],
                names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)
