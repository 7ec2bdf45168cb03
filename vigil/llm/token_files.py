"""Files of token ids stored as compressed byte planes with a chunk index.

Layout: the planes of all chunks, then the index, its length in eight bytes
and the mark. A chunk holds up to CHUNK ids; its four byte planes (lowest byte
first) are compressed one by one, so the nearly constant high bytes take
almost no space. The index lists where each plane ends, and each document's id
and number of tokens.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.sources.scratch import Scratch
from vigil.llm.tokens import file_encoder

CHUNK = 1 << 18
MARK = b"TOKPLAN1"


class TokenFileWriter:
    """Writes documents' ids one after the other to an open binary stream."""

    def __init__(self, stream):
        self.stream, self.pending, self.waiting = stream, [], 0
        self.plane_ends, self.doc_ids, self.lengths = [0], [], []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.doc_ids.append(doc_id)
        self.lengths.append(len(ids) // 4)
        self.pending.append(ids)
        self.waiting += len(ids)
        if self.waiting >= 4 * CHUNK:
            self._flush(whole=True)

    def _flush(self, whole: bool) -> None:
        data = b"".join(self.pending)
        stop = len(data) // (4 * CHUNK) * 4 * CHUNK if whole else len(data)
        for start in range(0, stop, 4 * CHUNK):
            planes = np.frombuffer(data[start:min(start + 4 * CHUNK, stop)], "u1").reshape(-1, 4).T
            for plane in planes:
                packed = zstandard.compress(plane.tobytes(), 3)
                self.stream.write(packed)
                self.plane_ends.append(self.plane_ends[-1] + len(packed))
        self.pending, self.waiting = [data[stop:]], len(data) - stop

    def close(self) -> None:
        self._flush(whole=False)
        ids = pa.array(self.doc_ids, pa.int64())
        table = pa.table({"values": pa.array([self.plane_ends, ids.fill_null(0).to_pylist(),
                                              ids.is_null().cast(pa.int64()).to_pylist(), self.lengths],
                                             pa.list_(pa.int64()))})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as out:
            out.write_table(table)
        index = zstandard.compress(sink.getvalue().to_pybytes(), 3)
        self.stream.write(index + len(index).to_bytes(8, "little") + MARK)


class TokenFile:
    """A written file: its index, and any range of its ids."""

    def __init__(self, stream):
        self.stream = stream
        size = stream.size()
        tail = stream.read_at(16, size - 16)
        if tail[8:] != MARK:
            raise ValueError("not a token file, or one that was not closed")
        length = int.from_bytes(tail[:8], "little")
        index = pa.ipc.open_stream(zstandard.decompress(stream.read_at(length, size - 16 - length))).read_all()
        self.plane_ends, ids, nulls, self.lengths = (row.values.to_numpy() for row in index["values"])
        self.doc_ids = [None if missing else int(x) for x, missing in zip(ids, nulls)]
        self._chunk: tuple[int, np.ndarray] = (-1, np.empty(0, "<u4"))

    def _ids_of_chunk(self, chunk: int) -> np.ndarray:
        if self._chunk[0] != chunk:
            ends = self.plane_ends[4 * chunk:4 * chunk + 5]
            data = self.stream.read_at(int(ends[-1] - ends[0]), int(ends[0]))
            cuts = ends - ends[0]
            planes = [np.frombuffer(zstandard.decompress(data[a:b]), "u1") for a, b in zip(cuts, cuts[1:])]
            self._chunk = (chunk, np.ascontiguousarray(np.stack(planes, axis=1)).view("<u4").ravel())
        return self._chunk[1]

    def read(self, start: int, stop: int) -> Iterator[np.ndarray]:
        """The ids from ``start`` to ``stop``, chunk by chunk."""
        while start < stop:
            chunk, at = divmod(start, CHUNK)
            part = self._ids_of_chunk(chunk)[at:at + stop - start]
            yield part
            start += len(part)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0) -> DataFrame:
    """Encode all documents and write token files in ascending doc_id order.

    One file per range of ids, in a folder that every executor reaches (local,
    HDFS or object store). Every attempt of a task writes a file of its own,
    and the returned list (part, path, n_docs, n_tokens) names only files of
    tasks that ended, so lost executors leave no damage. Write or cache that
    list before using it twice. ``end_id`` follows every document.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = file_encoder(tokenizer_file), TaskContext.get().partitionId()
        end = end_id.to_bytes(4, "little")
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name = f"part-{part:06d}-{uuid4().hex}.tokens"
        with store.open_output_stream(f"{root}/{name}") as stream:
            writer = TokenFileWriter(stream)
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    writer.add(doc_id, encode(text.as_py() or "") + end)
            writer.close()
        yield pa.RecordBatch.from_pylist([{"part": part, "path": f"{folder}/{name}", "n_docs": len(writer.lengths),
                                           "n_tokens": sum(writer.lengths)}])

    return (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
            .mapInArrow(run, "part long, path string, n_docs long, n_tokens long"))


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of the listed files: doc_id, start (ids of all
    documents before it), n_tokens and ids_crc32, read chunk by chunk."""
    placed = files.withColumn("start", F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as stream:
                    file, at, crcs = TokenFile(stream), 0, []
                    for length in file.lengths.tolist():
                        crc = 0
                        for ids in file.read(at, at + length):
                            crc = zlib.crc32(ids.tobytes(), crc)
                        crcs.append(crc)
                        at += length
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(file.doc_ids, pa.int64()), pa.array(start + np.cumsum(file.lengths) - file.lengths),
                         pa.array(file.lengths), pa.array(crcs, pa.int64())],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return (placed.select("path", "start").repartitionByRange(max(1, files.count()), "start")
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def encode_to_files(docs: DataFrame, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """Write all documents' ids to token files below the shared folder and read them back.

    Returns doc_id, start, n_tokens (with the end id) and ids_crc32 per
    document. Null and empty texts hold only the end id. Rows that repeat an
    id stay neighbours, and null ids come first; other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "token-files")
    folder = scratch.root if "://" in scratch.root else scratch.root.replace("file:", "file://", 1)
    files = scratch.write(write_token_files(docs, tokenizer_file, f"{folder}/tokens", end_id), "files")
    return read_token_files(files)
