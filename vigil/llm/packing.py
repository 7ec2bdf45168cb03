"""Best-fit packing of tokenized documents into sequences of fixed length.

The plan depends on document lengths only, so it is made from their histogram
(at most one count per length) and then applied to all rows by rank.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import deque
from collections.abc import Iterator
from itertools import accumulate
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.sources.scratch import Scratch
from vigil.llm.tokens import file_encoder

#: length, first rank, count, first sequence, offset: ``count`` documents of one
#: length, by rank, go to as many successive sequences at one offset
Run = tuple[int, int, int, int, int]


def fullest(left: dict[int, int], capacity: int) -> dict[int, int]:
    """How many of each size fill one sequence best, the largest size among
    them; ``left`` lists the larger sizes first."""
    largest = next(iter(left))
    full, totals, steps = (2 << capacity) - 1, 1 << largest, []  # a bit per total that some choice reaches
    for size, copies in left.items():
        for _ in range(min(copies - (size == largest), capacity // size)):
            more = (totals | totals << size) & full
            if more == totals:
                break
            steps.append((size, totals))
            totals = more
        if totals >> capacity:
            break
    used, at = {largest: 1}, totals.bit_length() - 1
    for size, before in reversed(steps):
        if not before >> at & 1:
            used[size] = used.get(size, 0) + 1
            at -= size
    return used


def plan_packing(counts: dict[int, int], capacity: int, groups: int = 16_384) -> list[Run]:
    """Assign every document of a length histogram to a sequence and offset.

    Lengths above an eighth of the capacity are sorted and cut into groups of
    equal cardinality; each group is rounded up to its longest member, and the
    few sizes that result are combined into configurations that fill a
    sequence, each used as often as its sizes last. Actual documents then take
    the slots, and the space that rounding and configurations leave goes to
    short documents, longest first, each into the tightest gap.
    """
    runs: list[Run] = []
    gaps: list[deque[tuple[int, int]]] = [deque() for _ in range(capacity + 1)]  # sequences by free space
    large = sorted(length for length, n in counts.items() if n and length > capacity // 8)
    bounds = [0, *accumulate(counts[length] for length in large)]
    total = bounds[-1]
    slots: dict[int, list[int]] = {}  # rounded size: next and last rank of its documents
    for group in range(groups):
        start, stop = total * group // groups, total * (group + 1) // groups
        if stop > start:
            size = large[bisect_left(bounds, stop) - 1]
            slots.setdefault(size, [start, start])[1] = stop
    sequence = 0
    left = {size: stop - start for size, (start, stop) in reversed(slots.items())}
    while left:
        used = fullest(left, capacity)
        times = min(left[size] // n for size, n in used.items())
        at = [slots[size][0] + i * times for size, n in used.items() for i in range(n)]
        for size, n in used.items():
            slots[size][0] += n * times
            left[size] -= n * times
            if not left[size]:
                del left[size]
        done = 0
        while done < times:  # stretches in which every slot keeps one actual length
            kinds = [bisect_right(bounds, rank + done) - 1 for rank in at]
            step = min(times - done, *(bounds[kind + 1] - rank - done for kind, rank in zip(kinds, at)))
            offset = 0
            for kind, rank in zip(kinds, at):
                runs.append((large[kind], rank + done - bounds[kind], step, sequence, offset))
                offset += large[kind]
            gaps[capacity - offset].append((sequence, step))
            sequence += step
            done += step
    for length in sorted((x for x, n in counts.items() if n and x <= capacity // 8), reverse=True):
        rank, gap = 0, length
        while rank < counts[length]:
            while gap < capacity and not gaps[gap]:
                gap += 1
            if not gaps[gap]:  # no space left: open as many sequences as these documents need
                needed = -(-(counts[length] - rank) // (capacity // length))
                gaps[capacity].append((sequence, needed))
                sequence += needed
            first, n = gaps[gap].popleft()
            taken = min(n, counts[length] - rank)
            runs.append((length, rank, taken, first, capacity - gap))
            rank += taken
            gaps[gap - length].append((first, taken))
            if taken < n:
                gaps[gap].appendleft((first + taken, n - taken))
            gap = length if gap - length >= length else gap
    return runs


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``capacity`` tokens.

    Every document ends with ``end_id``. Only longer documents are cut; their
    first piece takes what the full pieces leave. Returns doc_id, piece (from
    0), start (the document's ids before it), length, and ids as little-endian
    unsigned 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = file_encoder(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + pack("<I", end_id)
                cuts = [0, *range((len(ids) // 4 - 1) % capacity + 1, len(ids) // 4 + 1, capacity)]
                rows += [(doc_id, i, a, b - a, ids[4 * a:4 * b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            kinds = (batch.schema.types[0], pa.int32(), pa.int64(), pa.int64(), pa.binary())
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)],
                                             names=["doc_id", "piece", "start", "length", "ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, piece int, start long, length long, ids binary")


def place(pieces: DataFrame, capacity: int, salts: int = 64) -> DataFrame:
    """Add sequence_id and offset to rows with a length column (1 to ``capacity``).

    Rows of one length are ranked within ``salts`` parts each, so a length that
    most rows share is still ranked by many tasks. The driver sees one count
    per length and part, whatever the number of rows.
    """
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)).cast("int"))
    before = np.zeros((capacity + 1, salts), "i8")
    for length, salt, n in salted.groupBy("length", "salt").count().collect():
        before[length, salt] = n
    counts = {length: int(n) for length, n in enumerate(before.sum(axis=1)) if n}
    before = np.cumsum(before, axis=1) - before
    runs = np.array(sorted(plan_packing(counts, capacity)), "i8").reshape(-1, 5)
    first_run = np.searchsorted(runs[:, 0], np.arange(capacity + 2))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, salt, rank = (batch.column(name).to_numpy() for name in ("length", "salt", "rank"))
            rank = before[length, salt] + rank - 1
            at = np.empty(len(rank), "i8")
            for kind in np.unique(length):
                some, own = length == kind, slice(first_run[kind], first_run[kind + 1])
                at[some] = first_run[kind] + np.searchsorted(runs[own, 1], rank[some], "right") - 1
            kept = batch.drop_columns(["salt", "rank"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(runs[at, 3] + rank - runs[at, 1]), pa.array(runs[at, 4])],
                names=[*kept.schema.names, "sequence_id", "offset"])

    ranked = salted.withColumn("rank", F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("doc_id", "piece")))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(run, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2,
                   with_ids: bool = True) -> DataFrame:
    """Pack whole documents into as few sequences of ``capacity`` tokens as possible.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset (its place there, without gaps from 0), and with
    ``with_ids`` also ids, the piece's tokens as little-endian unsigned 32-bit
    integers. Null and empty texts are one end token; repeated rows are packed
    each; a null doc_id is kept as it is. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    pieces = scratch.write(tokenized_pieces(docs, tokenizer_file, capacity, end_id), "pieces", "zstd")
    if with_ids:
        return place(pieces, capacity)
    return place(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity)
