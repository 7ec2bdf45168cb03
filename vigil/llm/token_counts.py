"""Token counts under a unigram model, with a trie shared by all words.

The pieces come from a tokenizer file, their probabilities from the documents:
all distinct words are counted once, then segmented a few times, each time by
the piece frequencies of the time before.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from math import inf, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.sources.scratch import Scratch

#: a word with the blanks before it, blanks at the end of a line, or a line break
PRE_TOKEN = re.compile("\n| *[^ \n]+| +")
#: how far an unknown character scores below the worst piece
UNKNOWN = 10.0
#: numbers of a sentencepiece model file: the unigram model type, and the piece type of text
UNIGRAM, NORMAL = 1, 1


def words_of(text: str | None) -> list[str]:
    """The words of a text, which gets a leading blank as sentencepiece encoders give it."""
    return PRE_TOKEN.findall(f" {text}") if text else []


class CountingTrie:
    """Counts the tokens of the best-scoring segmentation of words.

    Words are paths in a trie. The best score of a prefix does not depend on
    what follows it, so each node stores its forward score and token count
    once, for all words that share the prefix; a known word is a plain walk.
    """

    def __init__(self, scores: dict[str, float], most_nodes: int = 1_500_000):
        self.most_nodes = most_nodes
        #: every ending of a piece, with the score of those that are pieces themselves
        self.endings: dict[str, float | None] = dict.fromkeys(
            (piece[i:] for piece in scores for i in range(len(piece))), None) | scores
        self.unknown = min(scores.values(), default=0.0) - UNKNOWN
        self._clear()

    def _clear(self) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.score, self.tokens = [0.0], [0]

    def count(self, word: str) -> int:
        """Tokens of one word; an unknown character counts as its bytes."""
        if len(self.score) + len(word) > self.most_nodes:
            self._clear()
        node, path = 0, [0]
        for end, letter in enumerate(word, 1):
            following = self.children[node].get(letter)
            if following is None:
                best, tokens = -inf, 0
                if self.endings.get(letter) is None:
                    best = self.score[path[end - 1]] + self.unknown
                    tokens = self.tokens[path[end - 1]] + len(letter.encode())
                for start in range(end - 1, -1, -1):
                    part = word[start:end]
                    if part not in self.endings:
                        break  # no piece ends like this, nor like anything longer
                    gain = self.endings[part]
                    if gain is not None and self.score[path[start]] + gain > best:
                        best, tokens = self.score[path[start]] + gain, self.tokens[path[start]] + 1
                following = self.children[node][letter] = len(self.score)
                self.children.append({})
                self.score.append(best)
                self.tokens.append(tokens)
            node = following
            path.append(node)
        return self.tokens[node]


class WordCounts(dict):
    """Stored counts of the words seen so far; emptied when full."""

    def __init__(self, trie: CountingTrie, capacity: int = 800_000):
        super().__init__()
        self.trie, self.capacity = trie, capacity

    def __missing__(self, word: str) -> int:
        if len(self) >= self.capacity:
            self.clear()
        count = self[word] = self.trie.count(word.replace(" ", "▁"))
        return count


def count_words(docs: DataFrame, most_words: int = 300_000) -> DataFrame:
    """(word, n) of all distinct words; a task holds about ``most_words`` of them at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                              names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(words_of(text.as_py()))
                if len(counts) >= most_words:
                    yield counted()
                    counts.clear()
        yield counted()

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_pieces(words: DataFrame, model: bytes) -> dict[int, int]:
    """How often the best segmentations of all words have each piece, by its number in the model."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        encoder = SentencePieceProcessor(model_proto=model)
        totals = np.zeros(encoder.get_piece_size())
        for batch in batches:
            ids = encoder.encode(batch.column(0).to_pylist())
            sizes = np.fromiter(map(len, ids), "i8", len(ids))
            totals += np.bincount(np.fromiter(chain.from_iterable(ids), "i8", sizes.sum()),
                                  np.repeat(batch.column(1).to_numpy(), sizes), len(totals))
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used].astype("i8"))], names=["piece", "n"])

    sums = words.mapInArrow(run, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    return {row.piece: row.n for row in sums.collect()}


def unigram_scores(docs: DataFrame, model_file: str, rounds: int = 5) -> dict[str, float]:
    """Log probabilities in all documents of the pieces of a sentencepiece model file.

    The file may hold merge ranks instead of probabilities, so its scores are
    not used: the first segmentation is the file's own, each further one is the
    most probable under the piece frequencies found before. Only the numbers of
    the pieces reach the driver.
    """
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    with open(model_file, "rb") as file:
        model = ModelProto.FromString(file.read())
    plain = model.normalizer_spec  # words are encoded as they are
    plain.Clear()
    plain.name, plain.add_dummy_prefix, plain.remove_extra_whitespaces = "identity", False, False
    pieces = {i: piece for i, piece in enumerate(model.pieces) if piece.type == NORMAL}
    words = Scratch(docs.sparkSession, "words").write(count_words(docs), "words")
    for _ in range(rounds):
        found = count_pieces(words, model.SerializeToString())
        numbers = {i: max(1, found.get(i, 0)) for i in pieces}  # unused pieces stay possible
        total = log(sum(numbers.values()))
        for i, piece in pieces.items():
            piece.score = log(numbers[i]) - total
        model.trainer_spec.model_type = UNIGRAM
    return {piece.piece: piece.score for piece in pieces.values()}


@lru_cache(maxsize=1)
def unigram_counter(scores: tuple[tuple[str, float], ...]) -> Callable[[str], tuple[int, int]]:
    """(words, tokens) of a text, by pieces and their log probabilities.

    Kept in the worker process, with the trie and the counts of known words,
    until other scores are asked for.
    """
    counts = WordCounts(CountingTrie(dict(scores)))

    def count(text: str) -> tuple[int, int]:
        words = words_of(text)
        return len(words), sum(map(counts.__getitem__, words))

    return count
