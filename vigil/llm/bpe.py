"""Byte-level BPE encoding and decoding with a segment tree of pair ranks."""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import regex

from vigil.llm.tokens import texts_encoder

#: how the tokenizers read here split a text before they merge bytes
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def read_ranks(rank_file: str) -> dict[bytes, int]:
    """Token bytes and their ranks from lines of base64 and number."""
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one word: merge the lowest-ranked pair, leftmost first, until none is left.

    A segment tree over the byte positions holds the rank of the pair that
    starts at each living position, so the next merge is at its root and each
    merge updates three positions in logarithmic time.
    """
    if word in ranks:
        return [ranks[word]]
    count, get, none = len(word), ranks.get, 1 << 62
    size = 1 << (count - 1).bit_length()
    ends, before = list(range(1, count + 1)), list(range(-1, count - 1))
    # a rank and its position are one number, so the leftmost of equal ranks is the least
    tree = [none] * (2 * size)
    for at in range(count - 1):
        rank = get(word[at:at + 2])
        if rank is not None:
            tree[size + at] = rank * count + at
    for node in range(size - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    while tree[1] != none:
        at = tree[1] % count
        gone = ends[at]
        end = ends[at] = ends[gone]
        if end < count:
            before[end] = at
        for living in (gone, at, before[at]):
            if living < 0:
                break
            middle = ends[living]
            rank = None if living == gone or middle >= count else get(word[living:ends[middle]])
            value = none if rank is None else rank * count + living
            node = size + living
            while node and tree[node] != value:
                tree[node] = value
                other = tree[node ^ 1]
                value = value if value < other else other
                node >>= 1
    ids, at = [], 0
    while at < count:
        ids.append(ranks[word[at:ends[at]]])
        at = ends[at]
    return ids


class WordMerger:
    """Merges many words side by side: the same segment trees, one row of an array per word."""

    #: words of more bytes are merged alone, since few have their length
    LONGEST = 64
    NONE = 1 << 62

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        pairs = sorted((ranks[token[:i]] << 32 | ranks[token[i:]], rank) for token, rank in ranks.items()
                       for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks)
        self.pairs, self.merged = np.array([*pairs, (self.NONE, self.NONE)], "i8").T.copy()
        self.of_byte = np.array([ranks[bytes([byte])] for byte in range(256)], "i8")

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The token ids of each word as little-endian unsigned 32-bit integers."""
        out: list[bytes] = [b""] * len(words)
        by_size: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            if word in self.ranks or len(word) > self.LONGEST:
                out[i] = array("I", merge_bytes(word, self.ranks)).tobytes()
            else:
                by_size.setdefault(1 << (len(word) - 1).bit_length(), []).append(i)
        for size, numbers in by_size.items():
            for i, ids in zip(numbers, self._merge_rows([words[i] for i in numbers], size)):
                out[i] = ids
        return out

    def _values(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
        """Rank and position of pairs as one number, so the leftmost of equal ranks is the least."""
        pair = left << 32 | right
        place = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[place] == pair, self.merged[place] * size + at, self.NONE)

    def _merge_rows(self, words: list[bytes], size: int) -> Iterator[bytes]:
        """Merge words of at most ``size`` bytes, a power of two."""
        count, length = len(words), np.array([len(word) for word in words])
        raw = np.frombuffer(b"".join(word.ljust(size, b"\0") for word in words), "u1").reshape(count, size)
        places = np.arange(size + 1)
        ids = np.zeros((count, size + 1), "i8")
        ids[:, :size] = self.of_byte[raw]
        living = places < length[:, None]
        after, before = np.tile(places + 1, (count, 1)), np.tile(places - 1, (count, 1))
        tree = np.full((count, 2 * size), self.NONE)
        row, at = np.nonzero(living[:, 1:])  # all but the last byte start a pair
        tree[row, size + at] = self._values(ids[row, at], ids[row, at + 1], at, size)
        half = size // 2
        while half:
            tree[:, half:2 * half] = np.minimum(tree[:, 2 * half:4 * half:2], tree[:, 2 * half + 1:4 * half:2])
            half //= 2

        while len(row := np.flatnonzero(tree[:, 1] != self.NONE)):
            token, at = np.divmod(tree[row, 1], size)
            gone = after[row, at]
            end, left = after[row, gone], before[row, at]
            ids[row, at], after[row, at], before[row, end], living[row, gone] = token, end, at, False
            first = left < 0
            left[first] = at[first]  # written first, so the value of the merged pair stays
            tree[row, size + left] = self._values(ids[row, left], token, left, size)
            tree[row, size + at] = np.where(
                end < length[row], self._values(token, ids[row, end], at, size), self.NONE)
            tree[row, size + gone] = self.NONE
            rows, node = np.tile(row, 3), np.concatenate([left, at, gone]) + size >> 1
            while node[0]:
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
                node >>= 1
        found = ids[living].astype("<u4").tobytes()
        ends = np.cumsum(living.sum(axis=1)) * 4
        return (found[start:end] for start, end in zip([0, *ends.tolist()], ends.tolist()))


@cache
def bpe_encoder(rank_file: str, most_words: int = 300_000) -> Callable[[list[str]], list[bytes]]:
    """Encode whole texts to little-endian unsigned 32-bit ids.

    Kept as long as the worker process. Known pieces are remembered, and so are
    their words, since pieces that differ in punctuation share them; the words
    are forgotten when there are more than ``most_words``.
    """
    split, merger = regex.compile(PATTERN).findall, WordMerger(read_ranks(rank_file))
    known: dict[str, bytes] = {}

    def encode(pieces: list[str]) -> list[bytes]:
        if len(known) > most_words:
            known.clear()
        words = [split(piece) for piece in pieces]
        missing = list(set().union(*words).difference(known))
        known.update(zip(missing, merger.merge([word.encode() for word in missing])))
        return [b"".join(map(known.__getitem__, parts)) for parts in words]

    return texts_encoder(encode, encode)


@cache
def bpe_decoder(rank_file: str) -> Callable[[bytes], bytes]:
    """The bytes of encoded ids."""
    tokens = {rank: token for token, rank in read_ranks(rank_file).items()}
    return lambda ids: b"".join(map(tokens.__getitem__, array("I", ids)))
