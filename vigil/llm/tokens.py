"""Token ids of whole texts from a tokenizer file, as little-endian 32-bit integers."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import cache

import numpy as np

#: a blank in front of white space or the end, where the space does not start a new piece
JOINED_SPACE = re.compile(r" (?:\s|\Z)")
#: a blank that starts a new piece
PIECE_START = re.compile(r" (?=\S)")


def split_pieces(text: str) -> list[str]:
    """Cut a text at blanks that are followed by anything but white space.

    Byte-level tokenizers start a new word at such a blank, so the pieces, with
    the blank put back in front of all but the first, are encoded alone as they
    are within the text.
    """
    return PIECE_START.split(text) if JOINED_SPACE.search(text) else text.split(" ")


class PieceMemo:
    """Encoded pieces by text; emptied when full, which changes no result."""

    def __init__(self, prefix: str, encode: Callable[[list[str]], list[bytes]], capacity: int = 1_000_000):
        self.prefix, self.encode, self.capacity = prefix, encode, capacity
        self.known: dict[str, bytes] = {}

    def learn(self, pieces: set[str]) -> None:
        """Encode those of the pieces that are not known."""
        missing = list(pieces.difference(self.known))
        if missing:
            if len(self.known) + len(missing) > self.capacity:
                self.known.clear()
                missing = list(pieces)
            self.known.update(zip(missing, self.encode([self.prefix + piece for piece in missing])))

    def ids(self, pieces: list[str]) -> bytes:
        return b"".join(map(self.known.__getitem__, pieces))


def texts_encoder(encode: Callable[[list[str]], list[bytes]],
                  encode_spaced: Callable[[list[str]], list[bytes]]) -> Callable[[list[str]], list[bytes]]:
    """A function of lists of whole texts from functions that encode lists of pieces.

    ``encode`` takes the pieces that begin texts, ``encode_spaced`` those that
    begin with a blank.
    """
    first, following = PieceMemo("", encode, 20_000), PieceMemo(" ", encode_spaced)

    def ids(texts: list[str]) -> list[bytes]:
        cut = [(pieces[:1], pieces[1:]) for pieces in map(split_pieces, texts)]
        first.learn(set().union(*(head for head, _ in cut)))
        following.learn(set().union(*(tail for _, tail in cut)))
        return [first.ids(head) + following.ids(tail) for head, tail in cut]

    return ids


@cache
def file_encoder(tokenizer_file: str) -> Callable[[str], bytes]:
    """The ids of a text by a byte-level BPE file of the tokenizers library, without special tokens.

    Kept as long as the worker process, so later tasks find known pieces.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    sizes = np.zeros(tokenizer.get_vocab_size(), "i8")  # bytes of each token
    for token, number in tokenizer.get_vocab(with_added_tokens=False).items():
        sizes[number] = len(token)  # written with one character per byte
    for number, token in tokenizer.get_added_tokens_decoder().items():
        sizes[number] = len(token.content.encode())

    def encode(pieces: list[str]) -> list[bytes]:
        return [array("I", encoding.ids).tobytes()
                for encoding in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def encode_spaced(pieces: list[str]) -> list[bytes]:
        """Encode the pieces as one text, which is faster, and cut the ids where the pieces end."""
        (ids,) = encode(["".join(pieces)])
        ends = np.cumsum([len(piece.encode()) for piece in pieces])
        cuts = 4 * np.searchsorted(np.cumsum(sizes[np.frombuffer(ids, "u4")]), ends) + 4
        return [ids[start:end] for start, end in zip([0, *cuts.tolist()], cuts.tolist())]

    encode_texts = texts_encoder(encode, encode_spaced)
    return lambda text: encode_texts([text])[0]
