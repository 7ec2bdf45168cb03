"""Functions of one text against brute force, the tokenizers' own libraries and worked examples."""

from __future__ import annotations

import os
import random
import re
import struct

import numpy as np
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from vigil.llm import bpe, pii, simhash, token_counts, tokens, toxicity

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [
    "", " ", "\n", "a", "  two  blanks \n and\ttabs \r\n end  ", "Don't we're 'll x's 1234 5.6, (ok)!?",
    "naïve Straße año 東京都 　 wide\u0085next\x1cfile", "x" * 3000, "ab " * 2000, " " * 500 + "z", "🙂🙂 é ​",
    "tail blank ", "Straße, élève. niño! I'm it's, a.b :c ÀÉ; <|endoftext|> end<|endoftext|>", "same same same", "\x00\x01 control",
]


def integers(ids: bytes) -> list[int]:
    return list(struct.unpack(f"<{len(ids) // 4}I", ids))


def test_pieces_are_encoded_as_the_whole_text():
    whole = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    encode = tokens.file_encoder(os.path.join(FOLDER, "byte_bpe_50k.json"))
    for text in TEXTS:
        assert integers(encode(text)) == whole.encode(text, add_special_tokens=False).ids, text[:40]


def test_a_full_memo_changes_nothing():
    memo = tokens.PieceMemo("", lambda pieces: [piece.encode() for piece in pieces], capacity=3)
    for pieces in (["a", "b"], ["c", "d", "a"], ["a", "b", "c", "d", "e"]):
        memo.learn(set(pieces))
        assert memo.ids(pieces) == "".join(pieces).encode()


def test_bpe_equals_its_library_and_decodes_back():
    file = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=bpe.read_ranks(file), special_tokens={})
    encode, decode = bpe.bpe_encoder(file), bpe.bpe_decoder(file)
    rng = random.Random(5)
    texts = TEXTS + ["".join(rng.choices("aberst 1.\né東", k=200)) for _ in range(50)]
    texts += ["".join(rng.choices("aberstné東", k=size)) for size in range(1, 140)]  # words of every length
    for text, ids in zip(texts, encode(texts), strict=True):
        assert integers(ids) == library.encode_ordinary(text), text[:40]
        assert decode(ids) == text.encode()


def brute_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    for text in TEXTS + ["one two", "one two three", "One  TWO\tthree four É", "a b c " * 50]:
        assert simhash.fingerprint(text, 3) % (1 << 64) == brute_fingerprint(text), text[:40]


def best_segmentation(text: str, scores: dict[str, float], unknown: float) -> int:
    best = [(0.0, 0)] + [(-1e18, 0)] * len(text)
    for end in range(1, len(text) + 1):
        for start in range(end):
            part = text[start:end]
            gain, more = (scores[part], 1) if part in scores else (unknown, len(part.encode()))
            if (part in scores or len(part) == 1) and best[start][0] + gain > best[end][0]:
                best[end] = best[start][0] + gain, best[start][1] + more
    return best[-1][1]


def test_trie_counts_equal_whole_text_segmentation():
    scores = {"▁": -3.1, "a": -2.3, "b": -2.9, "ab": -3.7, "▁ab": -4.2, "ba": -4.4, "▁▁": -4.9, "bab": -5.05, "c": -6.2}
    trie = token_counts.CountingTrie(scores, most_nodes=200)  # small, so it is emptied on the way
    rng = random.Random(3)
    for _ in range(300):
        text = " " + "".join(rng.choices("abc é", k=rng.randrange(1, 30)))
        counted = sum(trie.count(word.replace(" ", "▁")) for word in token_counts.PRE_TOKEN.findall(text))
        assert counted == best_segmentation(text.replace(" ", "▁"), scores, trie.unknown), text


def found(text: str) -> list[tuple[str, str]]:
    return [(pii.KINDS[kind], text[start:end]) for start, end, kind in pii.find_spans(text)[1]]


# names, numbers and addresses below are made up for the tests
@pytest.mark.parametrize("text, spans", [
    ("mail a.b@mail.example.com.", [("email", "a.b@mail.example.com")]),
    ("a@b @c.de x@y.z@q.r", [("email", "x@y.z")]),
    ("10.0.0.1 999.1.1.1 1.2.3.4.5.6.7.8", [("ip", "10.0.0.1"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")]),
    ("card 4111 1111 1111 1111, not 4111 1111 1111 1112", [("card", "4111 1111 1111 1111")]),
    ("+1 (988) 555-2485 and +12", [("phone", "+1 (988) 555-2485")]),
    ("bob (at) example (dot) com", [("email", "bob (at) example (dot) com")]),
    ("write to bob at example dot com today", [("email", "bob at example dot com")]),
    ("plus one nine eight eight five five five two four eight five",
     [("phone", "plus one nine eight eight five five five two four eight five")]),
    ("bоb@exаmple.com", [("email", "bоb@exаmple.com")]),
    ("10 dot 0 dot 0 dot 1", [("ip", "10 dot 0 dot 0 dot 1")]),
    ("he is at home, the dot is near; one two three go", []),
    ("", []),
])
def test_identifiers_and_their_disguises(text, spans):
    assert found(text) == spans


def test_plain_spans_equal_the_expressions():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = random.Random(11)
    for _ in range(2000):
        text = "".join(rng.choices("a1@..- 5", k=40))
        want = sorted([(m.start(), m.end(), 0) for m in email.finditer(text)]
                      + [(m.start(), m.end(), 1) for m in address.finditer(text)
                         if all(int(part) <= 255 for part in m[0].split("."))])
        assert sorted(s for s in pii.plain_spans(text) if s[2] < 2) == want, text


def test_plain_numbers_equal_the_expressions():
    card, phone = re.compile(r"[0-9]([ -]?[0-9])+"), re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

    def luhn(digits):
        return sum(sum(map(int, str(int(d) * (1 + i % 2)))) for i, d in enumerate(reversed(digits))) % 10 == 0

    rng, found = random.Random(12), 0
    for _ in range(4000):
        text = "".join(rng.choices("0123456789 -+(.x", weights=[9] * 10 + [6, 4, 3, 2, 2, 1], k=60))
        want = {(m.start(), m.end(), 2) for m in card.finditer(text)
                if 14 <= len(digits := re.sub("[^0-9]", "", m[0])) <= 19 and luhn(digits)}
        want |= {(m.start(), m.end(), 3) for m in phone.finditer(text) if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15}
        assert {s for s in pii.plain_spans(text) if s[2] > 1} == want, text
        found += len(want)
    assert found > 100


def test_spans_that_start_together_are_ordered_by_kind():
    assert pii.pii_finder()("1.2.3.4@mail.example.com")[-1] == "email:0:24,ip:0:7"


@pytest.mark.parametrize("group", ["women", "femmes", "juden", "inmigrantes"])
def test_neutral_mentions_do_not_raise_the_score(group):
    rng = random.Random(1)
    neutral = "river stone cloud paper window garden music winter summer bread".split()
    texts, labels = [], []
    for i in range(400):
        words = set(rng.choices(neutral, k=6))
        toxic = i % 4 == 0
        words |= {"blockhead"} if i % 8 == 0 else set()
        # the made-up labels mention one group mostly in toxic texts
        words |= {group} if i % 8 == 4 or i % 50 == 1 else set()
        texts.append(words)
        labels.append(float(toxic))
    plain = toxicity.fit(texts, np.array(labels), fairness=0.0)[1]
    fair = toxicity.fit(texts, np.array(labels), fairness=5.0)[1]
    assert fair.get(group, 0) < 0.5 * plain[group]
    assert fair["blockhead"] > 1


def test_each_group_term_has_one_swap():
    assert len(toxicity.SWAPS) == sum(len(group.split()) for group in toxicity.IDENTITY_TERMS)
