"""Personal data in texts, also where it is written in disguise.

Plain identifiers are found in the text itself. A transducer then rewrites
look-alike characters, spelled digits and written-out "at" and "dot", keeping
for each rewritten character the source characters it stands for. Identifiers
found in the rewritten text are mapped back to the source.

A bare "at" counts only where the dot after it is written out too: "jane at
example dot com" is an address, "look at example.com" is not.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache

Span = tuple[int, int, int]  # start, end, number of the kind

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]+){3}")  # from the start of a number, to try none twice
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile("[0-9]")
#: characters that may be listed in glyphs()
UNUSUAL = re.compile("[^\x00-\xac\xae-\xff]")

#: letters and marks that pass for ASCII ones, where no Unicode rule says so
LOOK_ALIKES = dict(zip("аеорсхуіјѕԁһԛԝАВЕКМНОРСТХІЈЅοανρικΑΒΕΖΗΙΚΜΝΟΡΤΥΧ‐‑‒–—−․∙",
                       "aeopcxyijsdhqwABEKMHOPCTXIJSoavpikABEZHIKMNOPTYX------.."))
INVISIBLE = "­​‌‍⁠﻿"
SPELLED = dict(zip("zero one two three four five six seven eight nine".split(), "0123456789"))
#: every longer number holds one of these
TELLING = ("zero", "two", "three", "four", "five", "six", "seven", "eight", "nine", "one one", "one-one")


def luhn(digits: str) -> bool:
    """Whether the check digit at the end is right."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def plain_spans(text: str) -> Iterator[Span]:
    """Identifiers as written: per kind the leftmost matches, without overlap."""
    end, at = 0, text.find("@")
    last = -1
    while at >= 0:
        # the part before the sign is the run of its letters that reaches it
        segment = text[max(end, last + 1):at]
        start = at - len(segment) + len(segment.rstrip(LOCAL))
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            end = found.end()
            yield start, end, 0
        last, at = at, text.find("@", at + 1)
    if not DIGITS.search(text):
        return
    for found in IP.finditer(text):
        if all(int(part[-4:]) <= 255 and not part[:-4].strip("0") for part in found[0].split(".")):
            yield found.start(), found.end(), 1
    for found in CARD.finditer(text):
        if found.end() - found.start() >= 14:
            digits = found[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                yield found.start(), found.end(), 2
    for found in PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, found[0])) <= 15:
            yield found.start(), found.end(), 3


@cache
def glyphs() -> dict[str, str]:
    """Non-ASCII characters and the ASCII character that each passes for, by
    compatibility forms, decimal digits and the look-alikes above."""
    out = {}
    for code in range(0x100, sys.maxunicode if sys.maxunicode < 0x1ffff else 0x1ffff):
        char = chr(code)
        digit = unicodedata.decimal(char, None)
        plain = str(digit) if digit is not None else unicodedata.normalize("NFKC", char)
        if len(plain) == 1 and plain.isascii() and (plain.isalpha() or digit is not None or plain in "@.+-_%"):
            out[char] = plain
    return out | LOOK_ALIKES | dict.fromkeys(INVISIBLE, "")


@cache
def rewriter() -> re.Pattern:
    """The pattern of everything that may be rewritten."""
    number = "(?:" + "|".join(SPELLED) + ")"
    sign = r"\s?[(\[{<]\s?(?:%s)\s?[)\]}>]\s?|(?<=\w)\s(?:%s)\s(?=%s)"
    # a bare "at" counts only before a name that goes on with a dot, written in either way
    at = sign % ("at|@", "at", r"[\w-]+(?:\s?[(\[{<]\s?(?:dot|\.)|\sdot\s)")
    dot = sign % (r"dot|\.", "dot", r"\w")
    return re.compile(
        rf"(?P<at>{at})|(?P<dot>{dot})|(?P<plus>\bplus\s(?={number}|[0-9]))"
        rf"|(?<![^\W\d_])(?P<number>{number})(?![^\W\d_])(?:[\s-](?={number}(?![^\W\d_])))?|(?P<single>{UNUSUAL.pattern})",
        re.IGNORECASE)


def rewritten(text: str) -> tuple[str, list[int], list[int], list[bool]]:
    """The undisguised text, and per character its source start, end and whether it was rewritten."""
    out, starts, ends, changed, done = [], [], [], [], 0

    def keep(stop: int) -> None:
        out.append(text[done:stop])
        starts.extend(range(done, stop))
        ends.extend(range(done + 1, stop + 1))
        changed.extend([False] * (stop - done))

    for found in rewriter().finditer(text):
        kind = found.lastgroup
        if kind == "single" and found[0] not in glyphs():
            continue
        keep(found.start())
        done = found.end()
        plain = {"at": "@", "dot": ".", "plus": "+"}.get(kind) or (
            SPELLED[found[kind].lower()] if kind == "number" else glyphs()[found[0]])
        if plain:
            out.append(plain)
            starts.append(found.start())
            ends.append(found.end(kind))
            changed.append(True)
    keep(len(text))
    return "".join(out), starts, ends, changed


def disguised(text: str) -> bool:
    """Whether anything in the text may be worth rewriting."""
    lower = text.lower()
    return ("dot" in lower or re.search(r"[(\[{<]\s?(?:at|@|\.)\s?[)\]}>]", lower) is not None
            or (not text.isascii() and not glyphs().keys().isdisjoint(UNUSUAL.findall(text)))
            or any(word in lower for word in TELLING) and SPELLED_RUN.search(lower) is not None)


#: three spelled digits in a row, or one beside written digits
SPELLED_RUN = re.compile(r"(?:(?:%s)[\s-]?){3}|[0-9][\s-]?(?:%s)\b|\b(?:%s)[\s-]?[0-9]" % (("|".join(SPELLED),) * 3))


def in_order(spans: list[Span]) -> list[Span]:
    """Spans by start, then kind."""
    return sorted(spans, key=lambda span: (span[0], span[2], span[1]))


def find_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Plain spans, and all spans: the plain ones and those behind a disguise,
    which do not overlap a plain one of their kind. Both are in order."""
    plain = in_order([*plain_spans(text)])
    if not disguised(text):
        return plain, plain
    clear, starts, ends, changed = rewritten(text)
    more = []
    for start, end, kind in plain_spans(clear):
        if any(changed[start:end]):
            span = (starts[start], ends[end - 1], kind)
            if not any(a < span[1] and span[0] < b and kind == k for a, b, k in plain):
                more.append(span)
    return plain, in_order(plain + more)


def joined(spans: list[Span]) -> str:
    """Spans as kind:start:end, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans)


def pii_finder() -> Callable[[str], tuple]:
    """Of one text: the number of spans per kind, the plain spans and all spans, joined."""
    def find(text: str) -> tuple:
        plain, spans = find_spans(text)
        kinds = [kind for _, _, kind in spans]
        return *(kinds.count(kind) for kind in range(len(KINDS))), joined(plain), joined(spans)

    return find
