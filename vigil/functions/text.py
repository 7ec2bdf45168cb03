"""Text matching and field extraction helpers."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def like_to_regex(pattern: str) -> str:
    """Translate a SQL LIKE body (with '%' wildcards, no anchors) to a Java
    regex fragment; every other character is matched literally."""
    parts = pattern.split("%")
    return ".*".join(r"\Q" + p + r"\E" if p else "" for p in parts)


def match_lexicon(col, patterns: Iterable[str]) -> Column:
    """True if lower(col) contains any of the LIKE-style patterns.

    The text is lower-cased once. Plain phrases are searched as they are, which
    is much faster in long texts than a regex with as many branches; only
    patterns with a '%' inside need one. NULL text gives NULL (never true).
    """
    c = F.col(col) if isinstance(col, str) else col
    lowered = [p.lower() for p in patterns]
    wild = "|".join(like_to_regex(p) for p in lowered if "%" in p)

    def found(text: Column) -> Column:
        tests = [text.contains(F.lit(p)) for p in lowered if "%" not in p]
        return reduce(Column.__or__, tests + ([text.rlike("(?s)(?:" + wild + ")")] if wild else []))

    return F.get(F.transform(F.array(F.lower(c)), found), F.lit(0))


def line_after(text, label: str) -> Column:
    """Rest of the line following the first occurrence of label, trimmed.

    NULL when the label does not occur (or text is NULL)."""
    t = F.col(text) if isinstance(text, str) else text
    rest = F.regexp_extract(t, r"\Q" + label + r"\E([^\r\n]*)", 1)
    return F.when(F.instr(t, label) > 0, F.trim(rest))


def number_after(text, label: str) -> Column:
    """First decimal number on the line after the first occurrence of label."""
    t = F.col(text) if isinstance(text, str) else text
    pattern = r"\Q" + label + r"\E[^\r\n0-9]*([0-9]+(?:\.[0-9]+)?)"
    return F.nullif(F.regexp_extract(t, pattern, 1), F.lit("")).try_cast("double")
