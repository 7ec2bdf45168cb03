"""Credentials in texts: regular expressions behind a trigram index.

Each rule's expression is turned into a Boolean query of trigrams that every
match must contain. Postings of those trigrams select the documents that are
worth matching; a rule without such trigrams matches every document. All work
is done by DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from re import _constants as op, _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: an AND of clauses, each an OR of trigram sets
Query = list[set[frozenset[str]]]


SPANS = "array<struct<start:int,rule:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``shortest`` characters."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)


def trigram_query(pattern: str) -> Query:
    """What every match of a pattern contains, in lower case; empty if nothing is certain."""
    clauses: Query = []
    exact = {""}  # what the text since the last uncertain part can be

    def settle() -> None:
        nonlocal exact
        grams = {frozenset(text[i:i + 3] for i in range(len(text) - 2)) for text in exact}
        if frozenset() not in grams:
            clauses.append({gram for gram in grams if not any(other < gram for other in grams)})
        exact = {""}

    def options(item) -> set[str] | None:
        """All texts that an item can match, if they are few."""
        kind, value = item
        if kind is op.LITERAL:
            return {chr(value).lower()}
        if kind is op.IN and len(value) <= 4 and all(k is op.LITERAL for k, _ in value):
            return {chr(v).lower() for _, v in value}
        if kind is op.SUBPATTERN:
            return sequence(value[3])
        if kind is op.BRANCH:
            parts = [sequence(branch) for branch in value[1]]
            return None if None in parts else set().union(*parts)
        if kind is op.MAX_REPEAT and value[:2] == (0, 1):
            inner = sequence(value[2])
            return None if inner is None else {"", *inner}
        return None

    def sequence(items) -> set[str] | None:
        parts = [options(item) for item in items]
        if None in parts:
            return None
        out = reduce(lambda so_far, part: {a + b for a in so_far for b in part}, parts, {""})
        return out if len(out) <= 64 else None

    for item in _parser.parse(pattern):
        part = options(item)
        if part is None or len(part) * len(exact) > 64:
            settle()
        exact = {a + b for a in exact for b in part or {""}}
    settle()
    return clauses


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index of the given trigrams: (trigram, doc_id), in lower case."""
    folded = docs.select("doc_id", F.lower("text").alias("folded"))
    present = F.array(*(F.when(F.contains("folded", F.lit(gram)), F.lit(gram)) for gram in trigrams))
    return folded.select("doc_id", F.explode(F.array_compact(present)).alias("trigram"))


def candidates(docs: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Documents whose postings satisfy a rule's query: (doc_id, rules)."""
    trigrams = sorted({gram for query in queries.values() for clause in query for grams in clause for gram in grams})
    found = postings(docs, trigrams).groupBy("doc_id").agg(F.collect_set("trigram").alias("found"))

    def holds(query: Query) -> Column:
        return reduce(Column.__and__, (reduce(Column.__or__, (
            F.size(F.array_except(F.array(*map(F.lit, sorted(grams))), "found")) == 0
            for grams in clause)) for clause in query))

    rules = F.array_compact(F.array(*(F.when(holds(query), F.lit(kind)) for kind, query in queries.items())))
    return found.select("doc_id", rules.alias("rules")).where(F.size("rules") > 0)


def matches(text: Column, rule: Rule, number: int) -> Column:
    """Spans (start, number, end) of a rule in a text, in code points.

    The parts between the matches and the matches themselves alternate, so
    their lengths give every position.
    """
    between = F.transform(F.split(text, rule.pattern, -1), F.char_length)
    hits = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.char_length)
    sizes = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), F.char_length)
    empty = F.array().cast(SPANS)

    def add(state: Column, hit: Column) -> Column:
        start = state["at"] + hit["between"]
        span = F.struct(start.alias("start"), F.lit(number).alias("rule"), (start + hit["hits"]).alias("end"))
        return F.struct((start + hit["hits"]).alias("at"),
                        F.when(hit["sizes"] >= rule.shortest, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(
        F.arrays_zip(F.slice(between, 1, F.size(hits)).alias("between"), hits.alias("hits"), sizes.alias("sizes")),
        F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda state: state["spans"])


def _with_spans(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Each input row as ``row``, with the spans of its text."""
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    chosen = candidates(docs, queries)
    marked = docs.select(F.struct("*").alias("row")).join(
        chosen, F.col("row.doc_id").eqNullSafe(F.col("doc_id")), "left")
    text, none = F.col("row.text"), F.array().cast(SPANS)
    spans = [F.when((F.array_contains("rules", rule.kind) if rule.kind in queries else F.lit(True))
                    & text.rlike(rule.pattern), matches(text, rule, i)).otherwise(none)
             for i, rule in enumerate(rules)]
    return marked.select("row", F.array_sort(F.concat(*spans)).alias("spans"))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Credentials in every whole text: doc_id and spans, one row per input row.

    ``spans`` is an array of (start, rule, end): code points, end exclusive,
    and the number of the rule, in order of start and rule. Per rule the
    leftmost matches count, without overlap; those that are too short are
    dropped. Null and empty texts have no spans. Repeated rows and null ids are
    matched like others; columns other than doc_id and text are ignored.
    """
    return _with_spans(docs.select("doc_id", "text"), rules).select("row.doc_id", "spans")


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents, all columns, with each credential replaced by its kind in brackets."""
    kinds = F.array(*(F.lit(f"[{rule.kind}]") for rule in rules))
    text = F.col("row.text")

    def add(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        longer = F.struct(span["end"].alias("at"), F.concat(
            state["out"], before, F.element_at(kinds, span["rule"] + 1)).alias("out"))
        # a span that starts within the last one only extends what is masked
        inside = F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["out"].alias("out"))
        return F.when(span["start"] >= state["at"], longer).otherwise(inside)

    masked = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), add,
                         lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))
    return _with_spans(docs, rules).select(
        F.when(F.size("spans") > 0, F.col("row").withField("text", masked)).otherwise(F.col("row")).alias("row")
    ).select("row.*")
