"""Main text of web pages.

Every page is compared with the page of the nearest URL on the same host: their
lines are aligned by a longest common subsequence, and the lines that both share
belong to the site, not to the page. Markup then corrects this: what stands in
menus, headers, footers, sidebars, notices, adverts, forms or reader comments
never counts, and what stands in an article element always does, also where
another page quotes it.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections.abc import Iterator, Sequence
from html import unescape
from math import isqrt

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vigil.sources.scratch import Scratch
from vigil.operators.rank import rank_within

#: comments, elements whose content is no markup, declarations, and tags
TOKEN = re.compile(r"""
    <!--.*?(?:--!?>|\Z)
  | <(script|style|textarea|title|iframe|noembed|noframes|xmp)\b[^>]*>.*?(?:</\1\b[^>]*>|\Z)
  | <[!?][^>]*>
  | <(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^<>"']|"[^"<]*+"|'[^'<]*+')*+|[^>]*)>
""", re.S | re.I | re.X)
#: elements that begin and end a line; a row of a table is one line
BLOCKS = frozenset("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section summary table tbody tfoot thead
    tr ul""".split())
#: elements inside a line that part words
SPACES = frozenset("br td th".split())
#: elements without content
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: elements that never hold main text
ASIDE = frozenset("""
    aside audio button canvas dialog footer form head header menu nav noscript object select svg template
    video""".split())
#: elements that a class, id or role can mark as such
MARKABLE = frozenset("a article center details div dl figure ol p section span table ul".split())
MARKED = re.compile(r"""
    \b(?:class|id|role)\s*=\s*(?:"[^"]*|'[^']*|[^\s"'>]*)
    (?<![a-z])(?<!has-)(?<!no-)(?<!with-)(?<!without-)
    (?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|popup|modal|newsletter|subscribe
       |sidebar|complementary|widget|related|recommended|share|sharing|social|comments?|comment-?list|disqus|respond
       |nav|navbar|navigation|menu|breadcrumbs?|pagination|header|masthead|footer|contentinfo|toolbar|login)
    (?![a-z])""", re.I | re.X)
#: elements that may hold articles which aren't the page's own
HOLDERS = frozenset("aside footer section ol ul".split())


def page_lines(html: str) -> tuple[bool, list[str]]:
    """Whether a page marks its article, and the lines of the article (of the
    main element or else the whole page, where it marks none)."""
    lines: list[tuple[int, str]] = []
    words: list[str] = []
    skipped, depth, open_elements, at = "", 0, {"article": 0, "main": 0}, 0

    def end_line() -> None:
        text = " ".join("".join(words).split())
        if text:
            lines.append((2 if open_elements["article"] else int(open_elements["main"] > 0), text))
        words.clear()

    for token in TOKEN.finditer(html):
        if not skipped:
            words.append(unescape(html[at:token.start()]))
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        closes, attributes = bool(token["end"]), token["attributes"]
        opens = not closes and name not in EMPTY
        marked = opens and name in MARKABLE and bool(MARKED.search(attributes))
        if skipped:
            if name == skipped and not attributes.endswith("/"):
                depth += 1 if opens else -1
            left_open = (skipped == "p" and name in BLOCKS) or (skipped == "head" and name == "body") or (
                opens and name in open_elements and not marked and skipped not in HOLDERS)
            if depth and not left_open:
                continue
            skipped = ""
            if depth == 0:
                continue
        if name in BLOCKS:
            end_line()
        elif name in SPACES:
            words.append(" ")
        if opens and (name in ASIDE or marked):
            skipped, depth = name, 1
        elif name in open_elements:
            open_elements[name] = max(0, open_elements[name] + (1 if opens else -1))
    if not skipped:
        words.append(unescape(html[at:]))
    end_line()
    most = max((level for level, _ in lines), default=0)
    return most == 2, [text for level, text in lines if level == most]


def shared_places(ours: Sequence[int], theirs: Sequence[int]) -> list[int]:
    """Places in ``ours`` of a longest common subsequence with ``theirs``.

    Each bit of a row stands for one of our lines. Only every so many rows are
    kept; the others are computed again on the way back, so memory grows with
    the square root of their number.
    """
    full = (1 << len(ours)) - 1
    masks: dict[int, int] = {}
    for place, line in enumerate(ours):
        masks[line] = masks.get(line, 0) | 1 << place

    def rows_after(row: int, lines: Sequence[int]) -> Iterator[int]:
        for line in lines:
            matches = row & masks.get(line, 0)
            row = (row + matches | row - matches) & full
            yield row

    stride = isqrt(len(theirs)) + 1
    kept = [full]
    for start in range(0, len(theirs), stride):
        *_, last = rows_after(kept[-1], theirs[start:start + stride])
        kept.append(last)
    places, column = [], len(ours)
    for block in range(len(kept) - 2, -1, -1):
        rows = [kept[block], *rows_after(kept[block], theirs[block * stride:(block + 1) * stride])]
        row = len(rows) - 1
        while row and column:
            if rows[row] >> (column - 1) & 1:
                column -= 1
            elif rows[row - 1] >> (column - 1) & 1:
                column -= 1
                places.append(column)
                row -= 1
            else:
                row -= 1
    return places[::-1]


def _map(df: DataFrame, schema: str, compute) -> DataFrame:
    """One row for each row, by a function of its values."""
    names = StructType.fromDDL(schema)
    types = to_arrow_schema(names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [compute(*row) for row in zip(*(column.to_pylist() for column in batch.columns))]
            yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in
                                              zip(zip(*rows) if rows else [()] * len(types), types)], schema=types)

    return df.mapInArrow(run, schema)


def _parse(page_id, url: str | None, html: str | None) -> tuple:
    certain, lines = page_lines(html or "")
    address = re.match(r"(?:[a-z][a-z0-9+.-]*:)?//([^/?#]*)([^?#]*)", url or "", re.I)
    host, path = (address[1].lower(), address[2]) if address else ("", url or "")
    marks = [xxhash.xxh64_intdigest(line) - (1 << 63) for line in lines]
    # the lines are written and moved once more, so they are packed
    return (page_id, url, host, path, hashlib.sha256(repr(marks).encode()).digest(), marks, certain,
            zlib.compress("\n".join(lines).encode(), 1))


def _nearest_shared(host: str, content: bytes, path: str, marks: list[int], *others) -> tuple:
    """The lines shared with the closer of the pages before and after."""
    neighbours = [(len(os.path.commonprefix([path, other])), lines)
                  for other, lines in zip(others[::2], others[1::2]) if lines is not None]
    nearest = max(neighbours, key=lambda pair: pair[0], default=(0, []))[1]
    return host, content, shared_places(marks, nearest)


def _own_text(page_id, url: str | None, certain: bool, packed: bytes, shared: list[int] | None) -> tuple:
    """The lines that are left without the shared ones; those of an article stay."""
    lines, site = zlib.decompress(packed).decode().split("\n"), set(shared or ())
    text = "\n".join(line for place, line in enumerate(lines) if certain or place not in site)
    return page_id, url, text, len(text), len(site)


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of each page: page_id, url, text, n_chars and n_shared, the
    number of its lines that the nearest page shares.

    ``pages`` has page_id, url and html; other columns are ignored. Lines are
    joined by line breaks, white space within one is a single blank. A null or
    empty page, or one with nothing but site furniture, has an empty text.
    Rows with null or repeated ids and URLs are all returned. Pages of a host
    with the same lines count as one page, so copies don't delete each other;
    a page alone on its host keeps its lines.
    """
    id_type = f"page_id {pages.schema['page_id'].dataType.simpleString()}"
    scratch = Scratch(pages.sparkSession, "pages")
    parsed = scratch.write(_map(
        pages.select("page_id", "url", "html"),
        f"{id_type}, url string, host string, path string, content binary, marks array<long>, certain boolean, "
        "lines binary", _parse), "parsed")
    distinct = (parsed.where(F.size("marks") > 0).groupBy("host", "content")
                .agg(F.min(F.struct("path", "marks")).alias("page")).select("host", "content", "page.*"))
    placed = rank_within(distinct, [], ["host", "path", "content"], "place")
    around = placed.select("host", "content", "path", "marks", "place")
    for name, step in (("before", 1), ("after", -1)):
        other = placed.select("host", (F.col("place") + step).alias("place"), F.col("path").alias(f"{name}_path"),
                              F.col("marks").alias(name))
        around = around.join(other, ["host", "place"], "left")
    # written, so that Spark knows its size: few shared lines come to the pages instead of moving them
    found = _map(around.select("host", "content", "path", "marks", "before_path", "before", "after_path", "after"),
                 "host string, content binary, shared array<int>", _nearest_shared)
    shared = scratch.write(found.where(F.size("shared") > 0), "shared")
    compared = parsed.join(shared, ["host", "content"], "left")
    return _map(compared.select("page_id", "url", "certain", "lines", "shared"),
                f"{id_type}, url string, text string, n_chars long, n_shared long", _own_text)
