"""Main text of small pages made up for the tests."""

from __future__ import annotations

import random

import pytest

from vigil.llm.html_text import main_text, page_lines, shared_places

PAGES = "page_id long, url string, html string, text string, host int"  # the last two only clash in name


def extract(spark, rows):
    df = spark.createDataFrame([(i, url, html, "x", 1) for i, url, html in rows], PAGES)
    return {(r.page_id, r.url): r.text for r in main_text(df.repartition(3)).collect()}


def test_shared_places_is_a_longest_common_subsequence():
    rng = random.Random(6)
    for _ in range(300):
        a, b = ([rng.randrange(5) for _ in range(rng.randrange(0, 25))] for _ in range(2))
        longest = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                longest[i + 1][j + 1] = longest[i][j] + 1 if x == y else max(longest[i][j + 1], longest[i + 1][j])
        places = shared_places(a, b)
        assert places == sorted(set(places)) and len(places) == longest[-1][-1]
        rest = iter(b)
        assert all(a[place] in rest for place in places)  # in this order in b too


@pytest.mark.parametrize("html, lines", [
    ("<html><head><title>t</title></head><body><nav>menu</nav><article><h1>A &amp; B</h1><p>one\n two<br>three<p>four"
     "</article><footer>f</footer>", ["A & B", "one two three", "four"]),
    ('<script>var t="</p><article>no";</script><article>yes <b>b</b>old<!-- no --></article>tail', ["yes bold"]),
    ('<div class="ad"><div>x</div>y</div><article>in<div class="ad">x</div>out</article>', ["in", "out"]),
    ('<article>text<section id="comments"><article>I disagree</article></section></article>', ["text"]),
    ('<article>text</article><div id=comments><article class="comment">me too</article></div>', ["text"]),
    ('<article>a<aside>b</aside><form>c<input value=">">d</form><p class="notice">e<p>f</article>', ["a", "f"]),
    ('<form action="x"><div class="has-sidebar"><article>a</article></div></form>', ["a"]),
    ("<article>a &lt;b&gt; &amp;lt; &eacute;&#233;&nbsp;c &am", ["a <b> &lt; éé c &am"]),
    ("<article><table><tr><td>1<td>2<tr><td>3</table></article>", ["1 2", "3"]),
    ("<article>open <script>never closed", ["open"]),
    ("<article>a < b and <a href='x>y'>c</a></article>", ["a < b and c"]),
    ('<article data-x="unclosed>a</article>', ["a"]),
    ("", []), ("plain", ["plain"]), ("<main>m</main>rest", ["m"])])
def test_lines_of_a_page(html, lines):
    assert page_lines(html)[1] == lines


def test_lines_that_the_nearest_page_shares_are_deleted(spark):
    def page(*own):
        return "<div>Home</div><div>All news</div>" + "".join(f"<div>{line}</div>" for line in own) + "<div>Imprint</div>"

    rows = [(1, "http://a.example/news/1", page("first", "Home")), (2, "http://a.example/news/2?x=1", page("second")),
            (3, "http://a.example/shop/1", "<div>Basket</div><div>shoes</div>"),
            (4, "http://a.example/shop/2#top", "<div>Basket</div><div>shirts</div>"),
            (5, "http://b.example/news/1", page("first")),  # alone on its host
            (6, "http://a.example/news/2?x=2", page("second")), (2, "http://a.example/news/2?x=1", page("second"))]
    assert extract(spark, rows) == {
        (1, rows[0][1]): "first\nHome", (2, rows[1][1]): "second", (3, rows[2][1]): "shoes", (4, rows[3][1]): "shirts",
        (5, rows[4][1]): "Home\nAll news\nfirst\nImprint", (6, rows[5][1]): "second"}


def test_articles_keep_lines_that_other_pages_quote(spark):
    html = "<nav>n</nav><article><p>same</p><p>{}</p></article>"
    rows = [(i, f"http://a.example/{i}", html.format(i % 2)) for i in range(4)]
    assert set(extract(spark, rows).values()) == {"same\n0", "same\n1"}


def test_pages_that_mark_their_article_are_compared_too(spark):
    html = "<article><p>same</p><p>{}</p></article>"
    rows = [(i, f"http://a.example/{i}", html.format(i), "x", 1) for i in range(3)] + [(3, "http://b.example", html, "x", 1)]
    got = {row.page_id: (row.text, row.n_shared) for row in main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {0: ("same\n0", 1), 1: ("same\n1", 1), 2: ("same\n2", 1), 3: ("same\n{}", 0)}


def test_odd_pages(spark):
    long = "<article>" + "<p>word " * 20_000
    rows = [(1, None, None), (None, "http://a.example", ""), (None, None, "<p>a"), (4, "no url", "<nav>x</nav>"),
            (5, "http://a.example/x", long), (6, "http://c.example", "<p>b" * 3000)]
    got = extract(spark, rows)
    assert got[(5, "http://a.example/x")] == "\n".join(["word"] * 20_000)
    assert got[(6, "http://c.example")] == "\n".join("b" * 3000)
    assert [got[key] for key in [(1, None), (None, "http://a.example"), (None, None), (4, "no url")]] == ["", "", "a", ""]
    assert main_text(spark.createDataFrame([], PAGES)).count() == 0
