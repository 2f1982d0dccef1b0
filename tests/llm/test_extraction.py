"""Tests for main text extraction on synthetic pages, some with deliberately malformed HTML."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import extraction
from tallyhouse.llm.extraction import extract_main_text, count_pages_sharing_ngrams
from tallyhouse.llm.html_blocks import parse_blocks
from tallyhouse.session import create_local_df
from tests.llm.corpora import prose, add_conflicting_columns
from tests.support import rows

COOKIE_NOTICE = "We would like to tell you that this site remembers your visits"
HTML_FRAGMENTS = "< > </ <p> </p> <li> <a <svg> </svg> <tr> \" ' = <!-- & x".split()
SINGLE_PAGE_CASES = {
    "<p>a &amp; b&#33; &lt;p&gt;\n\t c<b>d</b><br>e<p>😀": "a & b! <p> cd e 😀",
    '<title>t</title><script>x="</p>"</script><!-- <p>c --><STYLE>p{}</STYLE>text': "text",
    "<header>h</header><nav>n</nav>own<aside>s</aside><form>f</form><footer>f</footer>": "own",
    "<div>out</div><article><header><h1>Title</h1></header><p>in</article>": "Title in",
    '<article>a<div class="ad-slot">buy</div>b<div id="comments"><article>c</article>': "a b",
    '<body class="sidebar"><div class="has-sidebar"><p title="a > b">x < y</p>': "x < y",
    '<ul><li><a href="/">Home</a><li><a>About</a></ul><p>See <a>this</a> too': "See this too",
    '<p>a<span hidden>b</span><button>c</button>d<p style="display: none">e<p>f': "ad f",
    "<div>Sale!</div><div><h1>Title</h1><p>The whole story</div><div>Nice": "Title The whole story",
    "<div><h1>Title</h1><p>By me</div><div>The whole story</div>": "Title By me The whole story",
    f"a<svg><path></path></svg>&#{'0' * 5000}98;&#{'9' * 5000};": "ab\ufffd",
    "<p>cut off <a href='": "cut off",
    "</div></p>stray<script>never ends": "stray",
    "<nav>only a menu</nav>": "",
    '<form><nav>n</nav><div id="content"><h1>Title</h1><p>in<form>f</form></div>out': "Title in",
    '<div class="content-sidebar-wrap"><article><h1>Title</h1>in</article><div>s': "Title in",
    '<article class="post comments-open"><h1>Title</h1>in<div class="comments">c': "Title in",
    '<p>The whole story<div class="related"><article><h1>Other</h1>': "The whole story",
    '<article>a</article><div id="comments"><article><h1>Reply</h1>a long one': "a",
    "<aside><article><h1>Other</h1></aside><div hidden><article><h1>Unseen</h1>": "",
    '<div class="cookieBanner">c</div><div class="hasSidebar">own</div><p ID="sideBar">s': "own",
    "": "",
    None: "",
}


def extract_page_texts(spark, pages, **options):
    records = [(page_id, *page) for page_id, page in enumerate(pages)]
    df = add_conflicting_columns(
        create_local_df(spark, records, "page_id long, url string, html string")
    )
    actual = rows(extract_main_text(df, **options))
    assert [row[:2] for row in actual] == [row[:2] for row in records]
    assert all(n_chars == len(text) for _, _, text, n_chars, *_ in actual)
    return [text for _, _, text, *_ in actual]


@pytest.fixture(scope="module")
def articles():
    rng = random.Random(1)
    return [" ".join(prose(rng, 40)) for _ in range(300)]


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=14), min_size=1, max_size=5), st.integers(1, 5))
def test_shared_ngram_counts_match_brute_force(pages, n):
    terminated = [text + chr(200 + i) for i, text in enumerate(pages)]

    def max_page_count(text, pos):
        starts = range(max(pos - n + 1, 0), min(pos, len(text) - n) + 1)
        return max(
            (sum(text[s : s + n] in page for page in terminated) for s in starts),
            default=1,
        )

    expected = [
        max_page_count(text, pos) for text in terminated for pos in range(len(text))
    ]
    tokens = np.array([*map(ord, "".join(terminated))])
    page_ids = np.repeat(np.arange(len(terminated)), [*map(len, terminated)])
    assert count_pages_sharing_ngrams(tokens, page_ids, n).tolist() == expected


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_parses_arbitrary_markup(fragments):
    assert all(block.text.strip() for block in parse_blocks(["".join(fragments)])[0])


def test_single_page_hosts_use_markup_rules_only(spark):
    pages = [
        (f"http://{i}.example.org/", html) for i, html in enumerate(SINGLE_PAGE_CASES)
    ]
    assert extract_page_texts(spark, pages) == list(SINGLE_PAGE_CASES.values())


@pytest.mark.parametrize("shard_pages", [128, 40])
def test_detects_unmarked_boilerplate_by_repetition(spark, articles, shard_pages):
    ads = [f"Buy the best {product} in town for less" for product in ("shoes", "hats")]
    pages = [
        (
            f"https://user@Big.example.org:8080/{i}",
            f"<div>{COOKIE_NOTICE}</div><p>{text}</p><div class=x1>{ads[i % 2]}</div>",
        )
        for i, text in enumerate(articles)
    ]
    other_host = ("http://other.example.org", f"<div>{COOKIE_NOTICE}</div>")
    assert extract_page_texts(spark, [*pages, other_host], shard_pages=shard_pages) == [
        *articles,
        COOKIE_NOTICE,
    ]


@pytest.mark.parametrize("shard_pages", [1, 7, 128, 1000])
def test_removes_rare_boilerplate_regardless_of_shard_size(
    spark, articles, shard_pages
):
    notices = [
        f"<div>{COOKIE_NOTICE}</div>" * (i % 100 == 0) for i in range(len(articles))
    ]
    pages = [
        ("//a.example.org/", f"{notice}<p>{text}")
        for notice, text in zip(notices, articles)
    ]
    assert extract_page_texts(spark, pages, shard_pages=shard_pages) == articles


@pytest.mark.parametrize("shard_pages", [1, 4, 128])
def test_duplicate_pages_count_once_across_shards(spark, articles, shard_pages):
    def make_site(host, n_distinct):
        return [
            (host, f"<article><p>{text}<p>{COOKIE_NOTICE}")
            for text in articles[:n_distinct]
        ] * 5

    actual = extract_page_texts(
        spark, make_site("four", 4) + make_site("five", 5), shard_pages=shard_pages
    )
    assert (
        actual
        == [f"{text} {COOKIE_NOTICE}" for text in articles[:4]] * 5 + articles[:5] * 5
    )


@pytest.mark.parametrize(
    ("count", "characters", "layout"),
    [
        pytest.param(101, 42_000, "<div>{}</div><p>{}", id="one page left over"),
        pytest.param(103, 42_000, "<article><p>{}<p>{}", id="three pages left over"),
        pytest.param(6, 1_100_000, "<article><p>{}<p>{}", id="very large pages"),
    ],
)
def test_page_size_does_not_affect_extracted_text(
    spark, configure, articles, count, characters, layout
):
    # With a single partition, only the character limit splits a host's pages.
    configure("spark.sql.shuffle.partitions", 1)
    unpadded = (
        f"{layout.format(COOKIE_NOTICE, text)}<script>" for text in articles[:count]
    )
    pages = [("//a.example.org/", html.ljust(characters, ";")) for html in unpadded]
    assert extract_page_texts(spark, pages) == articles[:count]


def test_removes_sitewide_boilerplate_but_keeps_quotes_shared_by_few_articles(
    spark, articles
):
    quotes = [articles[-1] if i < 3 else "x" for i in range(12)]
    pages = [
        (
            "//a.example.org/",
            f"<article><p>{text}<p>{quote}<p>{COOKIE_NOTICE}</article>",
        )
        for text, quote in zip(articles, quotes)
    ]
    actual = extract_page_texts(spark, pages)
    assert actual == [f"{text} {quote}" for text, quote in zip(articles, quotes)]


def test_duplicate_and_near_duplicate_articles_keep_their_text(spark, articles):
    duplicates = [("http://a.example.org", f"<p>{articles[0]}")] * 9
    near_duplicates = [
        (None, f"<article><p>{articles[0]}<p>day {day}</article>") for day in range(9)
    ]
    expected = [*[articles[0]] * 9, *(f"{articles[0]} day {day}" for day in range(9))]
    assert extract_page_texts(spark, duplicates + near_duplicates) == expected


def test_long_deeply_nested_page_is_not_truncated(spark):
    html = "".join(f"<div><b>word{i} " for i in range(40_000))
    assert extract_page_texts(spark, [("x", html)]) == [
        " ".join(f"word{n}" for n in range(40_000))
    ]


def test_preserves_duplicate_rows_and_handles_empty_input(spark):
    df = create_local_df(
        spark, [(None, None, "a")] * 2, "page_id long, url string, html string"
    )
    assert rows(extract_main_text(df)) == [(None, None, "a", 1, 0, 0)] * 2
    assert extract_page_texts(spark, []) == []


def test_only_a_few_pages_are_parsed_twice(spark, monkeypatch):
    parse_count = spark.sparkContext.accumulator(0)
    original_parse = extraction._parse

    def counting_parse(batches, **options):
        for batch in original_parse(batches, **options):
            parse_count.add(len(batch))
            yield batch

    monkeypatch.setattr(extraction, "_parse", counting_parse)
    texts = [f"page {i}" for i in range(4000)]
    assert extract_page_texts(spark, [("x", text) for text in texts]) == texts
    assert len(texts) <= parse_count.value < 1.2 * len(texts)
