"""Tests for boilerplate removal by page diffing, LCS alignment and HTML line extraction."""

import re
from functools import cache
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from playtally.llm import page_text, queries
from playtally.llm.alignment import find_lcs_positions
from playtally.llm.html_lines import FURNITURE, page_lines
from playtally.llm.page_text import extract_main_text, find_partner_paths
from tests.llm.corpus import make_documents_df
from tests.support import assert_rows_equal, make_df, read_records

PAGES_SCHEMA = "page_id long, url string, html string"


@given(
    st.lists(st.integers(0, 4), max_size=14), st.lists(st.integers(0, 4), max_size=14)
)
def test_alignment_is_a_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        diagonal = lcs_length(i + 1, j + 1) + (left[i] == right[j])
        return max(lcs_length(i + 1, j), lcs_length(i, j + 1), diagonal)

    positions = find_lcs_positions(left, right)
    right_iter = iter(right)
    assert len(positions) == lcs_length(0, 0)
    assert all(left[position] in right_iter for position in sorted(positions))


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        ("<p>a &amp;amp; b&#33;\n\t<b>c</b>d</p>", ["a &amp; b! cd"]),
        ("<P><b>one<br><p>two<hr/>three</i></b>", ["one", "two", "three"]),
        ("<script>x='</p>'</script><style>p{}</style><!-- <p>no</p> -->yes", ["yes"]),
        ('<p title="a > b">1 < 2 <span class="ad">buy</span>always', ["1 < 2 always"]),
        ("<ul><li class=ad>buy<li>read</ul><div hidden>no</div>", ["read"]),
        (
            '<div class="has-sidebar"><p>text</p><div id="side_nav">menu</div></div>',
            ["text"],
        ),
        (
            "<header>site</header><article><header><h1>title</h1></header></article>",
            ["title"],
        ),
        (
            '<div><a href="/">home</a> | <a href=/x/>x</a></div><p>see <a>this</a>',
            ["see this"],
        ),
        (
            "<form><main>text</main><button>send</button></form><svg/>end<p",
            ["text", "end"],
        ),
    ],
)
def test_extracts_non_boilerplate_lines(html, lines):
    assert [line.text for line in page_lines(html) if line.zone != FURNITURE] == lines


def test_handles_oversized_character_references_and_unbalanced_tags():
    tags = "".join(tag * 50_000 for tag in ("<b>", "</i>", "<a x='"))
    html = f"&#{'0' * 5000}65;&#{'9' * 5000};{tags}"
    assert [line.text for line in page_lines(html)] == ["A\ufffd"]


def test_partner_is_adjacent_path_with_longest_common_prefix(spark):
    paths = [f"/{section}/{n:03}" for section in "abc" for n in range(0, 400, 7)]
    host_paths = [("big", path) for path in paths] + [
        ("big", paths[0]),
        ("lone", "/"),
        (None, "/"),
    ]

    def expected_partner(i):
        def common_prefix_score(candidate):
            return sum(
                paths[i][:end] == candidate[:end] for end in range(len(candidate))
            )

        return max(
            paths[max(i - 1, 0) : i] + paths[i + 1 : i + 2], key=common_prefix_score
        )

    result_df = find_partner_paths(
        make_df(spark, host_paths, "host string, path string")
    )
    assert_rows_equal(
        result_df, [("big", path, expected_partner(i)) for i, path in enumerate(paths)]
    )


def test_removes_shared_boilerplate_and_handles_edge_case_rows(spark):
    def make_plain_page(*lines):
        return "".join(
            f"<div>{line}</div>" for line in ["Our site", *lines, "All rights"]
        )

    def make_article_page(unique_text):
        return f"<div>Hi {unique_text}</div><article><p>{unique_text}<p>Quoted<div class=x>Tell others</div>"

    many_lines = [f"line {n}" for n in range(20_000)]
    cases = [
        (
            1,
            "https://a.example/news/1",
            make_plain_page("First", "Our site"),
            "First\nOur site",
        ),
        (
            1,
            "https://a.example/news/1",
            make_plain_page("First", "Our site"),
            "First\nOur site",
        ),
        (2, "http://A.example/news/2#top", make_plain_page("Second"), "Second"),
        (
            None,
            "https://a.example/news/3",
            make_plain_page(*many_lines),
            "\n".join(many_lines),
        ),
        (4, "https://b.example/1", make_article_page("One"), "One\nQuoted"),
        (5, "https://b.example/2", make_article_page("Two"), "Two\nQuoted"),
        (6, "https://c.example/x", "<p>Copy 😀</p>", "Copy 😀"),
        (7, "https://c.example/x?ref=1", "<p>Copy 😀</p>", "Copy 😀"),
        (8, "https://d.example/", "<nav>Menu</nav>Alone", "Alone"),
        (9, None, make_plain_page("No url"), "Our site\nNo url\nAll rights"),
        (10, "nonsense", None, ""),
        (11, "https://e.example/", "", ""),
    ]
    result_df = extract_main_text(
        make_documents_df(spark, [case[:3] for case in cases], PAGES_SCHEMA)
    )
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert_rows_equal(result_df.drop("n_shared"), expected)


def test_empty_table(spark):
    assert extract_main_text(make_documents_df(spark, [], PAGES_SCHEMA)).collect() == []


def test_query_extracts_article_text_blocks(spark, medium):
    def extract_article_text(html):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", html)[1]
        )
        texts = (
            " ".join(unescape(block.replace("<b>", "")).split()) for block in blocks
        )
        return "\n".join(filter(None, texts))

    expected = [
        (page["page_id"], extract_article_text(page["html"]))
        for page in read_records(medium, "pages")
    ]
    assert_rows_equal(
        queries.html_extraction(spark, medium).select("page_id", "text"), expected
    )


def test_every_page_is_parsed_once(spark, medium, monkeypatch):
    parse_count = spark.sparkContext.accumulator(0)

    def page_lines_spy(html):
        parse_count.add(1)
        return page_lines(html)

    monkeypatch.setattr(page_text, "page_lines", page_lines_spy)
    assert len(queries.html_extraction(spark, medium).collect()) == parse_count.value
