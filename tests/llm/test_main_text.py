"""Tests for HTML main text extraction, using synthetic pages and reader comments."""

from __future__ import annotations

import html
import random
import re
import time

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.html_blocks import text_blocks
from tallyhouse.llm.main_text import (
    read_builtin_labels,
    extract_main_text,
    label_blocks,
    train_block_tree,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    generate_random_text,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)

FIRST, SECOND, NOISE = (
    generate_random_text(random.Random(seed), 45) for seed in range(3)
)
BODY = f"<h1>A Title</h1><p>{FIRST}<p>{SECOND}"
MAIN = f"A Title\n{FIRST}\n{SECOND}"
NAV_LINKS_HTML = "<ul><li><a href=/a>Home</a><li><a href='/b?x>1'>Our shop</a></ul>"
LAYOUTS = [
    f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main>{BODY}</main><footer><p>{NOISE}</footer>",
    f"<body class='has-sidebar'><div id=content>{BODY}</div><div class=sideBar-x role=complementary>{NOISE}</div>",
    f"<div class='cookie-notice'><p>{NOISE}</div><article>{BODY}<section id=comments><article><p>{NOISE}",
    f"<form><div>{NAV_LINKS_HTML}</div><article>{BODY}<form><p>{NOISE}</form><aside>{NOISE}</aside></article></form>",
    f"<ARTICLE><header><h1>A Title</h1></header><P>{FIRST}<div hidden>{NOISE}</div><P>{SECOND}{NAV_LINKS_HTML}</ARTICLE>",
    f"<div>{NAV_LINKS_HTML}</div><div>{BODY}</div><div>{NAV_LINKS_HTML}</div><div>All rights reserved</div>",
    BODY,
    f"<div>{NAV_LINKS_HTML}</div><h2>A Title</h2><div>{FIRST}</div><div>{SECOND}</div>",
    f"<table><tr><td>{NAV_LINKS_HTML}<td>{BODY}<tr><td>{NAV_LINKS_HTML}</table>",
]


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(read_builtin_labels(spark))


def run_extraction(spark, tree, rows):
    return extract_main_text(
        with_conflicting_columns(
            table(spark, rows, "page_id long, url string, html string")
        ),
        tree,
    )


def extract_article_text(page):
    parts = re.split(
        r"</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    lines = (
        " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split()) for part in parts
    )
    return "\n".join(filter(None, lines))


def test_query_extracts_article_text_from_unseen_pages(spark, medium):
    pages = read_parquet_rows(medium, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, text := extract_article_text(page), len(text))
        for page_id, url, page in pages
    ]
    assert_rows_equal(queries.html_extraction(spark, medium), expected)


def test_extracts_main_text_across_layouts(spark, tree):
    result_df = run_extraction(
        spark, tree, [(page_id, None, page) for page_id, page in enumerate(LAYOUTS)]
    )
    assert_rows_equal(
        result_df.select("page_id", "text"),
        [(page_id, MAIN) for page_id in range(len(LAYOUTS))],
    )


@pytest.mark.parametrize(
    "page, texts",
    [
        (
            "a<b>b</b>c<br>d&nbsp;&lt;p&gt; &#x1F600; &amp;amp;",
            ["abc d <p> \U0001f600 &amp;"],
        ),
        (
            "<script>'</p>'</script><!-- <p>x --><p>1 < 2\n\t3<style>p{}</style></p>4",
            ["1 < 2 3", "4"],
        ),
        (
            "<p>one <button>Share</button>two<svg/> three</p></div></p><p title='>'>four",
            ["one two three", "four"],
        ),
        ("<p>cut off <a href='x", ["cut off"]),
        ("<p>open<script>never closed <p>x", ["open"]),
        ("<script>a</script-x>b</SCRIPT >c", ["c"]),
    ],
)
def test_parses_text_blocks_from_malformed_html(page, texts):
    assert [block["text"] for block in text_blocks(page)] == texts


def test_decodes_numeric_character_references_of_any_length():
    page = f"&#{'9' * 5000}; &#{'0' * 5000}65; &#{'0' * 5000}; &#x{'f' * 5000};"
    assert [block["text"] for block in text_blocks(page)] == ["\ufffd A \ufffd \ufffd"]


def test_parses_unterminated_end_tags_in_linear_time():
    start = time.process_time()
    assert [
        block["text"] for block in text_blocks("a<script>" + "</script " * 100_000)
    ] == ["a"]
    assert time.process_time() - start < 5


def test_handles_edge_case_rows(spark, tree):
    long_page = "<article>" + "<div><b>word \U0001f600" * 30_000
    rows = [
        (None, None, None),
        (1, "u", ""),
        (1, "u", ""),
        (2, "v", f"<nav>{NAV_LINKS_HTML}</nav>"),
        (3, "w", long_page),
    ]
    text = "\n".join(["word \U0001f600"] * 30_000)
    expected = [
        *((page_id, url, "", 0) for page_id, url, _ in rows[:-1]),
        (3, "w", text, len(text)),
    ]
    assert_rows_equal(run_extraction(spark, tree, rows), expected)
    assert run_extraction(spark, tree, []).count() == 0


def test_trains_tree_on_custom_labelled_pages(spark):
    examples = [
        (page_id, f"<p><a href=x>link {page_id}</a><p>{FIRST}", f"link {page_id}")
        for page_id in range(4)
    ]
    labelled_df = label_blocks(
        table(spark, examples, "page_id long, html string, main_text string")
    )
    result_df = run_extraction(
        spark,
        train_block_tree(labelled_df),
        [(1, None, f"<p>{SECOND}<p><a href=y>only this</a>")],
    )
    assert result_df.first().text == "only this"
    with pytest.raises(ValueError, match="more than 7 blocks"):
        train_block_tree(labelled_df, max_blocks=7)
