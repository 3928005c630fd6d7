"""Tests for URL filtering. All URLs are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.bloom_cascade import build_cascade
from tallyhouse.llm.url_filter import classify_urls
from tests.comparing import assert_matches_reference_sql, assert_rows_equal
from tests.llm.corpora import table, with_conflicting_columns

DEEPLY_NESTED_HOST = "a." * 5000 + "bad.test"
CASES = [
    (None, "", "", None, "allow", False),
    ("bad.test/x", "", "", None, "allow", False),
    (
        "HTTP://WWW.Example.NET/en/A?q=/de/",
        "www.example.net",
        "/en/A",
        "example.net/en/",
        "allow",
        True,
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block", False),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block", False),
    ("http://example.net?x=/", "example.net", "", None, "allow", False),
    ("http://example.net:80/", "example.net:80", "/", None, "allow", False),
    ("a://É.org/fr/b://c#d", "É.org", "/fr/b://c", "org/fr/", "allow", False),
    ("http://x.bad.test/", "x.bad.test", "/", None, "block", True),
    ("http://notbad.test/", "notbad.test", "/", None, "allow", False),
    ("http://ok.test/page#top", "ok.test", "/page", None, "block", True),
    ("http://ok.test/page2", "ok.test", "/page2", None, "allow", False),
    (f"http://{DEEPLY_NESTED_HOST}/", DEEPLY_NESTED_HOST, "/", None, "block", True),
]


def create_pages_df(spark, rows):
    return with_conflicting_columns(table(spark, rows, "page_id long, url string"))


def create_blocklist_df(spark, *keys):
    return table(spark, [(key,) for key in keys], "key string")


def test_query_matches_reference_sql_without_join(spark, medium):
    classified_df = queries.url_filter(spark, medium)
    assert_matches_reference_sql(classified_df, "url_verdicts", medium)
    assert "Join" not in classified_df._jdf.queryExecution().executedPlan().toString()


def test_bloom_cascade_is_exact_with_high_false_positive_rate(spark):
    all_keys_df = spark.range(3000).selectExpr("id", "string(id) AS key")
    cascade = build_cascade(
        all_keys_df.filter("id % 3 = 0"), all_keys_df, max_bytes=1 << 20, rate=0.2
    )
    assert len(cascade.levels) > 2
    assert (
        all_keys_df.filter(
            cascade.contains(F.col("key")) != (F.col("id") % 3 == 0)
        ).count()
        == 0
    )


@pytest.mark.parametrize("max_filter_bytes", [1 << 20, 0])
def test_applies_rules_and_blocklist(spark, max_filter_bytes):
    cases = [*enumerate(CASES), (None, CASES[8]), (8, CASES[8])]
    blocklist_df = create_blocklist_df(
        spark,
        "bad.test",
        "bad.test",
        None,
        "ok.test/page",
        "www.example.net",
        "unseen.test",
    )
    pages_df = create_pages_df(spark, [(page_id, case[0]) for page_id, case in cases])
    classified_df = classify_urls(
        pages_df, blocklist_df, queries.URL_RULES, max_filter_bytes
    )
    assert_rows_equal(classified_df, [(page_id, *case[1:]) for page_id, case in cases])


def test_empty_tables(spark):
    assert (
        classify_urls(
            create_pages_df(spark, []), create_blocklist_df(spark, "bad.test"), {}
        ).count()
        == 0
    )
    classified_df = classify_urls(
        create_pages_df(spark, [(1, "a://b/c")]), create_blocklist_df(spark), {}
    )
    assert_rows_equal(classified_df, [(1, "b", "/c", None, "allow", False)])
