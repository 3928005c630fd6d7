"""Allow or block pages by URL, applying manual rules first and then a blocklist."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.bloom_cascade import CascadeTooLargeError, build_cascade
from tallyhouse.llm.expressions import let
from tallyhouse.operators.joins import join_lookup

# Hostname keywords that indicate gambling, adult and piracy sites.
UNWANTED_HOST_WORDS = (
    "adult",
    "bet",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "slots",
    "warez",
    "xxx",
)
_URL_PATTERN = "://([^/?#]*)([^?#]*)"
# Maximum number of labels in a domain name.
_MAX_HOST_LABELS = 127


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    return _ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 1))


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 2)


def _blocklist_lookup_keys(host: Column, path: Column) -> Column:
    """Return the blocklist keys that would match a URL: its host plus path, its host and each parent domain."""

    def domain_suffixes(labels: Column) -> Column:
        depths = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(_MAX_HOST_LABELS)))
        return F.transform(
            depths, lambda depth: F.array_join(F.slice(labels, -depth, depth), ".")
        )

    return F.array_union(
        F.array(F.concat(host, path), host), let(F.split(host, r"\."), domain_suffixes)
    )


def _best_matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    candidates = []
    for rule in sorted(rules, key=lambda rule: (-len(rule), rule)):
        if rules[rule] not in ("allow", "block"):
            raise ValueError(f"Rule {rule!r} must allow or block, not {rules[rule]!r}")
        domain, slash, path_prefix = rule.partition("/")
        is_match = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(
            slash + path_prefix
        )
        candidates.append(
            F.when(
                is_match,
                F.struct(
                    F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict")
                ),
            )
        )
    return F.coalesce(
        *candidates, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def build_host_blocklist(
    pages_df: DataFrame, words: Sequence[str] = UNWANTED_HOST_WORDS
) -> DataFrame:
    """Build a blocklist of the crawled hosts whose name contains any of `words` as a whole word."""
    hosts_df = pages_df.select(url_host(F.col("url")).alias("key"))
    return hosts_df.filter(
        F.exists(F.split("key", "[^a-z]+"), lambda word: word.isin(list(words)))
    ).distinct()


def _with_blocklist_flag(
    urls_df: DataFrame, blocklist_df: DataFrame, max_filter_bytes: int
) -> DataFrame:
    lookup_keys = _blocklist_lookup_keys(F.col("host"), F.col("path"))
    all_keys_df = urls_df.select("host", "path", F.explode(lookup_keys).alias("key"))
    try:
        cascade = build_cascade(blocklist_df, all_keys_df, max_filter_bytes)
    except CascadeTooLargeError:
        matched_df = join_lookup(
            all_keys_df, blocklist_df.select("key").distinct(), ["key"], "left_semi"
        )
        matched_df = matched_df.select(
            "host", "path", F.lit(True).alias("listed")
        ).distinct()
        return join_lookup(urls_df, matched_df, ["host", "path"], "left").fillna(
            {"listed": False}
        )
    return urls_df.withColumn(
        "listed", F.exists(lookup_keys, lambda key: cascade.contains(key))
    )


def classify_urls(
    pages_df: DataFrame,
    blocklist_df: DataFrame,
    rules: Mapping[str, str],
    max_filter_bytes: int = 8 << 20,
) -> DataFrame:
    """Classify each page, returning `page_id`, `host`, `path`, `rule`, `verdict` and `listed`.

    `rules` maps `host/path` to `allow` or `block`. A rule matches its host and all subdomains when
    its path is a prefix of the page's path, and the longest match takes precedence. If no rule
    matches, a page is blocked when it is `listed`, meaning that a `key` in `blocklist_df` equals
    its host, a parent domain, or its host plus path.

    The blocklist is compiled into a Bloom filter cascade over all lookup keys of these pages, so
    verdicts are exact without joining or shuffling the pages. If the cascade would exceed
    `max_filter_bytes` (a few million entries by default), a join is used instead, with the same result.

    A null URL, or one without `://`, has an empty host and path. Rows are classified independently,
    so null and duplicate ids pass through. Other columns are ignored; empty input gives empty output.
    """
    url = F.col("url")
    urls_df = pages_df.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path")
    )
    flagged_df = _with_blocklist_flag(urls_df, blocklist_df, max_filter_bytes)
    return flagged_df.withColumn(
        "won", _best_matching_rule(F.col("host"), F.col("path"), rules)
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "won.rule",
        "coalesce(won.verdict, if(listed, 'block', 'allow')) AS verdict",
        "listed",
    )
