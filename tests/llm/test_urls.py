"""The Bloom filter cascade is exact over its key universe, and the longest matching rule wins. URLs are synthetic."""

import pytest
from pyspark.sql.functions import col

from ledgerflow.llm import recipe
from ledgerflow.llm.cascade import build_cascade
from ledgerflow.llm.urls import filter_urls
from tests.inspection import get_executed_plan
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    table,
    with_conflicting_columns,
)

RULE_SCHEMA = "host string, path string, verdict string"
LONG_PATH = "/en/" + "x/" * 200_000
CASES = [
    ("http://a.net/x", "a.net", "/x", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://a.net?x=/", "a.net", "", None, "allow"),
    ("http://planet/x", "planet", "/x", None, "allow"),
    ("http://a.net:80/x", "a.net:80", "/x", None, "allow"),
    (
        "HTTPS://Ä.Example.NET/en/A?b#c",
        "Ä.example.net",
        "/en/A",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://example.net/en", "example.net", "/en", "net/", "block"),
    (
        "http://example.net" + LONG_PATH,
        "example.net",
        LONG_PATH,
        "example.net/en/",
        "allow",
    ),
    (
        "a://example.com/de/\nb://c.org/fr/",
        "example.com",
        "/de/\nb://c.org/fr/",
        "example.com/de/",
        "block",
    ),
    (
        "http://m.casino-win.example.org#top",
        "m.casino-win.example.org",
        "",
        None,
        "block",
    ),
    (
        "http://casino-win.example.org/fr/1",
        "casino-win.example.org",
        "/fr/1",
        "org/fr/",
        "allow",
    ),
    (
        "http://no-casino-win.example.org/",
        "no-casino-win.example.org",
        "/",
        None,
        "allow",
    ),
    ("file:///en/", "", "/en/", None, "allow"),
    ("a.net/x", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    *[(None, "", "", None, "allow")] * 2,
]


def test_cascade_eliminates_false_positives(spark):
    universe_df = spark.range(60_000).select(
        (col("id") % 30_000).cast("string").alias("key")
    )
    blocklist_df = spark.range(0, 40_000, 7).select(
        col("id").cast("string").alias("key")
    )
    cascade = build_cascade(blocklist_df, universe_df)
    assert len(cascade.levels) > 2
    assert (
        sum(len(level.words) for level in cascade.levels) * 64
        < 16 * blocklist_df.count()
    )
    assert universe_df.filter(
        cascade.contains(col("key")) != (col("key").cast("int") % 7 == 0)
    ).isEmpty()
    with pytest.raises(ValueError, match="more than 100 bytes"):
        build_cascade(blocklist_df, universe_df, max_bytes=100)


def test_filter_urls_parses_and_classifies_edge_cases(spark):
    pages_df = with_conflicting_columns(
        table(spark, [case[:1] for case in CASES], "url string"),
        "HOST",
        "verdict",
        "fitting",
    )
    result_df = filter_urls(
        pages_df, recipe.url_rules(spark), recipe.blocked_domains(spark)
    )
    assert [
        tuple(row)
        for row in result_df.select("url", "host", "path", "rule", "verdict").collect()
    ] == CASES
    assert_conflicting_columns_preserved(result_df.first())
    assert not any(
        node in get_executed_plan(result_df) for node in ("Join", "Exchange", "Python")
    )


def test_block_rule_wins_ties_and_invalid_entries_are_ignored(spark):
    rules = [
        ("A.org", "/", "allow"),
        ("a.org", "/", "block"),
        (None, "/", "block"),
        ("b.org", "/", "maybe"),
    ]
    pages_df = table(spark, [("x://a.org/",), ("x://b.org/",), (None,)], "url string")
    result_df = filter_urls(
        pages_df,
        table(spark, rules, RULE_SCHEMA),
        table(spark, [("",), (None,)], "domain string"),
    )
    assert [row.verdict for row in result_df.collect()] == ["block", "allow", "allow"]


def test_filter_urls_handles_empty_tables(spark):
    empty_lookups = table(spark, [], RULE_SCHEMA), table(spark, [], "domain string")
    assert (
        filter_urls(table(spark, [("x://a.net/",)], "url string"), *empty_lookups)
        .first()
        .verdict
        == "allow"
    )
    assert filter_urls(
        table(spark, [], "url string"), recipe.url_rules(spark), empty_lookups[1]
    ).isEmpty()
