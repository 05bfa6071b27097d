"""Test URL filtering rules on synthetic URLs."""

from collections import Counter

import pytest

from ledgerwing.llm import url_filter
from ledgerwing.llm.queries import URL_RULES
from ledgerwing.llm.url_filter import classify_urls, create_rule_table
from tests.llm.corpus import with_conflicting_columns

LONG_HOST = "a." * 20_000 + "net"
LONG_PATH = "/x" * 50_000
CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.net/de/", "", "", None, "allow"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("http://example.net?to=/x", "example.net", "", None, "allow"),
    (
        "HTTP://É.Example.NET/en/A#b",
        "É.example.net",
        "/en/A",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://example.net/en", "example.net", "/en", "net/", "block"),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("http://internet/", "internet", "/", None, "allow"),
    (
        "http://a.example.com/de/x://b.org/fr/",
        "a.example.com",
        "/de/x://b.org/fr/",
        "example.com/de/",
        "block",
    ),
    ("://b.org/fr/\nx", "b.org", "/fr/\nx", "org/fr/", "allow"),
    (f"http://{LONG_HOST}{LONG_PATH}", LONG_HOST, LONG_PATH, "net/", "block"),
]


def pages(spark, urls):
    return with_conflicting_columns(
        spark.createDataFrame([(None, u) for u in urls], "page_id long, url string")
    )


def test_parses_and_classifies_urls_preserving_duplicates(spark):
    pages_df = pages(spark, [case[0] for case in CASES] * 2)
    classified_df = classify_urls(pages_df, create_rule_table(spark, URL_RULES))
    rows = classified_df.select("url", "host", "path", "rule", "verdict").collect()
    assert Counter(map(tuple, rows)) == Counter(CASES * 2)


def test_handles_ties_partial_segments_and_invalid_rules(spark):
    rule_rows = [
        ("a.test", "/ad", "block"),
        ("A.test", "/ad", "allow"),
        ("b.test", None, "allow"),
        ("c.test", "/x", "allow"),
        ("test", "/xyz", "block"),
        (None, "/", "allow"),
        ("d.test", "/", None),
    ]
    rules_df = spark.createDataFrame(
        rule_rows, "host string, path string, verdict string"
    )
    urls = ["x://a.test/admin", "x://b.test", "x://c.test/xyz", "x://d.test/"]
    rows = (
        classify_urls(pages(spark, urls), rules_df, default="block")
        .orderBy("url")
        .collect()
    )
    assert [(row.rule, row.verdict) for row in rows] == [
        ("a.test/ad", "block"),
        ("b.test", "allow"),
        ("c.test/x", "allow"),
        (None, "block"),
    ]


def test_short_hash_collisions_are_resolved_by_digest(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "_SHORT_HASH_BYTES", 1)
    hosts_df = spark.range(1000).selectExpr("id", "id || '.test' AS host")
    rules_df = hosts_df.filter("id < 500").selectExpr(
        "host", "'/' AS path", "'block' AS verdict"
    )
    classified_df = classify_urls(
        hosts_df.selectExpr("id", "'x://' || host || '/' AS url"), rules_df
    )
    assert sorted(
        row.id for row in classified_df.collect() if row.verdict == "block"
    ) == list(range(500))


@pytest.mark.parametrize("urls, rules", [([], URL_RULES), (["http://a.net/"], [])])
def test_handles_empty_tables(spark, urls, rules):
    rows = classify_urls(pages(spark, urls), create_rule_table(spark, rules)).collect()
    assert [row.verdict for row in rows] == ["allow"] * len(urls)
