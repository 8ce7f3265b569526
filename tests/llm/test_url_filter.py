"""Tests for URL parsing and rule precedence."""

import pytest
from pyspark.sql import functions as F

from tests.building import to_sorted_tuples
from tests.llm.samples import with_conflicting_columns
from wattvane.llm import queries, url_filter
from wattvane.llm.url_filter import apply_url_rules, create_rule_table

# The URLs are synthetic test data.
CASES = {
    "https://WWW.Example.NET/en/a?x=/de/#f": (
        "www.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://example.net": ("example.net", "", None, "allow"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://internet/": ("internet", "/", None, "allow"),
    "http://a.b.c.d.e.f.example.com/de/": (
        "a.b.c.d.e.f.example.com",
        "/de/",
        "example.com/de/",
        "block",
    ),
    "http://example.com/de": ("example.com", "/de", None, "allow"),
    "://É..org/fr/\n?u=http://x.net/": ("É..org", "/fr/\n", "org/fr/", "allow"),
    "http://"
    + "a." * 50_000
    + "net"
    + "/b" * 50_000: ("a." * 50_000 + "net", "/b" * 50_000, "net/", "block"),
    "example.net/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_pages_df(spark, *urls):
    return with_conflicting_columns(
        spark.createDataFrame([(None, url) for url in urls], "page_id long, url string")
    )


def assert_url_cases(spark, **options):
    result_rows = apply_url_rules(
        make_pages_df(spark, *CASES, *CASES),
        create_rule_table(spark, queries.URL_RULES),
        **options,
    ).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in result_rows
    } == CASES
    assert [row.key for row in result_rows] == ["mine"] * 2 * len(CASES)


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_handles_edge_case_and_duplicate_urls(spark, max_broadcast_bytes):
    assert_url_cases(spark, max_broadcast_bytes=max_broadcast_bytes)


def test_hash_prefix_collisions_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "_short", F.length)
    assert_url_cases(spark)


def test_equal_length_rules_prefer_longer_host_then_block(spark):
    rules = [
        ("block", "org", "/a/"),
        ("allow", "X.org", "/"),
        ("allow", "y.org", None),
        ("block", "y.org", ""),
    ]
    invalid_rules = [("block", None, "/"), ("block", "", ""), (None, "z.org", "/")]
    pages_df = make_pages_df(
        spark, "http://x.org/a/", "http://y.org", "http://z.org/", None
    )
    result_df = apply_url_rules(
        pages_df, create_rule_table(spark, rules * 2 + invalid_rules), default="review"
    )
    assert to_sorted_tuples(result_df, "rule verdict") == [(None, "review")] * 2 + [
        ("x.org/", "allow"),
        ("y.org", "block"),
    ]


def test_handles_empty_pages_or_rules(spark):
    assert apply_url_rules(
        make_pages_df(spark), create_rule_table(spark, queries.URL_RULES)
    ).isEmpty()
    assert to_sorted_tuples(
        apply_url_rules(
            make_pages_df(spark, "http://a.net/"), create_rule_table(spark, [])
        ),
        "rule verdict",
    ) == [(None, "allow")]
