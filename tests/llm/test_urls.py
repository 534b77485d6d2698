"""Tests for URL filtering and the Bloom filter it uses."""

import re

import pytest
from pyspark.sql import functions as F

from rollbook.llm.bloom import BloomFilter
from rollbook.llm.urls import Rule, canonicalize_url, filter_urls
from tests.llm.corpus import get_physical_plan, with_conflicting_columns
from tests.support import assert_rows_equal, make_df

RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("allow", "example.org", "/es/"),
]


def make_urls_df(spark, urls):
    return make_df(spark, [(url,) for url in urls], "url string")


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(60_000)
    bloom = BloomFilter.of(df.filter("id < 10000"), "id", 10_000)
    hits_df = bloom.possible_hits(df, "id")
    misses_df = bloom.certain_misses(df, "id")
    assert hits_df.filter("id < 10000").count() == 10_000
    assert hits_df.count() + misses_df.count() == 60_000 and hits_df.count() < 10_150


def test_canonicalizes_url_variants(spark):
    canonical_by_url = {
        "HTTPS://user@WWW.Example.com.:443/a/?b=2&utm_source=x&a=1&#top": "example.com/a?a=1&b=2",
        "http://example.com/a?ref=x": "example.com/a",
        "http://m.example.com:8080/A?refer=1": "m.example.com:8080/A?refer=1",
        "http://example.com": "example.com",
        "file:///a": None,
        "example.com/a": None,
    }
    assert_rows_equal(
        make_urls_df(spark, canonical_by_url).select(
            "url", canonicalize_url(F.col("url"))
        ),
        canonical_by_url.items(),
    )


@pytest.mark.parametrize("max_blocks", [1, 1000])
def test_exact_join_removes_all_false_positives(spark, max_blocks, capsys):
    pages_df = make_urls_df(
        spark, [f"http://example.com/{number}" for number in range(3000)]
    )
    blocklist_df = make_urls_df(
        spark,
        [f"https://www.example.com/{number}/#x" for number in range(0, 6000, 3)] * 2
        + [None],
    )
    verdicts_df = filter_urls(pages_df, blocklist_df, max_blocks=max_blocks)
    expected = [
        (f"/{number}", "allow" if number % 3 else "block") for number in range(3000)
    ]
    assert_rows_equal(verdicts_df.select("path", "verdict"), expected)
    plan = get_physical_plan(verdicts_df, capsys)
    assert "ShuffledHashJoin" in plan and not re.search("Python|Arrow|NestedLoop", plan)


def test_rules_override_blocklist_and_malformed_urls_are_allowed(spark):
    long_path = "/" + "a" * 500_000
    expected = [
        (
            "http://A.Example.ORG/es/1?x#y",
            "a.example.org",
            "/es/1",
            False,
            "example.org/es/",
            "block",
        ),
        (
            "http://badexample.org/es/1",
            "badexample.org",
            "/es/1",
            True,
            "org/",
            "allow",
        ),
        ("http://example.org", "example.org", "", True, None, "block"),
        ("http://example.org", "example.org", "", True, None, "block"),
        ("http://É.net#/es/", "É.net", "", False, None, "allow"),
        ("x?u=a://org/ES/://b", "org", "/ES/://b", False, "org/", "allow"),
        (f"http://a.net{long_path}", "a.net", long_path, False, None, "allow"),
        *((url, "", "", False, None, "allow") for url in (None, "", "example.org/es/")),
    ]
    pages_df = with_conflicting_columns(
        make_urls_df(spark, [row[0] for row in expected]),
        ["page", "canonical", "verdict", "ruling"],
    )
    verdicts_df = filter_urls(
        pages_df,
        make_urls_df(spark, ["http://badexample.org/es/1", "http://example.org/", ""]),
        RULES,
    )
    assert_rows_equal(
        verdicts_df, [(url, "kept", "kept", "kept", *rest) for url, *rest in expected]
    )


def test_filter_urls_handles_empty_inputs(spark):
    empty_df = make_urls_df(spark, [])
    single_url_df = make_urls_df(spark, ["http://a.com"])
    assert filter_urls(empty_df, single_url_df).collect() == []
    assert filter_urls(single_url_df, empty_df).first().verdict == "allow"


def test_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="allow or block"):
        Rule("deny", "org")
