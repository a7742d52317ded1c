"""Test the blocked Bloom filter, URL canonicalization and site rules. All URLs are synthetic."""

import posixpath
from itertools import product
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import normalize_rows, with_conflicting_columns
from watchfloor.llm.bloom import BlockedBloomFilter
from watchfloor.llm.url_filter import (
    ALLOW,
    BLOCK,
    SiteRule,
    canonicalize_url,
    classify_urls,
)

RULES = [
    SiteRule(ALLOW, "org", "/"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "com", "/de/"),
    SiteRule(ALLOW, "a.com", "/d"),
]


def make_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = BlockedBloomFilter.of(spark.range(20_000), "id", 20_000)
    absent_keys_df = spark.range(20_000, 120_000)

    assert bloom_filter.sure_misses(spark.range(20_000), "id").isEmpty()
    assert 0 < bloom_filter.possible_hits(absent_keys_df, "id").count() < 500


def test_exact_join_removes_false_positives_from_saturated_filter(spark):
    pages_df = spark.range(3000).selectExpr(
        "id", "concat('http://example.net/', id) AS url"
    )

    classified_df = classify_urls(pages_df, pages_df.filter("id < 1000"), max_blocks=2)

    assert classified_df.count() == 3000
    assert sorted(
        row.id for row in classified_df.filter("verdict = 'block'").collect()
    ) == list(range(1000))


def test_url_variants_map_to_same_canonical_url(spark):
    expected = {
        "HTTPS://user:x@WWW.Example.NET:443/a//b/./?utm_source=x&z=1&a=2#top": "example.net/a/b?a=2&z=1",
        "http://example.net./a/b/index.html?a=2&ref=x&z=1": "example.net/a/b?a=2&z=1",
        "http://example.net:8080/A?refund=1": "example.net:8080/A?refund=1",
        "http://example.net#a?b": "example.net",
        "http://%65xample.net/%61%2fb%7E%zz%?%7a=%c3%a9": "example.net/a%2Fb~%zz%?z=%C3%A9",
        "http://example.net/x/%2e%2E/../a/y/z/../../..b/%2561": "example.net/a/..b/%2561",
        f"http://example.net/a{'/x' * 20_000}{'/..' * 20_000}": "example.net/a",
        "example.net/a": None,
        "http:///a": None,
    }

    assert (
        dict(
            make_urls_df(spark, expected)
            .select("url", canonicalize_url(F.col("url")))
            .collect()
        )
        == expected
    )


def test_path_and_percent_encoding_normalization_matches_stdlib(spark):
    raw_paths = [
        "/".join(["/top", *segments])
        for segments in product(["a", "b", "..", ".", ""], repeat=4)
    ]
    paths = {path: posixpath.normpath(path).rstrip("/") for path in raw_paths}
    paths |= {
        f"/x%{byte:02x}": f"/x{quote(bytes([byte]), safe='')}" for byte in range(256)
    }
    expected = {
        f"http://example.net{path}": f"example.net{normalized}"
        for path, normalized in paths.items()
    }

    assert (
        dict(
            make_urls_df(spark, expected)
            .select("url", canonicalize_url(F.col("url")))
            .collect()
        )
        == expected
    )


def test_applies_longest_matching_rule_then_falls_back_to_blocklist(spark):
    long_path = "/" + "x" * 200_000
    expected = [
        (
            "http://X.Example.org/es/1?q",
            "x.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        ("http://badexample.org/es/1", "badexample.org", "/es/1", "org/", ALLOW),
        ("http://example.org/listed", "example.org", "/listed", "org/", ALLOW),
        ("http://example.org?/es/", "example.org", "", None, ALLOW),
        ("http://a.com/de/", "a.com", "/de/", "com/de/", BLOCK),
        ("x://É.net/a://b#c", "É.net", "/a://b", None, ALLOW),
        (
            "https://www.example.net/listed/#top",
            "www.example.net",
            "/listed/",
            None,
            BLOCK,
        ),
        (
            "https://www.example.net/listed/#top",
            "www.example.net",
            "/listed/",
            None,
            BLOCK,
        ),
        (f"http://example.net{long_path}", "example.net", long_path, None, BLOCK),
        *((url, "", "", None, ALLOW) for url in (None, "", "example.org/es/1")),
    ]
    blocklist = ["http://example.net/listed"] * 2
    blocklist += [
        "http://example.org/listed",
        f"ftp://example.net{long_path}",
        None,
        "",
    ]
    pages_df = with_conflicting_columns(
        make_urls_df(spark, [row[0] for row in expected])
    )

    classified_df = classify_urls(pages_df, make_urls_df(spark, blocklist), RULES)

    assert normalize_rows(
        classified_df.select("url", "host", "path", "rule", "verdict").collect()
    ) == normalize_rows(expected)
    assert classified_df.select("block", "lane_0").distinct().collect() == [
        ("block", "lane_0")
    ]


def test_empty_tables(spark):
    single_url_df = make_urls_df(spark, ["http://example.net/"])
    empty_df = make_urls_df(spark, [])

    assert classify_urls(empty_df, single_url_df, RULES).isEmpty()
    assert classify_urls(single_url_df, empty_df).first().verdict == ALLOW


def test_site_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="allow or block"):
        SiteRule("deny", "org", "/")
