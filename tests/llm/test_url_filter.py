"""Tests for URL filtering. All URLs and the credentials in them are synthetic."""

from collections import Counter

import pyarrow as pa

from staywatch.llm import urls
from staywatch.llm.url_filter import BloomFilter, UrlRule, classify_urls
from tests.llm.corpora import table, to_multiset, with_conflicting_columns
from tests.sessions import configured, get_physical_plan


def pages(spark, page_urls):
    return table(spark, enumerate(page_urls), page_id=pa.int64(), url=pa.string())


def numbered(spark, *range_args):
    return spark.range(*range_args).selectExpr(
        "id AS page_id", "'http://example.net/' || id AS url"
    )


def test_canonicalizes_urls(spark):
    cases = {
        "HTTPS://me:pw@WWW.Example.NET.:443/A//b/./": "example.net/A/b",
        "http://example.net/a?z=1&utm_source=x&a=2#top": "example.net/a?a=2&z=1",
        "http://example.net:8080?&": "example.net:8080",
        "http://example.net/.well-known/#a?b": "example.net/.well-known",
        "http://ÉXAMPLE.net/?next=http://b/": "Éxample.net?next=http://b/",
        "example.net/a": "",
        None: "",
    }
    canonical_df = pages(spark, cases).selectExpr("url", urls.canonicalize("url"))
    assert to_multiset(canonical_df) == Counter(cases.items())


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    rules = [UrlRule("allow", "org"), UrlRule("block", "example.org", "/es/")]
    rules.append(UrlRule("block", "com", "/de/"))
    long_url = "http://example.net/" + "x" * 100_000
    cases = {
        "http://A.Example.ORG/es/1?x": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/listed": ("example.org", "/listed", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "x://com/de/\n://b": ("com", "/de/\n://b", "com/de/", "block"),
        "http://example.com/DE/": ("example.com", "/DE/", None, "allow"),
        "https://www.example.net/a/#top": ("www.example.net", "/a/", None, "block"),
        long_url: ("example.net", long_url[18:], None, "block"),
        "example.net/a": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist = [
        "http://example.org/listed",
        "http://example.net/a",
        "ftp://example.net/a",
        long_url,
    ]
    pages_df = with_conflicting_columns(
        pages(spark, cases), "HOST", "verdict", "block", "page", "possible"
    )
    classified_df = classify_urls(
        pages_df.union(pages_df), pages(spark, [*blocklist, "", None]), rules
    )
    expected = [(url, *result, "block") for url, result in cases.items()] * 2
    assert to_multiset(
        classified_df, "url", "host", "path", "rule", "verdict", "block"
    ) == Counter(expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(40_000).selectExpr("id", "STRING(id) AS canonical_url")
    probed_df = BloomFilter.of(keys_df.filter("id < 5000")).probe(keys_df)
    counts = to_multiset(probed_df.selectExpr("id < 5000", "possible"))
    assert counts[True, True] == 5000 and counts[False, True] < 0.005 * 35_000


def test_saturated_bloom_filter_does_not_change_verdicts(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        classified_df = classify_urls(
            numbered(spark, 3000), numbered(spark, 0, 3000, 3), max_filter_bytes=64
        )
        blocked_ids = to_multiset(classified_df.filter("verdict = 'block'"), "page_id")
        assert blocked_ids == Counter((n,) for n in range(0, 3000, 3))
        assert "ShuffledHashJoin" in get_physical_plan(
            classified_df
        ) and "Python" not in get_physical_plan(classified_df)


def test_empty_tables(spark):
    assert classify_urls(pages(spark, []), numbered(spark, 3)).count() == 0
    assert to_multiset(
        classify_urls(numbered(spark, 3), pages(spark, [])), "verdict"
    ) == {("allow",): 3}
