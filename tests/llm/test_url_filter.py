"""Test the rule index against brute-force matching of every rule and URL. All URLs are synthetic."""

from __future__ import annotations

from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from studylake.llm import url_filter
from studylake.llm.queries import SITES
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import make_dataframe

URL_CASES = [
    (
        "https://a.example.net/en/1?x=/de/#y",
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("HTTP://EXAMPLE.NET/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("http://example.net?/en/", "example.net", "", None, "allow"),
    ("http://example.net:80/", "example.net:80", "/", None, "allow"),
    ("://net/", "net", "/", "net/", "block"),
    ("http://internet/", "internet", "/", None, "allow"),
    ("http://a\n.ÉX.net/\n", "a\n.Éx.net", "/\n", "net/", "block"),
    (
        "http://a.org/go/b.net/?to=http://example.com/de/",
        "a.org",
        "/go/b.net/",
        None,
        "allow",
    ),
    ("http://free-bets.org/fr/", "free-bets.org", "/fr/", "org/fr/", "allow"),
    ("http://free-bets.org/es/", "free-bets.org", "/es/", "||#^bets^", "block"),
    ("http://alphabets.org/casino/", "alphabets.org", "/casino/", None, "allow"),
    (
        "http://example.com/de/" + "a/" * 50_000,
        "example.com",
        "/de/" + "a/" * 50_000,
        "example.com/de/",
        "block",
    ),
    ("example.net/de/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def _make_pattern_rules(spark, *patterns, action="block"):
    rows = [(action, pattern) for pattern in patterns]
    return url_filter.compile_pattern_rules(
        spark.createDataFrame(rows, "action string, pattern string")
    )


def test_longest_site_rule_takes_precedence_over_host_keywords(spark):
    expected = [
        (None, *URL_CASES[-1]),
        (None, *URL_CASES[0]),
        (0, *URL_CASES[0]),
        *((n, *row) for n, row in enumerate(URL_CASES)),
    ]
    rules = url_filter.compile_site_rules(spark.sql(SITES)).unionByName(
        url_filter.build_blocked_host_rules(spark)
    )
    pages = make_dataframe(spark, [row[:2] for row in expected], "page_id url")
    assert (
        to_sorted_tuples(url_filter.classify_urls(pages, rules).drop("priority"))
        == expected
    )


def test_rule_index_matches_brute_force(spark):
    hosts = ("ads.example.com", "myads.org", "x.ads")
    paths = ("", "/ads/", "/loads/a.gif", "/a.gif?ads=1", "/b(c)+")
    pages = make_dataframe(
        spark,
        list(enumerate(f"http://{host}{path}" for host, path in product(hosts, paths))),
        "page_id url",
    )
    anchored_patterns = ["^ads^", "||ads.", "ads/*.gif|", ".gif|", "||#ads^"]
    rules = _make_pattern_rules(
        spark, *anchored_patterns, "ads", "/ads/", "?ads=", "b(c)+", "", None
    )
    tokens = url_filter.tokenize_urls(pages)
    is_match = F.regexp_like("target", "regex")
    indexed_matches = to_sorted_tuples(
        tokens.join(url_filter.build_rule_index(rules, tokens), "token").filter(
            is_match
        ),
        "target",
        "rule",
    )
    assert indexed_matches == to_sorted_tuples(
        tokens.select("target").distinct().join(rules, is_match), "target", "rule"
    )
    matching_rules = [
        rule for target, rule in indexed_matches if target == "myads.org/loads/a.gif"
    ]
    assert matching_rules == ["", ".gif|", "ads", "ads/*.gif|", "||#ads^"]


def test_rule_is_indexed_by_most_selective_token(spark):
    urls = [
        "http://a.example.com/de/",
        "http://b.example.com/en/",
        "http://example.org/en/",
        "http://example.net/en/",
    ]
    tokens = url_filter.tokenize_urls(
        make_dataframe(spark, list(enumerate(urls)), "page_id url")
    )
    index = url_filter.build_rule_index(
        url_filter.compile_site_rules(spark.sql(SITES)), tokens
    )
    expected = {
        "example.com/de/": "de",
        "example.net/en/": "net",
        "net/": "net",
        "org/fr/": "fr",
    }
    assert dict(to_sorted_tuples(index, "rule", "token")) == expected


def test_ties_resolve_to_allow_without_broadcast_join(spark_without_broadcast):
    spark = spark_without_broadcast
    pages = make_dataframe(
        spark, [(n, f"http://a.com/{'xy'[n % 2]}/") for n in range(20)], "page_id url"
    )
    rules = _make_pattern_rules(spark, "/x/", "/y/").union(
        _make_pattern_rules(spark, "/x/", action="allow")
    )
    assert to_sorted_tuples(
        url_filter.classify_urls(pages, rules), "page_id", "verdict"
    ) == list(enumerate(["allow", "block"] * 10))


def test_empty_rules_use_default_verdict_and_unknown_action_raises(spark):
    pages = make_dataframe(spark, [(1, "http://a.com/")], "page_id url")
    assert to_sorted_tuples(
        url_filter.classify_urls(pages, _make_pattern_rules(spark), "block"),
        "rule",
        "verdict",
    ) == [(None, "block")]
    with pytest.raises(PySparkException, match="allow or block"):
        _make_pattern_rules(spark, "a", action="deny").collect()
