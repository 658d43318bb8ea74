"""Test that token-indexed rule lookup matches evaluating every rule against every URL."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from lexmill.llm.url_filter import candidates, index_rules, apply_url_rules
from tests.support import bag, table

RULES_SCHEMA = "pattern string, verdict string, priority int"
# All URLs in this file are synthetic test data.
PATTERNS = [
    ("net/", "block", 1),
    ("example.net/en/", "allow", 1),
    ("Shop.test", "block", None),
    ("*^casino^*", "block", 0),
    ("/*.exe$", "block", 0),
    ("a.test/adv", "block", 0),
    ("?*^session=", "block", 0),
    ("*track*", "block", 0),
    ("tie.test/", "allow", 0),
    ("tie.test/", "block", 0),
    ("a.test/(x)+", "block", 0),
    (None, "block", 9),
    ("test/", None, 9),
]
EXPECTED_PATTERN_BY_URL = {
    "http://x.NET/a": "net/",
    "http://net/": "net/",
    "http://x.net": None,
    "http://planet/": None,
    "http://x.net.org/": None,
    "http://x.org/y.net/": None,
    "http://casino.example.net/en/1?q#r": "example.net/en/",
    "http://example.net/EN/": "net/",
    "ftp://www.shop.test?x": "Shop.test",
    "ftp://shop.tester/": None,
    "http://big-casino.test/": "*^casino^*",
    "http://casinos.test/casino": None,
    "http://a.test/b/c.exe?v=1": "/*.exe$",
    "http://a.test/c.exec": None,
    "http://a.test/?c.exe": None,
    "http://a.test/adverts": "a.test/adv",
    "http://a.test/b?x=1&session=2": "?*^session=",
    "http://a.test/b?obsession=2": None,
    "http://sidetracked.test/": "*track*",
    "http://tie.test/": "tie.test/",
    "http://a.test/(x)+y": "a.test/(x)+",
    "http://a.test/xx": None,
    "http://a.test/" + "very/long\n" * 20_000 + ".exe": "/*.exe$",
    "x.net/": None,
    "": None,
    None: None,
}


def urls(spark, values):
    return table(spark, "url string", [(value,) for value in values])


def test_each_pattern_type_matches_expected_urls(spark):
    rules_df = table(spark, RULES_SCHEMA, PATTERNS * 2)
    rows = apply_url_rules(
        urls(spark, EXPECTED_PATTERN_BY_URL), rules_df, as_written=True
    ).collect()
    assert {row.url: row.pattern for row in rows} == EXPECTED_PATTERN_BY_URL and len(
        rows
    ) == len(EXPECTED_PATTERN_BY_URL)
    for row in rows:
        assert row.verdict == (
            "allow" if row.pattern in (None, "example.net/en/") else "block"
        )


def test_port_userinfo_trailing_dot_or_missing_path_cannot_bypass_rules(spark):
    bypass_attempts = [
        "evil.test:8080/x",
        "evil.test./x",
        "u@evil.test/x",
        "evil.test",
        "@evil.test.:?q",
    ]
    expected = dict.fromkeys(bypass_attempts, "block") | {
        "evil.test@good.test/": "allow"
    }
    urls_df = urls(spark, [f"http://{address}" for address in expected])
    rows = apply_url_rules(
        urls_df, table(spark, RULES_SCHEMA, [("evil.test/", "block", 0)])
    ).collect()
    assert {row.url.removeprefix("http://"): row.verdict for row in rows} == expected


def test_parses_host_and_path(spark):
    expected = {
        "HTTP://User@É.Test:80/A/b?c/d#e": ("user@É.test:80", "/A/b"),
        "a://b#c/d": ("b", ""),
        "a:///b://c": ("", "/b://c"),
        "no scheme/path": ("", ""),
        None: ("", ""),
    }
    rows = apply_url_rules(
        urls(spark, expected), table(spark, RULES_SCHEMA, []), default="block"
    ).collect()
    assert {row.url: (row.host, row.path) for row in rows} == expected
    assert {row.verdict for row in rows} == {"block"}


def test_index_lookup_matches_cross_join(spark):
    alphabet = ["a", "B", "*", "^", ".", "/", "?", "$"]
    rules = [
        ("".join(chars), "block", 0)
        for n in (1, 2, 3)
        for chars in product(alphabet, repeat=n)
    ]
    address_rows = [
        ("".join(chars),) for n in range(5) for chars in product("ab./?", repeat=n)
    ]
    addresses_df = table(
        spark, "address string", [*address_rows, ("a/B",), ("b/aB?B$",)]
    )
    index_df = index_rules(table(spark, RULES_SCHEMA, rules), addresses_df)
    is_match = F.regexp_like("address", F.col("regex"))
    actual = bag(
        candidates(addresses_df, index_df).filter(is_match), "address", "pattern"
    )
    assert actual == bag(
        index_df.crossJoin(addresses_df).filter(is_match), "address", "pattern"
    )


def test_rules_are_indexed_by_most_selective_token(spark):
    address_rows = [(f"site{n}.example.com/news/",) for n in range(200)]
    rules = [(f"site{n}.example.com/news/", "block", 0) for n in range(200)]
    addresses_df = table(spark, "address string", address_rows)
    index_df = index_rules(table(spark, RULES_SCHEMA, rules), addresses_df)
    assert {row.token for row in index_df.collect()} == {f"site{n}" for n in range(200)}
    assert candidates(addresses_df, index_df).count() == 200


def test_handles_duplicate_rows_column_name_collisions_and_invalid_rules(spark):
    input_df = table(
        spark, "url string, verdict int, _key int", [("a://b.net/", 1, 2)] * 2
    )
    rules_df = table(spark, RULES_SCHEMA, PATTERNS)
    assert bag(apply_url_rules(input_df, rules_df), "verdict", "_key") == {
        ("block", 2): 2
    }
    assert apply_url_rules(input_df.limit(0), rules_df).count() == 0
    with pytest.raises(Exception, match="unknown verdict deny"):
        apply_url_rules(input_df, table(spark, RULES_SCHEMA, [("net/", "deny", 0)]))
