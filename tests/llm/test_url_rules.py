"""Tests for URL rule matching, checked against a brute-force scan of every rule for every URL."""

from __future__ import annotations

import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from starloom.llm import corpus
from starloom.llm.expected import URL_VERDICTS_SQL
from starloom.llm.queries import url_verdicts
from starloom.llm.url_rules import RULE_SCHEMA, index_rules, apply_url_rules
from tests.comparison import assert_matches_sql, assert_same_rows

RULES = [
    ("test", "/", "block"),
    ("Shop.test", "/en/", "allow"),
    ("shop.test", "/e", "allow"),
    ("shop.test", "/e", "block"),
    ("shop.test", "/*/cart", "block"),
    ("ads*.example", None, "block"),
    ("*", "/a+b(", "block"),
    (None, "/", "block"),
    ("example", "/", None),
]
HOSTS = [
    "shop.test",
    "WWW.Shop.TEST",
    "myshop.test",
    "shop.test:80",
    "shopxtest",
    "ads7.example",
    "ä.Ä.test",
    "",
]
URL_SUFFIXES = [
    "",
    "/",
    "/en/",
    "/EN/",
    "/english?x=/y",
    "/de/x/cart#top",
    "?/en/",
    "/a+b(c",
    "/x.shop.test/en/",
    "/e\nf",
]


def reference_match_url(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()

    def wildcard_to_regex(pattern):
        return "(?s:" + ".*".join(map(re.escape, pattern.split("*"))) + ")"

    matching_rules = [
        (domain.lower() + (prefix or ""), verdict)
        for domain, prefix, verdict in RULES
        if domain
        and verdict
        and re.fullmatch(rf"(.*\.)?{wildcard_to_regex(domain.lower())}", host)
        if re.match(wildcard_to_regex(prefix or ""), path)
    ]
    return (
        host,
        path,
        *max(
            matching_rules,
            key=lambda rule: (len(rule[0]), rule[1], rule[0]),
            default=(None, "allow"),
        ),
    )


@pytest.mark.usefixtures("scattered")
@pytest.mark.parametrize("broadcast_bytes", [0, corpus.BROADCAST_BYTES])
def test_indexed_lookup_matches_brute_force(frame, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", broadcast_bytes)
    urls = [f"https://{host}{suffix}" for host, suffix in product(HOSTS, URL_SUFFIXES)]
    urls += [
        None,
        None,
        "",
        "shop.test/en/",
        "a://b://shop.test/",
        urls[2],
        "http://shop.test/" + "x/" * 20_000,
    ]
    pages_df = frame("url string, key int", [(url, 5) for url in urls])
    assert_same_rows(
        apply_url_rules(pages_df, frame(RULE_SCHEMA, RULES * 2)),
        [(url, 5, *reference_match_url(url)) for url in urls],
    )


def test_rule_is_indexed_by_least_frequent_complete_token(frame):
    tokens_df = frame(
        "token string", list(zip(["shop"] * 5 + ["test"] * 9 + ["en"] * 2 + [""] * 9))
    )
    rules_df = frame(
        RULE_SCHEMA,
        [
            ("shop.test", "/en/", "allow"),
            ("shop.test", "/en", "block"),
            ("*", "/x", "block"),
        ],
    )
    index_df = index_rules(rules_df, tokens_df).select("rule", "token")
    assert_same_rows(
        index_df, [("shop.test/en/", "en"), ("shop.test/en", "shop"), ("*/x", "")]
    )


def test_handles_empty_rules_and_empty_pages(frame):
    pages_df = frame("url string", [("http://a.test/b",)]).withColumn(
        "verdict", F.lit(1)
    )
    result_df = apply_url_rules(pages_df, frame(RULE_SCHEMA, []), default="block")
    assert_same_rows(result_df, [("http://a.test/b", "block", "a.test", "/b", None)])
    assert apply_url_rules(pages_df.limit(0), frame(RULE_SCHEMA, RULES)).count() == 0


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(url_verdicts(spark, sample_dir), URL_VERDICTS_SQL, sample_dir)
