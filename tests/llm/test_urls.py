"""Test URL rules against a reference implementation, and the tree model on held-out URLs. All URLs are synthetic."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from foldwise.llm import jobs
from foldwise.llm.urls import (
    Rule,
    fit_url_model,
    extract_host,
    classify_urls,
    label_by_keywords,
    extract_path,
)
from foldwise.runtime import create_local_df
from tests.support.tables import assert_rows_equal

PAGES = "page_id bigint, url string"
LABELLED = "url string, verdict string"
RULES = [
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "http://example.com",
    "http://Example.COM/en/a?x=/b#c",
    "http://example.com/EN/",
    "http://a.www.example.com/en/",
    "http://notexample.com/en/",
    "http://dotcom/",
    "http://É.net/fr/\nmore",
    "http://a.net:80/es/",
    "a?b://net/es/://c",
    "http://a.net?/es/",
    "http://a.com/" + "long/" * 20_000,
]


def reference_verdict(url):
    after_scheme = (url or "").partition("://")[2]
    host = re.split("[/?#]", after_scheme)[0]
    host, path = (
        host.encode().lower().decode(),
        re.split("[?#]", after_scheme[len(host) :])[0],
    )
    matching_rules = [
        rule
        for rule in RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return host, path, rule and rule.host + rule.path, rule and rule.verdict


def generate_url(rng, blocked):
    if blocked and rng.random() < 0.5:
        return (
            f"http://{rng.getrandbits(64):x}.example.org/go?a=1&b={rng.getrandbits(20)}"
        )
    suffix = "invalid" if blocked else rng.choice(["org", "example"])
    return f"https://{rng.choice(['news', 'library', 'wiki'])}.site.{suffix}/story/{rng.randrange(10_000)}"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (generate_url(rng, verdict == "block"), verdict)
        for verdict in ["allow", "allow", "block"] * 200
    ]
    return fit_url_model(
        create_local_df(spark, [*rows, (None, "allow"), ("x", None)], LABELLED), trees=3
    )


def test_longest_rule_wins_and_untrained_model_allows_unmatched_urls(spark):
    rows = [
        *enumerate(EDGE_CASE_URLS),
        (None, EDGE_CASE_URLS[4]),
        (4, EDGE_CASE_URLS[4]),
    ]
    pages_df = create_local_df(spark, rows, PAGES).withColumns(
        {"host": F.lit("mine"), "verdict": F.lit("mine")}
    )
    expected = [
        (key, *reference_verdict(url)[:3], reference_verdict(url)[3] or "allow", 0.0)
        for key, url in rows
    ]
    assert_rows_equal(
        classify_urls(
            pages_df, RULES, fit_url_model(create_local_df(spark, [], LABELLED))
        ),
        expected,
    )


def test_tied_rules_resolve_to_block(spark, model):
    rules = [Rule("allow", "a.org"), Rule("block", "a.org")]
    pages_df = create_local_df(spark, [(1, "http://a.org/")], PAGES)
    assert classify_urls(pages_df, rules, model).first().verdict == "block"


def test_model_classifies_unseen_and_edge_case_urls(spark, model):
    rng = random.Random(1)
    pages_df = create_local_df(
        spark, [(key, generate_url(rng, key % 2)) for key in range(100)], PAGES
    )
    assert_rows_equal(
        classify_urls(pages_df, [], model)["page_id", "verdict"],
        list(enumerate(["allow", "block"] * 50)),
    )
    edge_case_rows = classify_urls(
        create_local_df(spark, enumerate(EDGE_CASE_URLS), PAGES), [], model
    ).collect()
    assert len(edge_case_rows) == len(EDGE_CASE_URLS) and all(
        0 <= row.score <= 1 for row in edge_case_rows
    )
    assert classify_urls(pages_df.limit(0), RULES, model).count() == 0


def test_weak_labels_match_whole_words_in_host(spark):
    expected = {
        "http://Big-CASINO24.example/": "block",
        "http://roads.example/casino": "allow",
        None: "allow",
    }
    assert_rows_equal(
        label_by_keywords(create_local_df(spark, enumerate(expected), PAGES)),
        list(expected.items()),
    )


def test_url_features_match_hand_computed_values(spark, model):
    url = "http://a-1.b.zz/x/y.html?p=1&q=2#r&s"
    df = create_local_df(spark, [(url,)], "url string").withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    )
    entropies = [
        -sum(n / len(s) * math.log2(n / len(s)) for n in Counter(s).values())
        for s in (url, "a-1.b.zz")
    ]
    expected = [36, 8, 9, 2, 3, 1, 3 / 36, 1 / 8, *entropies, 2, 4, 2, 0, 200 / 601]
    assert model.with_features(df).first().features == pytest.approx(expected)


def test_job_applies_rules_and_falls_back_to_model(spark, sample):
    rows_by_id = {
        row.page_id: row for row in jobs.url_verdicts(spark, str(sample)).collect()
    }
    assert len(rows_by_id) == len(sample.arrow("pages"))
    for page in sample.records("pages"):
        row, (host, path, rule, verdict) = rows_by_id[
            page["page_id"]
        ], reference_verdict(page["url"])
        assert row[1:5] == (
            host,
            path,
            rule,
            verdict or ("block" if row.score > 0.5 else "allow"),
        )
    model_verdict_counts = Counter(
        row.verdict for row in rows_by_id.values() if row.rule is None
    )
    assert 0 < model_verdict_counts["block"] < model_verdict_counts["allow"] / 4
