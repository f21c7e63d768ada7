"""Tests for URL rules and for trust propagation against matrix powers. All URLs are synthetic."""

import random

import numpy as np
import pytest

from fleetcast.llm.queries import URL_RULES
from fleetcast.llm.url_filter import PropagationSettings, Rule, classify_urls
from tests.helpers import get_physical_plan, rows
from tests.llm.corpus import add_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
HOST_VERDICT_SCHEMA = "host string, verdict string"
SEED_RULES = [Rule("allow", "good.test"), Rule("block", "bad.test")]


def make_page(page_id, host, *linked_hosts):
    return (
        page_id,
        f"http://{host}/",
        "".join(f'<a href="https://{target}/x">x</a>' for target in linked_hosts),
    )


def test_parses_urls_and_applies_longest_matching_rule(spark, as_if_huge):
    cases = [
        (
            "HTTP://A.Example.COM/en/X?q=/#f",
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        (
            "x://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://net/es/1", "net", "/es/1", "net/es/", "block"),
        ("http://net/de/1", "net", "/de/1", None, "block"),
        ("http://b.com?next=http://c.net/fr/", "b.com", "", None, "allow"),
        ("http://É.com:80/", "É.com:80", "/", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame(
        [(n, case[0], None) for n, case in enumerate(cases)], PAGES_SCHEMA
    )
    classified_df = classify_urls(
        add_conflicting_columns(pages, "host", "verdict", "origin"), URL_RULES
    )
    assert [row[1:5] for row in rows(classified_df)] == [case[1:] for case in cases]
    assert "Python" not in get_physical_plan(classified_df)


def test_trust_propagates_forward_and_distrust_backward(spark):
    pages = [
        make_page(0, "good.test", "friend.test", "good.test"),
        make_page(1, "friend.test", "bad.test"),
        make_page(2, "spam.test", "bad.test", "bad.test"),
        (3, "http://helper.test/", "<p>" * 200_000 + "<A class=x HREF=//Spam.test>"),
        make_page(4, "www.bad.test", "victim.test"),
        (5, "http://victim.test/", '<img src="http://bad.test/"><a href="/bad.test/">'),
    ]
    classified_df = classify_urls(
        spark.createDataFrame(pages, PAGES_SCHEMA), SEED_RULES
    )
    verdicts = [verdict for _, verdict in rows(classified_df, "page_id", "verdict")]
    assert verdicts == ["allow", "allow", "block", "block", "block", "allow"]


def test_ranks_match_matrix_power_series(spark):
    rng = random.Random(1)
    hosts = ["good.test", "bad.test", *(f"h{n}.test" for n in range(28))]
    adjacency = np.array(
        [[a != b and rng.random() < 0.12 for b in hosts] for a in hosts]
    )
    pages = [
        make_page(n, host, *np.array(hosts)[adjacency[n]])
        for n, host in enumerate(hosts)
    ]
    classified_df = classify_urls(
        spark.createDataFrame(pages, PAGES_SCHEMA),
        SEED_RULES,
        PropagationSettings(steps=5),
    )
    for seed, (column, edges) in enumerate(
        {"trust": adjacency, "distrust": adjacency.T}.items()
    ):
        transition = 0.85 * edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        expected = sum(np.linalg.matrix_power(transition, power) for power in range(6))[
            seed
        ]
        assert [
            value for _, value in rows(classified_df, "page_id", column)
        ] == pytest.approx(expected)


def test_host_list_is_equivalent_to_host_only_rules(spark, as_if_huge):
    entries = [("bad.test", "block"), ("ok.bad.test", "allow"), ("org", "allow")]
    entries += [
        ("both.test", "allow"),
        ("both.test", "block"),
        ("ok.bad.test", "allow"),
    ]
    edge_cases = [
        (None, "block"),
        ("", "block"),
        ("free.test", None),
        ("BAD.test", "block"),
    ]
    hosts_df = add_conflicting_columns(
        spark.createDataFrame(entries[1:] + edge_cases, HOST_VERDICT_SCHEMA),
        "entry",
        "depth",
    )
    rules = [Rule("allow", "bad.test", "/open/"), Rule("block", "org", "/")]
    hosts = [
        "bad.test",
        "a.ok.bad.test",
        "notbad.test",
        "both.test",
        "x.org",
        "free.test",
    ]
    urls = [f"http://{host}{path}" for host in hosts for path in ("", "/", "/open/1")]
    urls += [None, f"http://{'a.' * 50_000}bad.test/"]
    records = [
        *((n, url, None) for n, url in enumerate(urls)),
        make_page(99, "spam.test", "m.bad.test"),
    ]
    pages = spark.createDataFrame(records, PAGES_SCHEMA)

    results = rows(classify_urls(pages, rules, listed=hosts_df))
    host_rules = [Rule(verdict, host, "") for host, verdict in entries]
    assert results == rows(classify_urls(pages, rules + host_rules))
    assert [row[3:5] for row in results[-2:]] == [
        ("bad.test", "block"),
        (None, "block"),
    ]


def test_host_list_with_unknown_verdict_raises(spark):
    pages = spark.createDataFrame([make_page(0, "bad.test")], PAGES_SCHEMA)
    hosts_df = spark.createDataFrame([("bad.test", "deny")], HOST_VERDICT_SCHEMA)
    with pytest.raises(Exception, match="must allow or block, not deny"):
        classify_urls(pages, [], listed=hosts_df)
    assert rows(classify_urls(pages, [], listed=hosts_df.limit(0)), "verdict") == [
        ("allow",)
    ]


def test_block_wins_ties_and_empty_input_returns_no_verdicts(spark):
    pages = spark.createDataFrame([make_page(None, "bad.test")], PAGES_SCHEMA)
    assert rows(
        classify_urls(pages, [*SEED_RULES, Rule("allow", "bad.test")]), "verdict"
    ) == [("block",)]
    assert classify_urls(pages.limit(0), []).collect() == []
