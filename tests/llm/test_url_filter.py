"""Test URL rules, and check trust propagation against an exact linear solve. Hosts and pages are synthetic."""

import numpy as np
import pytest

from beatbook.llm import frames
from beatbook.llm.link_graph import propagate_trust
from beatbook.llm.queries import URL_RULES
from beatbook.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from beatbook.operators.bounded import create_small_df
from tests.llm.corpus import make_documents
from tests.support import assert_rows_equal, to_dicts

SCHEMA = "page_id long, url string, html string"
URL_CASES = [
    (
        "http://A.Example.NET/en/X?q=/de/#f",
        "a.example.net",
        "/en/X",
        "example.net/en/",
        ALLOW,
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", BLOCK),
    ("ftp://net/", "net", "/", "net/", BLOCK),
    ("http://planet/", "planet", "/", None, ALLOW),
    ("http://bare.net?next=/", "bare.net", "", None, ALLOW),
    ("x://É.ORG/fr/a\nb://c", "É.org", "/fr/a\nb://c", "org/fr/", ALLOW),
    ("http://example.com:80/de/", "example.com:80", "/de/", None, ALLOW),
    ("example.net/en/", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def test_applies_longest_matching_rule_to_each_row(spark):
    pages = make_documents(
        spark, [(None, url, None) for url, *_ in URL_CASES * 2], SCHEMA
    )
    assert_rows_equal(
        classify_urls(pages, URL_RULES).drop("trust", "distrust"),
        [(None, *row[1:]) for row in URL_CASES * 2],
    )


def test_empty_input_returns_no_rows(spark):
    assert to_dicts(classify_urls(make_documents(spark, [], SCHEMA), [])) == []


@pytest.mark.parametrize("max_broadcast_rows", [0, 1_000])
def test_blocks_untrusted_hosts_that_link_to_blocked_hosts(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    pages = {
        "good": '<a href="https://news.test/">',
        "spam": '<a href="http://victim.test">',
        "news": '<a href="http://spam.test/a">',
        "farm": "<p>" * 100_000 + "<A class=x\nHREF=//SPAM.test/b>" * 500,
        "feeder": "<a href='https://farm.test?x'><a href='/local'>",
        "forum": '<a href="http://spam.test/" rel="ugc nofollow"><link href="//spam.test/">',
        "victim": '<a href="http://victim.test/">',
    }
    rows = [
        (page_id, f"https://{name}.test/", html)
        for page_id, (name, html) in enumerate(pages.items())
    ]
    classified_df = classify_urls(
        make_documents(spark, rows, SCHEMA),
        [UrlRule(ALLOW, "good.test"), UrlRule(BLOCK, "spam.test")],
    )
    blocked_hosts = {
        row["host"] for row in to_dicts(classified_df) if row["verdict"] == BLOCK
    }
    assert blocked_hosts == {"spam.test", "farm.test", "feeder.test"}


@pytest.mark.parametrize("unlinked", [0, 5_000])
def test_isolated_seeds_do_not_affect_verdicts_or_scores(spark, unlinked):
    pages = [
        ("spam.bad.test", None, BLOCK, 0.85**2, 1),
        ("farm.test", '<a href="//spam.bad.test">', BLOCK, 0, 0.85 / 2),
        ("feeder.test", '<a href="//farm.test">', BLOCK, 0, 0.85**2 / 2),
        ("guide.good.test", '<a href="//news.test">', ALLOW, 1, 0.85**2 / 2),
        ("news.test", '<a href="//spam.bad.test">', ALLOW, 0.85, 0.85 / 2),
    ]
    rows = [
        (page_id, f"https://{host}/", html)
        for page_id, (host, html, *_) in enumerate(pages)
    ]
    rows += [
        (None, f"https://{i}.{domain}.test/", None)
        for domain in ("good", "bad")
        for i in range(unlinked)
    ]
    classified_df = classify_urls(
        make_documents(spark, rows, SCHEMA),
        [UrlRule(ALLOW, "good.test"), UrlRule(BLOCK, "bad.test")],
    )
    actual = {
        row["host"]: (row["verdict"], row["trust"], row["distrust"])
        for row in to_dicts(classified_df)
    }
    for host, _, *expected in pages:
        assert actual[host] == pytest.approx(tuple(expected))


def test_cyclic_graph_converges_within_tolerance(spark):
    edges = create_small_df(spark, [(0, 1), (1, 0)], "source long, target long")
    seeds = create_small_df(spark, [(0, False)], "host long, trusted boolean")
    total_distrust = sum(
        row["distrust"]
        for row in to_dicts(propagate_trust(edges, seeds, damping=0.7, tolerance=0.1))
    )
    assert total_distrust == pytest.approx(1 / (1 - 0.7), abs=0.1)


def test_scores_solve_personalised_pagerank_equations(spark):
    adjacency = (np.random.default_rng(3).uniform(size=(30, 30)) < 0.1) & ~np.eye(
        30, dtype=bool
    )
    edges = create_small_df(
        spark, np.argwhere(adjacency).tolist(), "source long, target long"
    )
    seed_rows = [(0, True), (1, True), (1, True), (2, False), (None, True)]
    seeds = create_small_df(spark, seed_rows, "host long, trusted boolean")
    actual = np.zeros((30, 2))
    for row in to_dicts(propagate_trust(edges, seeds, damping=0.3, tolerance=1e-4)):
        actual[row["host"]] = row["trust"], row["distrust"]
    for column, (graph, seed_hosts) in enumerate(
        [(adjacency, [0, 1]), (adjacency.T, [2])]
    ):
        transition_matrix = graph / np.maximum(graph.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(30) - 0.3 * transition_matrix.T, np.isin(np.arange(30), seed_hosts)
        )
        assert np.abs(actual[:, column] - expected).sum() <= 1e-4
