"""Link scores against a plain power iteration over the whole reader's walk."""

from __future__ import annotations

import random

import pytest

from dirforge.operators.link_rank import crawl_priority, link_scores, page_graph


def _scores_by_hand(edges, nodes):
    out = {n: [b for a, b in edges if a == n] for n in nodes}
    score = dict.fromkeys(nodes, 1.0)
    for _ in range(400):
        anywhere = sum(0.15 * s if out[n] else s for n, s in score.items()) / len(nodes)
        new = dict.fromkeys(nodes, anywhere)
        for n, targets in out.items():
            for t in targets:
                new[t] += 0.85 * score[n] / len(targets)
        score = new
    return score


def _check(spark, edges):
    nodes = sorted({n for e in edges for n in e} | {"alone"})
    graph = spark.createDataFrame(sorted(edges), "source string, target string").repartition(4)
    got = {r.url_key: r.score for r in link_scores(graph, spark.createDataFrame([(n,) for n in nodes], "url_key string")).collect()}
    want = _scores_by_hand(edges, nodes)
    assert got == pytest.approx(want, abs=2e-6)
    assert sum(got.values()) / len(got) == pytest.approx(1) and min(got.values()) > 0


def test_graph_with_circles_and_dead_ends(spark):
    rng = random.Random(2)
    pages = [f"p{i}" for i in range(60)]
    edges = {(rng.choice(pages[:25]), rng.choice(pages)) for _ in range(200)} | {("p1", "p2"), ("p2", "p1")}
    _check(spark, {(a, b) for a, b in edges if a != b} | {(p, "hub") for p in pages})


def test_graph_that_keeps_its_reader(spark):
    _check(spark, {("a", "b"), ("b", "a"), ("c", "a")})


def test_open_addresses_of_a_small_crawl(spark):
    latest = spark.createDataFrame([("http://h/a", 1), ("http://h/b", 2)], "url_key string, page_id long")
    links = spark.createDataFrame([(1, "http://h/b#x"), (1, "http://h/b"), (1, "http://h/a#top"), (1, "mailto:x"), (2, "http://h/new?b&a"),
                                   (9, "http://h/old")], "page_id long, abs_url string")
    redirects = spark.createDataFrame([(1, None), (2, "https://r/1")], "page_id long, redirect_url string")
    graph = page_graph(latest, links, redirects)
    edges = {("http://h/a", "http://h/b"), ("http://h/b", "http://h/new?a&b"), ("http://h/b", "https://r/1")}
    assert {tuple(r) for r in graph.collect()} == edges
    frontier = spark.createDataFrame([("https://r/1", "site"), ("http://h/far", "about")], "url_key string, stage string")
    want = _scores_by_hand(edges, {n for e in edges for n in e} | {"http://h/far"})
    got = {r.url_key: (r.stage, r.score) for r in crawl_priority(frontier, latest, graph).collect()}
    assert got == {k: (s, pytest.approx(want[k], abs=2e-6)) for k, s in [("https://r/1", "site"), ("http://h/far", "about")]}
    assert crawl_priority(frontier.where("false"), latest.where("false"), graph.where("false")).collect() == []
