"""Broken pages, links and characters must not stop a run or change good rows.

All pages and feed texts here are made up for the tests.
"""

import time

import pytest
from pyspark.sql import functions as F

from dirforge.functions.clean import first_email
from dirforge.operators.consolidate import run_counts
from dirforge.operators.features import page_features
from dirforge.sources.feed_json import parse_feed_body

PAGES = {
    1: '<a href="http://[your-site]/">bad</a><a href=" /x ">good</a>',
    2: "<p>one</p><![foo[x]]><![ ]><p>two</p>",
    3: '<script type="application/ld+json">{"@graph": [{"email": "\\ud83d x"}]}</script><p>three</p>',
    4: '<textarea><a href="/no">no</a> &amp;</textarea><iframe><p>no</p></iframe><a href="/yes">yes</a>',
    5: "<p>good</p>",
}


@pytest.fixture(scope="module")
def parsed(spark):
    snapshot = spark.createDataFrame(
        [(i, "u", "https://h.example/", 200, html) for i, html in PAGES.items()],
        "page_id long, request_url string, url string, status int, html string"
    ).withColumn("fetched_at", F.lit("2026-01-01").cast("timestamp"))
    return {r.page_id: r for r in page_features(snapshot).collect()}


def test_every_page_comes_out(parsed):
    assert set(parsed) == set(PAGES)
    assert [a.abs_url for a in parsed[1].anchors] == [None, "https://h.example/x"]
    assert parsed[2].p_nodes == ["one", "two"]
    assert parsed[3].ld_emails == ["\ufffd x"] and parsed[3].p_nodes == ["three"]
    assert [a.href for a in parsed[4].anchors] == ["/yes"] and parsed[4].p_nodes == []
    assert parsed[5].p_nodes == ["good"]


def test_half_an_escape_in_a_feed():
    status, rows = parse_feed_body('[{"name": "\\ud83d a"}, {"name": "\\ud83d\\ude00"}]', ["name"])
    assert status == "ok" and [r["name"] for r in rows] == ["\ufffd a", "\U0001f600"]


def test_long_runs_without_an_email_take_linear_time(spark):
    rows = spark.createDataFrame([("%20ab" * 40_000,), ("a-" * 100_000 + "@",), ("x %20me@a.example y",)], "t string")
    begun = time.monotonic()
    assert [r[0] for r in rows.select(first_email(F.col("t"))).collect()] == [None, None, "20me@a.example"]
    assert time.monotonic() - begun < 20


def test_run_counts_of_no_rows(spark):
    none = spark.createDataFrame([], "source string")
    assert {tuple(r) for r in run_counts(none, none).collect()} == {("loaded", None, 0), ("master", None, 0)}
