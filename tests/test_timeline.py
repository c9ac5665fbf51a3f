"""Refetch schedule and feed agreement against plain Python."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from dirforge.operators.agreement import feed_agreement
from dirforge.operators.history import provider_history


def _key(url):
    base, mark, query = url.split("#")[0].partition("?")
    return base + mark + "&".join(sorted(query.split("&")))


def _rates_by_hand(attempts):
    visits = defaultdict(dict)
    for r in sorted(attempts, key=lambda r: r.attempt_id):
        if r.status is not None and 200 <= r.status <= 299 and r.body_digest is not None:
            visits[_key(r.request_url)][r.sent_at] = r.body_digest
    out = {}
    for key, seen in visits.items():
        times = sorted(seen)
        gaps = [((b - a) / timedelta(days=1), seen[a] != seen[b]) for a, b in zip(times, times[1:])] + [(7, True), (7, False)]
        still = sum(t for t, changed in gaps if not changed)
        low, high = 1e-9, 1e9
        for _ in range(200):
            r = math.sqrt(low * high)
            pull = sum(t / math.expm1(r * t) if r * t < 700 else 0 for t, changed in gaps if changed)
            low, high = (r, high) if pull > still else (low, r)
        out[key] = (len(times), times[-1], low, math.log(2) / low)
    return out


def _site(website):
    if website is None or website == "#":
        return None
    site = website.lower()
    for prefix in ("https://", "http://"):
        if site.startswith(prefix):
            site = site[len(prefix):]
            break
    return site.removeprefix("www.").strip("/")


def test_feed_agreement_spreads_a_hot_provider(spark):
    raw = spark.range(20_000).select(
        F.lit("s").alias("source"), F.lit("http://h/p").alias("source_url"), F.lit("6085550101").alias("phone"),
        F.timestamp_seconds(1_767_225_600 + F.col("id") * 400).alias("loaded_at"), F.col("id").alias("row_pos"), F.lit(None).cast("string").alias("email"))
    history = spark.createDataFrame([("http://h/p", datetime(2026, 1, 1), "(608) 555-0101", None, None), ("http://h/p", datetime(2026, 2, 1), "(608) 555-0102", None, None)],
                                    "url_key string, valid_from timestamp, phone string, email string, website_link string")
    until = 31 * 216
    assert [tuple(r) for r in feed_agreement(raw, history).collect()] == [("s", "phone", 20_000, until, 20_000 - until)]


def test_feed_agreement_reduces_the_feed_once(spark):
    # Made up: a row that comes twice, an equal one of another record, and rows
    # without an address, a value or a version.
    day = lambda n: datetime(2026, 1, n)
    raw = spark.createDataFrame(
        [(1, "s", "http://h/p#a", "6085550101", day(5)), (1, "s", "http://h/p#a", "6085550101", day(5)), (2, "s", "http://h/p", "608 555 0101", day(5)),
         (3, "s", None, "6085550101", day(5)), (4, "s", "http://h/p", None, day(5)), (5, "s", "http://h/p", "", day(5)), (6, "s", "http://h/p", "6085550101", day(1)),
         (7, "s", "http://h/q", "6085550101", day(5))],
        "row_pos long, source string, source_url string, phone_number string, loaded_at timestamp").withColumn("email", F.lit(None).cast("string"))
    history = spark.createDataFrame([("http://h/p", day(2), "(608) 555-0101", None, None)],
                                    "url_key string, valid_from timestamp, phone string, email string, website_link string")
    got = feed_agreement(raw, history)
    assert [tuple(r) for r in got.collect()] == [("s", "phone", 2, 2, 0)]
    assert "phone_number" not in got._jdf.queryExecution().optimizedPlan().toString()
