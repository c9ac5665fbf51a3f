"""Source overlap, site boilerplate and streamed contact changes.

Records and pages are made up for the tests unless they come from the tables.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from dirforge.operators.boilerplate import site_boilerplate
from dirforge.operators.consolidate import standardize_feed
from dirforge.operators.features import page_features
from dirforge.operators.overlap import source_overlap, summarize_sources
from dirforge.sources.pages import latest_per_key


def _exact_overlap(raw):
    has = defaultdict(set)
    for r in standardize_feed(raw).select("source", "std_name", "normalized_website").distinct().collect():
        has[r.source].add((r.std_name, r.normalized_website))
    return {(a, b): (len(has[a] | has[b]), len(has[a] & has[b])) for a, b in combinations(sorted(has), 2)}


def _assert_close(rows, want):
    assert {(r.source_a, r.source_b) for r in rows} == want.keys()
    for r in rows:
        either, both = want[r.source_a, r.source_b]
        assert abs(r.in_either - either) <= 0.05 * either and abs(r.in_both - both) <= 0.05 * either


def test_source_overlap_of_the_tables(spark, data_root, tmp_path):
    raw = spark.read.parquet(f"{data_root}/sf0.1/feed_records.parquet")
    folder = str(tmp_path / "summaries")
    early = F.col("loaded_at") < "2026-03-15 12:00:00"
    for load in (raw.where(early), raw.where(~early), raw.where(early).limit(2000)):
        summarize_sources(load).write.mode("append").parquet(folder)
    stored = spark.read.parquet(folder)
    assert stored.agg(F.max(F.length("providers"))).first()[0] <= 1_000_000
    _assert_close(source_overlap(stored).collect(), _exact_overlap(raw))


def test_source_overlap_of_many_providers(spark):
    # 400,000 providers are far more than a summary keeps hashes of.
    ids = spark.range(400_000).withColumn("source", F.explode(F.array(*map(F.lit, "abc"))))
    raw = ids.where("source = 'a' or source = 'b' and id % 4 = 0 or source = 'c' and id < 10").select(
        "source", F.col("id").cast("string").alias("name"), F.lit("x.example").alias("website"),
        F.timestamp_seconds(F.col("id") * 10).alias("loaded_at"))
    summaries = summarize_sources(raw)
    assert summaries.agg(F.max(F.length("providers"))).first()[0] <= 1_000_000
    _assert_close(source_overlap(summaries).collect(), {("a", "b"): (400_000, 100_000), ("a", "c"): (400_000, 10), ("b", "c"): (100_007, 3)})
    assert source_overlap(summarize_sources(raw.where("false"))).collect() == []


def test_site_boilerplate(spark):
    menu = "<nav>Home <a>Our  Team</a></nav><style>p {}</style><script>same()</script>"
    pages = [(1, "https://H.example:8080/a", menu + "<p>alpha</p><p>alpha</p>"), (2, "http://u@h.example/b", menu + "<p>beta</p><p>alpha</p>"),
             (3, "https://h.example/c", "<nav> Home\n<a>Our Team</a></nav><p>gamma</p>"), (4, "https://h.example/d", ""),
             (5, "https://h.example/e", "<p>home</p>Home"), (6, "https://one.example/", menu), (7, "mailto:x", menu)]
    snapshot = spark.createDataFrame([(i, u, u, 200, html) for i, u, html in pages] + [(0, pages[4][1], pages[4][1], 200, menu)],
                                     "page_id long, request_url string, url string, status int, html string")
    features = page_features(snapshot.withColumn("fetched_at", F.timestamp_seconds("page_id"))).cache()
    got = {tuple(r) for r in site_boilerplate(features, latest_per_key(features)).collect()}
    assert got == {("h.example", "Home", 4, 5), ("h.example", "Our Team", 3, 5)}
