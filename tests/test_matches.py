"""Probable matches: against the profile addresses that feed rows carry, and on
made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dirforge.functions.urls import url_key
from dirforge.operators.consolidate import feed_first_rows
from dirforge.operators.matches import provider_matches

ORDER = ["source_rank", "row_pos"]
PROFILES = "https://finder.directory.example/"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_precision_and_recall(spark, data_root, folder):
    raw = spark.read.parquet(f"{data_root}/{folder}/feed_records.parquet")
    matches = provider_matches(raw, ORDER).collect()
    assert len({(r.row_pos_a, r.row_pos_b) for r in matches}) == len(matches)
    assert all(r.row_pos_a < r.row_pos_b and 0.5 < r.probability <= 1 for r in matches)
    # A profile address is never compared, but tells which rows are one provider.
    profile = {r.row_pos: r.key for r in feed_first_rows(raw, ORDER).where(F.col("source_url").startswith(PROFILES))
               .select("row_pos", url_key("source_url").alias("key")).collect()}
    judged = [profile[r.row_pos_a] == profile[r.row_pos_b] for r in matches if {r.row_pos_a, r.row_pos_b} <= set(profile)]
    per_key = {}
    for key in profile.values():
        per_key[key] = per_key.get(key, 0) + 1
    assert sum(judged) >= 0.95 * len(judged)
    assert sum(judged) >= 0.6 * sum(n * (n - 1) / 2 for n in per_key.values())


def test_common_values_and_row_order(spark):
    # Made up: a chain of 2,000 places with one name and switchboard number, and
    # 300 practices that are listed twice with small differences.
    chain = [("Big Chain", "555 010 0000", f"chain.example/{i}", f"{i} Main St, Town, NE {10000 + i}", None) for i in range(2000)]
    twice = [(f"Practice {i}é", f"555 2{i:02} {i:04}", f"https://p{i}.example", f"{i} Oak Ave, Town, NE {20000 + i}", f"p{i}@p.example") for i in range(300)]
    again = [(n.replace("é", "e").upper(), f"+1 {p} x{i}" if i % 3 else None, w.replace("https://", "www.") + "/home/", a, e)
             for i, (n, p, w, a, e) in enumerate(twice)]
    rows = [("s", 0, i, *r) for i, r in enumerate([*chain, *twice, *again])]
    raw = spark.createDataFrame(rows, "source string, source_rank int, row_pos long, name string, phone string, website string, address string, email string")
    for alias in ("clinic_name", "title", "detailed_phone", "phone_number", "website_link", "detailed_address"):
        raw = raw.withColumn(alias, F.lit(None).cast("string"))
    got = {(r.row_pos_a, r.row_pos_b): r.probability for r in provider_matches(raw, ORDER).collect()}
    assert set(got) == {(2000 + i, 2300 + i) for i in range(300)}
    shuffled = provider_matches(raw.unionByName(raw.limit(500)).repartition(9, "phone"), ORDER).collect()
    assert {(r.row_pos_a, r.row_pos_b): r.probability for r in shuffled} == got
    assert provider_matches(raw.where("false"), ORDER).collect() == []
