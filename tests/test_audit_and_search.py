"""Load audit and provider search against plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dirforge.config import FEED_FIELDS
from dirforge.functions.urls import url_key
from dirforge.operators.audit import load_audit
from dirforge.operators.search import provider_search
from dirforge.sources.feeds import scan_feeds


def _audit_by_hand(records, loaded):
    known = {(r.file_name, r.row_pos): [r[f] for f in FEED_FIELDS] for r in records}
    rows = defaultdict(list)
    for r in loaded:
        rows[r.file_name, r.file_pos].append([r[f] for f in FEED_FIELDS])
    out = set()
    for place in known.keys() | rows.keys():
        own = rows.get(place, [])
        changed = tuple(f for i, f in enumerate(FEED_FIELDS) if place in known and any(row[i] != known[place][i] for row in own))
        problem = ("missing" if not own else "unexpected" if place not in known else
                   "changed" if changed else "repeated" if len(own) > 1 else None)
        if problem:
            out.add((*place, problem, len(own), changed))
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_load_audit_on_tables(spark, data_root, folder):
    records = scan_feeds(spark.read.parquet(f"{data_root}/{folder}/feed_files.parquet"), warn=False).cache()
    loaded = spark.read.parquet(f"{data_root}/{folder}/loaded_rows.parquet")
    got = {(*r[:4], tuple(r.changed_fields)) for r in load_audit(records, loaded).collect()}
    assert got == _audit_by_hand(records.collect(), loaded.collect())
    assert folder == "odd" or {r[2] for r in got} == {"missing", "unexpected", "changed", "repeated"}


def test_a_correct_load_has_no_faults(spark, data_root):
    records = scan_feeds(spark.read.parquet(f"{data_root}/sf0.01/feed_files.parquet"), warn=False)
    assert load_audit(records, records.withColumnRenamed("row_pos", "file_pos")).collect() == []


def _search_by_hand(records, terms):
    words = lambda text: [w.lower() for w in re.findall(r"[^\W_]+", text)]
    newest = {}
    for r in records:
        newest[r.key] = max(newest.get(r.key, (r.emitted_at, r.self_description)), (r.emitted_at, r.self_description))
    texts = {key: Counter(words(text)) for key, (_, text) in newest.items()}
    average = sum(t.total() for t in texts.values()) / len(texts)
    having = Counter(w for t in texts.values() for w in t)
    out = set()
    for term in terms:
        scores = []
        for key, text in texts.items():
            found = [w for w in set(words(term)) if text[w]]
            score = sum(math.log(1 + (len(texts) - having[w] + 0.5) / (having[w] + 0.5)) * 2.2 * text[w]
                        / (text[w] + 0.3 + 0.9 * text.total() / average) for w in found)
            scores += [(-round(score, 6), key)] if found else []
        out |= {(term, i + 1, key, -s) for i, (s, key) in enumerate(sorted(scores)[:10])}
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_provider_search_on_tables(spark, data_root, folder):
    records = spark.read.parquet(f"{data_root}/{folder}/provider_records.parquet")
    terms = spark.read.parquet(f"{data_root}/{folder}/vocabulary.parquet").where("list = 'tag'")
    got = provider_search(records, terms).collect()
    want = _search_by_hand(records.select(url_key("source_url").alias("key"), "emitted_at", "self_description").collect(),
                           {r.term for r in terms.collect()})
    rounded = lambda rows: {(t, rank, key, round(score, 5)) for t, rank, key, score in rows}
    assert len(rounded(map(tuple, got)) ^ rounded(want)) <= 2 and want
    assert provider_search(records.where(F.lit(False)), terms).collect() == []
