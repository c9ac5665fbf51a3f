"""Parameter lists read from tables, and the replaced master table."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from dirforge.sources.tables import vocabulary_terms


def test_vocabulary_terms_order_and_repeats(spark):
    vocab = spark.createDataFrame(
        [("tag", 3, "b"), ("tag", 1, "A"), ("tag", 1, "A"), ("tag", 2, None), ("tag", 4, "A"), ("about", 1, "\u00c9a")],
        "list string, pos int, term string")
    one = lambda name: spark.range(1).select(vocabulary_terms(vocab, name).alias("t")).first().t
    assert [t.term for t in one("tag")] == ["A", None, "b", "A"]
    assert [tuple(t) for t in one("about")] == [("\u00c9a", "\u00e9a", "\u00c9a")]
    assert one("missing") == []


def test_long_vocabulary_lists_are_whole(spark):
    from dirforge.operators.extract import keyword_tags
    vocab = spark.range(12_000).selectExpr("'tag' list", "int(id) pos", "concat('Term', id, 'x') term")
    pages = spark.createDataFrame([(1, ["has TERM11999x", "and term7x"]), (2, ["none"])], "page_id long, body_nodes array<string>")
    got = {r.page_id: r.tags for r in keyword_tags(pages, vocabulary_terms(vocab, "tag")).collect()}
    assert got == {1: ["Term7x", "Term11999x"], 2: None}


def test_lineage_cuts_keep_rows_and_count_them(spark):
    from pyspark.sql import functions as F
    from dirforge.session import checkpoint_counted, cut_lineage, scratch_dir
    df = spark.range(1000).select((F.col("id") % 7).alias("k"), "id").where("id % 3 = 0")
    want = Counter(tuple(r) for r in df.collect())
    written = cut_lineage(df, "check")
    plan = written._jdf.queryExecution().executedPlan().toString()
    assert "FileScan parquet" in plan and scratch_dir(spark) in plan
    assert Counter(tuple(r) for r in written.collect()) == want
    cut, n = checkpoint_counted(df)
    assert n == sum(want.values())
    assert Counter(tuple(r) for r in cut.collect()) == want
