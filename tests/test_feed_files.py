"""Reading stored feed files: whole-file JSON checks against Python's json."""

from __future__ import annotations

import logging
import os
from dirforge.sources import feeds

# Made-up feed file bodies for the test, including broken ones.
BODIES = {
    "a.json": '[{"name": "A", "phone_number": 6085550100}, {"title": "B", "website": null}]',
    "b.json": "[]",
    "c.json": "",
    "d.json": '[{"name": "C"}',
    "e.json": '[{"name": "D"}][{"name": "E"}]',
    "f.json": '{"name": "F"}',
    "g.json": '﻿[{"name": "G"}]',
    "h.json": '[\n  {"name": "H\\u00e9", "phone": 1.50}\n]\n  ',
    "i.json": '[1, "x", {"clinic_name": "I"}]',
}


def test_skipped_files_are_named_in_a_few_jobs(spark, caplog):
    files = spark.createDataFrame([(f"{i:03}.json", "s", "[]" if i % 2 else "{") for i in range(100)],
                                  "file_name string, source string, body string").repartition(20)
    parsed = feeds.parse_feed_files(files).cache()
    parsed.count()
    spark.sparkContext.setJobGroup("skipped", "skipped")
    with caplog.at_level(logging.WARNING, logger="dirforge.feeds"):
        assert feeds.warn_skipped_files(parsed) == 50
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("skipped")) <= 4
    assert [r.getMessage().split(":")[0] for r in caplog.records] == [f"skipped feed file {i:03}.json" for i in range(0, 100, 2)]


def test_feed_lines_keep_number_text(spark, tmp_path):
    # Made-up feed lines for the test: numbers, a bool, an unknown key, a broken line.
    folder = tmp_path / "lines"
    folder.mkdir()
    (folder / "part-0.json").write_text(
        '{"name": "A", "phone_number": 6085550100, "phone": 1.50}\n'
        '{"title": "B", "website": "x.org", "extra": [1, 2]}\n'
        'not json\n'
        '{"name": "C", "country": true}\n')
    rows = feeds.read_feed_lines(spark, [str(folder)])
    got = {(r.name, r.title, r.phone, r.phone_number, r.website, r.country, r.source)
           for r in rows.collect()}
    assert got == {("A", None, "1.50", "6085550100", None, None, "lines"),
                   ("C", None, None, None, None, "true", "lines"),
                   (None, "B", None, None, "x.org", None, "lines")}


def test_feed_files_read_from_storage(spark, tmp_path, caplog):
    # Made-up feed files for the test: one readable, one broken, one missing.
    good, bad = tmp_path / "alpha.json", tmp_path / "beta.json"
    good.write_text('[{"name": "A", "phone_number": 6085550100}, {"title": "B"}]',
                    encoding="utf-8")
    bad.write_text('[{"name": "C"}', encoding="utf-8")
    with caplog.at_level(logging.WARNING, logger="dirforge.feeds"):
        files = feeds.read_feed_paths(spark, [str(good), str(bad), str(tmp_path / "gamma.json")])
        ranks = {r.source: r.source_rank for r in files.collect()}
        rows = sorted((r.source, r.row_pos, r.name, r.title, r.phone_number)
                      for r in feeds.scan_feeds(files).collect())
    assert ranks == {"alpha": 0, "beta": 1}
    assert rows == [("alpha", 0, "A", None, "6085550100"), ("alpha", 1, None, "B", None)]
    warned = " ".join(r.getMessage() for r in caplog.records)
    assert "gamma.json" in warned and "beta.json" in warned
