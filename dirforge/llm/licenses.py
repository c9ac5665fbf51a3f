"""License scans: named phrases, and notices found by diagonal voting.

Every run of three words is hashed, over all documents, and joined to the
places where known notices have the same run. A copied notice gives many
matches whose document place minus notice place agrees: a diagonal. Votes are
counted by diagonal, diagonals a few words apart are merged, since an added or
dropped word moves the rest, and spans with enough votes are compared word by
word before their label counts.

The notices are a small fixed table, so the join never shuffles the corpus; it
lets through only matches.

Defined results: null and empty texts have no words, no places and no labels.
Rows that share an id are judged each by its own text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dirforge.llm import textarrays as ta
from dirforge.session import cut_lineage
from dirforge.workers import ensure_workers_can_import

#: A phrase that stands anywhere gives its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Usual wordings of license notices, by label.
NOTICES = [
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance "
               "with the License."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("cc-by", "Licensed under CC BY 4.0."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("proprietary", "All rights reserved."),
]
GRAM = 3
#: Diagonals at most this many words apart are one span.
NEAR_DIAGONAL = 3
#: Share of a notice's runs that must vote, and of its words that must match.
MIN_VOTES = 0.6
MIN_SCORE = 0.85

def _word_hashes(block: ta.TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    starts, ends, bounds = block.words(ta.ALPHANUMERIC)
    return block.span_hashes(block.prefix_hashes(ta.LOWER_CASE), starts, ends), starts, ends, bounds


def _hashes(text: str) -> np.ndarray:
    return _word_hashes(next(ta.blocks(pa.array([text]))))[0]


def alignment(notice: list[int], found: list[int]) -> float:
    """Share of the notice's words that stand in the span in the same order."""
    row = [0] * (len(found) + 1)
    for word in notice:
        above = row
        row = [0]
        for i, other in enumerate(found):
            row.append(above[i] + 1 if word == other else max(above[i + 1], row[i]))
    return row[-1] / len(notice)


def notice_spans(docs: DataFrame) -> DataFrame:
    """Spans likely to hold a notice: ``doc_id``, ``notice``, ``first`` and
    ``last`` word."""
    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in ta.blocks(batch.column(1)):
                words, _, _, bounds = _word_hashes(block)
                runs, owner = ta.ngram_hashes(words, GRAM), ta.owners(bounds)
                at = np.flatnonzero(owner[: len(runs)] == owner[len(words) - len(runs) :])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner[at] + block.first)),
                     pa.array((at - bounds[owner[at]]).astype(np.int32)), pa.array(runs[at].view(np.int64))],
                    ["doc_id", "place", "gram"])

    rows = [(int(gram), i, place, len(runs)) for i, (_, text) in enumerate(NOTICES)
            for runs in [ta.ngram_hashes(_hashes(text), GRAM).view(np.int64)] for place, gram in enumerate(runs)]
    notices = docs.sparkSession.createDataFrame(rows, "gram long, notice int, notice_place int, runs int")
    schema = ta.schema_with(docs.select("doc_id"), "place int, gram long")
    met = docs.select("doc_id", "text").mapInArrow(grams, schema).join(F.broadcast(notices), "gram")
    votes = (met.where(F.col("doc_id").isNotNull())
             .groupBy("doc_id", "notice", "runs", (F.col("place") - F.col("notice_place")).alias("diagonal"))
             .agg(F.countDistinct("notice_place").alias("votes"), F.min("place").alias("first"), F.max("place").alias("last")))
    along = Window.partitionBy("doc_id", "notice").orderBy("diagonal")
    step = F.col("diagonal") - F.lag("diagonal").over(along)
    return (votes.withColumn("new", F.when(step <= NEAR_DIAGONAL, 0).otherwise(1))
            .withColumn("span", F.sum("new").over(along))
            .groupBy("doc_id", "notice", "runs", "span")
            .agg(F.sum("votes").alias("votes"), F.min("first").alias("first"), (F.max("last") + GRAM - 1).alias("last"))
            .where(F.col("votes") >= MIN_VOTES * F.col("runs")).select("doc_id", "notice", "first", "last"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Words, phrase places and labels of each document, with the best score of
    its labels: 1 for a phrase, else the share of a notice's words found."""
    ensure_workers_can_import(docs.sparkSession)
    spans = cut_lineage(notice_spans(docs).groupBy(F.col("doc_id").alias("__id")).agg(
        F.collect_list(F.struct("notice", "first", "last")).alias("spans")), "license-spans")
    phrases = [(_hashes(phrase), label) for phrase, label in PHRASES.items()]
    notices = [(label, _hashes(text).tolist()) for label, text in NOTICES]
    schema = ta.schema_with(docs.select("doc_id"), "n_words long, n_base long, first_word long, last_word long, "
                            "base_labels string, labels string, score double")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in ta.blocks(batch.column(1)):
                words, _, _, bounds = _word_hashes(block)
                owner, hits = ta.owners(bounds), []
                for phrase, label in phrases:
                    count = max(0, len(words) - len(phrase) + 1)
                    same = np.ones(count, dtype=bool)
                    for i, word in enumerate(phrase):
                        same &= words[i : i + count] == word
                    at = np.flatnonzero(same)
                    at = at[owner[at] == owner[at + len(phrase) - 1]]
                    hits += [(int(owner[i]), int(i - bounds[owner[i]]), label) for i in at]
                places: dict[int, list] = {}
                for text, place, label in hits:
                    places.setdefault(text, []).append((place, label))
                rows = []
                for i, found in enumerate(batch.column(2).slice(block.first, len(block)).to_pylist()):
                    own = places.get(i, [])
                    base = {label for _, label in own}
                    scores = dict.fromkeys(base, 1.0)
                    for span in found or []:
                        label, notice = notices[span["notice"]]
                        first = bounds[i] + max(0, span["first"] - len(notice))
                        last = min(bounds[i] + span["last"] + len(notice), bounds[i + 1])
                        score = alignment(notice, words[first:last].tolist())
                        if score >= MIN_SCORE:
                            scores[label] = max(score, scores.get(label, 0.0))
                    at = [place for place, _ in own]
                    rows.append((int(bounds[i + 1] - bounds[i]), len(own), min(at, default=None), max(at, default=None),
                                 ",".join(sorted(base)), ",".join(sorted(scores)), max(scores.values(), default=0.0)))
                kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), *map(pa.array, zip(*rows), kinds)], schema.names)

    return (docs.select("doc_id", "text").join(spans, F.col("doc_id") == F.col("__id"), "left")
            .select("doc_id", "text", "spans").mapInArrow(judge, schema))
