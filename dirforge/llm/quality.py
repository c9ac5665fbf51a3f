"""Quality rules: counted text faults, and a classifier trained on labelled rows.

Fixed rules reject texts that are very short or mostly repeat themselves. A
logistic regression over hashed words and four-byte character n-grams judges
the rest. Its probabilities are calibrated on labelled rows that the fit
didn't see, so the threshold keeps its meaning from one fit to the next.

Defined results: null and empty texts count no words and are rejected. Without
a labelled row of either kind there is nothing to learn, and only the fixed
rules decide. Labels of 0 and 1 count; others and nulls are passed over.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dirforge.llm import textarrays as ta
from dirforge.workers import ensure_workers_can_import

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
#: Texts with a lower calibrated probability of good quality are rejected.
KEEP_FROM = 0.3
#: Most labelled rows that one fit uses, since one task holds their texts.
TRAIN_ROWS = 3000
SLOTS = 1 << 17

COUNT_NAMES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_NOT_CONTINUATION = (np.arange(256) & 0xC0) != 0x80


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of keys that stand twice or more, and of those after the first."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, any_ = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    later[order[1:][same]] = True
    any_[order[:-1][same]] = True
    return any_ | later, later


def text_counts(block: ta.TextBlock) -> dict[str, np.ndarray]:
    """The fault counts of every text of a block, by column name."""
    starts, ends, bounds = block.words(ta.NOT_BLANK)
    sums = block.prefix_hashes()
    text_salt = ta.mix(np.arange(len(block), dtype=np.uint64) + np.uint64(1))
    not_blank = ta.NOT_BLANK[block.data]

    text_ends = block.offsets[1:]
    breaks = np.flatnonzero(block.data == 10)
    more = breaks[breaks + 1 < text_ends[np.searchsorted(text_ends, breaks, side="right")]] + 1
    line_starts = np.sort(np.concatenate((block.offsets[:-1][np.diff(block.offsets) > 0], more)))
    line_text = np.searchsorted(text_ends, line_starts, side="right")
    line_ends = np.minimum(np.append(breaks, len(block.data))[np.searchsorted(breaks, line_starts)], text_ends[line_text])
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, line_text = line_starts[filled], line_ends[filled], line_text[filled]
    _, later = _repeated(ta.mix(block.span_hashes(sums, line_starts, line_ends) ^ text_salt[line_text]))

    words = block.span_hashes(sums, starts, ends)
    word_text = ta.owners(bounds)
    windows = ta.ngram_hashes(words, REPEAT_WINDOW)
    whole = word_text[: len(windows)] == word_text[len(words) - len(windows) :]
    at = np.flatnonzero(whole)
    again, _ = _repeated(ta.mix(windows[at] ^ text_salt[word_text[at]]))
    steps = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(steps, at[again], 1)
    np.add.at(steps, at[again] + REPEAT_WINDOW, -1)
    covered = np.concatenate(([0], np.cumsum(np.cumsum(steps[:-1]) > 0)))
    return {
        "n_words": np.diff(bounds),
        "word_chars": block.per_text(not_blank & _NOT_CONTINUATION[block.data]),
        "n_symbols": block.per_text(_SYMBOLS[block.data]),
        "n_dup_lines": np.bincount(line_text[later], minlength=len(block)),
        "n_repeat_words": np.diff(covered[bounds]),
    }


def _features(block: ta.TextBlock) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slots of words, then of character n-grams, each with per-text bounds."""
    starts, ends, bounds = block.words(ta.NOT_BLANK)
    yield (block.span_hashes(block.prefix_hashes(), starts, ends) >> np.uint64(47)).astype(np.int32), bounds
    data = block.data.astype(np.uint32)
    grams = np.zeros(len(data), dtype=np.uint32)
    for i in range(4):
        grams[: len(data) - i] = grams[: len(data) - i] * np.uint32(31_337) + data[i:]
    yield ((grams * np.uint32(2_654_435_769)) >> np.uint32(15)).astype(np.int32), block.offsets


def _means(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
    return np.diff(total[bounds]) / np.maximum(np.diff(bounds), 1)


@dataclass
class QualityModel:
    """Weights by feature slot, and the line that calibrates the margin."""

    word_weights: np.ndarray
    gram_weights: np.ndarray
    scale: float
    shift: float

    def margins(self, block: ta.TextBlock) -> np.ndarray:
        (words, word_bounds), (grams, bounds) = _features(block)
        return _means(self.word_weights[words], word_bounds) + _means(self.gram_weights[grams], bounds)

    def probabilities(self, block: ta.TextBlock) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * self.margins(block) + self.shift, -30, 30)))


def fit_quality(texts: list[str], good: np.ndarray, rounds: int = 60, rate: float = 0.5) -> QualityModel | None:
    """Fit by Adam on four fifths of the rows, calibrate on the last fifth."""
    good = np.asarray(good, dtype=np.float64)
    held = np.arange(len(texts)) % 5 == 4
    if len(set(good[~held])) < 2:
        return None
    slots, rows, shares = [], [], []
    for block in ta.blocks(pa.array(texts, pa.large_string())):
        for k, (found, bounds) in enumerate(_features(block)):
            pair = (ta.owners(bounds) + block.first) * (2 * SLOTS) + found + k * SLOTS
            pair, count = np.unique(pair, return_counts=True)
            row = pair // (2 * SLOTS)
            rows.append(row.astype(np.int32))
            slots.append((pair % (2 * SLOTS)).astype(np.int32))
            shares.append((count / np.diff(bounds)[row - block.first]).astype(np.float32))
    slots, rows, shares = np.concatenate(slots), np.concatenate(rows), np.concatenate(shares)
    held_rows = held[rows]
    weights, first, second = (np.zeros(2 * SLOTS) for _ in range(3))
    shift = 0.0
    fit_rows, fit_slots, fit_shares = rows[~held_rows], slots[~held_rows], shares[~held_rows]
    for step in range(1, rounds + 1):
        margin = np.bincount(fit_rows, weights[fit_slots] * fit_shares, len(texts)) + shift
        error = np.where(held, 0, 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - good) / (~held).sum()
        slope = np.bincount(fit_slots, error[fit_rows] * fit_shares, 2 * SLOTS) + 1e-8 * weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-7)
        shift -= rate * error.sum()
    margin = np.bincount(rows, weights[slots] * shares, len(texts))
    scale, shift = _calibrate(margin[held], good[held]) if len(set(good[held])) == 2 else (1.0, shift)
    return QualityModel(weights[:SLOTS].astype(np.float32), weights[SLOTS:].astype(np.float32), scale, shift)


def _calibrate(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through held-out margins, fitted
    by Newton steps on smoothed targets."""
    size = np.std(margin) + 1e-9
    x = np.stack([margin / size, np.ones_like(margin)], axis=1)
    target = np.where(good > 0, (good.sum() + 1) / (good.sum() + 2), 1 / ((1 - good).sum() + 2))
    line = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        bend = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        line -= np.linalg.solve(bend, x.T @ (p - target) + 1e-3 * line)
    return float(line[0] / size), float(line[1])


def train_quality(docs: DataFrame, labels: DataFrame, most_rows: int = TRAIN_ROWS) -> QualityModel | None:
    """Fit on at most ``most_rows`` labelled rows, chosen by a hash of their id.

    One task does the fitting, so the driver never holds the texts' features.
    """
    ensure_workers_can_import(docs.sparkSession)
    chosen = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .where(F.col("text").isNotNull()).orderBy(F.xxhash64("doc_id"), "doc_id", "text")
            .limit(most_rows).select("text", F.col("quality").cast("long").alias("quality")).coalesce(1))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if parts:
            table = pa.Table.from_batches(parts)
            model = fit_quality(table["text"].to_pylist(), table["quality"].to_numpy())
            yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(model)]})

    found = rows.mapInArrow(fit, "model binary").first()
    return pickle.loads(found.model) if found else None


def _verdicts(block: ta.TextBlock, model: QualityModel | None) -> tuple[dict, np.ndarray, np.ndarray, np.ndarray]:
    """Counts, failures of the fixed rules, scores, and what is kept."""
    counts = text_counts(block)
    words = counts["n_words"]
    failed = (words < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * words)
    score = model.probabilities(block) if model else np.ones(len(block))
    return counts, failed, score, ~failed & (score >= KEEP_FROM)


def judge_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id`` of each document with its fault counts, ``base_failed``, the
    calibrated ``quality_score`` and ``kept``."""
    ensure_workers_can_import(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = ta.schema_with(docs.select("doc_id"), ", ".join(f"{c} long" for c in COUNT_NAMES)
                            + ", base_failed boolean, quality_score double, kept boolean")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in ta.blocks(batch.column(1)):
                counts, failed, score, kept = _verdicts(block, shared.value)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), *(pa.array(counts[c], pa.int64()) for c in COUNT_NAMES),
                     pa.array(failed), pa.array(score, pa.float64()), pa.array(kept)], schema.names)

    return docs.select("doc_id", "text").mapInArrow(judge, schema)


def keep_good(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """The documents that pass, with all their columns."""
    ensure_workers_can_import(docs.sparkSession)
    shared, text = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in ta.blocks(batch.column(text)):
                yield batch.slice(block.first, len(block)).filter(pa.array(_verdicts(block, shared.value)[3]))

    return docs.mapInArrow(keep, docs.schema)
