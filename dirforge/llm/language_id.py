"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a lower-cased text as UTF-8 bytes in windows, forwards and
backwards, and gives every byte position a probability for each language. A
document's probabilities are the means over all its positions. All windows of
a block of texts advance together, one byte per step, so the work is a few
matrix products per step.

Training is plain backpropagation through time on a bounded sample of labelled
texts, in numpy on Spark's driver. Reruns on the same rows agree.

Defined results: a text that is null or has no letter is ``und`` with score 0,
and so is every text if no labelled row exists to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dirforge.llm import textarrays as ta
from dirforge.workers import ensure_workers_can_import

WINDOW = 64
#: Units in each direction.
UNITS = 6
#: Most labelled texts that a fit uses, dealt evenly over the languages.
TRAIN_ROWS = 2000
_SLICES = 64
_LETTERS = ta.byte_set((0x41, 0x5A), (0x61, 0x7A))


def _gate(x: np.ndarray) -> None:
    """Put the logistic curve of ``x`` in its place."""
    np.negative(x, out=x)
    np.minimum(x, 80, out=x)
    np.exp(x, out=x)
    np.add(x, 1, out=x)
    np.reciprocal(x, out=x)


@dataclass
class Direction:
    """One gated recurrent layer: input weights by byte, and state weights.

    Rows hold the update gate, the reset gate and the candidate, in turn;
    columns of all arrays are windows, so every operation is on whole rows.
    """

    inputs: np.ndarray
    state: np.ndarray

    def run(self, steps: np.ndarray, trace: list | None = None) -> np.ndarray:
        """State after every step, for (step, window) bytes."""
        n, windows = self.state.shape[1], steps.shape[1]
        h = np.zeros((n, windows), dtype=np.float32)
        states = np.empty((len(steps), n, windows), dtype=np.float32)
        # Fresh arrays in every step would cost more than the arithmetic.
        total, from_state = np.empty((2, 3 * n, windows), dtype=np.float32)
        update, reset, new, candidate = total[:n], total[n : 2 * n], total[2 * n :], from_state[2 * n :]
        for t, now in enumerate(steps):
            np.take(self.inputs, now, axis=1, out=total, mode="clip")
            np.matmul(self.state, h, out=from_state)
            total[: 2 * n] += from_state[: 2 * n]
            _gate(total[: 2 * n])
            if trace is not None:
                trace.append([h, update.copy(), reset.copy(), None, candidate.copy()])
            candidate *= reset
            new += candidate
            new *= 2
            _gate(new)
            new *= 2
            new -= 1
            if trace is not None:
                trace[-1][3] = new.copy()
            h = np.subtract(h, new, out=states[t])
            h *= update
            h += new
        return states

    def slopes(self, steps: np.ndarray, trace: list, outer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of both weights, given those of every state."""
        n = self.state.shape[1]
        to_input = np.empty((3 * n, *steps.shape), dtype=np.float32)
        to_state, carried = np.zeros_like(self.state), np.zeros_like(outer[0])
        for t in range(len(steps) - 1, -1, -1):
            h, update, reset, new, candidate = trace[t]
            down = outer[t] + carried
            into_new = down * (1 - update) * (1 - new * new)
            into_update = down * (h - new) * update * (1 - update)
            into_reset = into_new * candidate * reset * (1 - reset)
            inner = np.concatenate((into_update, into_reset, into_new * reset))
            to_input[:, t] = np.concatenate((into_update, into_reset, into_new))
            to_state += inner @ h.T
            carried = down * update + self.state.T @ inner
        seen = steps.ravel()
        return np.stack([np.bincount(seen, row.ravel(), 256) for row in to_input]), to_state


@dataclass
class LanguageModel:
    languages: list[str]
    forward: Direction
    backward: Direction
    output: np.ndarray
    shift: np.ndarray

    def positions(self, steps: np.ndarray, traces: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Language probabilities by step, language and window, and the states."""
        ahead = self.forward.run(steps, traces and traces[0])
        back = self.backward.run(steps[::-1], traces and traces[1])[::-1]
        n = ahead.shape[1]
        scores = self.output[:, :n] @ ahead
        scores += self.output[:, n:] @ back
        scores += self.shift[:, None]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores, np.concatenate((ahead, back), axis=1) if traces else ahead

    def documents(self, block: ta.TextBlock) -> np.ndarray:
        """Mean probabilities over all positions of each text."""
        lengths = np.diff(block.offsets)
        counts = -(-lengths // WINDOW)
        owner = np.repeat(np.arange(len(block)), counts)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = block.offsets[:-1][owner] + WINDOW * within
        sizes = np.minimum(block.offsets[1:][owner] - starts, WINDOW)
        total = np.zeros((len(block), len(self.languages)))
        padded = np.concatenate((block.data, np.zeros(WINDOW, dtype=np.uint8)))
        for first in range(0, len(owner), 4096):
            some = slice(first, first + 4096)
            place = np.arange(WINDOW)[:, None]
            inside = place < sizes[some]
            found = self.positions(np.where(inside, padded[starts[some] + place], 0))[0]
            found *= inside[:, None, :]
            for k, sums in enumerate(found.sum(axis=0)):
                total[:, k] += np.bincount(owner[some], sums, len(block))
        return total / np.maximum(lengths, 1)[:, None]


def fit_languages(texts: list[str], languages: list[str], rounds: int = 300, batch: int = 256,
                  rate: float = 0.02, seed: int = 5) -> LanguageModel | None:
    """Train with Adam on random windows of the texts."""
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    rows = [(np.frombuffer(t.lower().encode(), dtype=np.uint8), names.index(name))
            for t, name in zip(texts, languages) if t]
    if not rows:
        return None
    draw = lambda *shape: (rng.normal(size=shape) * 0.3).astype(np.float32)
    model = LanguageModel(names, Direction(draw(3 * UNITS, 256), draw(3 * UNITS, UNITS)),
                          Direction(draw(3 * UNITS, 256), draw(3 * UNITS, UNITS)),
                          draw(len(names), 2 * UNITS), np.zeros(len(names), dtype=np.float32))
    weights = [model.forward.inputs, model.forward.state, model.backward.inputs, model.backward.state,
               model.output, model.shift]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, rounds + 1):
        steps = np.zeros((WINDOW, batch), dtype=np.uint8)
        wanted = np.empty(batch, dtype=np.int64)
        for k, row in enumerate(rng.integers(0, len(rows), batch)):
            data, wanted[k] = rows[row]
            at = rng.integers(0, max(1, len(data) - WINDOW + 1))
            steps[: len(data[at : at + WINDOW]), k] = data[at : at + WINDOW]
        traces: tuple[list, list] = ([], [])
        error, states = model.positions(steps, traces)
        error[:, wanted, np.arange(batch)] -= 1
        error *= (steps > 0)[:, None, :] / np.float32(max(1, (steps > 0).sum()))
        outer = model.output.T @ error
        ahead = model.forward.slopes(steps, traces[0], outer[:, :UNITS])
        back = model.backward.slopes(steps[::-1], traces[1], outer[::-1, UNITS:])
        slopes = [*ahead, *back, (error @ states.transpose(0, 2, 1)).sum(axis=0), error.sum(axis=(0, 2))]
        pace = rate * min(1.0, 2 * (1 - step / (rounds + 1)))
        for w, slope, (mean, square) in zip(weights, slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            w -= (pace * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model


def train_languages(labelled: DataFrame, most_rows: int = TRAIN_ROWS) -> LanguageModel | None:
    """Fit on at most ``most_rows`` different rows of ``text`` and ``lang``,
    chosen by a hash of the text, as evenly over the languages as there are rows.

    Hashes are ranked within slices of each language first, so a language that
    holds most rows is not ranked by one task. Only chosen texts are moved.
    """
    rows = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select(
        "text", "lang", F.xxhash64("text").alias("at"))
    turn = lambda *group: F.row_number().over(Window.partitionBy("lang", *group).orderBy("at"))
    hashes = (rows.select("lang", "at").distinct().withColumn("slice", F.pmod("at", F.lit(_SLICES)))
              .withColumn("turn", turn("slice")).where(F.col("turn") <= most_rows))
    picked = (hashes.withColumn("turn", turn()).where(F.col("turn") <= most_rows)
              .orderBy("turn", "lang").limit(most_rows).select("turn", "lang", "at"))
    chosen = (rows.join(F.broadcast(picked), ["lang", "at"]).groupBy("turn", "lang").agg(F.min("text").alias("text"))
              .orderBy("turn", "lang").toArrow())
    return fit_languages(chosen["text"].to_pylist(), chosen["lang"].to_pylist())


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and its ``score`` for each document."""
    ensure_workers_can_import(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = ta.schema_with(docs.select("doc_id"), "lang_pred string, score double")

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for block in ta.blocks(pc.utf8_lower(batch.column(1)), ta.BLOCK_BYTES // 2):
                own = batch.slice(block.first, len(block))
                worded = block.per_text(_LETTERS[block.data]) > 0
                for i in np.flatnonzero(~worded).tolist():
                    worded[i] = any(map(str.isalpha, own.column(1)[i].as_py() or ""))
                found = model.documents(block) if model else np.zeros((len(block), 1))
                names = np.array(model.languages if model else ["und"], dtype=object)
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), pa.array(np.where(worded, names[found.argmax(axis=1)], "und"), pa.string()),
                     pa.array(np.where(worded, np.clip(found.max(axis=1), 0, 1), 0.0))], schema.names)

    return docs.select("doc_id", "text").mapInArrow(identify, schema)
