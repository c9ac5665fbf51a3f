"""Rearranged texts that teach a model to fill in a missing middle.

A text is cut into units, each a word with the blanks before it, or the blanks
at its end. Two cuts between units give a prefix, a middle and a suffix, which
are written in another order with a marker before each. Both the choice and the
cuts come from a hash of the seed and the document's id, so reruns agree.

Cuts are found eight bytes at a time. A block of texts is viewed as 64-bit
words; a few additions mark the last byte of every unit in all eight bytes at
once, and the marks of each word are counted. A search in the running counts
gives the word that holds the k-th mark, and a multiplication, which sums up
the marks within a word, gives its byte.

Defined results: null counts as an empty text. Empty texts, texts that hold a
marker themselves, and rows without an id stay as they are.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dirforge.llm import textarrays as ta
from dirforge.workers import ensure_workers_can_import

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
ADDED = "units long, form string, prefix_chars long, middle_chars long"

_EACH = 0x0101010101010101
_TOPS = np.uint64(0x80 * _EACH)
_LOW_BITS = np.uint64(0x7F * _EACH)
_ONES = np.uint64(_EACH)


def _every_byte(value: int) -> np.uint64:
    return np.uint64(value * _EACH)


class UnitEnds:
    """The last bytes of all units in a block of texts, countable and findable."""

    def __init__(self, block: ta.TextBlock) -> None:
        # One more word than needed, so that every word has one after it.
        padded = np.full((len(block.data) // 8 + 2) * 8, 0x20, dtype=np.uint8)
        padded[: len(block.data)] = block.data
        words = padded.view("<u8")
        low = words & _LOW_BITS
        # A byte's top bit is set by each sum if the byte is large enough.
        line_like = (low + _every_byte(0x80 - 0x09)) & ~(low + _every_byte(0x80 - 0x0E))
        space = ~((low ^ _every_byte(0x20)) + _LOW_BITS)
        blank = (line_like | space) & ~words & _TOPS
        following = blank[:-1] >> np.uint64(8) | blank[1:] << np.uint64(56)
        marks = ~blank[:-1] & following & _TOPS
        # The last byte of a text ends a unit, whatever the next text begins with.
        last = block.offsets[1:][np.diff(block.offsets) > 0] - 1
        flags = marks.view(np.uint8)
        flags[last] = 0x80
        self.marks = marks
        self.counts = np.concatenate(([0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)))

    def before(self, places: np.ndarray) -> np.ndarray:
        """How many units end before each byte place."""
        word, byte = places >> 3, (places & 7).astype(np.uint64)
        within = self.marks[word] & ((np.uint64(1) << np.uint64(8) * byte) - np.uint64(1))
        return self.counts[word] + np.bitwise_count(within)

    def end_of(self, numbers: np.ndarray) -> np.ndarray:
        """The place after the unit of each number, counted from 1."""
        word = np.minimum(np.searchsorted(self.counts, numbers, side="left"), len(self.marks)) - 1
        rank = (numbers - self.counts[word]).astype(np.uint64)
        # Each byte of the product holds the marks up to it; those that hold
        # fewer than ``rank`` lie before the one sought.
        running = (self.marks[word] >> np.uint64(7)) * _ONES
        reached = (running + (np.uint64(0x80) - rank) * _ONES) & _TOPS
        return word * 8 + 9 - np.bitwise_count(reached)


def _draws(seed: int, doc_id: int) -> tuple[int, ...]:
    """Four random 32-bit numbers that belong to the document."""
    return struct.unpack(">4I", hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()[:16])


def _length(text: bytes) -> int:
    return len(text.decode("utf-8", errors="replace"))


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """``docs`` with ``percent`` of the texts rearranged.

    Added columns replace any of their names: ``units`` of the text; ``form``,
    which is ``spm`` (suffix, prefix, middle) for ``suffix_first_percent`` of
    the rearranged texts, ``psm`` (prefix, suffix, middle) for the others and
    ``plain`` for texts left alone; and the lengths of prefix and middle in
    characters, null for plain texts.
    """
    ensure_workers_can_import(docs.sparkSession)
    added = {name.split()[0] for name in ADDED.split(", ")}
    kept = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c.lower() not in added))
    schema = ta.schema_with(kept, ADDED)
    key, text = kept.columns.index("doc_id"), kept.columns.index("text")

    def arrange(body: bytes, doc_id: int | None, first: int, second: int, form: int) -> tuple:
        if doc_id is None or not body or form >= percent or any(m in body for m in (PREFIX, SUFFIX, MIDDLE)):
            return body, "plain", None, None
        prefix, middle, suffix = body[:first], body[first:second], body[second:]
        if _draws(seed, doc_id)[3] % 100 < suffix_first_percent:
            return b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)), "spm", _length(prefix), _length(middle)
        return b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)), "psm", _length(prefix), _length(middle)

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in ta.blocks(batch.column(text)):
                own = batch.slice(block.first, len(block))
                ids = own.column(key).to_pylist()
                ends, begin = UnitEnds(block), block.offsets[:-1]
                before = ends.before(block.offsets)
                units = np.diff(before)
                draws = np.array([_draws(seed, i) for i in ids], dtype=np.int64)
                cuts = np.sort(draws[:, :2] % (units + 1)[:, None], axis=1)
                places = [np.where(k > 0, ends.end_of(before[:-1] + np.maximum(k, 1)), begin) - begin for k in cuts.T]
                data = block.data.tobytes()
                bodies = [data[a:b] for a, b in zip(begin.tolist(), block.offsets[1:].tolist())]
                rows = map(arrange, bodies, ids, *(p.tolist() for p in places), (draws[:, 2] % 100).tolist())
                texts, forms, prefixes, middles = zip(*rows)
                columns = own.columns
                columns[text] = pa.array(texts, pa.binary()).cast(columns[text].type, safe=False)
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(units), pa.array(forms), pa.array(prefixes, pa.int64()),
                     pa.array(middles, pa.int64())], schema.names)

    return kept.mapInArrow(rearrange, schema)


def original_text(text: Column | str, form: Column | str) -> Column:
    """The text as it was before ``fill_in_middle`` gave it that form."""
    text, form = (F.col(c) if isinstance(c, str) else c for c in (text, form))
    prefix, suffix, middle = (m.decode() for m in (PREFIX, SUFFIX, MIDDLE))
    after = lambda part, marker: F.substring_index(part, marker, -1)
    upto = lambda part, marker: F.substring_index(part, marker, 1)
    return (F.when(form == "psm", F.concat(after(upto(text, suffix), prefix), after(text, middle), upto(after(text, suffix), middle)))
            .when(form == "spm", F.concat(upto(after(text, prefix), middle), after(text, middle), after(upto(text, prefix), suffix)))
            .otherwise(text))
