"""Words and word hashes of whole Arrow text batches as numpy arrays.

Python-level loops over the words of a corpus cost more than everything done
with the words. Here a block of texts is one byte array; word bounds come from
a mask over it and every word's 64-bit hash from one prefix sum, so the cost is
a few array passes per byte. Nulls count as empty texts.

The sum behind a hash is a polynomial over random 64-bit byte values, divided
by the power at the word's start. Equal words therefore have equal hashes
wherever they stand; different words collide with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Mask of 256 flags, true within the given inclusive ranges."""
    mask = np.zeros(256, dtype=bool)
    for first, last in ranges:
        mask[first : last + 1] = True
    return mask


#: Everything but space, tab, newline, vertical tab, form feed, carriage return.
NOT_BLANK = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: ASCII letters and digits, and every byte of characters beyond ASCII.
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
SAME_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE = SAME_CASE + np.where(byte_set((0x41, 0x5A)), 32, 0).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a bijection on 64 bits)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for factor in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(size, factor, dtype=np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


@dataclass
class TextBlock:
    """Texts ``first`` to ``first + len(offsets) - 1`` of a batch, as bytes."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[self.offsets])

    def prefix_hashes(self, case: np.ndarray = SAME_CASE) -> np.ndarray:
        """Running sums for ``span_hashes``; ``case`` maps each byte first."""
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        powers = _powers(max(BLOCK_BYTES, 1 << max(0, len(self.data)).bit_length()))[0]
        np.cumsum(_BYTE_VALUES[case][self.data] * powers[: len(self.data)], out=sums[1:])
        return sums

    def span_hashes(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each span of bytes, the same wherever the span stands."""
        inverse = _powers(max(BLOCK_BYTES, 1 << max(0, len(self.data)).bit_length()))[1]
        if not len(starts):
            return np.empty(0, dtype=np.uint64)
        return mix((sums[ends] - sums[starts]) * inverse[np.minimum(starts, len(inverse) - 1)])

    def words(self, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of words, and where each text's words begin in them."""
        inside = word_bytes[self.data]
        edges = np.empty(len(inside) + 1, dtype=bool)
        edges[0], edges[-1] = False, False
        before, after = edges[:-1].copy(), edges[1:].copy()
        before[1:], after[:-1] = inside[:-1], inside[1:]
        bounds = self.offsets[(self.offsets > 0) & (self.offsets < len(inside))]
        before[bounds], after[bounds - 1] = False, False
        starts = np.flatnonzero(inside & ~before)
        return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, self.offsets)


def blocks(texts: pa.Array | pa.ChunkedArray, most: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a text column into blocks of about ``most`` bytes, whole texts each."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        own = offsets[first : last + 1]
        yield TextBlock(first, data[own[0] : own[-1]], own - own[0])
        first = last


def ngram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes."""
    count = max(0, len(words) - size + 1)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        total += words[i : i + count] * np.uint64(pow(_BASE, 2 * i + 1, 2**64))
    return mix(total)


def owners(bounds: np.ndarray) -> np.ndarray:
    """For list bounds as in Arrow offsets, the list index of every element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def schema_with(kept: DataFrame, added: str) -> StructType:
    """The columns of ``kept`` followed by those of a DDL string."""
    return StructType([*kept.schema.fields, *StructType.fromDDL(added).fields])
