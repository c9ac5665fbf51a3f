"""Removal of byte strings that an earlier document holds, by suffix order.

Every ``LENGTH``-byte string of a text that also starts in a document with a
smaller id is removed, wherever it stands; overlaps count. Three steps keep the
work near the repeated parts:

1. Each such string is keyed by the least hash among the short grams within it.
   Neighbouring strings mostly share a key and form one piece of text. Equal
   pieces meet under their key, and all but the first document's are covered.
2. Under keys with several different pieces, strings may repeat within them. The
   first copy of each piece goes to the key's group. A key with more pieces than
   a group should hold is dealt to several groups, string by string, by a hash of
   the whole string, so that equal strings still meet.
3. All suffixes of a group's pieces are put in order. The nearest ones before and
   after a suffix, in that order, that belong to smaller documents give its
   longest earlier match: the longest-previous-factor array. Where it reaches
   ``LENGTH`` bytes, the string is covered.

Equal strings have equal keys, so nothing is missed. Keys and digests of pieces
have more than 96 bits together, so different ones don't meet.

Defined results: null counts as an empty text. Rows without an id, and texts
shorter than ``LENGTH`` bytes, are kept whole. Repeated rows are one document and
never repeat each other. Rows that share an id but not their text are kept whole,
and nothing is held against them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dirforge.llm import textarrays as ta
from dirforge.session import cut_lineage
from dirforge.workers import ensure_workers_can_import

LENGTH = 50
GRAM = 20
#: Strings that share a key and follow each other in a text, at most.
PIECE = LENGTH - GRAM + 1
#: Different pieces of one key that are compared in one group.
GROUP_PIECES = 5000
#: Bytes whose suffixes are put in order at a time, and what a group holds of a
#: key that is dealt to several.
SLICE_BYTES = 1 << 19
_CODE_BYTES = 6


def text_pieces(block: ta.TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts that share a key: first start, end, and the key."""
    data = block.data
    count = len(data) - LENGTH + 1
    if count <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    eight = np.ndarray(len(data) - 7, dtype="<u8", buffer=data.tobytes(), strides=(1,))
    grams = len(data) - GRAM + 1
    least = eight[:grams] * np.uint64(0x9E3779B97F4A7C15)
    least ^= eight[8 : 8 + grams] * np.uint64(0xC2B2AE3D27D4EB4F)
    least ^= least >> np.uint64(29)
    least += eight[GRAM - 8 : GRAM - 8 + grams] * np.uint64(0x165667B19E3779F9)
    least = ta.mix(least)
    width, span = PIECE, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:count], least[width - span : width - span + count])
    lengths = np.diff(block.offsets)
    text_starts = block.offsets[:-1][lengths >= LENGTH]
    text_ends = block.offsets[1:][lengths >= LENGTH] - LENGTH + 1
    change = np.flatnonzero(least[1:] != least[:-1]) + 1
    starts = np.unique(np.concatenate((text_starts, change)))
    owner = np.searchsorted(text_starts, starts, side="right") - 1
    inside = (owner >= 0) & (starts < text_ends[np.maximum(owner, 0)]) if len(text_starts) else np.zeros(len(starts), bool)
    starts, owner = starts[inside], owner[inside]
    ends = np.minimum(np.append(starts[1:], count), text_ends[owner]) if len(starts) else starts
    # Only repetitive text keeps its key for longer; there it is cut.
    parts = -(-(ends - starts) // PIECE)
    starts, ends = np.repeat(starts, parts), np.repeat(ends, parts)
    starts = starts + PIECE * (np.arange(len(starts)) - np.repeat(np.cumsum(parts) - parts, parts))
    return starts, np.minimum(ends, starts + PIECE), least[starts]


def _short(values: np.ndarray) -> np.ndarray:
    """The upper bytes of 64-bit values, as rows of bytes."""
    return (values >> np.uint64(64 - 8 * _CODE_BYTES)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_CODE_BYTES]


def _marks(starts: np.ndarray, strings: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Pieces as one number each: where they start in their text, how many
    strings they hold, and among how many groups these are dealt. No group means
    that the piece is covered."""
    return starts << 32 | strings << 26 | groups


def _mark_pieces(docs: DataFrame) -> DataFrame:
    """``id`` and ``marks`` of documents with pieces that repeat or may do so."""
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = ["bucket", "ids", "places", "codes"]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in ta.blocks(batch.column(1)):
                starts, ends, keys = text_pieces(block)
                digests = block.span_hashes(block.prefix_hashes(), starts, ends + LENGTH - 1)
                text = np.searchsorted(block.offsets, starts, side="right") - 1
                ids = batch.column(0).slice(block.first, len(block)).to_numpy(zero_copy_only=False)[text].astype(np.int64)
                places = _marks(starts - block.offsets[text], ends - starts, 0)
                bucket = (keys % np.uint64(buckets)).astype(np.int64)
                order = np.lexsort((ids, digests, keys, bucket))
                ids, places, keys, digests, bucket = (x[order] for x in (ids, places, keys, digests, bucket))
                # Copies within the block are settled here, so that a passage of
                # very many documents is sent once for each block only.
                first = np.append(True, (keys[1:] != keys[:-1]) | (digests[1:] != digests[:-1]))[: len(keys)]
                covered = ids > ids[np.flatnonzero(first)][np.cumsum(first) - 1] if len(ids) else first
                codes = np.hstack((_short(keys), _short(digests)))
                rows = [(-1 - int(digests.sum() % np.uint64(buckets)), ids[covered], places[covered], b"")] if covered.any() else []
                ids, places, codes, bucket = (x[~covered] for x in (ids, places, codes, bucket))
                kinds, begin = np.unique(bucket, return_index=True)
                cuts = [*begin.tolist(), len(bucket)]
                rows += [(kind, ids[a:b], places[a:b], codes[a:b].tobytes()) for kind, a, b in zip(kinds.tolist(), cuts[:-1], cuts[1:])]
                types = [pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 4, types)], names)

    def match(table: pa.Table) -> pa.Table:
        ids, marks = (pa.concat_arrays([c.flatten() for c in table[name].chunks]).to_numpy() for name in ("ids", "places"))
        codes = np.frombuffer(b"".join(table["codes"].to_pylist()), dtype=np.uint8).reshape(-1, 2 * _CODE_BYTES)
        if len(codes):
            keys, digests = (np.pad(half, ((0, 0), (0, 8 - _CODE_BYTES))).view("<u8").ravel() for half in np.hsplit(codes, 2))
            order = np.lexsort((ids, digests, keys))
            ids, marks, keys, digests = ids[order], marks[order], keys[order], digests[order]
            new_key = np.append(True, keys[1:] != keys[:-1])
            new_piece = new_key | np.append(True, digests[1:] != digests[:-1])
            owner = ids[new_piece][np.cumsum(new_piece) - 1]
            # A key's pieces are compared if more than one document has the first
            # copy of any.
            at, number = np.flatnonzero(new_key), np.cumsum(new_key) - 1
            several = np.minimum.reduceat(owner, at) < np.maximum.reduceat(owner, at)
            pieces = np.add.reduceat(new_piece.astype(np.int64), at)
            groups = np.where(pieces > GROUP_PIECES, 1 + pieces * PIECE * LENGTH // SLICE_BYTES, 1)
            groups = np.where(several, groups, 0)[number]
            covered = ids > owner
            keep = covered | (groups > 0)
            ids, marks = ids[keep], (marks | np.where(covered, 0, groups))[keep]
        order = np.argsort(ids, kind="stable")
        ids, marks = ids[order], marks[order]
        owners, first = np.unique(ids, return_index=True)
        bounds = pa.array(np.append(first, len(ids)).astype(np.int32))
        return pa.table({"id": pa.array(owners, pa.int64()), "marks": pa.ListArray.from_arrays(bounds, pa.array(marks, pa.int64()))})

    sent = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text").mapInArrow(
        send, "bucket int, ids array<long>, places array<long>, codes binary")
    return (sent.groupBy("bucket").applyInArrow(match, "id long, marks array<long>")
            .groupBy("id").agg(F.flatten(F.collect_list("marks")).alias("marks")))


def _open_pieces(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """``group, doc_id, start`` and bytes of the pieces that are to be compared."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in ta.blocks(batch.column(1)):
                own = batch.slice(block.first, len(block))
                marks, bounds = own.column(2).flatten().to_numpy(), np.append(0, np.cumsum(own.column(2).value_lengths().to_numpy()))
                text = ta.owners(bounds)
                starts, strings, groups = block.offsets[text] + (marks >> 32), marks >> 26 & 63, marks & (1 << 26) - 1
                every, _, keys = text_pieces(block)
                keys = keys[np.searchsorted(every, starts)]
                lengths = strings + LENGTH - 1
                # Of a key with several groups, each string goes to its own.
                parts = np.where(groups > 1, strings, 1)
                text, starts, keys, groups, dealt = (np.repeat(x, parts) for x in (text, starts, keys, groups, groups > 1))
                starts = starts + np.arange(len(starts)) - np.repeat(np.cumsum(parts) - parts, parts)
                ends = starts + np.where(dealt, LENGTH, np.repeat(lengths, parts))
                hashes = block.span_hashes(block.prefix_hashes(), starts, ends)
                keys = np.where(dealt, ta.mix(keys + hashes % np.maximum(groups, 1).astype(np.uint64)), keys)
                data = block.data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), own.column(0).take(pa.array(text)), pa.array(starts - block.offsets[text]),
                     pa.array([data[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())],
                    ["group", "doc_id", "start", "piece"])

    wanted = marks.select("id", F.filter("marks", lambda m: m.bitwiseAND(F.lit((1 << 26) - 1)) > 0).alias("marks")).where(F.size("marks") > 0)
    rows = docs.select("doc_id", "text").join(wanted, F.col("doc_id") == F.col("id")).select("doc_id", "text", "marks")
    return rows.mapInArrow(cut, "group long, doc_id long, start long, piece binary")


def suffix_ranks(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes of ``data`` in order of their first ``LENGTH`` bytes, and
    the rank of each, which is equal where these bytes are.

    The order of the first bytes is refined by that of what follows them, which
    is known too, so their number doubles with each sort.
    """
    padded = np.concatenate((data, np.zeros(LENGTH, dtype=np.uint8)))
    known = 8
    value = np.ndarray(len(data), dtype=">u8", buffer=padded.tobytes(), strides=(1,)).astype(np.uint64)
    while True:
        order = np.argsort(value)
        ranks = np.empty(len(data), dtype=np.uint64)
        ranks[order] = np.cumsum(np.append(False, value[order][1:] != value[order][:-1])[: len(data)])
        if known == LENGTH:
            return order, ranks.astype(np.int64)
        step = min(known, LENGTH - known)
        value = ranks << np.uint64(32) | np.append(ranks[step:] + np.uint64(1), np.zeros(min(step, len(data)), dtype=np.uint64))[: len(data)]
        known += step


def longest_earlier(owners: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Longest match of each suffix with one of a smaller owner.

    ``owners`` are in suffix order; ``common[i]`` is what suffixes i - 1 and i
    share at their start. The best match is the nearest smaller owner before or
    after, and what is shared with it is the least value on the way there.
    """
    def before(owners: np.ndarray, common: np.ndarray) -> np.ndarray:
        at, reach = np.arange(len(owners)) - 1, common.copy()
        reach[:1] = 0
        while len(on := np.flatnonzero((at >= 0) & (reach > 0) & (owners[at] >= owners))):
            over = at[on]
            # A step over suffixes of no smaller owner; it doubles as they jump too.
            at[on], reach[on] = at[over], np.minimum(reach[on], reach[over])
        return np.where(at >= 0, reach, 0)

    after = before(owners[::-1], np.append(common[1:], 0)[::-1])[::-1]
    return np.maximum(before(owners, common), after)


def covered_strings(owners: np.ndarray, pieces: list[bytes]) -> list[np.ndarray]:
    """For each piece, the string starts in it that a smaller owner has too."""
    lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
    order, ranks = suffix_ranks(np.frombuffer(b"".join(pieces), dtype=np.uint8))
    piece = np.repeat(np.arange(len(pieces)), lengths)
    within = np.arange(len(piece)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    # Suffixes that leave their piece too soon are no strings of it.
    order = order[within[order] <= lengths[piece[order]] - LENGTH]
    # Shorter matches don't count, so they need not be told apart.
    common = np.where(np.append(False, ranks[order][1:] == ranks[order][:-1])[: len(order)], LENGTH, 0)
    hit = np.sort(order[longest_earlier(owners[piece[order]], common) >= LENGTH])
    return np.split(within[hit], np.searchsorted(piece[hit], np.arange(1, len(pieces))))


def _spans(starts: np.ndarray) -> list[tuple[int, int]]:
    """Merged byte ranges of the strings at sorted ``starts``."""
    if not len(starts):
        return []
    breaks = np.flatnonzero(np.diff(starts) > LENGTH)
    return list(zip(starts[np.append(0, breaks + 1)].tolist(), (starts[np.append(breaks, len(starts) - 1)] + LENGTH).tolist()))


def _compare(table: pa.Table) -> pa.Table:
    """The spans of pieces that smaller documents have under the same group."""
    table = table.sort_by("group")
    groups, ids, starts = (table[name].to_numpy() for name in ("group", "doc_id", "start"))
    pieces, found = table["piece"], []
    ends = np.cumsum(pc.binary_length(pieces).to_numpy())
    last = np.append(np.flatnonzero(groups[1:] != groups[:-1]) + 1, len(groups))
    a = 0
    while a < len(groups):
        # As many whole groups as fill a slice, one at least.
        fits = np.searchsorted(ends, (ends[a - 1] if a else 0) + SLICE_BYTES)
        b = int(last[max(np.searchsorted(last, fits, side="right") - 1, np.searchsorted(last, a, side="right"))])
        own = covered_strings(ids[a:b], pieces.slice(a, b - a).to_pylist())
        found += [(i, first + x, first + y) for i, first, hit in zip(ids[a:b].tolist(), starts[a:b].tolist(), own) for x, y in _spans(hit)]
        a = b
    return pa.table([pa.array(c, pa.int64()) for c in (zip(*found) if found else [()] * 3)], ["id", "start", "end"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``id`` and ``spans``: byte ranges (start, end) to remove, unmerged."""
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    marks = cut_lineage(_mark_pieces(docs), "repeated-pieces")
    partly = (_open_pieces(docs, marks).groupBy(F.pmod("group", F.lit(buckets)).alias("bucket"))
              .applyInArrow(_compare, "id long, start long, end long"))
    partly = cut_lineage(partly.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans")), "repeated-strings")
    whole = F.transform(F.filter("marks", lambda m: m.bitwiseAND(F.lit((1 << 26) - 1)) == 0), lambda m: F.struct(
        F.shiftright(m, 32).alias("start"), (F.shiftright(m, 32) + F.shiftright(m, 26).bitwiseAND(F.lit(63)) + LENGTH - 1).alias("end")))
    return (marks.select("id", whole.alias("spans")).where(F.size("spans") > 0).unionByName(partly)
            .groupBy("id").agg(F.flatten(F.collect_list("spans")).alias("spans")))


def remove_repeats(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, the SHA-256 of what
    remains, ``kept_sha256``, and ``with_text`` the remaining bytes ``kept``."""
    ensure_workers_can_import(docs.sparkSession)
    texts = docs.groupBy("doc_id").agg(F.min(F.xxhash64("text")).alias("one"), F.max(F.xxhash64("text")).alias("other"))
    unclear = cut_lineage(texts.where("one < other").select("doc_id"), "unclear-ids")
    clear = docs if unclear.isEmpty() else docs.join(unclear, "doc_id", "left_anti")
    spans = cut_lineage(repeated_spans(clear), "repeat-spans")
    added = "n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text
    schema = ta.schema_with(docs.select("doc_id"), added)

    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()][: len(schema) - 1]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).cast(pa.binary()), batch.column(2)):
                text, kept, end, runs = text.as_py() or b"", [], 0, 0
                if spans.is_valid:
                    flat = spans.values.flatten()
                    for a, b in sorted(zip(flat[0].to_pylist(), flat[1].to_pylist())):
                        runs += a > end or not runs
                        kept.append(text[end:a])
                        end = max(end, b)
                kept = b"".join([*kept, text[end:]])
                rows.append((len(text), len(text) - len(kept), runs, hashlib.sha256(kept).hexdigest(), kept)[: len(kinds)])
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows), kinds)], schema.names)

    return (docs.select("doc_id", "text").join(spans, F.col("doc_id") == F.col("id"), "left")
            .select("doc_id", "text", "spans").mapInArrow(remove, schema))
