"""Similarity join of word n-gram sets with adaptive multi-match prefixes.

All documents order their n-grams alike, rare ones first. Two sets that are
similar enough share at least ``m`` of their first ``size - needed + m``
n-grams, for any ``m``. A document whose first n-grams look common would bring
many candidates; it takes a longer prefix and asks for more matches in return,
as far as the estimated cost falls. A pair must share as many prefix n-grams as
the less demanding of its two documents asks for, within the part of both
prefixes that sets of these two sizes need, and the places of the matches must
leave room for enough more. Only such pairs are verified, on the whole sets, so
the result is exact.

How common an n-gram is comes from a table of counts over the whole corpus,
indexed by hash. The table has a fixed size; a crowded slot costs time, never
links, since any common order is right.

Large groups of copies stay cheap. Equal sets are one set from the start.
Every other set is first compared with one leader, and sets that this already
connects are not compared with each other again.

Defined results: a document without words has no set and no links. One with
fewer words than an n-gram has its whole word sequence as one n-gram. Rows
without an id have their set counted and belong to no component. Rows that
share an id are linked as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dirforge.llm import textarrays as ta
from dirforge.llm.components import connected_components
from dirforge.session import cut_lineage
from dirforge.workers import ensure_workers_can_import

SLOT_BITS = 20
_PARTS = 64
#: Bits that mark the ids of candidates: 8 MB.
ID_SLOTS = 1 << 26
#: Most prefix n-grams that a pair can be asked to share.
MOST_MATCHES = 8
#: Cost of verifying a candidate, in units of looking at one prefix match.
VERIFY_COST = 20
#: Other documents that an n-gram brings even if its count doesn't stand out.
LEAST_BROUGHT = 0.3


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct n-gram hashes of every text."""
    for block in ta.blocks(texts):
        starts, ends, bounds = block.words(ta.NOT_BLANK)
        words = block.span_hashes(block.prefix_hashes(ta.LOWER_CASE), starts, ends)
        grams = ta.ngram_hashes(words, size)
        for i, (first, last) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            if last - first >= size:
                own = grams[first : last - size + 1]
            else:
                own = ta.ngram_hashes(words[first:last], last - first) if last > first else grams[:0]
            yield block.first + i, np.unique(own)


def _count_table(docs: DataFrame, size: int) -> np.ndarray:
    """N-grams by the first bits of their hash, over all documents."""
    width = (1 << SLOT_BITS) // _PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, dtype=np.int64)
        for batch in batches:
            for _, own in shingle_sets(batch.column(0), size):
                np.add.at(total, own >> np.uint64(64 - SLOT_BITS), 1)
        yield pa.RecordBatch.from_pydict({"part": pa.array(range(_PARTS), pa.int32()),
                                          "counts": [row.tobytes() for row in total.reshape(_PARTS, width)]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                totals.setdefault(part, np.zeros(width, dtype=np.int64))
                totals[part] += np.frombuffer(counts.as_buffer(), dtype=np.int64)
        yield pa.RecordBatch.from_pydict({"part": pa.array(totals, pa.int32()),
                                          "counts": pa.array([v.tobytes() for v in totals.values()], pa.binary())})

    schema = "part int, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).toArrow()
    table = np.zeros((_PARTS, width), dtype=np.int64)
    for part, counts in zip(rows["part"].to_pylist(), rows["counts"].to_pylist()):
        table[part] = np.frombuffer(counts, dtype=np.int64)
    return table.reshape(-1)


def choose_prefix(excess: np.ndarray, percent: int) -> tuple[int, int]:
    """Matches to ask for and prefix length, given how many other documents
    each n-gram is likely to bring, in order.

    The length serves partners of any size. The cost is that of partners of the
    same size, which need more in common and so look at less of the prefix.
    """
    size = len(excess)
    needed = -(-percent * size // 100)
    matches = np.arange(1, min(MOST_MATCHES, needed) + 1)
    lengths = size - needed + matches
    looked_at = size - -(-2 * percent * size // (100 + percent)) + matches
    brought = np.cumsum(excess + LEAST_BROUGHT)[looked_at - 1]
    best = int(np.argmin(lengths + brought * (1 + VERIFY_COST / matches**2)))
    return int(matches[best]), int(lengths[best])


def _prefixes(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """A row per document: its set's size and digest, and its prefix."""
    counts = _count_table(docs, size)
    counts = np.maximum(counts - int(np.median(counts)) - int(3 * np.median(counts) ** 0.5), 0)
    shared = docs.sparkSession.sparkContext.broadcast(np.minimum(counts, 2**31 - 1).astype(np.int32))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, matches, prefixes = [], [], [], []
            for _, own in shingle_sets(batch.column(1), size):
                sizes.append(len(own))
                digests.append(ta.mix(own + np.uint64(17)).sum(dtype=np.uint64).astype(np.int64))
                if not len(own):
                    matches.append(0), prefixes.append([])
                    continue
                common = shared.value[own >> np.uint64(64 - SLOT_BITS)]
                order = np.argsort(common, kind="stable")
                asked, length = choose_prefix(common[order].astype(np.float64), percent)
                matches.append(asked), prefixes.append(own[order[:length]].astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()),
                 pa.array(matches, pa.int32()), pa.array(prefixes, pa.list_(pa.int64()))], schema.names)

    schema = ta.schema_with(docs.select("doc_id"), "n_shingles long, digest long, matches int, prefix array<long>")
    return docs.select("doc_id", "text").mapInArrow(build, schema)


def _likely_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """All rows of ``docs`` whose ``doc_id`` is in ``ids``, and few others.

    Ids are looked up by hash in bitmaps of ``ID_SLOTS`` bits in all, so other
    texts stay where they are. More ids than that let more rows through, which
    find no partner in a later join.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(ID_SLOTS))
    bucket, bit = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    bitmaps = ids.groupBy(bucket.alias("__bucket")).agg(F.bitmap_construct_agg(bit).alias("__bits"))
    byte = F.conv(F.hex(F.substring("__bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (docs.join(F.broadcast(bitmaps), bucket == F.col("__bucket"))
            .where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(docs.columns))


def _similar(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole sets are similar enough.

    Texts travel to the pairs and become sets there: unlike hashes, they
    compress, so the shuffles are a fraction of the size."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for (_, a), (_, b) in zip(shingle_sets(batch.column(2), size), shingle_sets(batch.column(3), size)):
                common = len(np.intersect1d(a, b, assume_unique=True))
                similar.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select([0, 1]).filter(pa.array(similar, pa.bool_()))

    pairs = cut_lineage(pairs, "jaccard-pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = _likely_among(docs.select("doc_id", "text"), ids).dropDuplicates(["doc_id"])
    texts = cut_lineage(texts, "jaccard-texts")
    with_a = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    with_both = with_a.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return with_both.select("a", "b", "text_a", "text_b").mapInArrow(compare, pairs.schema)


def _foremost_leaders(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``component``: for every document ``b`` linked with one
    leader ``a``, the leader up to four links further on. Sets of one component
    are connected; a longer chain only leaves a few more pairs to compare."""
    up = links.select(F.col("b").alias("doc_id"), F.col("a").alias("component"))
    for _ in range(2):
        further = up.select(F.col("doc_id").alias("component"), F.col("component").alias("further"))
        up = up.join(further, "component", "left").select("doc_id", F.coalesce("further", "component").alias("component"))
    return up


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents link when their sets of ``size``-word n-grams have a Jaccard
    similarity of ``percent`` / 100 or more. The component id is the smallest
    id reachable over links, the document itself included.
    """
    ensure_workers_can_import(docs.sparkSession)
    every = cut_lineage(_prefixes(docs, size, percent), "jaccard-prefixes")
    filled = every.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    same_set = ["n_shingles", "digest"]
    firsts = filled.groupBy(*same_set).agg(F.min("doc_id").alias("first"))
    kept = filled.join(firsts.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi")
    # Read twice below, with different columns; written, it is shuffled once.
    kept = cut_lineage(kept.select("doc_id", "n_shingles", "matches", "prefix"), "jaccard-distinct")
    grams = kept.select(F.posexplode("prefix").alias("place", "gram"), "doc_id", "n_shingles", "matches")
    met = grams.groupBy("gram").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
    met = met.where(F.col("leader") < F.col("last")).drop("last")
    shared = cut_lineage(grams.join(met, "gram"), "jaccard-shared")

    led = (shared.where(F.col("leader") < F.col("doc_id"))
           .groupBy("doc_id", "leader").agg(F.count(F.lit(1)).alias("n"), F.min("matches").alias("asked"))
           .where(F.col("n") >= F.col("asked"))
           .groupBy("doc_id").agg(F.max(F.struct("n", "leader")).alias("best"))
           .select(F.col("best.leader").alias("a"), F.col("doc_id").alias("b")))
    near_leader = cut_lineage(_similar(led, docs, size, percent), "jaccard-links")

    placed = shared.drop("leader").join(_foremost_leaders(near_leader), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    apart = placed.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    placed = cut_lineage(placed.join(apart.where(F.col("low") < F.col("high")).select("gram"), "gram"), "jaccard-apart")
    a, b = placed.alias("a"), placed.alias("b")
    sizes, places = (F.col("a.n_shingles"), F.col("b.n_shingles")), (F.col("a.place"), F.col("b.place"))
    asked = F.least("a.matches", "b.matches")
    rest = F.least(*(size - place - 1 for size, place in zip(sizes, places)))
    # Each of the first matches asked for leaves this much in common: itself and
    # those before it, and all after it.
    room = rest + F.least(asked, *(place + 1 for place in places))
    # What two sets can have in common: the matches so far, and all that is left
    # of the shorter rest after the last of them.
    reach = F.col("n") + F.least("left_a", "left_b")
    pairs = (a.join(b, (F.col("a.gram") == F.col("b.gram")) & (F.col("a.doc_id") < F.col("b.doc_id"))
                    & (F.col("a.component") != F.col("b.component"))
                    & (100 * F.least(*sizes) >= percent * F.greatest(*sizes))
                    & ((100 + percent) * room >= percent * (sizes[0] + sizes[1])))
             .groupBy(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"), (sizes[0] + sizes[1]).alias("total"))
             .agg(F.count(F.lit(1)).alias("n"), F.min(asked).alias("asked"),
                  F.min(sizes[0] - F.col("a.place") - 1).alias("left_a"), F.min(sizes[1] - F.col("b.place") - 1).alias("left_b"))
             .where((F.col("n") >= F.col("asked")) & ((100 + percent) * reach >= percent * F.col("total"))).select("a", "b"))
    across = _similar(pairs, docs, size, percent)

    copies = filled.join(firsts, same_set).select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    groups = connected_components(near_leader.unionByName(across).unionByName(copies))
    return (every.select("doc_id", "n_shingles")
            .join(groups.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
