"""Phrases whose words stand together more often than their parts suggest.

Runs of two to four words are counted per language, within pieces of text
between punctuation marks. Counting strings for every run of a corpus would
cost far more than the few frequent ones are worth, so they are found first:

1. All words are counted. The frequent ones are marked in a fixed bit table, and
   the most frequent get ranks.
2. Pairs of marked words are counted. Ranked words span a square of counters,
   cut into tiles. A tile that many pairs fall into is counted by direct address;
   pairs of all other tiles are kept as sorted coordinates with their numbers.
3. Frequent pairs are marked and ranked in turn and paired with the next word,
   which gives runs of three, and so on up to one word less than the longest.
4. In a last pass the marked runs are counted by their words, and with them the
   longest runs whose parts are all marked. Few runs get that far, so a pass to
   mark the frequent ones of them first would cost more than it spares.

Steps 2 and 3 tell runs apart by 64-bit hashes. Runs that share a hash or a bit
only add to each other, so no frequent one is missed, and step 4 is exact.

Defined results: null counts as an empty text, and a missing language as
``und``. Repeated rows count as often as they stand.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dirforge.llm import textarrays as ta
from dirforge.session import cut_lineage
from dirforge.workers import ensure_workers_can_import

LONGEST = 4
#: Words, and runs of each length, that have a rank.
RANKED = 4096
TILE = 512
#: Pairs of one block that make a tile worth its counters.
DENSE = TILE * TILE // 32
MARK_BITS = 27
#: Different pairs that a task keeps before it hands them on.
KEPT_PAIRS = 1 << 21

BREAK = ta.byte_set((0x0A, 0x0D)) | np.isin(np.arange(256), list(b".,;:!?"))
IN_WORD = ~(BREAK | ta.byte_set((0x20, 0x20), (0x09, 0x09)))


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of a run from those of its beginning and of its last word."""
    return ta.mix(left * np.uint64(0x9E3779B97F4A7C15) + right)


class Marks:
    """A fixed table of bits that says which hashes may be frequent."""

    def __init__(self) -> None:
        self.bits = np.zeros(1 << MARK_BITS - 3, dtype=np.uint8)

    def add(self, words: np.ndarray, masks: np.ndarray) -> None:
        self.bits.view("<u8")[words] |= masks

    def has(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes >> np.uint64(64 - MARK_BITS)
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


class Ranks:
    """Ranks of the most frequent hashes, looked up by direct address."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = np.append(hashes, np.uint64(0))
        self.slots = np.full(1 << 18, -1, dtype=np.int32)
        # Of two in one slot the more frequent is written last and stays.
        self.slots[hashes[::-1] >> np.uint64(46)] = np.arange(len(hashes), dtype=np.int32)[::-1]

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Each hash's rank, or -1."""
        rank = self.slots[hashes >> np.uint64(46)]
        return np.where(self.hashes[rank] == hashes, rank, -1)


class PairCounts:
    """Counts pairs, in tiles of counters where they are dense."""

    def __init__(self, lefts: Ranks, rights: Ranks) -> None:
        self.lefts, self.rights = lefts, rights
        self.side = RANKED // TILE
        self.tiles: dict[int, np.ndarray] = {}
        self.sparse: list[tuple[np.ndarray, np.ndarray]] = []
        self.kept = 0

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        row, column = self.lefts.of(left), self.rights.of(right)
        none = self.side**2
        tile = np.where((row >= 0) & (column >= 0), row // TILE * self.side + column // TILE, none)
        dense = np.bincount(tile, minlength=none + 1) >= DENSE
        dense[list(self.tiles)], dense[none] = True, False
        for number in np.flatnonzero(dense).tolist():
            own = np.flatnonzero(tile == number)
            counts = np.bincount(row[own] % TILE * TILE + column[own] % TILE, minlength=TILE * TILE)
            self.tiles[number] = self.tiles[number] + counts if number in self.tiles else counts
        rest = ~dense[tile]
        pairs, counts = np.unique(joined(left[rest], right[rest]), return_counts=True)
        self.sparse.append((pairs, counts))
        self.kept += len(pairs)

    def merge(self) -> int:
        """Add up equal pairs; returns how many different ones are kept."""
        if len(self.sparse) > 1:
            pairs, counts = (np.concatenate(parts) for parts in zip(*self.sparse))
            order = np.argsort(pairs)
            pairs, counts = pairs[order], counts[order]
            first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)])
            self.sparse = [(pairs[first], np.add.reduceat(counts, first) if len(first) else counts)]
            self.kept = len(first)
        return self.kept

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        """The sparse pairs and their counts, which are kept no longer."""
        self.merge()
        (taken, *_), self.sparse, self.kept = self.sparse or [(np.empty(0, np.uint64), np.empty(0, np.int64))], [], 0
        return taken

    def take_tiles(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for number, counts in self.tiles.items():
            cells = np.flatnonzero(counts)
            row, column = cells // TILE + number // self.side * TILE, cells % TILE + number % self.side * TILE
            yield joined(self.lefts.hashes[row], self.rights.hashes[column]), counts[cells]


class BlockWords:
    """The words of a block of texts, in order."""

    def __init__(self, block: ta.TextBlock, languages: np.ndarray) -> None:
        self.data = ta.LOWER_CASE[block.data]
        self.starts, self.ends, bounds = block.words(IN_WORD)
        self.text = ta.owners(bounds)
        spans = block.span_hashes(block.prefix_hashes(ta.LOWER_CASE), self.starts, self.ends)
        self.hashes = joined(languages[self.text], spans)
        breaks = np.flatnonzero(BREAK[block.data])
        self.piece = np.searchsorted(breaks, self.starts) + self.text

    def runs(self, size: int, marks: Marks) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of runs whose parts of one word less are all marked, with the
        hash of the run without its last word, and of that word."""
        places, begin = np.arange(max(0, len(self.hashes) - size + 1)), self.hashes
        for part in range(1, size):
            if part > 1:
                begin = joined(begin[:-1], self.hashes[part - 1 :])
            good = marks.has(begin)
            places = places[good[places] & good[places + size - part]]
        places = places[self.piece[places] == self.piece[places + size - 1]]
        return places, begin[places], self.hashes[places + size - 1]

    def strings(self, places: np.ndarray, size: int) -> list[bytes]:
        """The words of runs, joined by spaces."""
        data = self.data.tobytes()
        return [b" ".join(data[a:b].split()) for a, b in zip(self.starts[places].tolist(), self.ends[places + size - 1].tolist())]


def _word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[BlockWords, pa.Array]]:
    """Words of ``lang, text`` rows and each text's language. Long texts are cut
    at punctuation, which no run reaches over."""
    for batch in batches:
        languages = batch.column(0).dictionary_encode()
        seeds = np.array([int.from_bytes(hashlib.blake2b(s.encode(), digest_size=8).digest()) for s in languages.dictionary.to_pylist()], dtype=np.uint64)
        seeds = seeds[languages.indices.to_numpy()]
        for block in ta.blocks(batch.column(1)):
            own = slice(block.first, block.first + len(block))
            cuts = [0, len(block.data)]
            if len(block) == 1 and len(block.data) > 2 * ta.BLOCK_BYTES:
                breaks = np.flatnonzero(BREAK[block.data])
                after = np.searchsorted(breaks, np.arange(ta.BLOCK_BYTES, len(block.data), ta.BLOCK_BYTES))
                cuts[1:1] = np.unique(breaks[after[after < len(breaks)]]).tolist()
            for a, b in zip(cuts[:-1], cuts[1:]):
                part = block if len(cuts) == 2 else ta.TextBlock(block.first, block.data[a:b], np.array([0, b - a]))
                yield BlockWords(part, seeds[own]), batch.column(0).slice(block.first, len(block))


def _count_words(texts: DataFrame) -> DataFrame:
    """``lang``, ``phrase``, ``n`` and ``hash`` of every word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, languages in _word_blocks(batches):
            hashes, first, counts = np.unique(words.hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [languages.take(pa.array(words.text[first])), _strings(words.strings(first, 1)),
                 pa.array(counts), pa.array(hashes.view(np.int64))], ["lang", "phrase", "n", "hash"])

    parts = texts.mapInArrow(count, "lang string, phrase string, n long, hash long")
    return parts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"), F.min("hash").alias("hash"))


def _strings(strings: list[bytes]) -> pa.Array:
    return pa.array(strings, pa.binary()).cast(pa.string(), safe=False)


def _count_runs(texts: DataFrame, size: int, known) -> DataFrame:
    """``hash`` and ``n`` of runs of ``size`` words that may be frequent."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, ranks = known.value
        pairs = PairCounts(ranks[size - 1], ranks[1])
        send = lambda hashes, counts: pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], ["hash", "n"])
        for words, _ in _word_blocks(batches):
            pairs.add(*words.runs(size, marks)[1:])
            if pairs.kept > KEPT_PAIRS and pairs.merge() > KEPT_PAIRS // 2:
                yield send(*pairs.take())
        yield send(*pairs.take())
        for hashes, counts in pairs.take_tiles():
            yield send(hashes, counts)

    return texts.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def _count_marked(texts: DataFrame, known) -> DataFrame:
    """``lang``, ``phrase`` and exact ``n`` of the marked runs, and of the longest
    whose parts are marked."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = known.value[0]
        for words, languages in _word_blocks(batches):
            for size in range(2, LONGEST + 1):
                places, begin, last = words.runs(size, marks)
                hashes = joined(begin, last)
                if size < LONGEST:
                    good = marks.has(hashes)
                    places, hashes = places[good], hashes[good]
                _, first, counts = np.unique(hashes, return_index=True, return_counts=True)
                places = places[first]
                yield pa.RecordBatch.from_arrays(
                    [languages.take(pa.array(words.text[places])), _strings(words.strings(places, size)), pa.array(counts)],
                    ["lang", "phrase", "n"])

    return texts.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _learn(frequent: DataFrame, marks: Marks) -> Ranks:
    """Mark the ``hash`` of all rows, and rank those with the greatest ``n``.

    The driver gets the marks as 64-bit words, of which there are a fixed
    number, and the ranked hashes.
    """
    place = F.shiftrightunsigned("hash", 64 - MARK_BITS)
    words = frequent.groupBy(F.shiftright(place, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - MARK_BITS}) & 63 as int))")).alias("mask")).toArrow()
    marks.add(words["word"].to_numpy(), words["mask"].to_numpy().view(np.uint64))
    best = frequent.orderBy(F.col("n").desc(), "hash").limit(RANKED).select("hash").toArrow()
    return Ranks(best["hash"].to_numpy().view(np.uint64))


def count_phrases(docs: DataFrame, least: int = 30) -> tuple[DataFrame, DataFrame]:
    """Words and runs of up to four words that stand ``least`` times or more in a
    language (``lang``, ``phrase``, ``n``), and each language's number of words."""
    spark = docs.sparkSession
    ensure_workers_can_import(spark)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = cut_lineage(_count_words(texts), "words")
    frequent = words.where(F.col("n") >= least)
    marks, ranks = Marks(), {}
    ranks[1] = _learn(frequent, marks)
    for size in range(2, LONGEST):
        known = spark.sparkContext.broadcast((marks, ranks))
        runs = cut_lineage(_count_runs(texts, size, known).where(F.col("n") >= least), "word-runs")
        ranks[size] = _learn(runs, marks)
        known.unpersist()
    known = spark.sparkContext.broadcast((marks, {}))
    phrases = _count_marked(texts, known).where(F.col("n") >= least)
    return (cut_lineage(frequent.select("lang", "phrase", "n").unionByName(phrases), "phrases"),
            words.groupBy("lang").agg(F.sum("n").alias("n")))


def collocations(docs: DataFrame, best: int = 2000, least: int = 30) -> DataFrame:
    """The ``best`` phrases of each language, by how much of the use of their
    parts is use of the phrase.

    A phrase that stands ``a`` times is cut in two where it holds together
    least: its parts stand ``l`` and ``r`` times, and ``score`` is a million
    times the phrase's share ``2a / (l + r)``. Phrases that stand mostly within
    one longer phrase are left out.
    """
    counted, totals = count_phrases(docs, least)
    phrases = counted.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("w")).where(F.size("w") > 1)

    cuts = phrases.select("lang", "phrase", "a", "w", F.explode(F.sequence(F.lit(1), F.size("w") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.expr("array_join(slice(w, 1, k), ' ')").alias("first"),
                       F.expr("array_join(slice(w, k + 1, size(w)), ' ')").alias("rest"))
    part = lambda name, count: counted.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    score = F.expr("cast(a as decimal(19, 0)) * 2000000 div (l + r)").alias("score")
    weakest = F.min(F.struct(score, "k", "l", "r")).alias("cut")
    scored = (cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
              .groupBy("lang", "phrase", "a").agg(weakest))

    inner = F.expr("""flatten(transform(sequence(2, size(w) - 1), s ->
                      transform(sequence(1, size(w) - s + 1), i -> array_join(slice(w, i, s), ' '))))""")
    within = (phrases.where(F.size("w") > 2).select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    own = scored.join(within, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < 80 * F.col("a"), F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    return (own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
