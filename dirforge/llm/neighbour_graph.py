"""Nearest neighbours by inner product, over robust-pruned directed graphs.

Equal vectors are searched as one and keep only the smallest ids that a result
can need, so a very common vector costs no more than a rare one. The distinct
vectors are dealt into shards by hash. Each shard gets a graph: greedy searches
from a central vector propose neighbours for every vector, and pruning drops a
proposal that a kept neighbour is clearly nearer to, which leaves edges in
diverse directions. A beam search answers each query in every shard, and the
best of all shards win. A shard's task reads its vectors first and then answers
the queries as they stream by, so it holds one graph and a batch of queries.

The largest inner product becomes the smallest distance by one more coordinate
that gives all vectors of a shard the same length. Scores are inner products of
the original vectors in double precision.

Defined results: vectors that are null or zero, or hold a null or a value that
isn't finite, take no part, nor do rows without an id. Vectors are compared
with those of the same length only. Repeated rows count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dirforge.session import cut_lineage
from dirforge.workers import ensure_workers_can_import

#: Distinct vectors in a shard, about. Larger shards are fewer to search, but
#: take longer to build and need a wider beam for the same recall.
SHARD_VECTORS = 12_000
EDGES = 32
BUILD_BEAM = 48
SEARCH_BEAM = 160
#: A proposal goes if a kept neighbour is nearer to it by this factor.
RELAXED = 1.2
_BATCH = 256


class NeighbourGraph:
    """A directed graph over the rows of ``vectors`` for beam searches."""

    def __init__(self, vectors: np.ndarray, seed: int = 3) -> None:
        square = np.einsum("nd,nd->n", vectors, vectors)
        extra = np.sqrt(np.maximum(square.max(initial=0) - square, 0))
        self.points = np.column_stack((vectors, extra)).astype(np.float32)
        count = len(vectors)
        middle = self.points.mean(axis=0)
        self.entry = int(np.argmin(((self.points - middle) ** 2).sum(axis=1)))
        rng = np.random.default_rng(seed)
        # Missing edges point at the vector itself, which searches have seen.
        self.edges = np.repeat(np.arange(count)[:, None], EDGES, axis=1)
        if count > 1:
            self.edges[:, : EDGES // 2] = rng.integers(0, count, (count, EDGES // 2))
            order = rng.permutation(count)
            for first in range(0, count, _BATCH):
                self._insert(order[first : first + _BATCH])

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """The ``beam`` nearest rows found for each query, nearest first; -1
        where there are fewer."""
        rows = np.arange(len(queries))
        seen = np.zeros((len(queries), len(self.points)), dtype=bool)
        seen[:, self.entry] = True
        ids = np.full((len(queries), beam), -1)
        far = np.full((len(queries), beam), np.inf, dtype=np.float32)
        done = np.ones((len(queries), beam), dtype=bool)
        ids[:, 0], done[:, 0] = self.entry, False
        far[:, 0] = ((queries - self.points[self.entry]) ** 2).sum(axis=1)
        while len(active := rows[~done.all(axis=1)]):
            nearest = done[active].argmin(axis=1)
            done[active, nearest] = True
            around = self.edges[ids[active, nearest]]
            new = ~seen[active[:, None], around]
            seen[active[:, None], around] = True
            gaps = self.points[around] - queries[active][:, None]
            reach = np.where(new, np.einsum("bkd,bkd->bk", gaps, gaps), np.inf)
            all_far = np.concatenate((far[active], reach), axis=1)
            best = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
            all_ids = np.concatenate((ids[active], around), axis=1)
            all_done = np.concatenate((done[active], ~new), axis=1)
            far[active] = np.take_along_axis(all_far, best, axis=1)
            ids[active] = np.take_along_axis(all_ids, best, axis=1)
            done[active] = np.take_along_axis(all_done, best, axis=1)
        return np.where(np.isfinite(far), ids, -1)

    def _insert(self, rows: np.ndarray) -> None:
        found = self.search(self.points[rows], BUILD_BEAM)
        self.edges[rows] = self._prune(rows, np.concatenate((np.where(found < 0, rows[:, None], found), self.edges[rows]), axis=1))
        ends, starts = self.edges[rows].ravel(), np.repeat(rows, EDGES)
        back = np.flatnonzero(ends != starts)
        order = back[np.argsort(ends[back], kind="stable")]
        ends, starts = ends[order], starts[order]
        targets, first, count = np.unique(ends, return_index=True, return_counts=True)
        for some in range(0, len(targets), _BATCH):
            own, width = slice(some, some + _BATCH), int(count[some : some + _BATCH].max())
            place = np.minimum(first[own][:, None] + np.arange(width), len(starts) - 1)
            coming = np.where(np.arange(width) < count[own][:, None], starts[place], targets[own][:, None])
            self.edges[targets[own]] = self._prune(targets[own], np.concatenate((self.edges[targets[own]], coming), axis=1))

    def _prune(self, rows: np.ndarray, proposed: np.ndarray) -> np.ndarray:
        """Diverse edges for each row out of its proposals."""
        proposed = np.sort(proposed, axis=1)
        fresh = np.concatenate((np.ones((len(rows), 1), dtype=bool), np.diff(proposed, axis=1) > 0), axis=1)
        fresh &= proposed != rows[:, None]
        others = self.points[proposed]
        gaps = others - self.points[rows][:, None]
        far = np.where(fresh, np.einsum("bkd,bkd->bk", gaps, gaps), np.inf)
        kept = np.repeat(rows[:, None], EDGES, axis=1)
        every, squares = np.arange(len(rows)), np.einsum("bkd,bkd->bk", others, others)
        for k in range(EDGES):
            best = far.argmin(axis=1)
            there = np.isfinite(far[every, best])
            if not there.any():
                break
            kept[there, k] = proposed[every, best][there]
            chosen = others[every, best]
            between = squares + squares[every, best][:, None] - 2 * np.matmul(others, chosen[:, :, None])[:, :, 0]
            far[RELAXED**2 * between <= far] = np.inf
            far[every, best] = np.inf
        return kept


class Shard:
    """The vectors of one shard, which are all taken before any query."""

    def __init__(self, number: int) -> None:
        self.number = number
        self.stored: dict[int, tuple[list, list]] = {}
        self.graphs: dict[int, tuple[NeighbourGraph, np.ndarray, list]] = {}

    def take(self, rows: pa.RecordBatch, count: int) -> Iterator[pa.RecordBatch]:
        """Store the vectors in ``rows`` and answer its queries."""
        asked, ids, vectors = (rows.column(i).to_pylist() for i in (1, 2, 3))
        queries: dict[int, tuple[list, list]] = {}
        for name, own, vector in zip(asked, ids, vectors):
            names, same = (self.stored if name is None else queries).setdefault(len(vector), ([], []))
            names.append(own if name is None else name)
            same.append(vector)
        for size, (names, same) in queries.items():
            if size in self.stored:
                members, base = self.stored.pop(size)
                base = np.array(base, dtype=np.float64)
                self.graphs[size] = NeighbourGraph(base), base, members
            if size in self.graphs:
                for first in range(0, len(names), _BATCH):
                    yield self._answer(size, names[first : first + _BATCH], np.array(same[first : first + _BATCH], dtype=np.float64), count)

    def _answer(self, size: int, names: list[int], queries: np.ndarray, count: int) -> pa.RecordBatch:
        graph, base, members = self.graphs[size]
        near = graph.search(np.column_stack((queries, np.zeros(len(queries)))).astype(np.float32), SEARCH_BEAM)
        found = []
        for name, query, hits in zip(names, queries, near):
            hits = hits[hits >= 0]
            scores = (base[hits] * query).sum(axis=1)
            found += [(name, members[hits[i]], float(scores[i])) for i in np.argsort(-scores, kind="stable")[:count]]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.list_(pa.int64()), pa.float64()))], ["asked", "ids", "score"])


def _usable(vector: Column) -> Column:
    """Not null, not all zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = 20) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``count`` nearest
    found for each query row, ties to the smaller id."""
    ensure_workers_can_import(vectors.sparkSession)
    rows = vectors.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))).select("vec_id", "embedding").distinct()
    turn = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    distinct = cut_lineage(
        rows.withColumn("turn", turn).where(F.col("turn") <= count + 1)
        .groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "vectors")
    shards = max(1, round(distinct.count() / SHARD_VECTORS))
    asked = rows.where(is_query).groupBy("embedding").agg(F.min("vec_id").alias("asked"))
    dealt = distinct.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)))
    sent = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            numbers = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(numbers[1:] != numbers[:-1]) + 1).tolist(), len(numbers)]
            for first, last in zip(cuts[:-1], cuts[1:]):
                if shard is None or shard.number != numbers[first]:
                    shard = Shard(int(numbers[first]))
                yield from shard.take(batch.slice(first, last - first), count + 1)

    rows_of = lambda table, *columns: table.select("shard", *columns, "embedding")
    both = rows_of(dealt, F.lit(None).cast("long").alias("asked"), "ids").unionByName(
        rows_of(sent, "asked", F.lit(None).cast("array<long>").alias("ids")))
    # Vectors have no ``asked``, so they come before all queries.
    best = (both.repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("shard", "asked", "ids")
            .mapInArrow(answer, "asked long, ids array<long>, score double"))
    order = [F.col("score").desc(), F.col("vec_id")]
    best = (best.select("asked", "score", F.explode("ids").alias("vec_id"))
            .withColumn("turn", F.row_number().over(Window.partitionBy("asked").orderBy(*order)))
            .where(F.col("turn") <= count + 1).drop("turn"))
    queries = rows.where(is_query).join(asked, "embedding").select(F.col("vec_id").alias("query_id"), "asked")
    return (queries.join(best, "asked").where(F.col("vec_id") != F.col("query_id"))
            .withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
            .where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score"))
