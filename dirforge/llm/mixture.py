"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is dealt out in blocks of equally many words. Sources get blocks by
highest quotients: a source that wants ``t`` words bids t/1, t/3, t/5, ... and
the highest bids win, which keeps every source within about a block of its
target. A source's blocks are dealt to its shards in the same way, by size.
Within a shard, documents stand in seeded order and the blocks from a seeded
start on are taken, around the end if need be. So nearly all documents are taken
whole, and reruns agree.

A shard is a bounded part of one source, so no task orders a whole source.
Only one row per source, and one per shard, is ever ranked.

Defined results: a null text has size 0 and gives no words. Null is a source of
its own and comes last. Documents of equal order are interchangeable; repeated
rows count as often as they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dirforge.session import cut_lineage

#: Weights of sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: Words in the mix for each word there is.
TOTAL_SHARE = 1.5
#: Most times that a document is taken.
MOST_REPEATS = 2
BLOCK_WORDS = 4
#: About this many documents share a shard.
SHARD_DOCS = 20_000


def word_count(text: Column) -> Column:
    """Words between spaces, tabs and line ends; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words wanted of each source: ``source, source_size, target``.

    Targets are weight shares of the total that stop at ``MOST_REPEATS`` times
    the source's size. With sources ordered by that limit per unit of weight,
    those at their limit come first, so the common level of the others follows
    from running sums.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.row_number().over(order) - 1) % len(WEIGHTS) + 1)
    by_limit = Window.orderBy("__per_weight", F.col("source").asc_nulls_last())
    before, everything = by_limit.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(1))
    left = (TOTAL_SHARE * F.sum("source_size").over(everything)
            - F.coalesce(F.sum("__limit").over(before), F.lit(0)))
    others = F.sum("__weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    ranked = (sizes.withColumn("__weight", weight)
              .withColumn("__limit", F.lit(MOST_REPEATS) * F.col("source_size"))
              .withColumn("__per_weight", F.col("__limit") / F.col("__weight"))
              .withColumn("__level", left / others))
    level = F.max(F.when(F.col("__level") < F.col("__per_weight"), F.col("__level"))).over(everything)
    target = F.least(F.col("__limit").cast("double"), F.coalesce(level * F.col("__weight"), F.col("__limit").cast("double")))
    return ranked.select("source", "source_size", target.alias("target"))


def highest_quotients(cells: DataFrame, group: list[str], votes: str, seats: str) -> DataFrame:
    """``cells`` with ``quota``: their blocks of the ``seats`` of their group.

    All but a few blocks are certain: at a divisor a little above votes per
    seat, each cell's rounded share is surely won. Only the bids between that
    and a divisor a little below are listed and ranked.
    """
    whole = Window.partitionBy(*group)
    spread = F.count(F.lit(1)).over(whole) / 2 + 1
    total = F.sum(votes).over(whole)
    share = lambda count: F.floor(F.col(votes) * count / total + 0.5)
    bounded = cells.withColumn("__sure", F.greatest(share(F.greatest(F.col(seats) - spread, F.lit(0))), F.lit(0)))
    bounded = bounded.withColumn("__sure", F.when(F.col(votes) > 0, F.col("__sure")).otherwise(0))
    bounded = (bounded.withColumn("__most", F.when(F.col(votes) > 0, share(F.col(seats) + spread)).otherwise(0))
               .withColumn("__open", F.col(seats) - F.sum("__sure").over(whole)))
    bids = bounded.withColumn("__bid", F.explode_outer(
        F.when(F.col("__most") > F.col("__sure"), F.sequence(F.col("__sure") + 1, F.col("__most")))))
    best = whole.orderBy((F.col(votes) / (2 * F.col("__bid") - 1)).desc_nulls_last(), F.col(votes).desc(), "__cell")
    won = F.col("__bid").isNotNull() & (F.row_number().over(best) <= F.col("__open"))
    return (bids.withColumn("__won", won.cast("long"))
            .groupBy(*cells.columns).agg((F.first("__sure") + F.sum("__won")).alias("quota")))


def mix_sources(docs: DataFrame, seed: int = 11) -> DataFrame:
    """Each document's ``doc_id`` and ``size``, its source's ``source_size`` and
    ``target``, and the words ``taken`` of it, repeats counted."""
    sized = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                    F.xxhash64(F.lit(seed), "doc_id").alias("__order")), "mix-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("__docs"))
    everything = Window.partitionBy(F.lit(1))
    wanted = (_join_source(sources, source_targets(sources.select("source", "source_size")).drop("source_size"))
              .withColumn("__cell", F.xxhash64("source"))
              .withColumn("__seats", F.round(F.sum("target").over(everything) / BLOCK_WORDS).cast("long")))
    dealt = cut_lineage(highest_quotients(wanted, ["__seats"], "target", "__seats").select(
        "source", "source_size", "target", F.col("quota").alias("__blocks"),
        F.ceil(F.col("__docs") / SHARD_DOCS).alias("__shards")), "mix-sources")

    placed = (_join_source(sized, dealt)
              .withColumn("__cell", F.pmod(F.xxhash64("__order"), F.col("__shards"))).drop("__shards"))
    shards = highest_quotients(
        placed.groupBy("source", "__blocks", "__cell").agg(F.sum("size").alias("__words")),
        ["source", "__blocks"], "__words", "__blocks").drop("__blocks").withColumnRenamed("__cell", "__at")
    ordered = Window.partitionBy("source", "__cell").orderBy("__order", "size")
    end = F.sum("size").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    found = _join_source(placed.withColumn("__end", end), cut_lineage(shards, "mix-shards"),
                         F.col("__cell") == F.col("__at"))
    taken = _taken_before(F.col("__end"), seed) - _taken_before(F.col("__end") - F.col("size"), seed)
    return found.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, seed: int = 11) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken.

    The few documents at a shard's edges are taken in part and stay if that is
    half or more. Documents without words go; rows that share an id are taken
    alike.
    """
    copies = mix_sources(docs, seed).groupBy(F.col("doc_id").alias("__id")).agg(
        F.round(F.sum("taken") / F.greatest(F.sum("size"), F.lit(1))).cast("int").alias("__copies"))
    return (docs.join(copies.where(F.col("__copies") > 0), F.col("doc_id").eqNullSafe(F.col("__id")))
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
            .drop("__id", "__copies", "__copy"))


def _join_source(left: DataFrame, right: DataFrame, also: Column | None = None) -> DataFrame:
    """Join on ``source``, null being a source like any other."""
    on = F.col("source").eqNullSafe(F.col("__source"))
    return left.join(right.withColumnRenamed("source", "__source"), on if also is None else on & also).drop("__source")


def _taken_before(place: Column, seed: int) -> Column:
    """Words taken of a shard's first ``place`` words, over all passes."""
    blocks = F.ceil(F.col("__words") / BLOCK_WORDS)
    quota = F.least(F.col("quota"), MOST_REPEATS * blocks)
    passes, rest = F.floor(quota / blocks), quota % blocks
    start = F.pmod(F.xxhash64(F.lit(seed), "source", "__cell"), blocks)
    from_start = F.least(F.greatest(place - BLOCK_WORDS * start, F.lit(0)), BLOCK_WORDS * rest)
    around_end = F.least(place, BLOCK_WORDS * F.greatest(start + rest - blocks, F.lit(0)))
    return F.when(F.col("__words") > 0, passes * place + from_start + around_end).otherwise(0)
