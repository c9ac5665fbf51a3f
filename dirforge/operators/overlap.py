"""How many providers feed sources share, from small stored summaries.

A summary is a theta sketch: a fixed number of a set's smallest hashes. Sketches
of parts combine into that of the whole, so each load is summarised once, when
it comes, and no later report reads its rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dirforge.operators.consolidate import standardize_feed

#: Binary logarithm of the hashes kept: half a megabyte for each summary, and an
#: error of about 0.4 % of the providers that either of two sources has.
KEPT_HASHES = 16


def summarize_sources(raw: DataFrame) -> DataFrame:
    """One summary of its providers per ``source`` and ``day`` of loading.

    A provider is a stripped name and normalized website; rows without a name
    count for nothing. Tasks summarise their own rows first, so a source that
    holds most of them sends no more than any other.
    """
    provider = F.xxhash64("std_name", "normalized_website")
    return (standardize_feed(raw).select("source", F.to_date("loaded_at").alias("day"), provider.alias("provider"))
            .groupBy("source", "day").agg(F.theta_sketch_agg("provider", KEPT_HASHES).alias("providers")))


def source_overlap(summaries: DataFrame) -> DataFrame:
    """Providers that either and that both of each two sources have.

    ``summaries`` may hold several rows of one source and day, from several
    loads. A provider counts once, however often it was loaded.
    """
    whole = summaries.groupBy("source").agg(F.theta_union_agg("providers", KEPT_HASHES).alias("providers"))
    # There is one row per source by now.
    later = F.collect_list("source").over(Window.orderBy("source").rowsBetween(1, Window.unboundedFollowing))
    first = whole.withColumn("later", later).select(
        F.col("source").alias("source_a"), F.col("providers").alias("a"), F.explode("later").alias("source_b"))
    both = first.join(whole.select(F.col("source").alias("source_b"), F.col("providers").alias("b")), "source_b")
    count = lambda sketch: F.theta_sketch_estimate(sketch).cast("long")
    return both.select("source_a", "source_b", count(F.theta_union("a", "b", KEPT_HASHES)).alias("in_either"),
                       count(F.theta_intersection("a", "b")).alias("in_both"))
