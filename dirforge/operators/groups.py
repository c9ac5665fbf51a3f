"""Groups of rows that are linked through shared keys, directly or by others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dirforge.session import checkpoint_counted


def linked_groups(members: DataFrame) -> DataFrame:
    """``id`` and ``group`` of every id that shares a key with another one.

    ``members`` holds (id, key) pairs in any order, repeats included; ``group``
    is the smallest id of all that hang together. In each round, groups that
    share a key merge into the one that comes first in a random order, after
    which only keys that still join different groups are kept. So the work
    shrinks from round to round, and even a long chain of links takes few. No
    round lists the pairs within a key: a key held by very many ids costs one
    partial minimum.
    """
    label = F.struct(F.xxhash64("id").alias("place"), "id").alias("group")
    owned, left = checkpoint_counted(_shared(members.select(label, "key").distinct()))
    groups = owned.select("group.id", "group").distinct()
    while left:
        lowest = owned.groupBy("key").agg(F.min("group").alias("low"))
        merged, _ = checkpoint_counted(owned.join(lowest, "key").groupBy("group").agg(F.min("low").alias("into")))
        # Where the group merged into merges further, go there at once.
        further = merged.select(F.col("group").alias("into"), F.col("into").alias("top"))
        merged = merged.join(further, "into").select("group", "top")
        groups, _ = checkpoint_counted(
            groups.join(merged, "group", "left").select("id", F.coalesce("top", "group").alias("group")))
        owned, left = checkpoint_counted(
            _shared(owned.join(merged, "group").select(F.col("top").alias("group"), "key").distinct()))
    smallest = groups.groupBy("group").agg(F.min("id").alias("smallest"))
    return groups.join(smallest, "group").select("id", F.col("smallest").alias("group"))


def _shared(owned: DataFrame) -> DataFrame:
    """The rows of keys that different groups hold."""
    several = owned.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    return owned.join(several.select("key"), "key", "left_semi")
