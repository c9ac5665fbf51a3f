"""Consolidation: union feeds, map aliases, deduplicate into a master list.

Only null counts as missing here: '' is a value and beats a later alias.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dirforge.config import (ADDRESS_ALIASES, MASTER_FIELDS, NAME_ALIASES,
                             PHONE_ALIASES, WEBSITE_ALIASES)
from dirforge.functions.clean import phone_digits, url_dedupe_key
from dirforge.functions.text import strip


def _col_or_null(df: DataFrame, name: str) -> Column:
    if name in df.columns:
        return F.col(name)
    return F.lit(None).cast("string")


def first_alias(df: DataFrame, aliases: list[str]) -> Column:
    """First non-null of the alias columns; absent columns count as null."""
    return F.coalesce(*[_col_or_null(df, a) for a in aliases])


def union_feeds(feeds: list[DataFrame]) -> DataFrame:
    """Bag union by column name; a column absent from a feed is null there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), feeds)


def coalesce_aliases(raw: DataFrame) -> DataFrame:
    """Add the standard name, phone, website and address from their aliases."""
    return raw.withColumns({
        "std_name": first_alias(raw, NAME_ALIASES),
        "std_phone": first_alias(raw, PHONE_ALIASES),
        "std_website": first_alias(raw, WEBSITE_ALIASES),
        "std_address": first_alias(raw, ADDRESS_ALIASES),
    })


def require_name(df: DataFrame, name_col: str = "std_name") -> DataFrame:
    """Drop rows without a name and strip the rest; a blank name becomes ''."""
    return df.where(F.col(name_col).isNotNull()).withColumn(name_col, strip(name_col))


def dedupe_keep_first(df: DataFrame, keys: list[Column], order_cols: list[str]) -> DataFrame:
    """The earliest whole row per key, by ``order_cols``; null keys are equal.

    Implemented as a min over a struct led by the order columns. That is a
    partial aggregate: every map task first reduces each key to one row, so a
    key holding a large share of the rows never lands whole on one reducer.
    Exact repeated rows give one row.
    """
    columns = df.columns
    others = [c for c in columns if c not in order_cols]
    key_names = [f"_key{i}" for i in range(len(keys))]
    keyed = df.select(*[k.alias(n) for k, n in zip(keys, key_names)], *columns)
    first = F.min(F.struct(*order_cols, *others)).alias("_first")
    return (keyed.groupBy(*key_names).agg(first)
            .select(*[F.col(f"_first.{c}").alias(c) for c in columns]))


def standardize_feed(raw: DataFrame) -> DataFrame:
    """Raw feed rows with standard fields: aliases coalesced, names required
    and stripped, phones reduced to digits, plus the website dedupe key."""
    std = require_name(coalesce_aliases(raw))
    return std.withColumns({
        "std_phone": phone_digits("std_phone"),
        "normalized_website": url_dedupe_key("std_website"),
    })


def master_projection(df: DataFrame) -> DataFrame:
    """The eight master columns; ``website`` is the original value, not the key."""
    return df.select(
        F.col("std_name").alias("name"), F.col("std_address").alias("address"),
        _col_or_null(df, "city").alias("city"), _col_or_null(df, "country").alias("country"),
        F.col("std_phone").alias("phone"), _col_or_null(df, "email").alias("email"),
        F.col("std_website").alias("website"),
        _col_or_null(df, "source_url").alias("source_url"))


def master_list(raw: DataFrame, order_cols: list[str]) -> DataFrame:
    """Deduplicated master list of the feed rows in ``raw``.

    ``order_cols`` give the load order; per (stripped name, normalized website)
    only the first row is kept and later rows fill no gaps.
    """
    std = standardize_feed(raw)
    keep = [*order_cols, "std_name", "std_address", "std_phone", "std_website",
            *[c for c in ("city", "country", "email", "source_url") if c in std.columns]]
    first = dedupe_keep_first(std.select(*keep),
                              [F.col("std_name"), url_dedupe_key("std_website")],
                              order_cols)
    return master_projection(first).select(*MASTER_FIELDS)


def feed_first_rows(raw: DataFrame, order_cols: list[str]) -> DataFrame:
    """The earliest whole raw row per stripped name and normalized website."""
    name = strip(first_alias(raw, NAME_ALIASES))
    site = url_dedupe_key(first_alias(raw, WEBSITE_ALIASES))
    named = raw.where(first_alias(raw, NAME_ALIASES).isNotNull())
    return dedupe_keep_first(named, [name, site], order_cols)


def master_list_sources(raw: DataFrame, source_col: str = "source") -> DataFrame:
    """Per master key (stripped name, normalized website) and source: how many
    feed rows collapsed into the key's kept row.

    Rows without a name are not counted, as they never reach the master list.
    A count is a partial aggregate, so a key holding most rows is reduced
    map-side.
    """
    std = standardize_feed(raw)
    return (std.groupBy(F.col("std_name").alias("name"), "normalized_website",
                        F.col(source_col).cast("string").alias("source"))
            .agg(F.count(F.lit(1)).alias("rows")))


def run_counts(raw: DataFrame, master: DataFrame, source_col: str = "source") -> DataFrame:
    """Rows loaded per source and in total, and rows left after deduplication."""
    by_source = raw.groupBy(F.col(source_col).cast("string").alias("source")).agg(F.count(F.lit(1)).alias("n"))
    # A sum over no sources is still a row, so empty input reports 0.
    total = by_source.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).select(F.lit(None).cast("string").alias("source"), "n")
    loaded = by_source.unionByName(total).select(F.lit("loaded").alias("stage"), "source", "n")
    kept = master.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("master").alias("stage"), F.lit(None).cast("string").alias("source"), "n")
    return loaded.unionByName(kept)
