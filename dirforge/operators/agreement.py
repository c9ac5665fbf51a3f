"""How far feeds agree with what the crawl knew of a provider at the time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dirforge.config import PHONE_ALIASES, WEBSITE_ALIASES
from dirforge.functions.clean import clean_email, format_phone, url_dedupe_key
from dirforge.functions.urls import url_key
from dirforge.operators.consolidate import first_alias
from dirforge.operators.timeline import with_latest_before
from dirforge.session import cut_lineage

FIELDS = ["phone", "email", "website"]


def _fields(phone: Column, email: Column, website: Column) -> Column:
    """The fields as (field, value) pairs; null where there is no value."""
    values = [F.nullif(c, F.lit("")) for c in (phone, email, url_dedupe_key(website))]
    return F.struct(*(v.alias(f) for f, v in zip(FIELDS, values)))


def feed_agreement(raw: DataFrame, history: DataFrame) -> DataFrame:
    """Per source and field: how many values were compared, agreed or outdated.

    Each feed row is held against the version of its provider in ``history``
    that was valid when the row was loaded. Feed rows and versions are put in
    one order of time, so no join over ranges is needed. A value is outdated if
    it differs from that version's, but an earlier version had it.
    """
    versions = history.select("url_key", F.col("valid_from").alias("at"), _fields(F.col("phone"), F.col("email"), F.col("website_link")).alias("values"))
    said = _fields(format_phone(first_alias(raw, PHONE_ALIASES)), clean_email("email"), first_alias(raw, WEBSITE_ALIASES))
    # Rows of one row_pos are copies, so repeats are told by the columns needed here.
    # The order of time is built from two reads of the reduced rows, so they are stored.
    rows = (raw.where(F.col("source_url").isNotNull())
            .select("row_pos", "source", url_key("source_url").alias("url_key"), F.col("loaded_at").alias("at"), said.alias("values"))
            .distinct().groupBy("source", "url_key", "at", "values").agg(F.count(F.lit(1)).alias("n")))
    rows = cut_lineage(rows, "feed-values")
    # A version that begins at a row's time is valid for it, so it comes first.
    events = versions.select(F.lit(0).alias("turn"), "*").unionByName(rows.select(F.lit(1).alias("turn"), "*"), allowMissingColumns=True)
    valid = F.when(F.col("turn") == 0, F.struct("at", "values"))
    known = with_latest_before(events, "url_key", "at", "turn", valid, "version").where((F.col("turn") == 1) & F.col("version").isNotNull())

    pairs = F.array(*(F.struct(F.lit(f).alias("field"), F.col(f"values.{f}").alias("value"), F.col(f"version.values.{f}").alias("known")) for f in FIELDS))
    compared = (known.select("source", "url_key", "n", F.col("version.at").alias("since"), F.inline(pairs))
                .where(F.col("value").isNotNull() & F.col("known").isNotNull()))
    had = F.array(*(F.struct(F.lit(f).alias("field"), F.col(f"values.{f}").alias("value")) for f in FIELDS))
    earliest = (versions.select("url_key", "at", F.inline(had)).where(F.col("value").isNotNull())
                .groupBy("url_key", "field", "value").agg(F.min("at").alias("first")))
    same = F.col("value") == F.col("known")
    total = lambda condition, name: F.sum(F.when(condition, F.col("n")).otherwise(0)).alias(name)
    return (compared.join(earliest, ["url_key", "field", "value"], "left").groupBy("source", "field")
            .agg(F.sum("n").alias("compared"), total(same, "agreeing"), total(~same & (F.col("first") < F.col("since")), "outdated")))
