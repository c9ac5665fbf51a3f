"""Reports over the records of repeated crawls.

A provider is the request key of its ``source_url``. Both reports clean the
records first, so a change of spelling that cleaning evens out is no change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dirforge.functions.text import strip
from dirforge.functions.urls import url_key
from dirforge.operators.clean import clean_providers

CONTACT_FIELDS = ["phone", "email", "website_link", "address", "city", "state", "zipcode"]


def provider_history(records: DataFrame) -> DataFrame:
    """One row per version of a provider's contact data, with the time it held.

    ``valid_to`` is null for the current version. Of several records at one
    time the greatest counts, compared field by field, null least. Repeated
    rows are reduced before the shuffle.
    """
    values = F.max(F.struct(*CONTACT_FIELDS)).alias("values")
    states = (clean_providers(records).withColumn("url_key", url_key("source_url"))
              .groupBy("url_key", "emitted_at").agg(values))
    in_time = Window.partitionBy("url_key").orderBy("emitted_at")
    same = F.col("values").eqNullSafe(F.lag("values").over(in_time))
    versions = states.withColumn("same", same).where(~F.col("same"))
    return versions.select("url_key", F.col("emitted_at").alias("valid_from"),
                           F.lead("emitted_at").over(in_time).alias("valid_to"), "values.*")


def providers_by_state_and_tag(records: DataFrame) -> DataFrame:
    """Providers per state and tag, from each provider's newest records.

    The row with a null tag counts all providers of its state.
    """
    cleaned = clean_providers(records).select(
        url_key("source_url").alias("url_key"), "emitted_at", F.nullif("state", F.lit("")).alias("state"), "tags")
    newest = cleaned.groupBy(F.col("url_key").alias("provider")).agg(F.max("emitted_at").alias("newest"))
    current = cleaned.join(newest, F.col("url_key").eqNullSafe(F.col("provider"))
                           & F.col("emitted_at").eqNullSafe(F.col("newest")))
    tags = F.filter(F.transform(F.split("tags", ","), strip), lambda tag: tag != "")
    every = F.concat(F.array(F.lit(None).cast("string")), F.coalesce(tags, F.array().cast("array<string>")))
    return (current.select("url_key", "state", F.explode(every).alias("tag")).distinct()
            .groupBy("state", "tag").agg(F.count(F.lit(1)).alias("n")))
