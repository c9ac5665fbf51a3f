"""Ranking of providers by how well their own description fits a term."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dirforge.functions.urls import url_key

#: How soon further uses of a word stop counting, and how much long texts lose.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def words_of(text: Column | str) -> Column:
    """The runs of letters and digits in a text, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)


def provider_search(records: DataFrame, terms: DataFrame, best: int = 10) -> DataFrame:
    """The ``best`` providers for each ``term``, by relevance (BM25).

    A provider's text is the description in its newest record. Rare words count
    for more, and so do repeated ones, up to a point and less so in long texts.
    Only words that some term has are shuffled.
    """
    newest = F.max(F.struct("emitted_at", "self_description")).alias("newest")
    texts = (records.groupBy(url_key("source_url").alias("url_key")).agg(newest)
             .select("url_key", words_of("newest.self_description").alias("words")))
    texts = texts.select("url_key", "words", F.size("words").alias("length"))
    providers, average = texts.agg(F.count(F.lit(1)), F.avg("length")).first()

    wanted = terms.select("term").distinct().select("term", F.explode(F.array_distinct(words_of("term"))).alias("word"))
    uses = (texts.select("url_key", "length", F.explode("words").alias("word")).join(wanted.select("word").distinct(), "word")
            .groupBy("url_key", "length", "word").agg(F.count(F.lit(1)).alias("uses")))
    having = uses.groupBy("word").agg(F.count(F.lit(1)).alias("having"))
    rarity = F.log(1 + (providers - F.col("having") + 0.5) / (F.col("having") + 0.5))
    room = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(average or 1.0))
    weight = rarity * (SATURATION + 1) * F.col("uses") / (F.col("uses") + room)
    scores = (uses.join(having, "word").join(wanted, "word").groupBy("term", "url_key")
              .agg(F.round(F.sum(weight), 6).alias("score")))
    order = Window.partitionBy("term").orderBy(F.col("score").desc(), "url_key")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("term", "rank", "url_key", "score")
