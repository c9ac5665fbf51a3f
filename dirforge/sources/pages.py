"""The stored page snapshot: usable fetches, failures, request keys, seeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dirforge.functions.urls import url_key

SNAPSHOT_COLUMNS = ["page_id", "request_url", "url", "status", "fetched_at", "html"]


def is_success(status: Column | str = "status") -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return s.between(200, 299)


def usable_pages(snapshot: DataFrame) -> DataFrame:
    """Fetches with a 2xx status and a body; the input of page parsing."""
    return snapshot.where(is_success() & F.col("html").isNotNull())


def scan_pages(snapshot: DataFrame) -> DataFrame:
    """Successful fetches (2xx), every column copied, repeats kept."""
    return snapshot.where(is_success()).select(*SNAPSHOT_COLUMNS)


def fetch_failures(snapshot: DataFrame) -> DataFrame:
    """Fetches whose status is outside 200..299, as the error callbacks log them."""
    return (snapshot.where(~is_success())
            .select("page_id", "request_url", "url", "status"))


def distinct_urls(snapshot: DataFrame) -> DataFrame:
    """One row per request key with the number of fetches that share it."""
    return (snapshot.select(url_key("request_url").alias("url_key"))
            .groupBy("url_key").agg(F.count(F.lit(1)).alias("n")))


def latest_fetches(snapshot: DataFrame) -> DataFrame:
    """The latest usable fetch per request key (ties: greatest page_id)."""
    return latest_per_key(usable_pages(snapshot))


def latest_per_key(fetches: DataFrame) -> DataFrame:
    """The latest of ``fetches`` per request key (ties: greatest page_id).

    ``fetches`` holds usable fetches with page_id, request_url, url and
    fetched_at, such as the page features. A max over a struct is a partial
    aggregate, so a key fetched very often is reduced on the map side before
    the shuffle.
    """
    best = F.max(F.struct("fetched_at", "page_id", "request_url", "url")).alias("best")
    return (fetches
            .select(url_key("request_url").alias("url_key"), "fetched_at", "page_id",
                    "request_url", "url")
            .groupBy("url_key").agg(best)
            .select("url_key", "best.page_id", "best.request_url", "best.url",
                    "best.fetched_at"))


def seed_urls(seeds: DataFrame, base: str) -> DataFrame:
    """Listing start URL per seed: base + lower-cased seed, each ' ' as '-'."""
    return seeds.select(
        "seed", F.concat(F.lit(base), F.translate(F.lower("seed"), " ", "-")).alias("url"))
