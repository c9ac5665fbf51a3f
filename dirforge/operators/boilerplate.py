"""Texts that most pages of a host share: menus, footers and the like."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dirforge.functions.text import WHITESPACE_CHARS, strip

HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"


def site_boilerplate(features: DataFrame, latest: DataFrame) -> DataFrame:
    """Each text block that more than half of a host's pages have.

    ``latest`` names one fetch per page; hosts with one page have no
    boilerplate. Blocks are text nodes outside scripts and styles, with white
    space evened out. Digests are counted first, and only the few blocks that
    turn out frequent are carried along as text.
    """
    host = F.nullif(F.lower(F.regexp_extract("url", HOST, 1)), F.lit(""))
    pages = latest.select("page_id", host.alias("host")).where(F.col("host").isNotNull())
    shown = F.filter("body_nodes", lambda node, at: ~F.array_contains("code_nodes", at))
    tidy = F.transform(shown, lambda node: strip(F.regexp_replace(node, f"[{WHITESPACE_CHARS}]+", " ")))
    blocks = (features.select("page_id", F.explode(F.array_distinct(tidy)).alias("block")).where("block <> ''")
              .join(pages, "page_id"))
    # Two hashes, since one is too short to tell all blocks of a large crawl apart.
    digest = F.struct(F.xxhash64("block"), F.xxhash64(F.lit("second"), "block")).alias("digest")
    totals = pages.groupBy("host").agg(F.count(F.lit(1)).alias("host_pages")).where("host_pages > 1")
    frequent = (blocks.select("host", digest).groupBy("host", "digest").agg(F.count(F.lit(1)).alias("pages"))
                .where("pages > 1").join(totals, "host").where("2 * pages > host_pages"))
    texts = blocks.select("host", digest, "block").join(frequent, ["host", "digest"])
    return texts.groupBy("host", "digest", "pages", "host_pages").agg(F.min("block").alias("block")).select("host", "block", "pages", "host_pages")
