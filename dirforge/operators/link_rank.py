"""Importance of pages by the links that lead to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from dirforge.functions.urls import url_key
from dirforge.session import cut_lineage, scratch_dir

#: The chance that a reader follows a link rather than start anywhere.
FOLLOW = 0.85
#: Greatest error of a score, against an average score of 1.
TOLERANCE = 1e-6
#: Links followed in one job.
STEPS = 5


def page_graph(latest: DataFrame, links: DataFrame, redirects: DataFrame) -> DataFrame:
    """``source`` and ``target`` keys of the links between pages, each once.

    ``latest`` has each page's (url_key, page_id), ``links`` is (page_id,
    abs_url) and ``redirects`` (page_id, redirect_url). Only web addresses
    count, and no link from a page to itself.
    """
    targets = (links.where(F.col("abs_url").rlike("(?i)^https?:")).select("page_id", url_key("abs_url").alias("target"))
               .unionByName(redirects.where(F.col("redirect_url").isNotNull()).select("page_id", url_key("redirect_url").alias("target"))))
    return (latest.select("page_id", F.col("url_key").alias("source")).join(targets, "page_id")
            .where("source <> target").select("source", "target").distinct())


def link_scores(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """``url_key`` and ``score`` of each of ``nodes``, which average 1.

    The score is the share of time that an endless reader spends on a page, who
    follows a random link of it or, now and then and where there is none, goes
    to any page at all. That last habit adds the same to all pages. So it is
    enough to add up what arrives over links, from a start of 1 everywhere, and
    to scale the sums in the end. Only pages that have links pass anything on,
    so only their sums are repeated; all others get theirs in one last step.
    ``nodes`` must hold both ends of every link, each once, as ``url_key``.
    """
    degrees = graph.groupBy("source").agg((F.lit(FOLLOW) / F.count(F.lit(1))).alias("share"))
    shares = cut_lineage(graph.join(degrees, "source"), "link-shares")
    passing = cut_lineage(shares.join(degrees.select(F.col("source").alias("target")), "target", "left_semi")
                          .select("source", "target", "share"), "passing-links")

    def step(links: DataFrame, sums: DataFrame) -> DataFrame:
        arriving = F.col("share") * F.coalesce("sum", F.lit(1.0))
        return (links.join(sums.withColumnRenamed("page", "source"), "source", "left")
                .groupBy(F.col("target").alias("page")).agg((1 + F.sum(arriving)).alias("sum")))

    scratch_dir(graph.sparkSession)
    sums = passing.select(F.col("target").alias("page"), F.lit(1.0).alias("sum")).limit(0)
    total, left = 0.0, True
    while left:
        for _ in range(STEPS):
            sums = step(passing, sums)
        seen = Observation()
        sums = sums.observe(seen, F.coalesce(F.sum(F.col("sum") - 1), F.lit(0.0)).alias("total")).checkpoint()
        grown, total = seen.get["total"] - total, seen.get["total"]
        # Sums only grow, each time by less; this bounds all that is to come.
        left = grown * FOLLOW**STEPS / (1 - FOLLOW**STEPS) > TOLERANCE

    scored = nodes.join(step(shares, sums), F.col("url_key") == F.col("page"), "left").select("url_key", F.coalesce("sum", F.lit(1.0)).alias("sum"))
    scored = cut_lineage(scored, "link-scores")
    average = scored.agg(F.avg("sum")).first()[0] or 1.0
    return scored.select("url_key", (F.col("sum") / average).alias("score"))


def crawl_priority(frontier: DataFrame, latest: DataFrame, graph: DataFrame) -> DataFrame:
    """The open addresses in ``frontier`` (url_key, stage) with their score."""
    graph = cut_lineage(graph, "page-graph")
    ends = graph.select(F.explode(F.array("source", "target")).alias("url_key"))
    nodes = ends.unionByName(latest.select("url_key")).unionByName(frontier.select("url_key")).distinct()
    return frontier.join(link_scores(graph, nodes), "url_key").select("url_key", "stage", "score")
