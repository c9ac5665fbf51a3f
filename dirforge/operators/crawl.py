"""Following links as joins: listing chains, profiles, sites and about pages.

Every hop joins on the request key of ``url_key`` against ``latest_fetches``,
which holds one usable fetch per key, so a hop never multiplies rows.

Sites are enriched once per site (contacts, tags, about page) and only then
joined to the profiles that point at them. A site shared by many profiles is
therefore joined once per profile but computed once; adaptive execution splits
that hot key's partition when it is large.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dirforge.functions.urls import url_key
from dirforge.operators.extract import about_text_col
from dirforge.session import checkpoint_counted, cut_lineage
from dirforge.sources.pages import fetch_failures, is_success


def reachable_listings(starts: DataFrame, latest: DataFrame, next_links: DataFrame) -> DataFrame:
    """All listing pages reached from each seed's start URL by next-page links.

    ``starts`` is (seed, url); ``next_links`` is (page_id, next_url). A chain
    stops at a missing or failed page, a null link or a page already visited in
    the same chain, so loops end. Returns (seed, depth, url, page_id), where
    ``url`` is the link as followed.

    Every listing page has at most one next link, so a chain is a path that
    may end in a loop. It is walked by pointer doubling rather than one join
    per page: round r joins the pages reached so far with the table of jumps of
    length 2^r, which reaches positions 2^r .. 2^(r+1)-1 of every chain at once,
    then squares the jump table. Keeping the first visit per (seed, page) drops
    everything after a loop closes. A chain of n pages takes about log2(n)
    rounds; the loop ends when a round reaches no new page or no jump is left.
    Each round's tables are checkpointed to the shared scratch folder and
    counted while they are written, so lineage stays short, deciding whether
    to go on costs no extra job, and a lost executor replays at most one round.
    """
    keyed = latest.select("url_key", "page_id")
    reached, n_reached = checkpoint_counted(
        starts.select("seed", "url", url_key("url").alias("k"))
        .join(keyed, F.col("k") == F.col("url_key"))
        .select("seed", F.lit(0).alias("depth"), "url", "page_id"))
    # Jumps of one step: from a page to the page of its next link.
    jump, n_jump = checkpoint_counted(
        next_links.where(F.col("next_url").isNotNull())
        .select(F.col("page_id").alias("src"), F.col("next_url").alias("url"),
                url_key("next_url").alias("k"))
        .join(keyed, F.col("k") == F.col("url_key"))
        .select("src", F.col("page_id").alias("dst"), "url"))
    span = 1
    while n_reached > 0 and n_jump > 0:
        moved = (reached.join(jump, reached["page_id"] == jump["src"])
                 .select("seed", (F.col("depth") + F.lit(span)).alias("depth"),
                         jump["url"], F.col("dst").alias("page_id")))
        merged, n_merged = checkpoint_counted(_first_visits(reached.unionByName(moved)))
        if n_merged == n_reached:
            break
        reached, n_reached, span = merged, n_merged, span * 2
        a, b = jump.alias("a"), jump.alias("b")
        jump, n_jump = checkpoint_counted(
            a.join(b, F.col("a.dst") == F.col("b.src"))
            .select(F.col("a.src").alias("src"), F.col("b.dst").alias("dst"),
                    F.col("b.url").alias("url")))
    return reached.select("seed", F.col("depth").cast("int").alias("depth"), "url", "page_id")


def _first_visits(visits: DataFrame) -> DataFrame:
    """The earliest visit of each page per seed (a partial aggregate)."""
    first = F.min(F.struct("depth", "url")).alias("first")
    return (visits.groupBy("seed", "page_id").agg(first)
            .select("seed", "first.depth", "first.url", "page_id"))


def join_profiles(reachable: DataFrame, links: DataFrame, latest: DataFrame) -> DataFrame:
    """Distinct profiles linked from reachable listing pages that were fetched.

    ``links`` is (page_id, pos, profile_url) of listing pages. One row per
    profile key: (url_key, page_id, source_url).
    """
    listing_pages = reachable.select("page_id").distinct()
    keys = (links.join(listing_pages, "page_id", "left_semi")
            .select(url_key("profile_url").alias("url_key")).distinct())
    return (keys.join(latest, "url_key")
            .select("url_key", "page_id", F.col("url").alias("source_url")))


def seed_profiles(reachable: DataFrame, links: DataFrame, latest: DataFrame) -> DataFrame:
    """(seed, page_id): each distinct fetched profile linked from a seed's chain.

    A profile linked from the chains of two seeds counts once for each.
    """
    keys = (reachable.select("seed", "page_id")
            .join(links.select("page_id", "profile_url"), "page_id")
            .select("seed", url_key("profile_url").alias("url_key")).distinct())
    return keys.join(latest.select("url_key", "page_id"), "url_key").select("seed", "page_id")


RUN_COUNT_COLUMNS = ["listing_pages", "profile_links", "profiles", "with_site", "with_about"]


def crawl_run_counts(starts: DataFrame, reachable: DataFrame, links: DataFrame,
                     per_seed: DataFrame, attached: DataFrame) -> DataFrame:
    """Per seed: listing pages reached, profile links on them (repeats
    counted), distinct fetched profiles, and how many of those got a site page
    and an about page.

    ``per_seed`` comes from ``seed_profiles``; ``attached`` is (page_id,
    site_page_id, about_page_id) of profile pages. Every seed gets one row; a
    seed that reached nothing has zero counts. All counts are partial
    aggregates, so a seed holding most of the crawl is reduced map-side.
    """
    listing = reachable.groupBy("seed").agg(F.count(F.lit(1)).alias("listing_pages"))
    link_rows = (reachable.select("seed", "page_id")
                 .join(links.select("page_id"), "page_id")
                 .groupBy("seed").agg(F.count(F.lit(1)).alias("profile_links")))
    profiles = (per_seed.join(attached, "page_id", "left")
                .groupBy("seed").agg(F.count(F.lit(1)).alias("profiles"),
                                     F.count("site_page_id").alias("with_site"),
                                     F.count("about_page_id").alias("with_about")))
    seeds = starts.select("seed", F.col("url").alias("start_url")).dropDuplicates(["seed"])
    out = (seeds.join(listing, "seed", "left").join(link_rows, "seed", "left")
           .join(profiles, "seed", "left"))
    return out.select("seed", "start_url",
                      *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)
                        for c in RUN_COUNT_COLUMNS])


def latest_profiles(profiles: DataFrame, latest: DataFrame) -> DataFrame:
    """Profile pages that are the latest usable fetch of their key."""
    return profiles.join(latest.select("page_id"), "page_id", "left_semi")


def site_fanout(profiles: DataFrame, latest: DataFrame) -> DataFrame:
    """Per site request key: its site page, if fetched, and how many profile
    pages point at it.

    ``profiles`` holds (page_id, redirect_url) of profile pages. Sites shared by
    many profiles are the hot keys of the site join; a filter that drops
    repeated requests would lose every profile after the first of them. The
    count is a partial aggregate, so a site holding most profiles is reduced
    map-side.
    """
    counts = (profiles.where(F.col("redirect_url").isNotNull())
              .groupBy("redirect_url").agg(F.count(F.lit(1)).alias("profiles")))
    sites = latest.select(F.col("url_key").alias("redirect_url"),
                          F.col("page_id").alias("site_page_id"),
                          F.col("url").alias("website_link"))
    return (counts.join(sites, "redirect_url", "left")
            .select("redirect_url", "site_page_id", "website_link", "profiles"))


def site_facts(site_extract: DataFrame, latest: DataFrame) -> DataFrame:
    """One row per site request key: the fields of the site page.

    ``site_extract`` comes from ``site_pages_extract``.
    """
    return (latest.select(F.col("url_key").alias("site_key"),
                          F.col("page_id").alias("site_page_id"))
            .join(site_extract.withColumnRenamed("page_id", "site_page_id"), "site_page_id"))


def with_about_pages(sites: DataFrame, latest: DataFrame) -> DataFrame:
    """``sites`` with ``about_page_id``, the latest fetch of the about link's key."""
    about = latest.select(F.col("url_key").alias("about_key"),
                          F.col("page_id").alias("about_page_id"))
    return (sites.withColumn("about_key", _key_or_own(url_key("about_url"), "site_page_id"))
            .join(about, "about_key", "left").drop("about_key"))


def with_about_text(sites: DataFrame, features: DataFrame) -> DataFrame:
    """``sites`` with ``about_text``, the paragraph text of their about pages.

    Paragraphs are joined by page id and become text after the join, so only
    about pages pay for it.
    """
    paragraphs = features.select(F.col("page_id").cast("string").alias("about_id"), "p_nodes")
    return (sites.withColumn("about_id", _key_or_own(F.col("about_page_id"), "site_page_id"))
            .join(paragraphs, "about_id", "left")
            .withColumn("about_text", about_text_col()).drop("about_id", "p_nodes"))


def attach_sites(profiles: DataFrame, facts: DataFrame) -> DataFrame:
    """Left join profiles to their site facts by redirect URL; never drops a row."""
    return profiles.join(
        facts, _key_or_own(profiles["redirect_url"], profiles["page_id"]) == facts["site_key"], "left")


def _key_or_own(key: Column, row_id: Column | str) -> Column:
    """``key``, or a text of the row's own that no key equals where it is null.

    Rows without a key then spread over all partitions of a left join rather
    than meet in one.
    """
    row_id = F.col(row_id) if isinstance(row_id, str) else row_id
    return F.coalesce(key.cast("string"), F.concat(F.lit("\0"), row_id.cast("string")))


#: What a crawl requests, in order.
STAGES = ["listing", "profile", "site", "about"]


def crawl_requests(starts: DataFrame, reachable: DataFrame, next_links: DataFrame,
                   profile_links: DataFrame, redirects: DataFrame, latest: DataFrame,
                   about_links: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(seed, stage, url_key): what each seed's crawl requests, once per stage.

    ``redirects`` is (page_id, redirect_url); ``about_links`` gives (page_id, about_url) of
    the pages whose ids it is handed.
    """
    def asked(stage: str, rows: DataFrame, url: str) -> DataFrame:
        keys = rows.select("seed", F.lit(stage).alias("stage"), url_key(url).alias("url_key"))
        return keys.where(F.col("url_key").isNotNull()).distinct()

    def fetched(keys: DataFrame) -> DataFrame:
        return keys.select("seed", "url_key").join(latest.select("url_key", "page_id"), "url_key").select("seed", "page_id")

    listings = reachable.select("seed", "page_id")
    followed = listings.join(next_links, "page_id").select("seed", F.col("next_url").alias("url"))
    listing = asked("listing", starts.select("seed", "url").unionByName(followed), "url")
    profile = asked("profile", listings.join(profile_links, "page_id"), "profile_url")
    site = cut_lineage(asked("site", fetched(profile).join(redirects, "page_id"), "redirect_url"), "site-requests")
    sites = fetched(site)
    about = asked("about", sites.join(about_links(sites.select("page_id").distinct()), "page_id"), "about_url")
    return listing.unionByName(profile).unionByName(site).unionByName(about)


def frontier(requests: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Requested web addresses never fetched: (url_key, stage).

    An address counts as fetched, whatever the status, if a stored page was
    requested by it or ended there. ``stage`` is the earliest that asked.
    """
    stages = F.array(*map(F.lit, STAGES))
    known = snapshot.select(F.explode(F.array(url_key("request_url"), url_key("url"))).alias("url_key")).distinct()
    return (requests.where(F.col("url_key").rlike("(?i)^https?:"))
            .groupBy("url_key").agg(F.min(F.array_position(stages, F.col("stage"))).alias("turn"))
            .join(known, "url_key", "left_anti")
            .select("url_key", F.element_at(stages, F.col("turn").cast("int")).alias("stage")))


def failures_by_stage(requests: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Failed fetches per seed and requesting stage: (seed, stage, n).

    A failed fetch counts once for each seed and stage that requested its URL.
    """
    failed = (fetch_failures(snapshot).select(url_key("request_url").alias("url_key"))
              .groupBy("url_key").agg(F.count(F.lit(1)).alias("n")))
    return requests.join(failed, "url_key").groupBy("seed", "stage").agg(F.sum("n").alias("n"))


def partial_providers(profiles: DataFrame, attempts: DataFrame) -> DataFrame:
    """Profiles whose website was asked for but has no page, and why.

    ``profiles`` comes from ``attach_sites``; ``attempts`` logs every try to fetch
    an address. The reason is that of the newest failure. Failures are reduced
    per address first, so a site that was tried very often, or is shared by very
    many profiles, costs no more.
    """
    failed = attempts.where(F.col("status").isNull() | ~is_success())
    newest = F.max(F.struct("sent_at", "attempt_id", "error", "status")).alias("last")
    failures = (failed.groupBy(url_key("request_url").alias("site")).agg(F.count(F.lit(1)).alias("failures"), newest))
    reason = F.coalesce("last.error", F.concat(F.lit("HTTP "), F.col("last.status").cast("string")))
    lacking = profiles.where(F.col("redirect_url").isNotNull() & F.col("site_page_id").isNull())
    return lacking.join(failures, url_key("redirect_url") == F.col("site"), "left").select(
        "page_id", "source_url", F.coalesce("name", F.lit("Unknown")).alias("name"), F.col("redirect_url").alias("request_url"),
        F.coalesce("failures", F.lit(0)).cast("long").alias("failures"), reason.alias("reason"))


def resolved_email():
    return F.when(F.col("site_page_id").isNull(), F.lit(None).cast("string")) \
        .when(F.col("body_email").isNotNull(), F.col("body_email")) \
        .otherwise(F.col("jsonld_email"))


def resolved_phone():
    return F.when(F.col("site_page_id").isNull() | F.col("body_email").isNotNull(),
                  F.col("phone")) \
        .otherwise(F.coalesce(F.col("phone"), F.col("jsonld_phone")))


def resolved_social():
    chosen = (F.when(F.col("site_page_id").isNull(), F.lit(None).cast("array<string>"))
              .when(F.col("body_email").isNotNull(), F.col("anchor_social"))
              .when(F.size(F.coalesce(F.col("same_as"), F.array())) > 0, F.col("same_as"))
              .otherwise(F.col("anchor_social")))
    return F.when(F.size(chosen) > 0, F.array_join(chosen, ", "))


def appended_description():
    """Profile description followed by the about page's paragraph text."""
    t = F.col("about_text")
    d = F.col("self_description")
    return F.when(t.isNull(), d).when(d.isNull(), t).otherwise(F.concat_ws(" ", d, t))
