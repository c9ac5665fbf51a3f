"""End-to-end flows: extract, clean, consolidate, and the crawl-to-master run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dirforge.config import CrawlConfig, PageMarkers, PROVIDER_FIELDS
from dirforge.operators import crawl, extract, link_rank
from dirforge.operators.clean import clean_providers
from dirforge.operators.consolidate import master_list, union_feeds
from dirforge.operators.features import page_features
from dirforge.session import cut_lineage
from dirforge.sources.pages import latest_per_key, seed_urls

FEED_ORDER = ["source_rank", "row_pos"]
# Order of a consolidation that mixes the raw feeds (group 0) with the records
# of the crawl (group 1, in page_id order).
MIXED_ORDER = ["feed_group", "source_rank", "row_pos"]


def shared_features(snapshot: DataFrame, markers: PageMarkers = PageMarkers()) -> DataFrame:
    """Page features written once to the shared scratch folder.

    Several joins read the features; checkpointing parses each page once and
    cuts the lineage, so a lost executor re-reads written features instead of
    re-parsing pages, and no later step reads page bodies again.
    """
    return cut_lineage(page_features(snapshot, markers), "page-features")


def shared_latest(features: DataFrame) -> DataFrame:
    """The latest fetch per request key, computed once and written to the
    shared scratch folder.

    Every hop of the crawl joins against it; written once, it is aggregated
    once instead of once per hop.
    """
    return cut_lineage(latest_per_key(features), "latest-fetches")


def extract_providers(seeds: DataFrame, snapshot: DataFrame, tag_terms: Column,
                      about_terms: Column, config: CrawlConfig = CrawlConfig(),
                      markers: PageMarkers = PageMarkers(),
                      features: DataFrame | None = None) -> DataFrame:
    """One 14-field provider record per reachable profile, with site and about
    page enrichment. Profiles without a site, or whose site or about page
    failed, keep their row with those fields null."""
    return extract_provider_rows(seeds, snapshot, tag_terms, about_terms, config, markers,
                                 features).select(*PROVIDER_FIELDS)


def extract_provider_rows(seeds: DataFrame, snapshot: DataFrame, tag_terms: Column,
                          about_terms: Column, config: CrawlConfig = CrawlConfig(),
                          markers: PageMarkers = PageMarkers(),
                          features: DataFrame | None = None) -> DataFrame:
    """Provider records with the page_id of their profile page."""
    features = features if features is not None else shared_features(snapshot, markers)
    latest = shared_latest(features)
    reach = crawl.reachable_listings(seed_urls(seeds, config.listing_base), latest,
                                     extract.next_page_link(features, markers))
    linked = crawl.join_profiles(reach, extract.listing_links(features, markers), latest)
    fields = extract.profile_pages_extract(features, markers, config, only_profiles=False) \
        .drop("source_url")
    profiles = linked.join(fields, "page_id", "left")
    sites = crawl.site_facts(extract.site_pages_extract(features, tag_terms, about_terms, config), latest)
    facts = crawl.with_about_text(crawl.with_about_pages(sites, latest), features)
    joined = crawl.attach_sites(profiles, facts)
    return joined.select(
        "page_id", "name", "source_url",
        crawl.resolved_phone().alias("phone"), crawl.resolved_email().alias("email"),
        "website_link", "specialties", "therapy_types", "address",
        F.lit(None).cast("string").alias("city"), "state", "zipcode",
        crawl.resolved_social().alias("social_links"),
        crawl.appended_description().alias("self_description"), "tags")


def crawl_run_counts(seeds: DataFrame, snapshot: DataFrame, tag_terms: Column,
                     about_terms: Column, config: CrawlConfig = CrawlConfig(),
                     markers: PageMarkers = PageMarkers(),
                     features: DataFrame | None = None) -> DataFrame:
    """The crawl's reach per seed, as the extract flow follows it.

    Counts listing pages, profile links, distinct fetched profiles and the
    profiles that got a site page and an about page, so a run can be checked
    for reach and loss without reading its logs.
    """
    features = features if features is not None else shared_features(snapshot, markers)
    latest = shared_latest(features)
    starts = seed_urls(seeds, config.listing_base)
    reach = crawl.reachable_listings(starts, latest, extract.next_page_link(features, markers))
    links = extract.listing_links(features, markers)
    per_seed = crawl.seed_profiles(reach, links, latest)
    fields = (extract.profile_pages_extract(features, markers, config, only_profiles=False)
              .select("page_id", "redirect_url")
              .join(per_seed.select("page_id").distinct(), "page_id", "left_semi"))
    sites = crawl.site_facts(extract.site_pages_extract(features, tag_terms, about_terms, config), latest)
    attached = crawl.attach_sites(fields, crawl.with_about_pages(sites, latest)).select("page_id", "site_page_id",
                                                         "about_page_id")
    return crawl.crawl_run_counts(starts, reach, links, per_seed, attached)


def crawl_requests(seeds: DataFrame, snapshot: DataFrame, about_terms: Column,
                   config: CrawlConfig = CrawlConfig(),
                   markers: PageMarkers = PageMarkers(),
                   features: DataFrame | None = None, latest: DataFrame | None = None) -> DataFrame:
    """Request keys that each seed's crawl asks for, by stage: listing, profile,
    site or about page."""
    features = features if features is not None else shared_features(snapshot, markers)
    latest = latest if latest is not None else shared_latest(features)
    starts = seed_urls(seeds, config.listing_base)
    next_links = extract.next_page_link(features, markers)
    redirects = extract.profile_pages_extract(features, markers, config, only_profiles=False)
    return crawl.crawl_requests(
        starts, crawl.reachable_listings(starts, latest, next_links), next_links,
        extract.listing_links(features, markers), redirects.select("page_id", "redirect_url"), latest,
        lambda ids: extract.about_link(features.join(ids, "page_id", "left_semi"), about_terms))


def crawl_priority(seeds: DataFrame, snapshot: DataFrame, about_terms: Column,
                   config: CrawlConfig = CrawlConfig(),
                   markers: PageMarkers = PageMarkers()) -> DataFrame:
    """The crawl's open addresses with their importance in the link graph."""
    features = shared_features(snapshot, markers)
    latest = shared_latest(features)
    requests = crawl_requests(seeds, snapshot, about_terms, config, markers, features, latest)
    frontier = cut_lineage(crawl.frontier(requests, snapshot), "frontier")
    graph = link_rank.page_graph(latest, extract.page_links(features), extract.website_key(features, markers, config))
    return link_rank.crawl_priority(frontier, latest, graph)


def provider_feed(providers: DataFrame, order_col: str | None = None) -> DataFrame:
    """Provider records as one consolidation feed (``website_link`` is an alias)."""
    cols = [c for c in ("name", "phone", "website_link", "address", "city", "email",
                        "source_url") if c in providers.columns]
    extra = [order_col] if order_col else []
    return providers.select(*cols, *extra)


def clean_records_master(providers: DataFrame) -> DataFrame:
    """Clean provider records, then consolidate them as one feed.

    Records keep emission order (``emitted_at``); remaining ties are broken by
    the record's own values, so the result does not depend on partitioning.
    """
    feed = provider_feed(clean_providers(providers), "emitted_at")
    return master_list(feed, ["emitted_at"])


def crawl_to_master(seeds: DataFrame, snapshot: DataFrame, feed_records: DataFrame,
                    tag_terms: Column, about_terms: Column,
                    config: CrawlConfig = CrawlConfig(),
                    markers: PageMarkers = PageMarkers()) -> DataFrame:
    """Extract providers from the crawl, clean them and consolidate them after
    the raw feeds into one master list."""
    features = shared_features(snapshot, markers)
    providers = extract_provider_rows(seeds, snapshot, tag_terms, about_terms, config,
                                      markers, features=features)
    cleaned = clean_providers(providers)
    crawl_feed = provider_feed(cleaned, "page_id").select(
        "*", F.lit(1).alias("feed_group"), F.lit(0).alias("source_rank"),
        F.col("page_id").alias("row_pos"), F.lit("crawl").alias("source")).drop("page_id")
    raw = feed_records.withColumn("feed_group", F.lit(0))
    return master_list(union_feeds([raw, crawl_feed]), MIXED_ORDER)
