"""Named jobs over a folder of directory tables.

Each job takes a session and the folder holding ``<table>.parquet`` files and
returns a DataFrame. Jobs whose purpose is a sink (a replaced table, a
streaming export) perform the write and return what was written.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dirforge.config import CrawlConfig, MASTER_FIELDS, PageMarkers
from dirforge.functions import clean as C
from dirforge.operators import consolidate as CO
from dirforge.operators import crawl as CR
from dirforge.operators import extract as X
from dirforge.operators import history as HI
from dirforge.operators import overlap
from dirforge.operators.agreement import feed_agreement as compare_feeds
from dirforge.operators.audit import load_audit as audit_load
from dirforge.operators.boilerplate import site_boilerplate as shared_blocks
from dirforge.operators.clean import clean_providers as clean_flow
from dirforge.operators.clean import export_projection, split_address as split_flow
from dirforge.operators.duplicates import master_duplicates as duplicate_groups
from dirforge.operators.features import page_features as parse_pages
from dirforge.operators.matches import provider_matches as probable_matches
from dirforge.operators.search import provider_search as rank_providers
from dirforge.operators.trust import trusted_contacts as choose_contacts
from dirforge.plans import flows
from dirforge.session import run_folder
from dirforge.sources import feeds, pages
from dirforge.sources.tables import read_table, table_path, vocabulary_terms
from dirforge.streaming.changes import contact_changes, start_change_log

log = logging.getLogger("dirforge")

CONFIG = CrawlConfig()
MARKERS = PageMarkers()
MASTER_TABLE = "directory_master"
MASTER_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in MASTER_FIELDS])


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def _features(spark: SparkSession, base: str) -> DataFrame:
    return parse_pages(_t(spark, base, "snapshot"), MARKERS)


def _terms(spark: SparkSession, base: str, list_name: str) -> Column:
    return vocabulary_terms(_t(spark, base, "vocabulary"), list_name)


# ----- clean rules over provider records -------------------------------------

def format_phone(spark: SparkSession, base: str) -> DataFrame:
    """Provider phones as (AAA) BBB-CCCC from their last ten digits."""
    return _t(spark, base, "provider_records").select(
        "source_url", F.col("phone").alias("phone_in"), C.format_phone("phone").alias("phone"))


def split_address(spark: SparkSession, base: str) -> DataFrame:
    """Street, city, state and ZIP split from free-form addresses with no city."""
    df = _t(spark, base, "provider_records").select("source_url", "address", "city",
                                                      "state", "zipcode")
    return split_flow(df)


def split_address_fallback(spark: SparkSession, base: str) -> DataFrame:
    """The trailing state-and-ZIP split alone."""
    df = _t(spark, base, "provider_records").select("source_url", "address", "city",
                                                      "state", "zipcode")
    return split_flow(df, fallback_only=True)


def clean_email(spark: SparkSession, base: str) -> DataFrame:
    """Provider emails reduced to one lower-case address."""
    return _t(spark, base, "provider_records").select(
        "source_url", F.col("email").alias("email_in"), C.clean_email("email").alias("email"))


def canonical_tags(spark: SparkSession, base: str) -> DataFrame:
    """Tag lists as one sorted, deduplicated, comma-separated string."""
    df = _t(spark, base, "provider_records")
    return df.select("source_url",
                     C.canonical_tags("tags", df.schema["tags"].dataType).alias("tags"))


def ensure_url_scheme(spark: SparkSession, base: str) -> DataFrame:
    """Website links given an https scheme when they lack one."""
    return _t(spark, base, "provider_records").select(
        "source_url", F.col("website_link").alias("website_in"),
        C.ensure_url_scheme("website_link").alias("website_link"))


def clean_providers(spark: SparkSession, base: str) -> DataFrame:
    """The whole clean flow over provider records; no row is dropped."""
    return clean_flow(_t(spark, base, "provider_records"))


def clean_records_master(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned provider records consolidated into a master list."""
    return flows.clean_records_master(_t(spark, base, "provider_records"))


def provider_history(spark: SparkSession, base: str) -> DataFrame:
    """Each version of a provider's contact data, with the time it held."""
    return HI.provider_history(_t(spark, base, "provider_records"))


def providers_by_state_and_tag(spark: SparkSession, base: str) -> DataFrame:
    """Providers per state and tag, from each provider's newest records."""
    return HI.providers_by_state_and_tag(_t(spark, base, "provider_records"))


def provider_search(spark: SparkSession, base: str) -> DataFrame:
    """The ten providers whose description fits each directory term best."""
    terms = _t(spark, base, "vocabulary").where(F.col("list") == "tag")
    return rank_providers(_t(spark, base, "provider_records"), terms)


# ----- feed consolidation ----------------------------------------------------

def phone_digits(spark: SparkSession, base: str) -> DataFrame:
    """Each feed row's phone reduced to its digits."""
    raw = _t(spark, base, "feed_records")
    phone = CO.first_alias(raw, ["phone", "detailed_phone", "phone_number"])
    return raw.select("row_pos", phone.alias("phone_in"), C.phone_digits(phone).alias("phone"))


def url_dedupe_key(spark: SparkSession, base: str) -> DataFrame:
    """Each feed row's website and its deduplication key."""
    raw = _t(spark, base, "feed_records")
    site = CO.first_alias(raw, ["website", "website_link"])
    return raw.select("row_pos", site.alias("website"),
                      C.url_dedupe_key(site).alias("normalized_website"))


def coalesce_aliases(spark: SparkSession, base: str) -> DataFrame:
    """Standard name, phone, website and address from each feed row's aliases."""
    std = CO.coalesce_aliases(_t(spark, base, "feed_records"))
    return std.select("source_rank", "row_pos", F.col("std_name").alias("name"),
                      F.col("std_phone").alias("phone"), F.col("std_website").alias("website"),
                      F.col("std_address").alias("address"))


def require_name(spark: SparkSession, base: str) -> DataFrame:
    """Feed rows with a name, the name stripped."""
    std = CO.require_name(CO.coalesce_aliases(_t(spark, base, "feed_records")))
    return std.select("source_rank", "row_pos", F.col("std_name").alias("name"))


def feed_first_rows(spark: SparkSession, base: str) -> DataFrame:
    """The earliest whole feed row per stripped name and normalized website."""
    return CO.feed_first_rows(_t(spark, base, "feed_records"), flows.FEED_ORDER)


def consolidation_run_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows loaded per source and in total, and rows left after deduplication."""
    raw = _t(spark, base, "feed_records")
    return CO.run_counts(raw, CO.master_list(raw, flows.FEED_ORDER))


def master_list_sources(spark: SparkSession, base: str) -> DataFrame:
    """Feed rows per master key and source: what deduplication merged."""
    return CO.master_list_sources(_t(spark, base, "feed_records"))


def master_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Providers that the master list holds more than once, in groups."""
    return duplicate_groups(_t(spark, base, "feed_records"), flows.FEED_ORDER)


def provider_matches(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of master-list providers that are probably one, with the chance."""
    return probable_matches(_t(spark, base, "feed_records"), flows.FEED_ORDER)


def trusted_contacts(spark: SparkSession, base: str, weights_out: str | None = None) -> DataFrame:
    """Each master-list provider's phone and email as the best sources have them.

    The sources' final weights are written to the new JSON Lines folder
    ``weights_out`` (under the scratch folder by default), whose place is logged.
    """
    contacts, weights = choose_contacts(_t(spark, base, "feed_records"), flows.FEED_ORDER)
    out = weights_out or run_folder(spark, "source-weights")
    _weight_rows(spark, weights).write.json(out)
    log.info("weights of %d sources: %s", len(weights), out)
    return contacts


def source_weights(spark: SparkSession, base: str) -> DataFrame:
    """How far each feed source's phones and emails can be trusted, from 0 to 1000."""
    return _weight_rows(spark, choose_contacts(_t(spark, base, "feed_records"), flows.FEED_ORDER)[1])


def _weight_rows(spark: SparkSession, weights: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(sorted(weights.items()), "source string, weight long")


def feed_agreement(spark: SparkSession, base: str) -> DataFrame:
    """How far each feed source agrees with what the crawl knew at the time."""
    return compare_feeds(_t(spark, base, "feed_records"), provider_history(spark, base))


def source_overlap(spark: SparkSession, base: str, summaries: str | None = None) -> DataFrame:
    """Providers that each two feed sources share, counted from summaries.

    The load's summaries are added to the folder ``summaries`` (a fresh scratch
    folder by default), and the counts cover all that the folder holds.
    """
    summaries = summaries or run_folder(spark, "source-summaries")
    overlap.summarize_sources(_t(spark, base, "feed_records")).write.mode("append").parquet(summaries)
    return overlap.source_overlap(spark.read.parquet(summaries))


def scan_feeds(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the readable stored feed files; skipped files are warned about."""
    return feeds.scan_feeds(_t(spark, base, "feed_files"))


def load_audit(spark: SparkSession, base: str) -> DataFrame:
    """Records of the feed files that a load lost, changed, repeated or made up."""
    return audit_load(feeds.scan_feeds(_t(spark, base, "feed_files")), _t(spark, base, "loaded_rows"))


# ----- field candidates -------------------------------------------------------


# ----- snapshot and seeds ---------------------------------------------------------

def seed_urls(spark: SparkSession, base: str) -> DataFrame:
    """The listing start URL of each seed."""
    return pages.seed_urls(_t(spark, base, "seeds"), CONFIG.listing_base)


def scan_pages(spark: SparkSession, base: str) -> DataFrame:
    """Successfully fetched pages; the number of failed fetches is logged."""
    snapshot = _t(spark, base, "snapshot")
    failed = snapshot.where(~pages.is_success()).count()
    if failed:
        log.warning("snapshot has %d failed fetches", failed)
    return pages.scan_pages(snapshot)


def fetch_failures(spark: SparkSession, base: str) -> DataFrame:
    """Failed fetches."""
    return pages.fetch_failures(_t(spark, base, "snapshot"))


def distinct_urls(spark: SparkSession, base: str) -> DataFrame:
    """Request keys and how many fetches share each."""
    return pages.distinct_urls(_t(spark, base, "snapshot"))


def latest_fetches(spark: SparkSession, base: str) -> DataFrame:
    """The latest usable fetch per request key."""
    return pages.latest_fetches(_t(spark, base, "snapshot"))


# ----- page extraction ------------------------------------------------------------

def page_features(spark: SparkSession, base: str) -> DataFrame:
    """Each usable page parsed into anchors, text-node lists and JSON-LD."""
    return _features(spark, base)


def page_links(spark: SparkSession, base: str) -> DataFrame:
    """The link table of all usable pages."""
    return X.page_links(_features(spark, base))


def listing_links(spark: SparkSession, base: str) -> DataFrame:
    """Profile links on listing pages."""
    return X.listing_links(_features(spark, base), MARKERS)


def next_page_link(spark: SparkSession, base: str) -> DataFrame:
    """Each listing page's next-page link."""
    return X.next_page_link(_features(spark, base), MARKERS)


def profile_identity(spark: SparkSession, base: str) -> DataFrame:
    """Profile page URL and provider name."""
    return X.profile_identity(_features(spark, base))


def profile_phone(spark: SparkSession, base: str) -> DataFrame:
    """Phone from a profile page's first telephone link."""
    return X.profile_phone(_features(spark, base))


def profile_description(spark: SparkSession, base: str) -> DataFrame:
    """Personal statement text of a profile page."""
    return X.profile_description(_features(spark, base))


def profile_lists(spark: SparkSession, base: str) -> DataFrame:
    """Specialties and therapy types of a profile page."""
    return X.profile_lists(_features(spark, base), CONFIG)


def profile_address(spark: SparkSession, base: str) -> DataFrame:
    """Joined address lines of a profile page's address tile."""
    return X.profile_address(_features(spark, base))


def profile_state_zip(spark: SparkSession, base: str) -> DataFrame:
    """State and ZIP from a profile page's last address line."""
    return X.profile_state_zip(_features(spark, base))


def website_key(spark: SparkSession, base: str) -> DataFrame:
    """Site id and redirect URL of a profile's website link."""
    return X.website_key(_features(spark, base), MARKERS, CONFIG)


def profile_pages_extract(spark: SparkSession, base: str) -> DataFrame:
    """Every profile-page field at once."""
    return X.profile_pages_extract(_features(spark, base), MARKERS, CONFIG)


def body_text(spark: SparkSession, base: str) -> DataFrame:
    """Lower-cased body text of each usable page."""
    return X.body_text(_features(spark, base))


def body_email(spark: SparkSession, base: str) -> DataFrame:
    """One email address found in each page's body text."""
    return X.body_email(_features(spark, base))


def jsonld_contacts(spark: SparkSession, base: str) -> DataFrame:
    """Emails, telephones and sameAs links of each page's first JSON-LD block."""
    return X.jsonld_contacts(_features(spark, base))


def social_links(spark: SparkSession, base: str) -> DataFrame:
    """Social-network profile links among each page's anchors."""
    return X.social_links(_features(spark, base))


def keyword_tags(spark: SparkSession, base: str) -> DataFrame:
    """Vocabulary tags found in each page's body text."""
    return X.keyword_tags(_features(spark, base), _terms(spark, base, "tag"))


def about_link(spark: SparkSession, base: str) -> DataFrame:
    """Link to each page's about page."""
    return X.about_link(_features(spark, base), _terms(spark, base, "about"))


def about_text(spark: SparkSession, base: str) -> DataFrame:
    """Paragraph text of each page."""
    return X.about_text(_features(spark, base))


def site_boilerplate(spark: SparkSession, base: str) -> DataFrame:
    """Menu and footer texts that most pages of a host share."""
    features = flows.shared_features(_t(spark, base, "snapshot"), MARKERS)
    return shared_blocks(features, flows.shared_latest(features))


def site_pages_extract(spark: SparkSession, base: str) -> DataFrame:
    """Contact, tag and about-link fields of provider site pages."""
    # Other pages are dropped before they are parsed.
    pages_of_sites = X.site_pages(_t(spark, base, "snapshot"), CONFIG)
    return X.site_pages_extract(parse_pages(pages_of_sites, MARKERS), _terms(spark, base, "tag"),
                                _terms(spark, base, "about"), CONFIG)


# ----- following links ---------------------------------------------------------------

def _crawl_inputs(spark: SparkSession, base: str):
    snapshot = _t(spark, base, "snapshot")
    features = flows.shared_features(snapshot, MARKERS)
    return snapshot, features, flows.shared_latest(features)


def reachable_listings(spark: SparkSession, base: str) -> DataFrame:
    """Listing pages reached from each seed by next-page links."""
    snapshot, features, latest = _crawl_inputs(spark, base)
    starts = pages.seed_urls(_t(spark, base, "seeds"), CONFIG.listing_base)
    return CR.reachable_listings(starts, latest, X.next_page_link(features, MARKERS))


def join_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Distinct fetched profiles linked from reachable listing pages."""
    snapshot, features, latest = _crawl_inputs(spark, base)
    starts = pages.seed_urls(_t(spark, base, "seeds"), CONFIG.listing_base)
    reach = CR.reachable_listings(starts, latest, X.next_page_link(features, MARKERS))
    return CR.join_profiles(reach, X.listing_links(features, MARKERS), latest)


def _profiles_with_sites(spark: SparkSession, base: str, about: bool = False) -> DataFrame:
    snapshot, features, latest = _crawl_inputs(spark, base)
    profiles = CR.latest_profiles(X.profile_pages_extract(features, MARKERS, CONFIG), latest)
    facts = CR.site_facts(X.site_pages_extract(features, _terms(spark, base, "tag"),
                                               _terms(spark, base, "about"), CONFIG), latest)
    if about:
        facts = CR.with_about_text(CR.with_about_pages(facts, latest), features)
    return CR.attach_sites(profiles, facts)


def site_fanout(spark: SparkSession, base: str) -> DataFrame:
    """Profiles per provider site: the shared sites of the site join."""
    snapshot, features, latest = _crawl_inputs(spark, base)
    profiles = CR.latest_profiles(X.website_key(features, MARKERS, CONFIG), latest)
    return CR.site_fanout(profiles, latest)


def join_sites(spark: SparkSession, base: str) -> DataFrame:
    """Each profile with its provider site page, kept when the site is missing."""
    return _profiles_with_sites(spark, base).select(
        "page_id", "source_url", "site_page_id", "website_link")


def partial_providers(spark: SparkSession, base: str) -> DataFrame:
    """Profiles that lack their website's data, and why its fetch failed."""
    return CR.partial_providers(_profiles_with_sites(spark, base), _t(spark, base, "fetch_log"))


def resolve_contacts(spark: SparkSession, base: str) -> DataFrame:
    """Each profile's email, phone and social links by the crawl's precedence."""
    return _profiles_with_sites(spark, base).select(
        "page_id", CR.resolved_email().alias("email"), CR.resolved_phone().alias("phone"),
        CR.resolved_social().alias("social_links"))


def join_about(spark: SparkSession, base: str) -> DataFrame:
    """Each profile's description with its about page's text appended."""
    return _profiles_with_sites(spark, base, about=True).select(
        "page_id", "about_page_id", CR.appended_description().alias("self_description"))


def extract_providers(spark: SparkSession, base: str) -> DataFrame:
    """The whole extract flow from seeds and stored pages."""
    return flows.extract_providers(
        _t(spark, base, "seeds"), _t(spark, base, "snapshot"), _terms(spark, base, "tag"),
        _terms(spark, base, "about"), CONFIG, MARKERS)


def crawl_failures_by_stage(spark: SparkSession, base: str) -> DataFrame:
    """Failed fetches per seed and the crawl stage that requested them."""
    return CR.failures_by_stage(_requests(spark, base), _t(spark, base, "snapshot"))


def crawl_frontier(spark: SparkSession, base: str) -> DataFrame:
    """Web addresses that the crawl wants next: requested, but never fetched."""
    return CR.frontier(_requests(spark, base), _t(spark, base, "snapshot"))


def crawl_priority(spark: SparkSession, base: str) -> DataFrame:
    """The crawl frontier with each address's importance in the link graph."""
    return flows.crawl_priority(_t(spark, base, "seeds"), _t(spark, base, "snapshot"),
                                _terms(spark, base, "about"), CONFIG, MARKERS)


def _requests(spark: SparkSession, base: str) -> DataFrame:
    return flows.crawl_requests(_t(spark, base, "seeds"), _t(spark, base, "snapshot"),
                                _terms(spark, base, "about"), CONFIG, MARKERS)


def crawl_run_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per seed: listing pages, profile links, profiles, and those with a site
    page and an about page."""
    return flows.crawl_run_counts(
        _t(spark, base, "seeds"), _t(spark, base, "snapshot"), _terms(spark, base, "tag"),
        _terms(spark, base, "about"), CONFIG, MARKERS)


def crawl_to_master(spark: SparkSession, base: str) -> DataFrame:
    """Extract, clean and consolidate with the raw feeds into one master list."""
    return flows.crawl_to_master(
        _t(spark, base, "seeds"), _t(spark, base, "snapshot"),
        _t(spark, base, "feed_records"), _terms(spark, base, "tag"),
        _terms(spark, base, "about"), CONFIG, MARKERS)


# ----- streaming exports ---------------------------------------------------------------
