"""Field extraction over page features, as native Spark expressions.

Each function takes the features table of ``page_features`` and returns one
row per page (or per link), using higher-order array functions on the parsed
anchors and text-node lists. Nothing here runs Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dirforge.config import CrawlConfig, PageMarkers
from dirforge.functions.clean import first_email
from dirforge.functions.text import WS, ascii_lower, first_non_empty, strip, \
    strip_candidates, stripped_join

# Last address line: "City, ST 12345" (ZIP+4 does not match).
LAST_LINE_PATTERN = r"(?dU)^(.*)," + WS + r"*([A-Z]{2})" + WS + r"*(\d{5})$"
# Site id in a website link: '/' followed by ASCII digits.
SITE_ID_PATTERN = r"/([0-9]+)"
# Social network profile links.
SOCIAL_PATTERN = (r"(?U)https?://(?:www\.)?(?:facebook|linkedin|instagram|twitter|youtube)"
                  r"\.com[^\s\x1c-\x1f\"']*")


def _first(arr: Column) -> Column:
    return F.get(arr, 0)


def _with_href(anchors: Column) -> Column:
    return F.filter(anchors, lambda a: a["href"].isNotNull())


# ----- links -------------------------------------------------------------

def page_links(features: DataFrame) -> DataFrame:
    """One row per anchor with an href: its position, raw href and absolute URL."""
    return (features.select("page_id", F.posexplode(_with_href(F.col("anchors"))))
            .select("page_id", F.col("pos").cast("int").alias("pos"),
                    F.col("col.href").alias("href"), F.col("col.abs_url").alias("abs_url")))


def listing_links(features: DataFrame, markers: PageMarkers = PageMarkers()) -> DataFrame:
    """Profile links of listing pages: profile-title anchors inside result rows."""
    picked = F.filter("anchors", lambda a: F.array_contains(a["classes"], markers.profile_title)
                      & a["in_results_row"])
    return (features.select("page_id", F.posexplode(picked))
            .select("page_id", F.col("pos").cast("int").alias("pos"),
                    F.col("col.abs_url").alias("profile_url")))


def next_page_link(features: DataFrame, markers: PageMarkers = PageMarkers()) -> DataFrame:
    """Each listing page's next-page URL; an empty or absent href gives null."""
    candidates = F.filter("anchors", lambda a: F.array_contains(a["classes"], markers.next_button)
                          & a["title"].contains(markers.next_title))
    first = _first(candidates)
    return (features.where(F.size(candidates) > 0)
            .select("page_id", F.when(first["href"] != "", first["abs_url"]).alias("next_url")))


# ----- profile pages -------------------------------------------------------

def profile_pages(features: DataFrame) -> DataFrame:
    """Pages holding a profile-title h1."""
    return features.where(F.col("is_profile"))


def name_col() -> Column:
    return first_non_empty(strip_candidates("name_nodes"))


def phone_col() -> Column:
    tel = _first(F.filter(_with_href(F.col("anchors")), lambda a: a["href"].startswith("tel:")))
    phone = strip(F.replace(tel["href"], F.lit("tel:"), F.lit("")))
    return F.when(phone != "", phone)


def description_col() -> Column:
    return stripped_join("statement_nodes", " ")


def list_col(heading: str) -> Column:
    picked = F.filter("lists", lambda x: x["heading"].contains(heading))
    return stripped_join(F.flatten(F.transform(picked, lambda x: x["nodes"])), ", ")


def address_col() -> Column:
    return stripped_join("address_nodes", ", ")


def state_zip_cols() -> tuple[Column, Column]:
    line = strip("last_address_line")
    hit = line.rlike(LAST_LINE_PATTERN)
    return (F.when(hit, F.regexp_extract(line, LAST_LINE_PATTERN, 2)),
            F.when(hit, F.regexp_extract(line, LAST_LINE_PATTERN, 3)))


def website_key_cols(markers: PageMarkers, config: CrawlConfig) -> tuple[Column, Column]:
    link = _first(F.filter("anchors", lambda a: a["data_x"] == markers.website_data_x))
    site_id = F.regexp_extract(link["href"], SITE_ID_PATTERN, 1)
    site_id = F.when(site_id != "", site_id)
    redirect = F.concat(F.lit(config.redirect_prefix), site_id, F.lit(config.redirect_suffix))
    return site_id, redirect


def profile_identity(features: DataFrame) -> DataFrame:
    return profile_pages(features).select(
        "page_id", F.col("url").alias("source_url"), name_col().alias("name"))


def profile_phone(features: DataFrame) -> DataFrame:
    return profile_pages(features).select("page_id", phone_col().alias("phone"))


def profile_description(features: DataFrame) -> DataFrame:
    return profile_pages(features).select("page_id", description_col().alias("self_description"))


def profile_lists(features: DataFrame, config: CrawlConfig = CrawlConfig()) -> DataFrame:
    return profile_pages(features).select(
        "page_id", list_col(config.specialties_heading).alias("specialties"),
        list_col(config.therapy_heading).alias("therapy_types"))


def profile_address(features: DataFrame) -> DataFrame:
    return profile_pages(features).select("page_id", address_col().alias("address"))


def profile_state_zip(features: DataFrame) -> DataFrame:
    state, zipcode = state_zip_cols()
    return profile_pages(features).select("page_id", state.alias("state"),
                                          zipcode.alias("zipcode"))


def website_key(features: DataFrame, markers: PageMarkers = PageMarkers(),
                config: CrawlConfig = CrawlConfig()) -> DataFrame:
    site_id, redirect = website_key_cols(markers, config)
    return profile_pages(features).select("page_id", site_id.alias("site_id"),
                                          redirect.alias("redirect_url"))


def profile_pages_extract(features: DataFrame, markers: PageMarkers = PageMarkers(),
                          config: CrawlConfig = CrawlConfig(),
                          only_profiles: bool = True) -> DataFrame:
    """Every profile-page field at once, one row per profile page.

    With ``only_profiles=False`` the fields are taken from any page, as the
    crawl does for every page a listing links to.
    """
    state, zipcode = state_zip_cols()
    site_id, redirect = website_key_cols(markers, config)
    pages = profile_pages(features) if only_profiles else features
    return pages.select(
        "page_id", F.col("url").alias("source_url"), name_col().alias("name"),
        phone_col().alias("phone"), description_col().alias("self_description"),
        list_col(config.specialties_heading).alias("specialties"),
        list_col(config.therapy_heading).alias("therapy_types"),
        address_col().alias("address"), state.alias("state"), zipcode.alias("zipcode"),
        site_id.alias("site_id"), redirect.alias("redirect_url"))


# ----- site and about pages -------------------------------------------------

def body_text_col() -> Column:
    return F.lower(F.array_join("body_nodes", " "))


def body_email_col(text: Column) -> Column:
    return first_email(text)


def social_col() -> Column:
    matches = F.transform(_with_href(F.col("anchors")),
                          lambda a: F.regexp_extract_all(a["href"], F.lit(SOCIAL_PATTERN), 0))
    return F.array_distinct(F.flatten(matches))


def keyword_tags_col(text: Column, terms: Column) -> Column:
    """Terms whose lower-cased form occurs in ``text``, in list order; null if none.

    ``text`` and ``terms`` should be plain columns, so that neither is built
    again for every term.
    """
    hits = F.transform(F.filter(terms, lambda t: text.contains(t["lower"])), lambda t: t["term"])
    return F.when(text.isNotNull() & (F.size(hits) > 0), hits)


def about_link_col(terms: Column) -> Column:
    """First anchor with an href whose text (ASCII case folded) or raw href
    holds a term; its absolute URL, or null if that href is ''."""
    def matches(a):
        return F.exists(terms, lambda t: F.coalesce(a["low"].contains(t["ascii"]), F.lit(False))
                        | F.coalesce(a["href"].contains(t["term"]), F.lit(False)))
    # Each anchor's text is case-folded once, not once per term.
    folded = F.transform(_with_href(F.col("anchors")), lambda a: F.struct(
        a["href"].alias("href"), a["abs_url"].alias("abs_url"),
        ascii_lower(a["text"]).alias("low")))
    first = _first(F.filter(folded, matches))
    return F.when(first["href"] != "", first["abs_url"])


def about_text_col() -> Column:
    return stripped_join("p_nodes", " ")


def body_text(features: DataFrame) -> DataFrame:
    return features.select("page_id", body_text_col().alias("body_text"))


def body_email(features: DataFrame) -> DataFrame:
    return features.select("page_id", body_email_col(body_text_col()).alias("email"))


def jsonld_contacts(features: DataFrame) -> DataFrame:
    return features.select("page_id", F.col("ld_emails").alias("emails"),
                           F.col("ld_phones").alias("phones"),
                           F.col("ld_same_as").alias("same_as"))


def social_links(features: DataFrame) -> DataFrame:
    return features.select("page_id", social_col().alias("social_links"))


def keyword_tags(features: DataFrame, terms: Column) -> DataFrame:
    text = features.select("page_id", body_text_col().alias("_text"), terms.alias("_terms"))
    return text.select("page_id", keyword_tags_col(F.col("_text"), F.col("_terms")).alias("tags"))


def about_link(features: DataFrame, terms: Column) -> DataFrame:
    anchors = features.select("page_id", "anchors", terms.alias("_terms"))
    return anchors.select("page_id", about_link_col(F.col("_terms")).alias("about_url"))


def about_text(features: DataFrame) -> DataFrame:
    return features.select("page_id", about_text_col().alias("about_text"))


def site_pages(features: DataFrame, config: CrawlConfig = CrawlConfig()) -> DataFrame:
    """Pages fetched through a website redirect URL."""
    pattern = ("^" + re.escape(config.redirect_prefix) + "[0-9]+"
               + re.escape(config.redirect_suffix) + "$")
    # The prefix test is cheap and can be pushed into a Parquet scan.
    url = F.col("request_url")
    return features.where(url.startswith(config.redirect_prefix) & url.rlike(pattern))


def site_pages_extract(features: DataFrame, tag_terms: Column, about_terms: Column,
                       config: CrawlConfig = CrawlConfig()) -> DataFrame:
    """Contact, tag and about-link fields of each provider site page.

    JSON-LD is read only when the body text holds no email.
    """
    text = body_text_col()
    base = site_pages(features, config).select(
        "page_id", "url", "anchors", "ld_emails", "ld_phones", "ld_same_as",
        text.alias("_text"), tag_terms.alias("_tag_terms"), about_terms.alias("_about_terms"))
    with_email = base.withColumn("body_email", body_email_col(F.col("_text")))
    use_ld = F.col("body_email").isNull()
    return with_email.select(
        "page_id", F.col("url").alias("website_link"), "body_email",
        F.when(use_ld, _first(F.col("ld_emails"))).alias("jsonld_email"),
        F.when(use_ld, _first(F.col("ld_phones"))).alias("jsonld_phone"),
        F.when(use_ld, F.col("ld_same_as")).alias("same_as"),
        social_col().alias("anchor_social"),
        keyword_tags_col(F.col("_text"), F.col("_tag_terms")).alias("tags"),
        about_link_col(F.col("_about_terms")).alias("about_url"))
