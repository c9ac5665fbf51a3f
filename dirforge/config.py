"""Parameters of the directory: hosts, URL templates, page markers, field lists."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class CrawlConfig:
    """Where listing pages start and how a profile's site is reached."""

    # Listing start pages are this base plus the seed, lower-cased, spaces as '-'.
    listing_base: str = "https://finder.directory.example/therapists/"
    # A provider site is fetched through this redirect URL; {id} is the site id.
    redirect_template: str = "https://out.finder.directory.example/profile/{id}/website-redirect"
    # Headings that introduce the two profile lists.
    specialties_heading: str = "Top Specialties"
    therapy_heading: str = "Types of Therapy"

    @property
    def redirect_prefix(self) -> str:
        return self.redirect_template.split("{id}")[0]

    @property
    def redirect_suffix(self) -> str:
        return self.redirect_template.split("{id}")[1]


@dataclass(frozen=True)
class PageMarkers:
    """Class names and attribute values that locate fields in a page."""

    results_row: str = "results-row"
    profile_title: str = "profile-title"
    next_button: str = "previous-next-btn"
    next_title: str = "Next"
    statement: str = "personal-statement-container"
    address_tile: str = "address-tile"
    address_line: str = "address-line"
    website_data_x: str = "website-link"


# Fields of an assembled provider record and how their candidates reduce.
SINGLE_FIELDS = ["name", "phone", "email", "city", "state", "zipcode",
                 "source_url", "website_link"]
# Single-valued fields whose candidates are stripped before the first is taken.
STRIPPED_SINGLE_FIELDS = ["name", "phone", "email", "city", "state", "zipcode"]
MULTI_FIELDS = ["specialties", "therapy_types", "address", "social_links",
                "self_description"]
# Multi-valued fields whose candidates are stripped; social links are not.
STRIPPED_MULTI_FIELDS = ["specialties", "therapy_types", "address", "self_description"]
MULTI_SEPARATORS = {"specialties": ", ", "therapy_types": ", ", "address": ", ",
                    "social_links": ", ", "self_description": " "}

# Column order of the provider record.
PROVIDER_FIELDS = ["name", "source_url", "phone", "email", "website_link",
                   "specialties", "therapy_types", "address", "city", "state",
                   "zipcode", "social_links", "self_description", "tags"]

# Column order of the spreadsheet export (city is not exported).
EXPORT_FIELDS = ["name", "phone", "email", "website_link", "address", "state",
                 "zipcode", "specialties", "therapy_types", "self_description",
                 "tags", "social_links", "source_url"]

# Raw feed alias fields, in the order the feeds carry them.
FEED_FIELDS = ["name", "clinic_name", "title", "phone", "detailed_phone",
               "phone_number", "website", "website_link", "address",
               "detailed_address", "city", "country", "email", "source_url"]

# Alias groups: the first non-null member gives the standard field.
NAME_ALIASES = ["name", "clinic_name", "title"]
PHONE_ALIASES = ["phone", "detailed_phone", "phone_number"]
WEBSITE_ALIASES = ["website", "website_link"]
ADDRESS_ALIASES = ["address", "detailed_address"]

# Column order of the master list.
MASTER_FIELDS = ["name", "address", "city", "country", "phone", "email",
                 "website", "source_url"]
