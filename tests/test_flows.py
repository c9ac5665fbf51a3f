"""End-to-end flows against plain-Python consolidation of the same rows."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pytest

from dirforge.operators.clean import clean_providers
from dirforge.plans import flows
from dirforge.plans import queries as Q

NAME = ["name", "clinic_name", "title"]
PHONE = ["phone", "detailed_phone", "phone_number"]
WEBSITE = ["website", "website_link"]
ADDRESS = ["address", "detailed_address"]


def _first(row, names):
    for n in names:
        if row.get(n) is not None:
            return row[n]
    return None


def _site_key(site):
    if site is None or site == "#":
        return None
    return re.sub(r"^(https?://)?(www\.)?", "", site.lower()).strip("/")


def _master_row(row):
    phone = _first(row, PHONE)
    return (_first(row, NAME).strip(), _first(row, ADDRESS), row.get("city"), row.get("country"),
            None if phone is None else re.sub(r"\D", "", phone), row.get("email"),
            _first(row, WEBSITE), row.get("source_url"))


def _keep_first(rows, order):
    """The first row per (stripped name, site key) in ``order``; nameless rows dropped."""
    kept = {}
    for row in sorted(rows, key=order):
        name = _first(row, NAME)
        if name is None:
            continue
        key = (name.strip(), _site_key(_first(row, WEBSITE)))
        if key not in kept:
            kept[key] = _master_row(row)
    return Counter(kept.values())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_crawl_to_master_keeps_feeds_before_crawl_records(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    tags, about = Q._terms(spark, base, "tag"), Q._terms(spark, base, "about")
    crawled = clean_providers(flows.extract_provider_rows(
        Q._t(spark, base, "seeds"), Q._t(spark, base, "snapshot"), tags, about,
        Q.CONFIG, Q.MARKERS))
    rows = [dict(r.asDict(), _order=(0, r.source_rank, r.row_pos))
            for r in Q._t(spark, base, "feed_records").collect()]
    crawl_rows = [dict(r.asDict(), _order=(1, 0, r.page_id)) for r in crawled.collect()]
    assert crawl_rows
    want = _keep_first(rows + crawl_rows, lambda r: r["_order"])
    got = Counter(tuple(r) for r in Q.crawl_to_master(spark, base).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_records_master_keeps_an_earliest_record_per_key(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    cleaned = [r.asDict() for r in clean_providers(Q._t(spark, base, "provider_records")).collect()]
    groups = defaultdict(list)
    for row in cleaned:
        if row["name"] is not None:
            groups[(row["name"].strip(), _site_key(row["website_link"]))].append(row)
    got = Q.clean_records_master(spark, base).collect()
    assert len(got) == len(groups)
    for r in got:
        rows = groups[(r.name, _site_key(r.website))]
        earliest = min(x["emitted_at"] for x in rows)
        assert tuple(r) in {_master_row(x) for x in rows if x["emitted_at"] == earliest}
