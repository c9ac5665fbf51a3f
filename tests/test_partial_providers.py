"""Profiles without their website's data, against a plain walk over the fetch log."""

from __future__ import annotations

import pytest

from dirforge.operators.crawl import partial_providers
from dirforge.plans import queries as Q


def test_reasons_on_made_up_fetches(spark):
    profiles = spark.createDataFrame(
        [(1, "u1", "Ann", "http://r/1?b&a", None), (2, "u2", None, "http://r/1?a&b", None), (3, "u3", "Bo", "http://r/3", None),
         (4, "u4", "Cy", "http://r/4", None), (5, "u5", "Di", None, None), (6, "u6", "Ed", "http://r/1?a&b", 9)],
        "page_id long, source_url string, name string, redirect_url string, site_page_id long")
    attempts = spark.createDataFrame(
        [(1, "http://r/1?a&b#x", 5, 404, None), (2, "http://r/1?b&a", 7, None, "timeout"), (3, "http://r/1?a&b", 7, 503, None),
         (4, "http://r/1?a&b", 9, 200, None), (5, "http://r/4", 1, None, "no route"), (6, "http://r/4", 1, None, None)],
        "attempt_id long, request_url string, sent_at long, status int, error string")
    assert sorted(map(tuple, partial_providers(profiles, attempts).collect())) == [
        (1, "u1", "Ann", "http://r/1?b&a", 3, "HTTP 503"), (2, "u2", "Unknown", "http://r/1?a&b", 3, "HTTP 503"),
        (3, "u3", "Bo", "http://r/3", 0, None), (4, "u4", "Cy", "http://r/4", 2, None)]


@pytest.mark.parametrize("folder", ["odd"])
def test_every_profile_without_its_site_is_listed(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    redirects = {r.page_id: r.redirect_url for r in Q.website_key(spark, base).collect()}
    lacking = {r.page_id for r in Q.join_sites(spark, base).collect() if r.site_page_id is None and redirects.get(r.page_id)}
    log = spark.read.parquet(f"{base}/fetch_log.parquet").collect()
    rows = Q.partial_providers(spark, base).collect()
    assert {r.page_id for r in rows} == lacking and len(rows) == len(lacking)
    for r in rows:
        failed = [a for a in log if a.request_url.split("#")[0] == r.request_url and not (a.status and 200 <= a.status <= 299)]
        last = max(failed, key=lambda a: (a.sent_at, a.attempt_id), default=None)
        reason = last and (last.error if last.error is not None else last.status and f"HTTP {last.status}")
        assert (r.failures, r.reason) == (len(failed), reason)
