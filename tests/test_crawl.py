"""Following links as joins, over a small made-up crawl snapshot.

The snapshot below is invented for the test: a listing chain that loops back
to its first page, a profile linked twice, a failed profile, a site shared by
two profiles, a site whose contacts come only from JSON-LD, a malformed
JSON-LD block and an about page.
"""

from __future__ import annotations

import datetime as dt

import pytest

from dirforge.plans import queries as Q

BASE = "https://finder.directory.example/therapists/"
REDIRECT = "https://out.finder.directory.example/profile/{}/website-redirect"


def listing(rows, next_href=None):
    links = "".join(f'<div class="results-row"><a class="profile-title" href="{h}">x</a></div>'
                    for h in rows)
    nxt = (f'<a class="previous-next-btn" href="{next_href}" title="Next Page">&raquo;</a>'
           if next_href is not None else "")
    return (f'<html><body><div class="results">{links}</div>'
            f'<a class="profile-title" href="/therapists/featured/1">Featured</a>{nxt}</body></html>')


def profile(name, tel=None, site=None, statement="Kind words.", state_line=" Madison, WI 53703 "):
    tel_html = f'<a class="phone" href="tel:{tel}">Call</a>' if tel else ""
    site_html = (f'<a data-x="website-link" href="/profile/{site}/website?src=profile">Visit</a>'
                 if site else "")
    return (f'<html><body><h1 class="profile-title"> {name} <span>PhD</span></h1>{tel_html}'
            f'<div class="personal-statement-container"><p>{statement}<p>More.</div>'
            f'<h3>Top Specialties</h3><ul><li>Grief</li><li> </li><li>Anxiety</li></ul>'
            f'<h3>Types of Therapy</h3><ul><li>Play Therapy</li></ul>'
            f'<div class="address-tile"><p class="address-line">1 Main St</p>'
            f'<p class="address-line">{state_line}</p></div>{site_html}</body></html>')


SITE_ONE = ('<html><body><header><a href="/">Home</a><a href="/about-us">About Us</a></header>'
            '<main><p>We offer Anxiety care and DBT.</p><p>Contact: One@One.Example today</p></main>'
            '<a href="https://www.facebook.com/one">fb</a>'
            '<a href="https://twitter.com/one?x=1">tw</a></body></html>')
SITE_TWO = ('<html><head><script type="application/ld+json">{"@graph": [{"@type": "X"}, '
            '{"email": ["a@two.example", "b@two.example"], "telephone": "555-0102", '
            '"sameAs": "https://example.social/two"}, "x"]}</script></head>'
            '<body><p>Grief support.</p><a href="https://www.linkedin.com/in/two">in</a></body></html>')
SITE_BAD_LD = ('<html><head><script type="application/ld+json">[{"email": "z@z.example"}]</script>'
               '</head><body><p>No mail.</p></body></html>')
ABOUT_ONE = '<html><body><p> Founded 2011. </p><p>  </p><div><p>Independent &amp; local.</body></html>'

PAGES = [
    # (request_url, final url, status, html)
    (BASE + "test-county", None, 200, listing(["/therapists/p1/1", "/therapists/p1/1#reviews",
                                               "/therapists/p2/2", "/therapists/p3/3"],
                                              "?page=2")),
    (BASE + "test-county?page=2", None, 200, listing(["/therapists/p4/4", "/therapists/p5/5"],
                                                     BASE + "test-county#top")),
    (BASE + "p1/1", None, 200, profile("Dr. One", tel="+1-608-555-0101", site=101)),
    (BASE + "p2/2", None, 200, profile("Dr. Two", site=102)),
    (BASE + "p3/3", None, 404, "<html><body>gone</body></html>"),
    (BASE + "p4/4", None, 200, profile("Dr. Four", tel="555", site=104)),
    (BASE + "p5/5", None, 200, profile("Dr. Five", site=101, state_line="Madison WI 5370")),
    (REDIRECT.format(101), "https://www.one.example/", 200, SITE_ONE),
    (REDIRECT.format(102), "https://two.example/", 200, SITE_TWO),
    (REDIRECT.format(104), "https://four.example/", 200, SITE_BAD_LD),
    ("https://www.one.example/about-us", None, 200, ABOUT_ONE),
    (BASE + "unlinked/9", None, 200, profile("Dr. Nine")),
]
VOCAB = [("tag", 0, "Anxiety"), ("tag", 1, "DBT"), ("tag", 2, "grief"), ("tag", 3, "add"),
         ("about", 0, "about"), ("about", 1, "About")]


@pytest.fixture(scope="module")
def crawl_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("crawl"))
    t0 = dt.datetime(2026, 1, 1)
    rows = [(i + 1, req, url or req, status, None, t0 + dt.timedelta(minutes=i), html)
            for i, (req, url, status, html) in enumerate(PAGES)]
    # A later failed refetch of p2 does not hide its earlier good fetch.
    rows.append((100, BASE + "p2/2", BASE + "p2/2", 503, None, t0 + dt.timedelta(days=1), None))
    spark.createDataFrame(rows, "page_id long, request_url string, url string, status int, "
                                "content_type string, fetched_at timestamp, html string") \
        .write.parquet(f"{folder}/snapshot.parquet")
    spark.createDataFrame([("Test County",), ("  Nowhere",)], "seed string") \
        .write.parquet(f"{folder}/seeds.parquet")
    spark.createDataFrame(VOCAB, "list string, pos int, term string") \
        .write.parquet(f"{folder}/vocabulary.parquet")
    return folder


def test_reachable_listings_stops_at_loop(spark, crawl_dir):
    got = sorted(tuple(r) for r in Q.reachable_listings(spark, crawl_dir).collect())
    assert got == [("Test County", 0, BASE + "test-county", 1),
                   ("Test County", 1, BASE + "test-county?page=2", 2)]


def test_join_profiles_distinct_and_fetched(spark, crawl_dir):
    got = sorted((r.page_id, r.source_url) for r in Q.join_profiles(spark, crawl_dir).collect())
    assert got == [(3, BASE + "p1/1"), (4, BASE + "p2/2"), (6, BASE + "p4/4"), (7, BASE + "p5/5")]


def test_join_sites_keeps_every_profile(spark, crawl_dir):
    got = {r.page_id: (r.site_page_id, r.website_link)
           for r in Q.join_sites(spark, crawl_dir).collect()}
    assert got[3] == (8, "https://www.one.example/")
    assert got[7] == (8, "https://www.one.example/")
    assert got[4] == (9, "https://two.example/")
    assert got[12] == (None, None)


def test_resolve_contacts_precedence(spark, crawl_dir):
    got = {r.page_id: (r.email, r.phone, r.social_links)
           for r in Q.resolve_contacts(spark, crawl_dir).collect()}
    assert got[3] == ("one@one.example", "+1-608-555-0101",
                      "https://www.facebook.com/one, https://twitter.com/one?x=1")
    assert got[4] == ("a@two.example", "555-0102", "https://example.social/two")
    assert got[6] == (None, "555", None)
    assert got[12] == (None, None, None)


def test_join_about_appends_paragraphs(spark, crawl_dir):
    got = {r.page_id: (r.about_page_id, r.self_description)
           for r in Q.join_about(spark, crawl_dir).collect()}
    assert got[3] == (11, "Kind words. More. Founded 2011. Independent & local.")
    assert got[4] == (None, "Kind words. More.")


def test_extract_providers(spark, crawl_dir):
    rows = {r.source_url: r for r in Q.extract_providers(spark, crawl_dir).collect()}
    assert sorted(rows) == [BASE + "p1/1", BASE + "p2/2", BASE + "p4/4", BASE + "p5/5"]
    one = rows[BASE + "p1/1"]
    assert one.name == "Dr. One"
    assert one.specialties == "Grief, Anxiety"
    assert one.therapy_types == "Play Therapy"
    assert one.address == "1 Main St, Madison, WI 53703"
    assert (one.state, one.zipcode, one.city) == ("WI", "53703", None)
    assert one.website_link == "https://www.one.example/"
    assert one.tags == ["Anxiety", "DBT"]
    five = rows[BASE + "p5/5"]
    assert (five.state, five.zipcode) == (None, None)
    assert five.email == "one@one.example"
    assert rows[BASE + "p2/2"].tags == ["grief"]


def test_failures_by_the_stage_that_requested_them(spark, crawl_dir, tmp_path):
    assert [tuple(r) for r in Q.crawl_failures_by_stage(spark, crawl_dir).collect()] == [("Test County", "profile", 2)]
    # The same crawl with later failures of a site, its about page, a listing and a page nobody links.
    more = [REDIRECT.format(101), "https://www.one.example/about-us", BASE + "test-county", BASE + "--nowhere",
            BASE + "unlinked/9"]
    snapshot = spark.read.parquet(f"{crawl_dir}/snapshot.parquet")
    late = [(200 + i, url, url, 500, None, dt.datetime(2026, 2, 1), None) for i, url in enumerate(more)]
    snapshot.unionByName(spark.createDataFrame(late, snapshot.schema)).write.parquet(f"{tmp_path}/snapshot.parquet")
    for table in ("seeds", "vocabulary"):
        spark.read.parquet(f"{crawl_dir}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    assert sorted(tuple(r) for r in Q.crawl_failures_by_stage(spark, str(tmp_path)).collect()) == [
        ("  Nowhere", "listing", 1), ("Test County", "about", 1), ("Test County", "listing", 1),
        ("Test County", "profile", 2), ("Test County", "site", 1)]


def test_frontier_lists_what_was_never_fetched(spark, crawl_dir):
    assert [tuple(r) for r in Q.crawl_frontier(spark, crawl_dir).collect()] == [(BASE + "--nowhere", "listing")]


def test_extract_then_clean_keeps_rows(spark, crawl_dir):
    from dirforge.operators.clean import clean_providers
    providers = Q.extract_providers(spark, crawl_dir)
    cleaned = clean_providers(providers)
    assert cleaned.count() == providers.count() == 4


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reachable_listings_matches_a_plain_walk(spark, data_root, folder):
    import os
    from dirforge.operators import extract as X
    from dirforge.plans import flows
    from dirforge.sources import pages
    base = os.path.join(data_root, folder)
    snapshot = Q._t(spark, base, "snapshot")
    latest = {r.url_key: r.page_id for r in pages.latest_fetches(snapshot).collect()}
    key_of = {r.url: r.k for r in spark.createDataFrame(
        [(u,) for u in {r.next_url for r in X.next_page_link(
            flows.shared_features(snapshot), Q.MARKERS).collect() if r.next_url}
         | {r.url for r in Q.seed_urls(spark, base).collect()}], "url string")
        .select("url", Q.CR.url_key("url").alias("k")).collect()}
    nxt = {r.page_id: r.next_url for r in X.next_page_link(
        flows.shared_features(snapshot), Q.MARKERS).collect()}
    want = []
    for seed in Q.seed_urls(spark, base).collect():
        url, depth, seen = seed.url, 0, set()
        while url is not None and key_of[url] in latest and key_of[url] not in seen:
            page = latest[key_of[url]]
            seen.add(key_of[url])
            want.append((seed.seed, depth, url, page))
            url, depth = nxt.get(page), depth + 1
    got = sorted(tuple(r) for r in Q.reachable_listings(spark, base).collect())
    assert got == sorted(want)
    assert len(want) > 0


def test_crawl_run_counts(spark, crawl_dir):
    got = {r.seed: tuple(r)[1:] for r in Q.crawl_run_counts(spark, crawl_dir).collect()}
    assert got == {
        "Test County": (BASE + "test-county", 2, 6, 4, 4, 2),
        "  Nowhere": (BASE + "--nowhere", 0, 0, 0, 0, 0),
    }


def _plain_url_key(url):
    base = url.split("#", 1)[0]
    if "?" not in base:
        return base
    path, query = base.split("?", 1)
    return path + "?" + "&".join(sorted(query.split("&")))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_crawl_run_counts_match_a_plain_count(spark, data_root, folder):
    import os
    from collections import defaultdict
    base = os.path.join(data_root, folder)
    latest = {r.url_key: r.page_id for r in Q.latest_fetches(spark, base).collect()}
    sites = {r.page_id: r.site_page_id for r in Q.join_sites(spark, base).collect()}
    abouts = {r.page_id: r.about_page_id for r in Q.join_about(spark, base).collect()}
    links = defaultdict(list)
    for r in Q.listing_links(spark, base).collect():
        links[r.page_id].append(r.profile_url)
    pages_of = defaultdict(set)
    for r in Q.reachable_listings(spark, base).collect():
        pages_of[r.seed].add(r.page_id)
    want = {}
    for s in Q.seed_urls(spark, base).collect():
        hrefs = [u for p in pages_of[s.seed] for u in links[p]]
        profiles = {latest[k] for k in {_plain_url_key(u) for u in hrefs} if k in latest}
        want[s.seed] = (s.url, len(pages_of[s.seed]), len(hrefs), len(profiles),
                        sum(sites.get(p) is not None for p in profiles),
                        sum(abouts.get(p) is not None for p in profiles))
    got = {r.seed: tuple(r)[1:] for r in Q.crawl_run_counts(spark, base).collect()}
    assert got == want
    assert sum(v[3] for v in want.values()) > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_site_and_about_joins_keep_each_profile_once(spark, data_root, folder):
    import os
    from collections import Counter
    base = os.path.join(data_root, folder)
    latest = {r.page_id for r in Q.latest_fetches(spark, base).collect()}
    profiles = {r.page_id for r in Q.profile_pages_extract(spark, base).collect()} & latest
    for job in (Q.join_sites, Q.resolve_contacts, Q.join_about):
        ids = Counter(r.page_id for r in job(spark, base).collect())
        assert set(ids) == profiles and set(ids.values()) <= {1}, job.__name__
    assert profiles


def test_site_fanout(spark, crawl_dir):
    got = {r.redirect_url: tuple(r)[1:] for r in Q.site_fanout(spark, crawl_dir).collect()}
    assert got == {REDIRECT.format(101): (8, "https://www.one.example/", 2),
                   REDIRECT.format(102): (9, "https://two.example/", 1),
                   REDIRECT.format(104): (10, "https://four.example/", 1)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_site_fanout_matches_a_plain_count(spark, data_root, folder):
    import os
    from collections import Counter
    base = os.path.join(data_root, folder)
    latest = {r.url_key: (r.page_id, r.url) for r in Q.latest_fetches(spark, base).collect()}
    latest_ids = {v[0] for v in latest.values()}
    counts = Counter(r.redirect_url for r in Q.website_key(spark, base).collect()
                     if r.page_id in latest_ids and r.redirect_url is not None)
    want = {k: (*latest.get(k, (None, None)), n) for k, n in counts.items()}
    got = {r.redirect_url: tuple(r)[1:] for r in Q.site_fanout(spark, base).collect()}
    assert got == want
    assert max(counts.values()) > 1
