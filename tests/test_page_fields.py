"""Page-level extraction jobs, one at a time, over a small made-up snapshot.

Every page below is invented for the test. Expected values are worked out by
hand from the extraction rules: direct text of the title only, the first
telephone link only, blank nodes dropped, HTML5 implied end tags, links
resolved against the page URL, JSON-LD values of mixed types.
"""

from __future__ import annotations

import datetime as dt

import pytest

from dirforge.plans import queries as Q

BASE = "https://finder.directory.example/therapists/"
REDIRECT = "https://out.finder.directory.example/profile/{}/website-redirect"

PROFILE_ONE = (
    '<html><head><title>t</title></head><body>'
    '<h1 class="main profile-title"><b>Dr</b> Elm &amp; Co <span>PhD</span> tail</h1>'
    '<h1 class="profile-title">Second</h1>'
    '<a href="tel:">Empty</a><a href="tel:555-0100">Later</a>'
    '<div class="personal-statement-container"><p>&nbsp;Kind words.&nbsp;</p><p>  </p>'
    '<span>Kind words.</span></div>'
    '<h3 class="x">Top Specialties</h3><ul><li>Grief<li>Anxiety <b>and</b> Panic</li>'
    '<li> </li></ul>'
    '<h3>Types of Therapy</h3><p>not a list</p><ul><li>CBT</li></ul>'
    '<p class="address-line">Outside 1</p>'
    '<div class="address-tile" data-v-abc><p class="address-line">1 Main St</p>'
    '<p class="address-line"> Madison, WI 53703 </p></div>'
    '<a data-x="website-link" href="/profile/42/website?src=1">Visit</a>'
    '</body></html>')
PROFILE_TWO = (
    '<html><body><h1 class="profile-title">  <span>Only span</span>  </h1>'
    '<a href="tel: +1 555 0100 ">Call</a><a href="tel:999">Other</a>'
    '<a data-x="website-link" href="">Visit</a></body></html>')
PROFILE_THREE = (
    '<html><body><h1 class="profile-title">Dr. Ash</h1><a href="TEL:123">Call</a>'
    '<div class="address-tile"><p class="address-line">Salem, OR 97301-1234</p></div>'
    '<a data-x="website-link" href="/profile/abc/website">Visit</a></body></html>')
LISTING_ONE = (
    '<html><body><div class="results-row"><a class="profile-title" href="/therapists/a/1#x">A</a>'
    '</div><div class="results-row other"><div><a class="x profile-title" href="b/2?q=1">B</a>'
    '</div></div><a class="profile-title" href="/featured">F</a>'
    '<a class="previous-next-btn" title="next page" href="?page=9">n</a>'
    '<a class="previous-next-btn" title="Go Next" href="?page=2">Next</a><a>no href</a>'
    '</body></html>')
LISTING_TWO = ('<html><body><a class="previous-next-btn" title="Next" href="">Next</a>'
               '</body></html>')
SITE_ONE = (
    '<html><head><style>p{}</style><script type="application/ld+json">'
    '{"@graph": [{"email": "ld@site.example", "telephone": ["555-1", "555-2"], '
    '"sameAs": "https://fb.example/x"}, "str", {"sameAs": ["https://a.example", 5, null]}]}'
    '</script><script type="application/ld+json">{"@graph": [{"email": "second@x.example"}]}'
    '</script></head><body><!-- hidden@comment.example --><p>Welcome to OUR Address Book.</p>'
    '<script>var s = "</p>";</script><a href="mailto:mail@only.example">Mail</a>'
    '<a href="/Team">Meet the team</a><a href="/x/ABOUT">About us</a>'
    '<a href="https://www.facebook.com/site page">fb</a></body></html>')
SITE_TWO = ('<html><body><p>Write to Front.Desk@Two.Example today<div>Block</div>'
            '<a href="#about">Our story</a></body></html>')

# (page_id, request_url, final url, status, html)
PAGES = [
    (1, BASE + "elm/1", BASE + "elm/1", 200, PROFILE_ONE),
    (2, BASE + "two/2", BASE + "two/2", 200, PROFILE_TWO),
    (3, BASE + "ash/3", BASE + "ash/3", 200, PROFILE_THREE),
    (4, BASE + "test?page=1", BASE + "test?page=1", 200, LISTING_ONE),
    (5, BASE + "test?page=2", BASE + "test?page=2", 200, LISTING_TWO),
    (6, REDIRECT.format(42), "https://site.example/home", 200, SITE_ONE),
    (7, REDIRECT.format(7), "https://two.example/", 200, SITE_TWO),
    (8, BASE + "gone/8", BASE + "gone/8", 404, PROFILE_ONE),
    (9, BASE + "empty/9", BASE + "empty/9", 200, None),
]
VOCAB = [("tag", 0, "Address"), ("tag", 1, "ADD"), ("tag", 2, "team"), ("tag", 3, "Zebra"),
         ("tag", 4, "add"), ("about", 0, "about")]


@pytest.fixture(scope="module")
def pages_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("pages"))
    t0 = dt.datetime(2026, 2, 1)
    rows = [(pid, req, url, status, "text/html", t0 + dt.timedelta(minutes=pid), html)
            for pid, req, url, status, html in PAGES]
    spark.createDataFrame(rows, "page_id long, request_url string, url string, status int, "
                                "content_type string, fetched_at timestamp, html string") \
        .write.parquet(f"{folder}/snapshot.parquet")
    spark.createDataFrame(VOCAB, "list string, pos int, term string") \
        .write.parquet(f"{folder}/vocabulary.parquet")
    return folder


def _by_page(df):
    return {r.page_id: tuple(r)[1:] for r in df.collect()}


def test_profile_identity(spark, pages_dir):
    assert _by_page(Q.profile_identity(spark, pages_dir)) == {
        1: (BASE + "elm/1", "Elm & Co"), 2: (BASE + "two/2", None), 3: (BASE + "ash/3", "Dr. Ash")}


def test_profile_phone_takes_only_the_first_tel_link(spark, pages_dir):
    assert _by_page(Q.profile_phone(spark, pages_dir)) == {
        1: (None,), 2: ("+1 555 0100",), 3: (None,)}


def test_profile_description(spark, pages_dir):
    assert _by_page(Q.profile_description(spark, pages_dir)) == {
        1: ("Kind words. Kind words.",), 2: (None,), 3: (None,)}


def test_profile_lists(spark, pages_dir):
    assert _by_page(Q.profile_lists(spark, pages_dir)) == {
        1: ("Grief, Anxiety, and, Panic", None), 2: (None, None), 3: (None, None)}


def test_profile_address_and_state_zip(spark, pages_dir):
    assert _by_page(Q.profile_address(spark, pages_dir)) == {
        1: ("1 Main St, Madison, WI 53703",), 2: (None,), 3: ("Salem, OR 97301-1234",)}
    assert _by_page(Q.profile_state_zip(spark, pages_dir)) == {
        1: ("WI", "53703"), 2: (None, None), 3: (None, None)}


def test_website_key(spark, pages_dir):
    assert _by_page(Q.website_key(spark, pages_dir)) == {
        1: ("42", REDIRECT.format(42)), 2: (None, None), 3: (None, None)}


def test_profile_pages_extract_equals_the_single_fields(spark, pages_dir):
    got = _by_page(Q.profile_pages_extract(spark, pages_dir))
    assert got[1] == (BASE + "elm/1", "Elm & Co", None, "Kind words. Kind words.",
                      "Grief, Anxiety, and, Panic", None, "1 Main St, Madison, WI 53703",
                      "WI", "53703", "42", REDIRECT.format(42))
    assert sorted(got) == [1, 2, 3]


def test_page_links(spark, pages_dir):
    got = sorted(tuple(r) for r in Q.page_links(spark, pages_dir).collect() if r.page_id == 4)
    assert got == [
        (4, 0, "/therapists/a/1#x", BASE + "a/1#x"),
        (4, 1, "b/2?q=1", BASE + "b/2?q=1"),
        (4, 2, "/featured", "https://finder.directory.example/featured"),
        (4, 3, "?page=9", BASE + "test?page=9"),
        (4, 4, "?page=2", BASE + "test?page=2"),
    ]


def test_listing_links_only_inside_result_rows(spark, pages_dir):
    got = sorted(tuple(r) for r in Q.listing_links(spark, pages_dir).collect())
    assert got == [(4, 0, BASE + "a/1#x"), (4, 1, BASE + "b/2?q=1")]


def test_next_page_link(spark, pages_dir):
    assert _by_page(Q.next_page_link(spark, pages_dir)) == {
        4: (BASE + "test?page=2",), 5: (None,)}


def test_body_text_email_and_tags(spark, pages_dir):
    text = _by_page(Q.body_text(spark, pages_dir))
    assert text[6] == ('welcome to our address book. var s = "</p>"; mail meet the team '
                       'about us fb',)
    assert text[7] == ("write to front.desk@two.example today block our story",)
    assert sorted(text) == [1, 2, 3, 4, 5, 6, 7]
    email = _by_page(Q.body_email(spark, pages_dir))
    assert email[6] == (None,)
    assert email[7] == ("front.desk@two.example",)
    tags = _by_page(Q.keyword_tags(spark, pages_dir))
    assert tags[6] == (["Address", "ADD", "team", "add"],)
    assert tags[5] == (None,)


def test_jsonld_contacts_first_block_only(spark, pages_dir):
    got = _by_page(Q.jsonld_contacts(spark, pages_dir))
    assert got[6] == (["ld@site.example"], ["555-1", "555-2"],
                      ["https://fb.example/x", "https://a.example"])
    assert got[7] == ([], [], [])


def test_social_links_stop_at_whitespace(spark, pages_dir):
    got = _by_page(Q.social_links(spark, pages_dir))
    assert got[6] == (["https://www.facebook.com/site"],)
    assert got[7] == ([],)


def test_about_link_and_text(spark, pages_dir):
    links = _by_page(Q.about_link(spark, pages_dir))
    assert links[6] == ("https://site.example/x/ABOUT",)
    assert links[7] == ("https://two.example/#about",)
    text = _by_page(Q.about_text(spark, pages_dir))
    assert text[6] == ("Welcome to OUR Address Book.",)
    assert text[7] == ("Write to Front.Desk@Two.Example today",)
    assert text[5] == (None,)


def test_site_pages_extract(spark, pages_dir):
    got = {r.page_id: r for r in Q.site_pages_extract(spark, pages_dir).collect()}
    assert sorted(got) == [6, 7]
    one = got[6]
    assert (one.website_link, one.body_email, one.jsonld_email, one.jsonld_phone) == \
        ("https://site.example/home", None, "ld@site.example", "555-1")
    assert one.same_as == ["https://fb.example/x", "https://a.example"]
    assert one.anchor_social == ["https://www.facebook.com/site"]
    assert one.about_url == "https://site.example/x/ABOUT"
    two = got[7]
    assert (two.body_email, two.jsonld_email, two.jsonld_phone) == \
        ("front.desk@two.example", None, None)
    assert two.about_url == "https://two.example/#about"


def test_failed_and_empty_fetches_are_not_parsed(spark, pages_dir):
    ids = {r.page_id for r in Q.page_features(spark, pages_dir).collect()}
    assert ids == {1, 2, 3, 4, 5, 6, 7}
