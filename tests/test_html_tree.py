"""The page parser on pathological markup: deep nesting stays linear in time."""

from __future__ import annotations

import time
from dataclasses import asdict

from dirforge.config import PageMarkers
from dirforge.operators.html_tree import page_features

MARKERS = asdict(PageMarkers())


def test_deep_nesting_parses_in_linear_time():
    # Made-up junk pages: tens of thousands of unclosed or nested elements.
    n = 40000
    pages = [
        "<div>" * n + '<h1 class="profile-title">Deep</h1>' + "</div>" * n,
        "<div><p>t" * n + '<a href="/x">end</a>',
        "<ul><li>x" * n,
        '<a href="/a"><div>y' * n,
    ]
    start = time.perf_counter()
    results = [page_features(p, "https://h.example/", MARKERS) for p in pages]
    assert time.perf_counter() - start < 60
    assert results[0]["name_nodes"][0].strip() == "Deep"
    assert results[1]["anchors"][-1]["abs_url"] == "https://h.example/x"
    # The link text lies inside the last unclosed paragraph too.
    assert len(results[1]["p_nodes"]) == n + 1
    assert len(results[2]["body_nodes"]) == n
    assert len(results[3]["anchors"]) >= n


def test_unclosed_items_and_paragraphs_follow_html_rules():
    page = ('<body><h3>Top Specialties</h3><ul><li>A<li>B<div><li>C</div></ul>'
            '<p>one<div>two</div><p>three</body>')
    got = page_features(page, "https://h.example/", MARKERS)
    assert got["lists"] == [{"heading": "Top Specialties", "nodes": ["A", "B", "C"]}]
    assert got["p_nodes"] == ["one", "three"]


def _of(page, url="https://h.example/p?q#f"):
    return page_features(page, url, MARKERS)


def test_a_tag_that_never_ends_is_dropped_in_linear_time():
    # Made-up broken tails of a few hundred kilobytes.
    tails = ["<a " * 100_000, '<a href="' + "x <b " * 60_000, "</div " * 50_000, "<!-- " * 60_000, '<p a="' + "> <b " * 40_000]
    start = time.perf_counter()
    for tail in tails:
        got = _of("<p>one &amp; two</p>end &lt;" + tail)
        assert (got["p_nodes"], got["body_nodes"], got["anchors"]) == (["one & two"], ["one & two", "end <"], [])
    script = _of("<p>one</p><script>x</scr" + "</script " * 40_000)
    assert script["p_nodes"] == ["one"] and script["body_nodes"][-1].startswith("x</scr")
    assert time.perf_counter() - start < 5


def test_text_without_a_tag_after_it_stays():
    assert _of("1 < 2 & 3")["body_nodes"] == ["1 < 2 & 3"]
    assert _of("<p>a</p>b <3 c")["body_nodes"] == ["a", "b <3 c"]


def test_an_empty_link_leads_to_its_page_without_the_fragment():
    links = _of('<a href="">a</a><a href=" ">b</a><a href="#x">c</a><a>d</a>')["anchors"]
    assert [a["abs_url"] for a in links] == ["https://h.example/p?q"] * 2 + ["https://h.example/p?q#x", None]


def test_unclosed_styles_go_on_in_later_blocks():
    title = '<h1 class="profile-title">'
    assert _of(f"{title}Name</h1>")["name_nodes"] == ["Name"]
    assert _of(f"<p><b>x</b></p>{title}Name</h1>")["name_nodes"] == ["Name"]
    assert _of(f"<p><b>x</p>{title}Name</h1>")["name_nodes"] == []
    assert _of(f"<p><b>x</p></b>{title}Name</h1>")["name_nodes"] == ["Name"]
    start = time.perf_counter()
    _of("<p><b><i>x</p>" * 20_000)
    assert time.perf_counter() - start < 10
