"""Reports over repeated crawls, on hand-worked records made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from dirforge.operators.history import provider_history, providers_by_state_and_tag

DAYS = [dt.datetime(2026, 1, day) for day in range(1, 6)]
SCHEMA = ("name string, source_url string, phone string, email string, website_link string, specialties string, "
          "therapy_types string, address string, city string, state string, zipcode string, social_links string, "
          "self_description string, tags array<string>, emitted_at timestamp")


def record(url, day, phone=None, state=None, tags=None):
    return ("N", url, phone, None, None, None, None, None, "X", state, None, None, None, tags, DAYS[day])


@pytest.fixture(scope="module")
def records(spark):
    rows = [
        record("https://h/a", 0, "6085550101", "WI", ["old"]),
        record("https://h/a#x", 1, "(608) 555-0101", "WI"),           # the same once cleaned
        record("https://h/a", 2, "6085550102", "WI"),
        record("https://h/a", 2, None, "WI"),                          # same time, lesser value
        record("https://h/a", 3, "6085550101", "WI", ["grief", "b, c"]),  # an old value returns
        record("https://h/b", 4, None, "", None),
        record("https://h/c", 1, None, "WI", ["grief"]),
    ]
    return spark.createDataFrame(rows + rows[:4], SCHEMA)


def test_versions_follow_each_other(records):
    got = sorted(((r.url_key, r.valid_from, r.valid_to, r.phone) for r in provider_history(records).collect()),
                 key=lambda r: r[:2])
    first, second = "(608) 555-0101", "(608) 555-0102"
    assert got == [
        ("https://h/a", DAYS[0], DAYS[2], first), ("https://h/a", DAYS[2], DAYS[3], second),
        ("https://h/a", DAYS[3], None, first), ("https://h/b", DAYS[4], None, None), ("https://h/c", DAYS[1], None, None)]


def test_newest_records_are_counted_by_state_and_tag(records):
    assert {(r.state, r.tag): r.n for r in providers_by_state_and_tag(records).collect()} == {
        ("WI", None): 2, ("WI", "grief"): 2, ("WI", "b"): 1, ("WI", "c"): 1, (None, None): 1}
