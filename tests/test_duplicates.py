"""Duplicates in the master list and trusted contacts, against plain Python.

Made-up rows stand for cases that the tables may lack.
"""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from dirforge.config import FEED_FIELDS
from dirforge.operators.consolidate import feed_first_rows
from dirforge.operators.duplicates import master_duplicates
from dirforge.operators.groups import linked_groups
from dirforge.operators.trust import trusted_contacts

ORDER = ["source_rank", "row_pos"]
SCHEMA = "source string, source_rank int, row_pos long, " + ", ".join(f"{f} string" for f in FEED_FIELDS)


def _feed(spark, rows):
    """Feed rows from dicts; a row's position is its place in the list."""
    blank = dict.fromkeys(["source", "source_rank", "row_pos", *FEED_FIELDS])
    return spark.createDataFrame([tuple((blank | {"source": "s", "source_rank": 0, "row_pos": i} | r).values())
                                  for i, r in enumerate(rows)], SCHEMA)


def _groups_by_hand(members):
    by_key, group = defaultdict(list), {}
    for i, key in members:
        by_key[key].append(i)
    owners = [ids for ids in by_key.values() if len(set(ids)) > 1]
    for ids in owners:
        group.update((i, i) for i in ids)
    changed = True
    while changed:
        changed = False
        for ids in owners:
            low = min(group[i] for i in ids)
            for i in ids:
                changed |= group[i] != low
                group[i] = low
    return group


def test_linked_groups(spark):
    chain = [(i, f"c{min(i, j)}") for i in range(0, 90, 3) for j in (i, i - 3)]
    star = [(i, "hot") for i in range(10_000, 15_000)]
    pairs = [(20_000 + (i * 7919) % 997, f"p{i % 431}") for i in range(900)]
    members = [*chain, *star, *star[:50], *pairs, (1, "alone"), (1, "alone")]
    df = spark.createDataFrame(members, "id long, key string").repartition(7)
    got = linked_groups(df).collect()
    assert {r.id: r.group for r in got} == _groups_by_hand(members)
    assert len(got) == len({r.id for r in got})
    assert linked_groups(df.where("false")).collect() == []


def test_master_duplicates_carry_on_and_ignore_row_order(spark):
    shared = [{"name": "Big Chain", "phone": "555 010 0000", "website": f"chain.example/{i}"} for i in range(3000)]
    rows = [{"name": "Ann", "phone": "1 555 010 0001", "website": "a.example"},
            {"title": " ANN ", "phone_number": "(555) 010-0001", "email": "Mail: a@x.example", "website": "b.example"},
            {"name": "ann", "email": "a@x.example", "website": "c.example"},
            {"name": "Ann", "email": "", "phone": "010-0001"}, {"name": "Ánn", "phone": "555 010 0001"},
            {"name": "Bob", "phone": "555 010 0001"}, {"phone": "555 010 0001"}, *shared]
    raw = _feed(spark, rows)
    got = {r.row_pos: r.group_id for r in master_duplicates(raw, ORDER).collect()}
    assert got == {0: 0, 1: 0, 2: 0} | {7 + i: 7 for i in range(3000)}
    again = master_duplicates(raw.repartition(5, "website"), ORDER).collect()
    assert {r.row_pos: r.group_id for r in again} == got


def test_trusted_contacts_find_planted_values(spark):
    # Made-up phones: two careful sources are right, three careless ones mostly
    # repeat an old number, and the careless ones load first.
    rows, right = [], {}
    for i in range(300):
        name, true, old = f"Provider {i}", f"555 111 {i:04}", f"555 999 {i:04}"
        right[name] = true
        for rank, source in enumerate(["old1", "old2", "good1", "good2", "good3"]):
            wrong = source.startswith("old") and i % 3 or source == "good3" and i % 4 == 0
            if not (source == "good1" and i % 5 == 0):
                rows.append({"source": source, "source_rank": rank, "name": name, "phone": old if wrong else true})
    raw = _feed(spark, rows)
    contacts, weights = trusted_contacts(raw, ORDER)
    names = {r.row_pos: r.name for r in feed_first_rows(raw, ORDER).collect()}
    digits = lambda phone: "".join(filter(str.isdigit, phone))
    trusted = sum(digits(r.phone) == digits(right[names[r.row_pos]]) for r in contacts.collect())
    kept_first = sum(r.phone == right[r.name] for r in feed_first_rows(raw, ORDER).collect())
    assert trusted >= 250 > 2 * kept_first
    assert weights["good2"] > weights["old1"]


def test_no_feed_rows(spark):
    none = _feed(spark, []).where(F.lit(False))
    assert master_duplicates(none, ORDER).collect() == []
    contacts, weights = trusted_contacts(none, ORDER)
    assert contacts.collect() == [] and weights == {}
