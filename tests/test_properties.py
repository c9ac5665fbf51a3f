"""Property tests: idempotent rules, row-preserving flows, order-free dedupe."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dirforge.functions import clean as C
from dirforge.operators import consolidate as CO

SETTINGS = dict(max_examples=8, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])
text = st.text(alphabet=st.sampled_from(list("0123456789٣ ().-+,xAb\t @")), max_size=30)


@settings(**SETTINGS)
@given(st.lists(st.one_of(st.none(), text), min_size=1, max_size=40))
def test_format_phone_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(C.format_phone("v").alias("v"))
    twice = once.select(C.format_phone("v").alias("v"))
    assert once.collect() == twice.collect()


def _canonical_tags_by_hand(tags):
    if tags is None:
        return None
    kept = {t.strip() for t in tags if t is not None} - {""}
    return ", ".join(sorted(kept))


@settings(**SETTINGS)
@given(st.lists(st.one_of(st.none(), st.lists(st.one_of(st.none(), text), max_size=5)),
                min_size=1, max_size=30),
       st.randoms(use_true_random=False))
def test_canonical_tags_ignores_order_and_repeats(spark, values, rnd):
    # A list element is taken whole, so the law is about the list, not about
    # feeding the joined string back in: shuffling and repeating elements must
    # not change the result, which must equal a by-hand computation.
    shuffled = []
    for v in values:
        if v is None:
            shuffled.append(None)
        else:
            w = v + [rnd.choice(v)] if v else []
            rnd.shuffle(w)
            shuffled.append(w)
    df = spark.createDataFrame(list(zip(values, shuffled)), "v array<string>, w array<string>")
    got = df.select(C.canonical_tags("v", df.schema["v"].dataType).alias("v"),
                    C.canonical_tags("w", df.schema["w"].dataType).alias("w")).collect()
    for (v, _), row in zip(zip(values, shuffled), got):
        assert row.v == row.w == _canonical_tags_by_hand(v)


@settings(**SETTINGS)
@given(st.lists(st.tuples(st.sampled_from(["A", " A", "B", None]),
                          st.sampled_from(["www.x.com", "x.com/", "#", None, "y.org"]),
                          st.integers(0, 5)), min_size=1, max_size=40),
       st.integers(1, 7))
def test_dedupe_ignores_partitioning(spark, rows, parts):
    data = [(name, site, rank, pos, f"v{pos}") for pos, (name, site, rank) in enumerate(rows)]
    df = spark.createDataFrame(data, "name string, website string, source_rank int, "
                                     "row_pos long, email string")
    keys = [F.col("name"), C.url_dedupe_key("website")]
    a = CO.dedupe_keep_first(df, keys, ["source_rank", "row_pos"])
    b = CO.dedupe_keep_first(df.repartition(parts), keys, ["source_rank", "row_pos"])
    assert Counter(a.collect()) == Counter(b.collect())
    # Brute force: the first row per key in (source_rank, row_pos) order.
    first = {}
    for row in sorted(data, key=lambda r: (r[2], r[3])):
        site = row[1]
        key = (row[0], None if site is None or site == "#" else
               site.lower().removeprefix("https://").removeprefix("http://")
               .removeprefix("www.").strip("/"))
        first.setdefault(key, row)
    assert Counter(tuple(r) for r in a.collect()) == Counter(first.values())
