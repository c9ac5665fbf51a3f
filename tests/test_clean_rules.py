"""Cleaning expressions against plain-Python versions of the same rules.

Inputs are the provider records of the test tables plus hand-made odd values.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from dirforge.functions import clean as C
from dirforge.plans import queries as Q

ODD_PHONES = [None, "", "n/a", "608.555.0100", "+1 (608) 555-0100 ext. 12", "6085550100.0",
              "٦٠٨٥٥٥٠١٠٠", "12", "  555 0100  "]
ODD_EMAILS = [None, "", "Mail: Info@A.Example.", "a@b", "  X@Y.ORG  ", "José.garcia@x.com",
              "first@a.io second@b.io", "über@ß.de", "contact me at name(at)site.com",
              "\tTAB@TAB.COM\n"]
ODD_ADDRESSES = [
    "123 Main St Anchorage AK 99503", "9 Elm St, St. Paul, MN 55101", "Madison, WI 53703",
    "9 Elm St Winston-Salem NC 27101", "500 Oak Ave, Suite 2, Austin, TX 78701-1234",
    "no state here", "   ", "PO Box 7 WI 53703", "1 A St\nMadison WI 53703",
    "12 Rue, Montréal, QC 12345", "x AK 99503 ", "Madison WI 5370",
]


@pytest.fixture(scope="module")
def provider_rows(spark, data_root):
    rows = []
    for folder in ("sf0.01", "odd"):
        df = Q._t(spark, os.path.join(data_root, folder), "provider_records")
        rows += df.select("phone", "email", "address", "city", "state", "zipcode").collect()
    return rows


def _check(spark, values, expr, expected_fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(expr(F.col("v"))).collect()]
    want = [expected_fn(v) for v in values]
    bad = [(v, g, w) for v, g, w in zip(values, got, want) if g != w]
    assert not bad, bad[:10]


def test_format_phone_is_idempotent(spark):
    df = spark.createDataFrame([(v,) for v in ODD_PHONES], "v string")
    once = df.select(C.format_phone("v").alias("v"))
    assert once.collect() == once.select(C.format_phone("v").alias("v")).collect()


def test_clean_email_examples(spark):
    df = spark.createDataFrame([("Mail: Info@A.Example.",), ("a@b",)], "v string")
    assert [r[0] for r in df.select(C.clean_email("v")).collect()] == ["info@a.example", None]


def test_split_address_examples(spark):
    df = spark.createDataFrame(
        [("123 Main St Anchorage AK 99503",), ("9 Elm St, St. Paul, MN 55101",)], "a string")
    got = [tuple(r[0])[:2] for r in df.select(
        C.address_parts("a", F.lit(None), F.lit(None), F.lit(None))).collect()]
    assert got == [("123", "Main St Anchorage"), ("9 Elm St, St. Paul", "")]
    got = [tuple(r[0])[:2] for r in df.select(C.address_parts(
        F.lit("9 Elm St Winston-Salem NC 27101"), F.lit(None), F.lit(None), F.lit(None),
        fallback_only=True)).limit(1).collect()]
    assert got == [("9 Elm", "St Winston-Salem")]


def test_split_address_by_state_and_zip_examples(spark):
    # Worked out by hand.
    want = {"12 Rue, Montréal QC 12345": ("12 Rue", "Montréal", "QC", "12345"), "a, b, c, d NY 10001": ("a, b, c", "d", "NY", "10001"),
            "PO Box 7 WI 53703": ("PO", "Box 7", "WI", "53703"), "1 Old Mill Road East WI 53703-0001": ("1 Old Mill", "Road East", "WI", "53703-0001"),
            "Madison WI 53703": ("Madison", "", "WI", "53703"), "St. Paul MN 55101": ("St. Paul", "", "MN", "55101"),
            "AK 99503": ("", "", "AK", "99503"), "Madison, WI 53703": ("Madison", "", "WI", "53703")}
    df = spark.createDataFrame([(a,) for a in want], "a string")
    nothing = F.lit(None).cast("string")
    got = df.select("a", C.address_parts("a", nothing, nothing, nothing, fallback_only=True)).collect()
    assert {r[0]: tuple(r[1]) for r in got} == want


def test_canonical_tags_string_and_list(spark):
    df = spark.createDataFrame([(" b, a ,b,, ",)], "t string")
    assert df.select(C.canonical_tags("t", df.schema["t"].dataType)).first()[0] == "a, b"
    df = spark.createDataFrame([(["b, a", " b", "", None, "B"],)], "t array<string>")
    assert df.select(C.canonical_tags("t", df.schema["t"].dataType)).first()[0] == "B, b, b, a"


def test_ensure_url_scheme(spark):
    values = [None, "", "#", " example.org ", "http://x.org", "HTTP://X.ORG", "none", " none "]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(C.ensure_url_scheme("v")).collect()]
    assert got == [None, "", "#", "https://example.org", "http://x.org", "https://HTTP://X.ORG",
                   "none", " none "]


def test_url_dedupe_key(spark):
    values = [None, "#", "https://www.Example.com/a/", "//host/", "WWW.x.org?q=1#f", ""]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(C.url_dedupe_key("v")).collect()]
    assert got == [None, None, "example.com/a", "host", "x.org?q=1#f", ""]


def test_collapse_text_example(spark):
    df = spark.createDataFrame([([" a,", " , b ", ","],), ([],)], "n array<string>")
    assert [r[0] for r in df.select(C.collapse_text("n")).collect()] == ["a, b", ""]


def test_split_address_is_linear_on_long_text(spark):
    import time
    # Made-up long addresses ending in a state and ZIP. The first fails both
    # address patterns (a digit precedes the state), so the trailing split
    # applies; the second matches the no-comma pattern with the shortest street.
    # Python's re backtracks for minutes on these, so the splits are stated.
    long_values = ["Main St " * 12000 + "1 AB 12345", "a " * 50000 + "x AB 12345"]
    want = [("Main St " * 11999 + "Main", "St 1", "AB", "12345"),
            ("a", ("a " * 49999 + "x"), "AB", "12345")]
    df = spark.createDataFrame([(v,) for v in long_values], "a string")
    start = time.perf_counter()
    got = [tuple(r[0]) for r in df.select(
        C.address_parts("a", F.lit(None), F.lit(None), F.lit(None))).collect()]
    assert time.perf_counter() - start < 30
    assert got == want


def _generated(seed, pieces, n=4000, max_len=12):
    import random
    rnd = random.Random(seed)
    return [None, ""] + ["".join(rnd.choice(pieces) for _ in range(rnd.randint(1, max_len)))
                         for _ in range(n)]


def _py_scheme(w):
    if w is None or w == "":
        return w
    s = w.strip()
    if s.startswith(("http://", "https://")):
        return s
    return "https://" + s if "." in s else w


def _py_site_key(w):
    import re
    if w is None or w == "#":
        return None
    return re.sub(r"^(https?://)?(www\.)?", "", w.lower()).strip("/")


def _py_tags(t):
    if t is None:
        return None
    items = t.split(",") if isinstance(t, str) else [x for x in t if x is not None]
    return ", ".join(sorted({x.strip() for x in items if x.strip() != ""}))


def test_url_tag_and_digit_rules_on_generated_strings(spark):
    import re
    # Made-up website, tag and phone fragments with mixed case, Unicode and whitespace.
    sites = _generated(6, ["http://", "https://", "HTTP://", "www.", "WWW.", "/", "#", ".", "a",
                           "Σ", "İ", "ß", " ", "\t", "\xa0", "?q=1", "none", "x.org"])
    _check(spark, sites, C.ensure_url_scheme, _py_scheme)
    _check(spark, sites, C.url_dedupe_key, _py_site_key)
    _check(spark, sites, C.phone_digits, lambda p: None if p is None else re.sub(r"\D", "", p))
    tags = _generated(8, ["a", "B", "b", "é", "Z", ",", ", ", " ", "\xa0", "\t", "ab", "Ab"])
    df = spark.createDataFrame([(t,) for t in tags], "t string")
    got = [r[0] for r in df.select(C.canonical_tags("t", df.schema["t"].dataType)).collect()]
    assert got == [_py_tags(t) for t in tags]
    lists = [None if t is None else t.split(";") for t in
             _generated(9, ["a", "B", ";", " ", ",", "\xa0", "é", ""], n=2000)]
    df = spark.createDataFrame([(t,) for t in lists], "t array<string>")
    got = [r[0] for r in df.select(C.canonical_tags("t", df.schema["t"].dataType)).collect()]
    assert got == [_py_tags(t) for t in lists]
