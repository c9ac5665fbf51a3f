"""Rearranged texts against a plain reading of the rules, on made-up texts."""

import hashlib
import random
import re

import pytest

from dirforge.llm.fill_in_middle import fill_in_middle, original_text

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def _expected(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    if doc_id is None or not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return text, len(units), "plain", None, None
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 80:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", len(units), "spm", len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", len(units), "psm", len(prefix), len(middle)


def _texts():
    rng = random.Random(3)
    letters = "ab é漢\U0001f600 \t\n\x0b\x0c\r\x08\x0e\x1f\x7f\x85\xa0  <PSM>"
    made_up = ["".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(1500)]
    return [None, "", " ", "x", "a<P>b", "<", " \n", "word " * 300_000, "é" * 2_000_000, *made_up]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "x", 7) for i, text in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[9], (None, "no id", "x", 7)], "doc_id long, text string, form string, `a b` int").repartition(4)


def test_each_text_is_rearranged_by_its_draws(docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    out = fill_in_middle(docs)
    assert out.columns == ["doc_id", "text", "a b", "units", "form", "prefix_chars", "middle_chars"]
    rows = out.collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert (r.text, r.units, r.form, r.prefix_chars, r.middle_chars) == _expected(r.doc_id, texts[r.doc_id])
    assert {r.form for r in rows} == {"plain", "spm", "psm"}


def test_the_original_comes_back(docs):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in fill_in_middle(docs, percent=100).select("doc_id", original_text("text", "form").alias("text")).collect():
        assert r.text == texts[r.doc_id]


def test_no_rows(docs):
    assert fill_in_middle(docs.where("false")).collect() == []
