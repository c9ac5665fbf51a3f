"""Corpus operators against short plain-Python statements of what they count.

All texts are made up. They hold odd characters, ties, and one text of over a
megabyte; the tables have columns that the operators' results use too.
"""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dirforge.llm import language_id, licenses, mixture, quality, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def _texts():
    rng = random.Random(12)
    words = ["mit", "MIT", "license", "License", "apache", "general", "public", "a-b", "x#", "|", "é", "漢字", "<b>", "100%", "\x1c", "\x85"]
    line = lambda: rng.choice([" ", "  ", "\t"]).join(rng.choices(words, k=rng.randint(0, 12)))
    made_up = ["\n".join(rng.choices([line() for _ in range(6)], k=rng.randint(1, 12))) for _ in range(400)]
    return [None, "", " \n\n ", "mit-license", "MITlicense mit. License", "the same eight words stand here again now " * 5, "word é " * 180_000, *made_up]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "s" if i % 3 else None, 1, True) for i, text in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[9]], "doc_id long, text string, source string, n_words int, kept boolean").repartition(4).cache()


def _pairs(docs, result):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = result.collect()
    assert len(rows) == docs.count()
    return [(texts[r.doc_id], r) for r in rows]


def test_quality_counts(docs):
    for text, r in _pairs(docs, quality.judge_quality(docs, None)):
        words, seen, lines = WORD.findall(text), {}, [x for x in text.split("\n") if WORD.search(x)]
        for i in range(len(words) - 7):
            seen.setdefault(tuple(words[i : i + 8]), []).append(i)
        repeated = {j for at in seen.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_license_phrases(docs):
    lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text)
    for text, r in _pairs(docs, licenses.scan_licenses(docs)):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                 if words[i : i + len(phrase.split())] == phrase.split()]
        places = [i for i, _ in found]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(found), min(places, default=None), max(places, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in found}))
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(","))


def test_token_counts(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    for text, r in _pairs(docs, token_counts.count_tokens(docs, path)):
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 2048)


def test_mixture_targets(docs):
    # Two sources: "s" weighs 5 and no source 2. They share 150 % of all words, and
    # what either would get beyond twice its size goes to the other.
    sizes = {"s": 0, None: 0}
    for r in docs.collect():
        sizes[r.source] += len(WORD.findall(r.text or ""))
    total = 1.5 * sum(sizes.values())
    want = {"s": total * 5 / 7, None: total * 2 / 7}
    for one, other in (("s", None), (None, "s")):
        if want[one] > 2 * sizes[one]:
            want = {one: 2.0 * sizes[one], other: total - 2 * sizes[one]}
    sources = {r.doc_id: r.source for r in docs.collect()}
    for r in mixture.mix_sources(docs).collect():
        assert r.source_size == sizes[sources[r.doc_id]] and r.target == pytest.approx(want[sources[r.doc_id]])


def test_recurrent_gradients_equal_small_differences():
    rng = np.random.default_rng(2)
    layer = language_id.Direction(rng.normal(size=(12, 256)).astype(np.float32), rng.normal(size=(12, 4)).astype(np.float32))
    steps, pull = rng.integers(0, 6, (7, 3)).astype(np.uint8), rng.normal(size=(7, 4, 3)).astype(np.float32)
    trace: list = []
    layer.run(steps, trace)
    slopes = layer.slopes(steps, trace, pull)
    for weights, slope in zip((layer.inputs, layer.state), slopes):
        for at in [(i, j) for i in range(0, 12, 2) for j in range(4)]:
            start, values = weights[at], []
            for step in (0.01, -0.01):
                weights[at] = start + step
                values.append(float((layer.run(steps).astype(float) * pull).sum()))
            weights[at] = start
            assert slope[at] == pytest.approx((values[0] - values[1]) / 0.02, abs=5e-3, rel=0.02)
