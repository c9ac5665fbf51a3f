"""Collocations against a plain count of all phrases, on made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from dirforge.llm import collocations as co


def _texts():
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdeéß漢", k=rng.randint(1, 4))) for _ in range(60)]
    fixed = ["New York City", "as well as", "in the end of", "x\x1cy z"]
    def sentence():
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words[: rng.choice((5, 60))]) for _ in range(rng.randint(1, 12))]
        return rng.choice((" ", "  ", "\t", " ")).join(parts)
    made_up = [rng.choice((". ", "\n", ", ", "!", "\x0b")).join(sentence() for _ in range(rng.randint(1, 8))) for _ in range(400)]
    return [None, "", " . ", "a " * 500, "A. " * 900_000, *made_up]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, ["en", "de", None, "und"][i % 4], 1) for i, text in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[9]], "doc_id long, text string, lang string, n int").repartition(3).cache()


def _expected(docs, least, best):
    f, n = Counter(), Counter()
    for r in docs.collect():
        lang, text = r.lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(w)
            f.update((lang, tuple(w[i : i + k])) for k in (1, 2, 3, 4) for i in range(len(w) - k + 1))
    out, longer = {}, [(lang, v) for (lang, v), a in f.items() if len(v) > 2 and a >= least]
    for (lang, w), a in f.items():
        if len(w) < 2 or a < least:
            continue
        inside = any(100 * f[lang, v] >= 80 * a for other, v in longer if other == lang and len(v) > len(w)
                     and any(v[i : i + len(w)] == w for i in range(len(v) - len(w) + 1)))
        if not inside:
            score, k = min((2_000_000 * a // (f[lang, w[:k]] + f[lang, w[k:]]), k) for k in range(1, len(w)))
            out.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), f[lang, w[:k]], f[lang, w[k:]]))
    return {(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for lang, rows in out.items()
            for i, (s, a, p, l, r) in enumerate(sorted(rows)[:best])}


@pytest.mark.parametrize("least,best", [(4, 2000), (12, 7)])
def test_equals_a_plain_count(docs, least, best):
    got = co.collocations(docs, best=best, least=least)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {tuple(r) for r in got.collect()} == _expected(docs, least, best)


def test_longest_runs_are_counted_in_the_last_pass(docs, monkeypatch):
    sizes, count = [], co._count_runs
    monkeypatch.setattr(co, "_count_runs", lambda texts, size, known: sizes.append(size) or count(texts, size, known))
    phrases = co.count_phrases(docs, least=4)[0].collect()
    assert sizes == [2, 3]
    assert any(r.phrase.count(" ") == 3 for r in phrases) and min(r.n for r in phrases) >= 4


def test_dense_tiles_and_sorted_pairs_count_alike():
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 2**64, 3000, dtype=np.uint64)
    left, right = (hashes[np.minimum(rng.geometric(0.004, 200_000), 3000) - 1] for _ in range(2))
    counts = co.PairCounts(co.Ranks(hashes[:1500]), co.Ranks(hashes[:1500]))
    for part in range(0, 200_000, 50_000):
        counts.add(left[part : part + 50_000], right[part : part + 50_000])
    assert counts.tiles and counts.kept
    got = Counter()
    for pairs, n in [counts.take(), *counts.take_tiles()]:
        got.update(dict(zip(pairs.tolist(), n.tolist())))
    assert got == Counter(co.joined(left, right).tolist())


def test_no_documents(docs):
    assert co.collocations(docs.where("false")).collect() == []
