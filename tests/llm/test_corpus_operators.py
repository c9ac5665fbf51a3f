"""Corpus operators against plain Python on small rows that the tests build.

All texts are made up. ``odd_docs`` holds nulls, empty and long texts, copies,
repeated rows and columns whose names the operators use themselves.
"""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dirforge.llm import bpe, jaccard, language_id, licenses, mixture, neighbour_graph, quality, token_counts
from dirforge.llm.line_windows import drop_repeated_lines

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "kept boolean, line_numbers int, token_ids string, size int")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(300)]
    prose = lambda n: "\n".join(" ".join(rng.choices(words, k=12)) for _ in range(n))
    base = prose(12)
    edited = base.replace("\n", " new\n", 1)
    return [None, "", " \n ", "one", "one", "a b", base, base, edited, prose(3) + "\n" + base[200:], prose(400),
            "Released under the MIT License.\n" + prose(2), "Licensed under CC BY-NC 4.0. " + prose(2),
            "x y z " * 40, "a  b<|endoftext|> c\t\n it's", *(prose(rng.randint(1, 9)) for _ in range(25))]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "en" if i % 2 else None, ["s0", "s1", None][i % 3], None, True, 1, "x", 3) for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[7], (None, "no id", None, None, None, None, None, None, None)], SCHEMA).cache()


def _by_id(df):
    return {r.doc_id: r for r in df.collect()}


def _texts_of(docs):
    return {r.doc_id: r.text for r in docs.collect()}


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_similar_documents(odd_docs, size, percent):
    sets = {}
    for i, text in _texts_of(odd_docs).items():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} - {()}
    ids = sorted(i for i in sets if i is not None)
    group = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                    group[a] = group[b] = min(group[a], group[b])
    got = _by_id(jaccard.similar_documents(odd_docs, size, percent))
    assert {i: (got[i].n_shingles, got[i].component_id) for i in ids} == {i: (len(sets[i]), group[i]) for i in ids}
    assert got[None].component_id is None


def test_drop_repeated_lines(odd_docs):
    got, seen = _by_id(drop_repeated_lines(odd_docs)), set()
    for i, text in sorted((i, t) for i, t in _texts_of(odd_docs).items() if i is not None and t is not None):
        lines, covered = text.split("\n"), set()
        for k, size in ((k, size) for k in range(len(lines)) for size in (1, 2, 3) if k + size <= len(lines)):
            window = tuple(lines[k : k + size])
            if len(" ".join(window).split()) >= (1 if size == 3 else 50):
                covered |= set(range(k, k + size)) if window in seen else set()
                seen.add(window)
        assert got[i].text == "\n".join(x for k, x in enumerate(lines) if k not in covered)
    assert got[0].text is None and got[None].text == "no id"


def test_long_passages_of_one_or_two_lines_go(spark):
    long, half, other = (" ".join(f"{c}{i}" for i in range(n)) for c, n in (("a", 50), ("b", 25), ("c", 25)))
    texts = [f"{long}\nshort", f"{half}\n{other}", long, f"x\n{long}\ny", f"x\n{half}\n{other}", f"{half}\ny", "short"]
    got = _by_id(drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [got[i].text for i in range(7)] == [*texts[:2], "", "x\ny", "x", *texts[5:]]


def test_mix_sources(odd_docs):
    rows = mixture.mix_sources(odd_docs).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.taken <= 2 * r.size for r in rows)
    total = sum(r.size for r in rows)
    by_target = {r.target: r.source_size for r in rows}
    assert sum(by_target) == pytest.approx(1.5 * total)
    for target, size in by_target.items():
        taken = sum(r.taken for r in rows if r.target == target)
        assert target <= 2 * size and abs(taken - target) <= 2 * mixture.BLOCK_WORDS
    assert sorted(map(str, rows)) == sorted(map(str, mixture.mix_sources(odd_docs).collect()))
    assert mixture.mixed_documents(odd_docs).columns == odd_docs.columns


def test_quality_learns_and_counts(odd_docs):
    rng = random.Random(1)
    word = lambda end: "".join(rng.choices("abcdefgh", k=5)) + end
    texts = [" ".join(word("" if i % 2 else rng.choice("#*$")) for _ in range(60)) for i in range(400)]
    good = np.arange(400) % 2
    model = quality.fit_quality(texts[:300], good[:300])
    docs = odd_docs.sparkSession.createDataFrame(list(enumerate(texts[300:])), "doc_id long, text string")
    kept = _by_id(quality.judge_quality(docs, model))
    assert np.mean([kept[i].kept == bool(good[300 + i]) for i in range(100)]) > 0.95
    got = _by_id(quality.judge_quality(odd_docs, None))
    assert got[0].n_words == 0 and got[0].base_failed and got[13].n_repeat_words == 120 and not got[13].kept
    assert quality.keep_good(odd_docs, None).columns == odd_docs.columns


def test_encoding_and_counts_equal_the_tokenizers(odd_docs):
    texts, folder = _texts_of(odd_docs), os.environ["TOKENIZER_DIR"]
    path, words = f"{folder}/byte_bpe_50k.json", f"{folder}/word_bpe_49k.json"
    bytewise, wordwise = Tokenizer.from_file(path), Tokenizer.from_file(words)
    ids, digests = _by_id(bpe.encode_documents(odd_docs, path)), _by_id(bpe.encoding_digests(odd_docs, path))
    counts = _by_id(token_counts.count_tokens(odd_docs, words))
    for i, text in texts.items():
        assert ids[i].token_ids == bytewise.encode(text or "", add_special_tokens=False).ids
        assert digests[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
        assert counts[i].n_tokens == len(wordwise.encode(text or "", add_special_tokens=False).ids)


def test_license_labels(odd_docs):
    got = _by_id(licenses.scan_licenses(odd_docs))
    assert (got[11].base_labels, got[11].labels, got[11].first_word) == ("mit", "mit", 3)
    assert (got[12].base_labels, got[12].labels) == ("", "cc-by-nc")
    assert {i for i, r in got.items() if r.labels} == {11, 12} and got[0].n_words == 0


def test_reserved_rights_have_a_label(spark):
    rows = [(1, "a b\nAll rights reserved.\nc"), (2, "all rights are reserved")]
    got = _by_id(licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")))
    assert (got[1].labels, got[1].score, got[2].labels) == ("proprietary", 1.0, "")


def test_language_of_held_out_texts(spark):
    rng = random.Random(2)
    text = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(30))
    rows = [(i, text("abcdeth" if i % 2 else "xyzéùow"), "ab" if i % 2 else "xy") for i in range(120)]
    docs = spark.createDataFrame([*rows, (500, None, "ab"), (501, "12 !", None)], "doc_id long, text string, lang string")
    got = _by_id(language_id.identify_languages(docs, language_id.train_languages(docs.where("doc_id < 80"))))
    assert np.mean([got[i].lang_pred == lang for i, _, lang in rows[80:]]) > 0.95
    assert got[500].lang_pred == got[501].lang_pred == "und" and got[500].score == 0
    assert _by_id(language_id.identify_languages(docs, None))[1].lang_pred == "und"


def test_nearest_neighbours(spark):
    vectors = np.random.default_rng(3).normal(size=(600, 12)).round(3)
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (903, [None] * 12), rows[5]]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")
    found = {}
    for r in neighbour_graph.nearest_neighbours(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert set(found) == set(range(0, 600, 20))
    exact = vectors.astype(np.float32).astype(float)
    recall = []
    for query, ids in found.items():
        order = [i for i in np.lexsort((np.arange(600), -(exact @ exact[query]).round(9))) if i != query][:20]
        recall.append(len(set(order) & set(ids)) / 20)
    assert np.mean(recall) >= 0.9


def test_empty_tables(odd_docs):
    none, folder = odd_docs.limit(0), os.environ["TOKENIZER_DIR"]
    assert jaccard.similar_documents(none).count() == 0 and drop_repeated_lines(none).count() == 0
    assert mixture.mix_sources(none).count() == 0
    assert licenses.scan_licenses(none).count() == 0
    assert bpe.encoding_digests(none, f"{folder}/byte_bpe_50k.json").count() == 0
    assert language_id.train_languages(none) is None
    assert quality.train_quality(none, none.withColumn("quality", F.lit(1))) is None
    vectors = none.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding"))
    assert neighbour_graph.nearest_neighbours(vectors, F.lit(True)).count() == 0
