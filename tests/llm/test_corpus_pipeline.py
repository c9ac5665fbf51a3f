"""Each stage of the corpus pipeline on made-up documents."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(seed, words=120):
    rng = random.Random(seed)
    return "\n".join(" ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(10)) for _ in range(words // 10))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [_prose(1), _prose(1), _prose(1).replace("\n", " and\n", 1), None, "", "too short", "again and again " * 40, *map(_prose, range(2, 22))]
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[8], (None, _prose(1), None, None, 5)], SCHEMA).cache()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def _ids(df):
    return sorted((r.doc_id for r in df.collect()), key=lambda i: (i is None, i))


def test_stages_keep_the_columns_and_take_effect(spark, docs, tables):
    stages = dict(pipeline.STAGES)
    good = stages["quality rules"](spark, docs, tables)
    assert _ids(good) == [0, 1, 2, 7, 8, 8, *range(9, 27), None]
    apart = stages["line dedup"](spark, docs, tables)
    texts = {r.doc_id: r for r in apart.collect()}
    assert 1 not in texts and texts[2].text == _prose(1).split("\n")[0] + " and" and texts[2].n_chars == len(texts[2].text)
    single = stages["near duplicates"](spark, docs, tables)
    assert _ids(single) == [0, 3, 4, 5, 6, 7, 8, 8, *range(9, 27), None]
    mixed = stages["source mix"](spark, docs, tables)
    assert {r.doc_id for r in mixed.collect()} <= {r.doc_id for r in docs.collect()}
    for df in (good, apart, single, mixed):
        assert df.columns == docs.columns
    tokens = stages["token ids"](spark, docs, tables)
    assert tokens.columns == [*docs.columns, "token_ids"] and tokens.count() == docs.count()


def test_stages_without_documents(spark, docs, tables):
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.where("false"), tables).collect() == []
