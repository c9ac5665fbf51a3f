"""Token files: round trip, order, and what a selective read touches."""

import glob
import os
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from dirforge.llm.token_files import read_token_files, token_checksums, write_token_files

TEXTS = [None, "", "one", " two  words\n", "it's <|endoftext|> inside", "é漢\U0001f600" * 5, " " * 100_000, "x\n" * 60_000,
         "word " * 300_000, *(f"made up text {i} about {i * i} things" for i in range(3000))]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def written(spark, vocabulary, tmp_path_factory):
    rows = [(7 * i - 5000, text, 1) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame([*rows, rows[11]], "doc_id long, text string, shard int").repartition(5)
    folder = str(tmp_path_factory.mktemp("tokens") / "out")
    write_token_files(docs, vocabulary, folder)
    return folder, sorted([*rows, rows[11]], key=lambda r: r[0])


def test_files_give_back_all_ids_in_order(spark, vocabulary, written):
    folder, rows = written
    tokenizer = Tokenizer.from_file(vocabulary)
    got = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [r[0] for r in rows]
    start = 0
    for r, (_, text, _) in zip(got, rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (r.start, r.n_tokens, r.token_ids) == (start, len(ids), ids)
        start += len(ids)


def test_checksums(spark, written):
    folder, _ = written
    ids = {r.start: r.token_ids for r in read_token_files(spark, folder).collect()}
    sums = token_checksums(read_token_files(spark, folder)).collect()
    assert {r.start: r.ids_crc32 for r in sums} == {s: zlib.crc32(np.array(i, "<u4").tobytes()) for s, i in ids.items()}


def test_format_allows_selective_reads(spark, written):
    folder, _ = written
    for path in glob.glob(f"{folder}/*.parquet"):
        group = pq.ParquetFile(path).metadata.row_group(0)
        columns = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
        assert all(c.has_column_index and c.has_offset_index for name, c in columns.items() if "list" not in name)
        assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
        assert "RLE_DICTIONARY" in columns["token_ids.list.element"].encodings
    lengths = read_token_files(spark, folder).where("doc_id > 16000").select("doc_id", "n_tokens")
    plan = lengths._jdf.queryExecution().toString()
    assert "GreaterThan(doc_id,16000)" in plan and lengths.count() == 8
    assert "token_ids" not in plan.split("Physical Plan")[1]


def test_no_documents(spark, vocabulary, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), vocabulary, str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).collect() == []
