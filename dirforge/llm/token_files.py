"""Token ids of a corpus as Parquet files, in document order.

Documents are dealt to files by ranges of their ids and lie in order within
each. The ids are a list column with dictionary encoding: a vocabulary's ids fit
a dictionary, so each takes two bytes before compression. Numbers that only rise
or vary little are stored as differences. Small pages with an index let a reader
fetch a few documents' tokens without the rest of their row group, and lengths
and places can be read without any tokens.

Each file counts ids from its own start, so files are written independently. One
row per file then turns these counts into places in the whole corpus.

Defined results: null counts as an empty text, which still gets its end id.
Documents without an id come first; rows that share one lie in order of their
texts.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dirforge.llm import textarrays as ta
from dirforge.llm.bpe import Encoder
from dirforge.workers import ensure_workers_can_import

WRITTEN = "doc_id long, shard int, shard_start long, n_tokens long, token_ids array<int>"
#: Row groups are read whole into memory at most, pages are what a lookup reads.
FILE_FORMAT = {
    "parquet.block.size": str(64 << 20), "parquet.page.size": str(128 << 10), "parquet.page.row.count.limit": "1000",
    "parquet.writer.version": "v2", "parquet.enable.dictionary": "true",
    # Without a dictionary, integers are stored as differences.
    "parquet.enable.dictionary#doc_id": "false", "parquet.enable.dictionary#shard_start": "false",
    "parquet.enable.dictionary#n_tokens": "false", "maxRecordsPerFile": "0"}

#: The merger can't take longer runs of white space; the tokenizer can.
_LONG_BLANK = 1 << 12
_LONG_BLANK_RUN = re.compile(r"\s{%d}" % _LONG_BLANK)


class TextTokens:
    """Encodes whole texts as the tokenizer does, by its merges alone if it can."""

    def __init__(self, vocabulary: str) -> None:
        self.encoder = Encoder(vocabulary, None)

    def encode(self, text: str) -> list[int]:
        merger = self.encoder.merger
        if merger is None or any(s in text for s in self.encoder.special) or (
                len(text) > _LONG_BLANK and _LONG_BLANK_RUN.search(text)):
            return self.encoder.tokenizer.encode(text, add_special_tokens=False).ids
        return merger.encode_ordinary(text)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0) -> None:
    """Write the token ids of all texts, each followed by ``end_id``, to new
    Parquet files in ``folder``."""
    ensure_workers_can_import(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    names = [part.split()[0] for part in WRITTEN.split(", ")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, shard, written = TextTokens(shared.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for block in ta.blocks(batch.column(1)):
                own, ids, bounds = batch.slice(block.first, len(block)), array("i"), [0]
                for text in own.column(1).to_pylist():
                    ids.extend(tokens.encode(text or ""))
                    ids.append(end_id)
                    bounds.append(len(ids))
                ends = np.array(bounds, dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), pa.array(np.full(len(own), shard, dtype=np.int32)), pa.array(written + ends[:-1]),
                     pa.array(np.diff(ends)), pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(ids, dtype=np.int32))], names)
                written += len(ids)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, WRITTEN).write.options(**FILE_FORMAT).parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` of each document.

    ``start`` counts the ids of all documents before it. Only the columns and
    documents that a query wants are read.
    """
    files = spark.read.schema(WRITTEN).parquet(folder)
    totals = files.groupBy("shard").agg(F.max(F.col("shard_start") + F.col("n_tokens")).alias("total"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    begins = totals.select("shard", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("begin"))
    # One row per file, so small enough to send to every task.
    return files.join(F.broadcast(begins), "shard").select(
        "doc_id", (F.col("begin") + F.col("shard_start")).alias("start"), "n_tokens", "token_ids")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """``tokens`` with ``ids_crc32``, the CRC-32 of each row's ids as
    little-endian 32-bit integers, in place of the ids."""
    kept = tokens.drop("token_ids")
    schema, at = ta.schema_with(kept, "ids_crc32 long"), tokens.columns.index("token_ids")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(at)
            ids = memoryview(lists.values.to_numpy().astype("<i4", copy=False)).cast("B")
            ends = (4 * lists.offsets.to_numpy().astype(np.int64)).tolist()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([c for i, c in enumerate(batch.columns) if i != at] + [pa.array(sums, pa.int64())], schema.names)

    return tokens.mapInArrow(check, schema)
