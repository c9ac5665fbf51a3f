"""The corpus jobs over a folder of tables: ``documents``, ``labels`` and
``embeddings``. Each job takes a session and the folder and returns a
DataFrame with one digest row per document, or per neighbour found."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dirforge.llm.bpe import encoding_digests
from dirforge.llm.collocations import collocations
from dirforge.llm.fill_in_middle import fill_in_middle, original_text
from dirforge.llm.jaccard import similar_documents
from dirforge.llm.language_id import identify_languages, train_languages
from dirforge.llm.licenses import scan_licenses
from dirforge.llm.line_windows import drop_repeated_lines
from dirforge.llm.mixture import mix_sources
from dirforge.llm.neighbour_graph import nearest_neighbours
from dirforge.llm.quality import judge_quality, train_quality
from dirforge.llm.substrings import remove_repeats
from dirforge.llm.token_counts import count_tokens
from dirforge.llm.token_files import read_token_files, token_checksums, write_token_files
from dirforge.session import run_folder


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share nine tenths of their word triples."""
    return similar_documents(_table(spark, tables, "documents"), size=3, percent=90)


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Fault counts and verdict of each document."""
    docs = _table(spark, tables, "documents")
    return judge_quality(docs, train_quality(docs, _table(spark, tables, "labels")))


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a weighted mix of the sources takes of each document."""
    return mix_sources(_table(spark, tables, "documents"))


def line_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's text without passages that earlier documents hold."""
    return drop_repeated_lines(_table(spark, tables, "documents")).select(
        "doc_id", F.col("__lines").cast("long").alias("n_lines"),
        F.col("__removed").cast("long").alias("n_removed_lines"), "text")


def languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = _table(spark, tables, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    return identify_languages(docs, train_languages(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Byte-level token ids of each document and their decoding, as digests."""
    return encoding_digests(_table(spark, tables, "documents"), _tokenizer("byte_bpe_50k.json"))


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of each document."""
    return count_tokens(_table(spark, tables, "documents"), _tokenizer("word_bpe_49k.json"))


def substring_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without byte strings of earlier ones."""
    return remove_repeats(_table(spark, tables, "documents"), with_text=False)


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_neighbours(_table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0)


def license_labels(spark: SparkSession, tables: str) -> DataFrame:
    """License phrases and notices of each document."""
    return scan_licenses(_table(spark, tables, "documents"))


def middle_prompts(spark: SparkSession, tables: str) -> DataFrame:
    """Documents rearranged for filling in a middle, and restored, as digests."""
    arranged = fill_in_middle(_table(spark, tables, "documents").select("doc_id", "text"))
    return arranged.select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("text", 256).alias("output_sha256"), F.sha2(original_text("text", "form"), 256).alias("restored_sha256"))


def stored_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Place, length and checksum of each document in written token files."""
    folder = run_folder(spark, "token-files")
    write_token_files(_table(spark, tables, "documents"), _tokenizer("byte_bpe_50k.json"), folder)
    return token_checksums(read_token_files(spark, folder))


def phrase_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The phrases of each language that hold together most."""
    return collocations(_table(spark, tables, "documents"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
