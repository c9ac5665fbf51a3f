"""From raw documents to a mixed, deduplicated and tokenized training corpus.

    spark-submit --py-files dirforge.zip corpus_pipeline.py TABLES OUTPUT

``TABLES`` holds ``documents.parquet`` and ``labels.parquet``. Each stage works
on what the one before it kept, written as Parquet in between, so a lost
executor repeats tasks of one stage only. ``TOKENIZER_DIR`` names the folder of
the tokenizer file.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dirforge.llm.bpe import encode_documents
from dirforge.llm.jaccard import similar_documents
from dirforge.llm.line_windows import drop_repeated_lines
from dirforge.llm.mixture import mixed_documents
from dirforge.llm.quality import keep_good, train_quality
from dirforge.session import cut_lineage


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the fixed rules and the trained classifier."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return keep_good(docs, train_quality(docs, labels))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that earlier ones hold; those that were
    nothing else go."""
    cut = drop_repeated_lines(docs)
    left = (F.col("__removed") == 0) | F.col("text").rlike(r"\S")
    return cut.where(left).withColumn("n_chars", F.length("text").cast("long")).select(*(F.col(f"`{c}`") for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word runs:
    the one with the smallest id. Rows that share an id are one document and
    stay or go together; rows without an id stay."""
    groups = similar_documents(docs, size=5, percent=80)
    copies = groups.where(F.col("component_id") != F.col("doc_id")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weighted mix of their sources takes them."""
    return mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("token ids", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; the result of the last."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(session, sys.argv[1]).write.parquet(sys.argv[2])
