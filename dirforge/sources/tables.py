"""Reading the directory's tables and its small parameter lists."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dirforge.functions.text import ascii_lower


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def vocabulary_terms(vocabulary: DataFrame, list_name: str) -> Column:
    """Terms of one vocabulary list in ``pos`` order, as one array value.

    The array is a scalar subquery: Spark computes it once per query, whatever
    its length, and no term passes through Python. Each element holds the
    ``term`` and its lower-cased forms (``lower`` for all letters, ``ascii`` for
    A-Z only). Rows repeated with the same position count once; a term listed at
    two positions is kept twice. A list without rows is an empty array.
    """
    rows = vocabulary.where(F.col("list") == list_name).select("pos", "term").distinct()
    ordered = F.array_sort(F.collect_list(F.struct("pos", "term")))
    return rows.agg(F.transform(ordered, lambda row: F.struct(
        row["term"].alias("term"), F.lower(row["term"]).alias("lower"),
        ascii_lower(row["term"]).alias("ascii"))).alias("terms")).scalar()
