"""Checking a finished feed load against the files that it came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dirforge.config import FEED_FIELDS


def load_audit(records: DataFrame, loaded: DataFrame) -> DataFrame:
    """Records that are missing, unexpected, changed or loaded repeatedly.

    ``records`` are the files' own (file_name, row_pos and the alias fields),
    ``loaded`` the rows of the load (file_name, file_pos and the same fields). A
    record is reported once, with its worst fault and the fields that differ. A
    correct load gives no rows.
    """
    place = ["file_name", "file_pos"]
    kept = records.select("file_name", F.col("row_pos").alias("file_pos"), F.struct(*FEED_FIELDS).alias("record"))
    rows = loaded.select(*place, F.struct(*FEED_FIELDS).alias("row")).join(kept, place, "full")
    both = F.col("record").isNotNull() & F.col("row").isNotNull()
    differs = [F.bool_or(both & ~F.col(f"record.{f}").eqNullSafe(F.col(f"row.{f}"))).alias(f) for f in FEED_FIELDS]
    found = rows.groupBy(*place).agg(F.count("row").alias("loaded"), F.count("record").alias("known"), *differs)
    changed = F.array_compact(F.array(*(F.when(F.col(f), F.lit(f)) for f in FEED_FIELDS)))
    problem = (F.when(F.col("loaded") == 0, "missing").when(F.col("known") == 0, "unexpected")
               .when(F.size(changed) > 0, "changed").when(F.col("loaded") > 1, "repeated"))
    return found.select(*place, problem.alias("problem"), "loaded", changed.alias("changed_fields")).where(F.col("problem").isNotNull())
