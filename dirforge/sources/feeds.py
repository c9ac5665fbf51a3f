"""Raw record feeds: stored feed files and the row table of loaded feeds."""

from __future__ import annotations

import logging
import os
from urllib.parse import unquote

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dirforge.config import FEED_FIELDS
from dirforge.sources.feed_json import OK, parse_feed_body
from dirforge.workers import ensure_workers_can_import

log = logging.getLogger("dirforge.feeds")

RECORD_TYPE = T.StructType(
    [T.StructField("row_pos", T.LongType())]
    + [T.StructField(f, T.StringType()) for f in FEED_FIELDS])

PARSED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("records", T.ArrayType(RECORD_TYPE)),
])


def _parse_batches(batches):
    arrow_schema = pa.schema([
        pa.field("file_name", pa.string()), pa.field("source", pa.string()),
        pa.field("status", pa.string()),
        pa.field("records", pa.list_(pa.struct(
            [pa.field("row_pos", pa.int64())]
            + [pa.field(f, pa.string()) for f in FEED_FIELDS]))),
    ])
    for batch in batches:
        cols = batch.to_pydict()
        out = {"file_name": cols["file_name"], "source": cols["source"],
               "status": [], "records": []}
        for body in cols["body"]:
            status, records = parse_feed_body(body, FEED_FIELDS)
            out["status"].append(status)
            out["records"].append(records)
        yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)


def parse_feed_files(feed_files: DataFrame) -> DataFrame:
    """One row per file: its status (``ok`` or why it is skipped) and records.

    Each body is parsed once in an Arrow batch function; the body never leaves
    its task.
    """
    ensure_workers_can_import(feed_files.sparkSession)
    return (feed_files.select("file_name", "source", "body")
            .mapInArrow(_parse_batches, PARSED_SCHEMA))


def feed_rows(parsed: DataFrame) -> DataFrame:
    """Raw rows of the readable files: file_name, source, row_pos, alias fields."""
    return (parsed.where(F.col("status") == OK)
            .select("file_name", "source", F.inline("records"))
            .select("file_name", "source", "row_pos", *FEED_FIELDS))


def warn_skipped_files(parsed: DataFrame) -> int:
    """Log one warning per skipped file, naming it; returns how many.

    Sorting brings the few names and reasons from all partitions into as few as
    they fill, which then stream to the driver one at a time.
    """
    skipped = parsed.where(F.col("status") != OK).select("file_name", "status").orderBy("file_name")
    n = 0
    for row in skipped.toLocalIterator():
        log.warning("skipped feed file %s: %s", row.file_name, row.status)
        n += 1
    return n


def scan_feeds(feed_files: DataFrame, warn: bool = True) -> DataFrame:
    """Rows of every readable feed file, in file and array order.

    The parsed files are written once to the shared scratch folder so that
    warning about skipped files and reading the rows parse each body once.
    """
    parsed = parse_feed_files(feed_files)
    if warn:
        from dirforge.session import cut_lineage
        parsed = cut_lineage(parsed, "feed-files")
        warn_skipped_files(parsed)
    return feed_rows(parsed)


def read_feed_paths(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Feed files from storage as (file_name, source, source_rank, body).

    Files are read whole as UTF-8 text. A missing path is skipped with a
    warning; ``source_rank`` is the position of the path in ``paths`` and
    ``source`` its file name without extension.
    """
    frames = []
    for rank, path in enumerate(paths):
        try:
            df = spark.read.text(path, wholetext=True)
            df.schema  # resolves the path now, so a missing file is caught here
        except AnalysisException as exc:
            log.warning("skipped feed file %s: %s", path, exc.getCondition() or exc)
            continue
        source = os.path.splitext(os.path.basename(path.rstrip("/")))[0]
        frames.append(df.select(
            F.input_file_name().alias("file_name"), F.lit(source).alias("source"),
            F.lit(rank).alias("source_rank"), F.col("value").alias("body")))
    if not frames:
        return spark.createDataFrame([], "file_name string, source string, "
                                         "source_rank int, body string")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_feed_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Raw feed rows from JSON Lines files or folders, one path per source.

    This is the layout the master list is written in, so a written master
    list can be consolidated again as a feed, and so can the folders of
    ``write_source_feeds``. ``source`` is a path's name without extension (the
    value of a ``source=<name>`` folder) and ``source_rank`` its position in
    ``paths``; a missing path is skipped with a warning. Every alias field is read as
    text, a JSON number keeping its literal text; an absent field is null and
    other keys are ignored. A line that is not a JSON object gives no row.
    JSON Lines carries no array position, so rows are ordered by a column the
    records carry, or by ``file_name``.
    """
    schema = T.StructType([T.StructField(f, T.StringType()) for f in FEED_FIELDS])
    frames = []
    for rank, path in enumerate(paths):
        try:
            df = spark.read.schema(schema).option("mode", "DROPMALFORMED").json(path)
            df.inputFiles()  # resolves the path now, so a missing one is caught here
        except AnalysisException as exc:
            log.warning("skipped feed file %s: %s", path, exc.getCondition() or exc)
            continue
        name = os.path.basename(path.rstrip("/"))
        source = unquote(name.split("=", 1)[1]) if "=" in name else os.path.splitext(name)[0]
        frames.append(df.select(
            F.input_file_name().alias("file_name"), F.lit(source).alias("source"),
            F.lit(rank).alias("source_rank"), *FEED_FIELDS))
    if not frames:
        return spark.createDataFrame([], T.StructType(
            [T.StructField("file_name", T.StringType()), T.StructField("source", T.StringType()),
             T.StructField("source_rank", T.IntegerType())] + schema.fields))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
