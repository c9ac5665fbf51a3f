"""Page parsing as a Spark stage: each usable page becomes one features row.

This is the only Python stage of extraction. Pages are filtered (status and
body) and pruned to five columns before they reach Python, and ``html`` is
dropped here, so no later shuffle carries page bodies. The features keep each
page's ``fetched_at``, so the latest fetch per request key can be chosen from
them without reading page bodies again.
"""

from __future__ import annotations

from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from dirforge.config import PageMarkers
from dirforge.sources.pages import usable_pages
from dirforge.workers import ensure_workers_can_import

_S = T.StringType()
_STRINGS = T.ArrayType(_S)

ANCHOR_TYPE = T.StructType([
    T.StructField("href", _S), T.StructField("abs_url", _S), T.StructField("text", _S),
    T.StructField("title", _S), T.StructField("classes", _STRINGS),
    T.StructField("data_x", _S), T.StructField("in_results_row", T.BooleanType()),
])
LIST_TYPE = T.StructType([T.StructField("heading", _S), T.StructField("nodes", _STRINGS)])

FEATURES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("request_url", _S),
    T.StructField("url", _S),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("is_profile", T.BooleanType()),
    T.StructField("anchors", T.ArrayType(ANCHOR_TYPE)),
    T.StructField("name_nodes", _STRINGS),
    T.StructField("statement_nodes", _STRINGS),
    T.StructField("address_nodes", _STRINGS),
    T.StructField("last_address_line", _S),
    T.StructField("lists", T.ArrayType(LIST_TYPE)),
    T.StructField("body_nodes", _STRINGS),
    # Positions in body_nodes, from 0, of what stands in scripts and styles.
    T.StructField("code_nodes", T.ArrayType(T.IntegerType())),
    T.StructField("p_nodes", _STRINGS),
    T.StructField("json_ld", _S),
    T.StructField("ld_emails", _STRINGS),
    T.StructField("ld_phones", _STRINGS),
    T.StructField("ld_same_as", _STRINGS),
])


# Columns copied from the snapshot as Arrow arrays; the rest come from parsing.
PASS_THROUGH = ["page_id", "request_url", "url", "fetched_at"]
PARSED_SCHEMA = T.StructType([f for f in FEATURES_SCHEMA.fields if f.name not in PASS_THROUGH])


# Pages parsed per output batch: bounds the Python objects alive at once, even
# when the session sends larger Arrow batches.
PARSE_SLICE_ROWS = 256


def _parse_pages(markers: dict):
    arrow_schema = to_arrow_schema(FEATURES_SCHEMA)
    parsed_schema = to_arrow_schema(PARSED_SCHEMA)

    def parse(batches):
        from dirforge.operators.html_tree import page_features as parse_page
        for batch in batches:
            for start in range(0, batch.num_rows, PARSE_SLICE_ROWS):
                part = batch.slice(start, PARSE_SLICE_ROWS)
                urls = part.column("url").to_pylist()
                htmls = part.column("html").to_pylist()
                parsed = pa.RecordBatch.from_pylist(
                    [parse_page(html, url, markers) for html, url in zip(htmls, urls)],
                    schema=parsed_schema)
                copied = [part.column(n).cast(arrow_schema.field(n).type) for n in PASS_THROUGH]
                yield pa.RecordBatch.from_arrays(copied + parsed.columns, schema=arrow_schema)

    return parse


def page_features(snapshot: DataFrame, markers: PageMarkers = PageMarkers(),
                  min_partitions: int | None = None) -> DataFrame:
    """Parse every usable page (2xx with a body) once into its features.

    When the scan yields fewer partitions than the cluster has cores (a few
    large files), the pages are spread round-robin first so parsing uses every
    core; a scan over many files keeps its own partitioning.
    """
    spark = snapshot.sparkSession
    ensure_workers_can_import(spark)
    pages = usable_pages(snapshot).select(*PASS_THROUGH, "html")
    target = min_partitions or spark.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() < target:
        pages = pages.repartition(target)
    return pages.mapInArrow(_parse_pages(asdict(markers)), FEATURES_SCHEMA)
