"""Changes of contact data, reported while records arrive in any order.

For every provider and field the stream's state holds the values seen so far
with their times. A late record can show that a reported change never was, or
came at another time. So the report is a log: each row adds a change, corrects
an earlier row for the same time, or withdraws it. The log's latest word on each
time is the result, whatever order the records came in.

The state advances together with the log's committed batches, so a query that
is stopped and started again neither loses nor repeats a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from dirforge.functions.clean import clean_email, format_phone, url_dedupe_key
from dirforge.functions.urls import url_key
from dirforge.workers import ensure_workers_can_import

LOG_SCHEMA = ("url_key string, field string, changed_at timestamp, old_value string, new_value string, "
              "revision long, withdrawn boolean")
STATE_SCHEMA = "times array<long>, values array<string>, revision long"


def contact_values(records: DataFrame) -> DataFrame:
    """(url_key, field, at, value) of the contact values that records hold."""
    fields = {"phone": format_phone("phone"), "email": clean_email("email"), "website": url_dedupe_key("website_link")}
    values = F.array(*(F.struct(F.lit(f).alias("field"), c.alias("value")) for f, c in fields.items()))
    return (records.select(url_key("source_url").alias("url_key"), F.unix_micros("emitted_at").alias("at"), F.inline(values))
            .where((F.col("value") != "") & F.col("url_key").isNotNull() & F.col("at").isNotNull()))


def changes_of(seen: dict[int, str]) -> dict[int, tuple[str, str]]:
    """Old and new value at each time at which the value seen changes."""
    times = sorted(seen)
    return {b: (seen[a], seen[b]) for a, b in zip(times, times[1:]) if seen[a] != seen[b]}


def _revise(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    times, values, revision = state.get if state.exists else ([], [], 0)
    seen = dict(zip(times, values))
    before = changes_of(seen)
    for batch in batches:
        for at, value in zip(batch["at"].tolist(), batch["value"].tolist()):
            seen[at] = max(value, seen.get(at, value))
    after = changes_of(seen)
    rows = [(*key, at, *after.get(at, (None, None)), revision + 1, at not in after)
            for at in sorted(before.keys() | after.keys()) if before.get(at) != after.get(at)]
    state.update((list(seen), list(seen.values()), revision + bool(rows)))
    names = [part.split()[0] for part in LOG_SCHEMA.split(", ")]
    log = pd.DataFrame(rows, columns=names)
    yield log.assign(changed_at=pd.to_datetime(log["changed_at"], unit="us"))


def start_change_log(stream: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Start writing the change log of provider records to ``out_dir``; the query
    works through what is there and stops."""
    ensure_workers_can_import(stream.sparkSession)
    log = contact_values(stream).groupBy("url_key", "field").applyInPandasWithState(
        _revise, LOG_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    return (log.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
            .outputMode("append").trigger(availableNow=True).start(out_dir))


def contact_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The changes that the log in ``out_dir`` holds by now."""
    log = spark.read.schema(LOG_SCHEMA).parquet(out_dir)
    key = ["url_key", "field", "changed_at"]
    last = F.max(F.struct("revision", "withdrawn", "old_value", "new_value")).alias("last")
    return log.groupBy(*key).agg(last).where("not last.withdrawn").select(*key, "last.old_value", "last.new_value")
