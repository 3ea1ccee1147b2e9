"""Decoding ad-click records: ``epoch_millis,area,city,user_id,ad_id`` text lines.

A record is identified by (partition, offset); redelivered copies count
once. The line splits on ',' with trailing empty fields dropped. It is valid
with at least five fields whose first is a base-10 64-bit integer (optional
leading sign, no blanks). Further fields are ignored. Malformed lines are
routed to a rejects table with a reason instead of failing the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mallpulse.functions.timeparts import utc_day

BATCH_MILLIS = 3000
RECORD_KEY = ["kafka_partition", "kafka_offset"]
DECODED_COLUMNS = ["kafka_partition", "kafka_offset", "arrival_time", "ts", "day", "area", "city",
                   "user_id", "ad_id"]

# Largest epoch-millisecond value whose microseconds still fit a 64-bit timestamp.
_MAX_MILLIS = 9_223_372_036_854_775


def _fields(value: Column) -> Column:
    return F.split(F.regexp_replace(value, r",+\z", ""), ",", -1)


def _millis(first: Column) -> Column:
    return F.when(first.rlike(r"\A[+-]?[0-9]+\z"), first.try_cast("bigint"))


def with_line_fields(records: DataFrame) -> DataFrame:
    """Add ``_f`` (the line's fields) and ``reason`` (null for a valid line, else 'short' or 'bad_time')."""
    f = _fields(F.col("value"))
    ms = _millis(F.get(f, 0))
    reason = (F.when(F.col("value").isNull() | (F.size(f) < 5) | (F.col("value") == ""), F.lit("short"))
              .when(ms.isNull() | ~ms.between(-_MAX_MILLIS, _MAX_MILLIS), F.lit("bad_time")))
    return records.withColumn("_f", f).withColumn("reason", reason)


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (partition, offset).

    Copies of a record are equal in every column, so a whole-row ``distinct``
    (a hash aggregate with map-side combining) keeps exactly one of each.
    """
    return records.distinct()


def decode(records: DataFrame) -> DataFrame:
    """Valid records as typed clicks: event time, UTC day, and the four text fields."""
    rows = with_line_fields(records).filter(F.col("reason").isNull())
    f = F.col("_f")
    ts = F.timestamp_millis(_millis(F.get(f, 0)))
    return rows.select("kafka_partition", "kafka_offset", "arrival_time", ts.alias("ts"),
                       utc_day(ts).alias("day"), F.get(f, 1).alias("area"), F.get(f, 2).alias("city"),
                       F.get(f, 3).alias("user_id"), F.get(f, 4).alias("ad_id"))


def rejects(records: DataFrame) -> DataFrame:
    """Records whose line cannot be decoded, unchanged, with the reason."""
    rows = with_line_fields(records).filter(F.col("reason").isNotNull())
    return rows.select("kafka_partition", "kafka_offset", "arrival_time", "value", "reason")


def arrival_batch(col: str = "arrival_time", batch_millis: int = BATCH_MILLIS) -> Column:
    """The micro-batch of a record: its arrival epoch milliseconds over the batch length."""
    return F.floor(F.unix_millis(F.col(col)) / batch_millis).cast("bigint")


def batch_start(batch: Column, batch_millis: int = BATCH_MILLIS) -> Column:
    return F.timestamp_millis(batch * batch_millis)


def to_lines(clicks: DataFrame) -> DataFrame:
    """Decoded clicks back as keyless text records: ``epoch_millis,area,city,user_id,ad_id``."""
    value = F.concat_ws(",", F.unix_millis("ts").cast("string"), "area", "city", "user_id", "ad_id")
    return clicks.select("kafka_partition", "kafka_offset", F.lit(None).cast("binary").alias("record_key"),
                         value.alias("value"))
