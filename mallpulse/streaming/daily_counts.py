"""Clicks per day, area, city and ad as a stream whose state stays small: closed days are dropped from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mallpulse.functions.timeparts import utc_day
from mallpulse.sinks.tables import latest_by_key, read_batches, write_batch
from mallpulse.streaming.common import start

KEYS = ["day", "area", "city", "ad_id"]
COUNTS = "day date, area string, city string, ad_id string, click_count bigint"


def start_daily_counts(clicks: DataFrame, root: str, delay: str = "1 hour", trigger: dict | None = None) -> StreamingQuery:
    """Count a stream of accepted clicks (``ts``, ``area``, ``city``, ``ad_id``) by UTC day, and store what changes.

    A day is closed once a click ``delay`` after its end has been seen in an
    earlier micro-batch. Its counts then leave the state, and clicks that
    still come for it are dropped. State and offsets are checkpointed under
    ``root``, so a restarted stream goes on where it stopped.
    """
    path = f"{root.rstrip('/')}/daily-counts"
    counts = (clicks.withWatermark("ts", delay).groupBy(F.window("ts", "1 day"), "area", "city", "ad_id")
              .agg(F.count(F.lit(1)).alias("click_count"))
              .select(utc_day("window.start").alias("day"), "area", "city", "ad_id", "click_count"))
    writer = (counts.writeStream.outputMode("update").queryName("ad_daily_counts")
              .foreachBatch(lambda changed, batch_id: write_batch(changed, path, batch_id))
              .option("checkpointLocation", f"{root.rstrip('/')}/checkpoints/daily-counts"))
    return start(writer, trigger)


def read_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """The current count of every key, closed days included."""
    return latest_by_key(read_batches(spark, f"{root.rstrip('/')}/daily-counts", COUNTS), KEYS)
