"""Landing the raw action log: de-duplicated, late rows flagged, written by date partition.

Copies share ``action_id`` (and so the whole row, including the landing
date), so ``dropDuplicates(["action_id"])`` keeps one and the write can
replace just the date partitions present in the input. Late rows land in
partitions of later dates, so the range of action times in each partition is
kept beside the table: a reader of a few days opens only the partitions whose
range reaches them. The quality report
counts copies, late rows and unknown dimension keys per landed partition,
pre-aggregating by key before looking the keys up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.functions.actions import is_product_click
from mallpulse.functions.timeparts import utc_day_text, utc_midnight
from mallpulse.session import run_dir
from mallpulse.sinks.tables import replace_partitions
from mallpulse.sinks.versions import VersionedTable
from mallpulse.sources.tables import USER_VISIT_ACTION, read_table


def clean_actions(actions: DataFrame) -> DataFrame:
    """One row per action id, columns unchanged, plus ``is_late`` (date differs from the UTC day)."""
    once = actions.dropDuplicates(["action_id"])
    return once.withColumn("is_late", F.coalesce(F.col("date") != utc_day_text("action_time"), F.lit(False)))


def _time_ranges(path: str) -> VersionedTable:
    return VersionedTable(f"{path.rstrip('/')}_time_ranges", "date string, first_time timestamp, last_time timestamp")


def widen_time_ranges(actions: DataFrame, path: str) -> None:
    """Extend the stored range of each date partition by the rows about to be written to it.

    This comes before the write, and ranges never shrink, so a reader misses
    no row wherever a run is interrupted. One run at a time may write a table.
    """
    fresh = actions.groupBy("date").agg(F.min("action_time").alias("first_time"), F.max("action_time").alias("last_time"))
    table = _time_ranges(path)
    both = table.read(actions.sparkSession).unionByName(fresh)
    table.replace(both.groupBy("date").agg(F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time")).coalesce(1))


def ingest_actions(actions: DataFrame, out_path: str) -> dict[str, int]:
    """Write the cleaned log partitioned by date, replacing only the dates present.

    Returns the input rows, the written rows and the copies dropped; the
    counts are also stored beside the table, under ``_ingest_metrics``.
    """
    spark = actions.sparkSession
    cleaned = clean_actions(actions)
    widen_time_ranges(actions, out_path)
    replace_partitions(cleaned.hint("rebalance", F.col("date")), out_path, ["date"])
    written = spark.read.schema(_INGESTED_SCHEMA).parquet(out_path)
    dates = [r["date"] for r in actions.select("date").distinct().collect()]
    stats = {"input_rows": actions.count(),
             "written_rows": written.filter(F.col("date").isin(dates)).count()}
    stats["dropped_copies"] = stats["input_rows"] - stats["written_rows"]
    spark.createDataFrame([stats]).write.mode("append").json(f"{out_path.rstrip('/')}_ingest_metrics")
    return stats


_INGESTED_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in USER_VISIT_ACTION.fields) \
    + ", is_late boolean"


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """The ingested table with the log's column order and ``is_late``."""
    df = spark.read.schema(_INGESTED_SCHEMA).parquet(path)
    return df.select(*[f.name for f in USER_VISIT_ACTION.fields], "is_late")


def read_ingested_days(spark: SparkSession, path: str, first: dt.date, last: dt.date) -> DataFrame:
    """The ingested actions of the UTC days from ``first`` to ``last``.

    Partitions whose range of action times lies outside are not opened; those
    without a known range are.
    """
    start, end = utc_midnight(first), utc_midnight(last + dt.timedelta(days=1))
    outside = _time_ranges(path).read(spark).where((F.col("last_time") < start) | (F.col("first_time") >= end) | F.col("last_time").isNull())
    closed = [r.date for r in outside.where("date is not null").select("date").collect()]
    rows = read_ingested(spark, path).where((F.col("action_time") >= start) & (F.col("action_time") < end))
    return rows.where(F.col("date").isNull() | ~F.col("date").isin(closed)) if closed else rows


def action_log_quality(actions: DataFrame, cities: DataFrame, products: DataFrame) -> DataFrame:
    """Per landed date: rows, copies, late rows, null and unknown cities, unknown clicked products."""
    flagged = actions.select(
        "date", "action_id", "city_id",
        F.when(is_product_click(), F.col("click_product_id")).alias("product_id"),
        F.coalesce(F.col("date") != utc_day_text("action_time"), F.lit(False)).alias("late"))
    per_key = flagged.groupBy("date", "city_id", "product_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("late").alias("late"))
    known_city = cities.select("city_id", F.lit(True).alias("_city"))
    known_product = products.select("product_id", F.lit(True).alias("_product"))
    checked = (per_key.join(known_city, "city_id", "left").join(known_product, "product_id", "left"))
    sums = checked.groupBy("date").agg(
        F.sum("rows").alias("rows"), F.sum("late").alias("late"),
        F.sum(F.when(F.col("city_id").isNull(), F.col("rows")).otherwise(0)).alias("null_city"),
        F.sum(F.when(F.col("city_id").isNotNull() & F.col("_city").isNull(), F.col("rows")).otherwise(0))
         .alias("unknown_city"),
        F.sum(F.when(F.col("product_id").isNotNull() & F.col("_product").isNull(), F.col("rows")).otherwise(0))
         .alias("unknown_product"))
    ids = flagged.groupBy("date").agg(F.count_distinct("action_id").alias("_ids"))
    out = sums.join(ids, "date")
    return out.select("date", F.col("rows").cast("bigint"), (F.col("rows") - F.col("_ids")).alias("copies"),
                      *[F.col(c).cast("bigint") for c in ("late", "null_city", "unknown_city", "unknown_product")])


# Reference SQL (DuckDB) for the reports above, over views named as the tables.

VISIT_ACTION_INGEST_SQL = """
SELECT DISTINCT ON (action_id) *,
       coalesce(date <> CAST(CAST(timezone('UTC', action_time) AS DATE) AS VARCHAR), FALSE) AS is_late
FROM user_visit_action
"""

ACTION_LOG_QUALITY_SQL = """
SELECT v.date, count(*) AS rows, count(*) - count(DISTINCT v.action_id) AS copies,
       count(*) FILTER (WHERE v.date <> CAST(CAST(timezone('UTC', v.action_time) AS DATE) AS VARCHAR)) AS late,
       count(*) FILTER (WHERE v.city_id IS NULL) AS null_city,
       count(*) FILTER (WHERE v.city_id IS NOT NULL AND c.city_id IS NULL) AS unknown_city,
       count(*) FILTER (WHERE v.click_product_id IS NOT NULL AND v.click_product_id > -1
                        AND p.product_id IS NULL) AS unknown_product
FROM user_visit_action v
LEFT JOIN city_info c ON v.city_id = c.city_id
LEFT JOIN product_info p ON v.click_product_id = p.product_id
GROUP BY v.date
"""


def run_visit_action_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_dir(spark, "visit-action-ingest") + "/user_visit_action"
    ingest_actions(read_table(spark, base_dir, "user_visit_action"), out)
    return read_ingested(spark, out)


def run_action_log_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return action_log_quality(read_table(spark, base_dir, "user_visit_action"),
                              read_table(spark, base_dir, "city_info"), read_table(spark, base_dir, "product_info"))
