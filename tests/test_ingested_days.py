"""Reading a few days of the ingested log opens only the partitions that can hold them."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from mallpulse.plans.ingest import clean_actions, ingest_actions, read_ingested, read_ingested_days
from mallpulse.plans.tasks import task_actions_from_ingested, task_filtered_actions
from mallpulse.sources.tables import read_table
from mallpulse.sources.tasks import default_task_id, load_task
from tests.oracle import rows_of_spark

DAYS = dt.date(2026, 3, 5), dt.date(2026, 3, 7)


def test_late_rows_are_found_and_other_partitions_stay_closed(spark, data_dir, scratch):
    log = read_table(spark, os.path.join(data_dir, "sf0.001"), "user_visit_action")
    path = f"{scratch}/log"
    ingest_actions(log.where("date <= '2026-03-06'"), path)
    ingest_actions(log.where("date >= '2026-03-06'"), path)
    of_days = F.to_date("action_time").between(*DAYS)
    want = rows_of_spark(clean_actions(log).where(of_days))
    assert rows_of_spark(read_ingested_days(spark, path, *DAYS)) == want
    assert {r.date for r in read_ingested(spark, path).where(of_days).select("date").distinct().collect()} > {"2026-03-05", "2026-03-06", "2026-03-07"}
    for date in ("2026-03-01", "2026-03-12"):
        with open(f"{path.removeprefix('file:')}/date={date}/part-broken.parquet", "w") as file:
            file.write("made up for the test: no Parquet file, so that opening this partition fails")
    assert rows_of_spark(read_ingested_days(spark, path, *DAYS)) == want
    with pytest.raises(Exception, match="part-broken"):
        read_ingested(spark, path).where(of_days).collect()


def test_a_task_selects_the_same_actions(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    log, users = read_table(spark, base, "user_visit_action"), read_table(spark, base, "user_info")
    ingest_actions(log, f"{scratch}/log")
    params = read_table(spark, base, "task_params")
    cond = load_task(params, default_task_id(params))
    got = task_actions_from_ingested(spark, f"{scratch}/log", users, cond).drop("is_late")
    assert rows_of_spark(got) == rows_of_spark(task_filtered_actions(log, users, cond).distinct())


def test_partitions_without_a_known_range_are_read(spark, scratch):
    rows = spark.createDataFrame([("2026-03-05", 1), (None, 2)], "date string, action_id bigint")
    log = rows.withColumn("action_time", F.lit("2026-03-05 10:00:00").cast("timestamp")).withColumn("is_late", F.lit(False))
    log.write.partitionBy("date").parquet(f"{scratch}/log")
    assert {r.action_id for r in read_ingested_days(spark, f"{scratch}/log", *DAYS).collect()} == {1, 2}
