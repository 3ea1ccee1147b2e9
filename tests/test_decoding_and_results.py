"""Odd ad lines, points in time with a zone, and reports stored for every task."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

from mallpulse.plans import ads, offline
from mallpulse.session import run_dir
from mallpulse.sources.ad_log import decode, rejects
from mallpulse.sources.tables import read_table


def test_odd_lines_are_quarantined_without_failing(spark):
    # Deliberately damaged lines, made up for this test.
    lines = {1: "-9223372036854775808,a,b,1,2", 2: "123\n,a,b,1,2", 3: "1,a,b,1,\n", 4: "1,a,b,1,,,", 5: "+7,a,b,1,2,more", 6: None}
    rows = spark.createDataFrame([(k, 0, datetime(2026, 3, 12), v) for k, v in lines.items()],
                                 "kafka_offset bigint, kafka_partition int, arrival_time timestamp, value string")
    assert {r.kafka_offset: r.reason for r in rejects(rows).collect()} == {1: "bad_time", 2: "bad_time", 4: "short", 6: "short"}
    assert {r.kafka_offset: r.ad_id for r in decode(rows).collect()} == {3: "\n", 5: "2"}


def test_trend_reads_a_zoned_time_as_that_moment(spark, data_dir):
    accepted = ads.accepted_clicks(read_table(spark, os.path.join(data_dir, "sf0.001"), "ad_click_log"))
    utc = datetime(2026, 3, 13, 10, tzinfo=timezone.utc)
    there = utc.astimezone(timezone(timedelta(hours=8)))
    here, same = (sorted(map(tuple, ads.last_hour_trend(accepted, t).collect())) for t in (utc, there))
    assert here == same == sorted(map(tuple, ads.last_hour_trend(accepted, datetime(2026, 3, 13, 10)).collect()))


def test_every_task_can_be_stored(spark, data_dir):
    base, out = os.path.join(data_dir, "sf0.001"), run_dir(spark, "test-reports")
    for task in read_table(spark, base, "task_params").collect():
        rows = {r.report: r.rows for r in offline.run_offline_reports(spark, base, out, task.task_id).collect()}
        assert len(rows) == 4 and rows["area_click_top10"] > 0


def test_reports_replace_their_own_rows(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    spark.conf.set("spark.mallpulse.results.dir", scratch)
    try:
        for run in (offline.run_category_top10, offline.run_category_top10_sessions_for_task, offline.run_page_conversion_rate):
            first, second = run(spark, base), run(spark, base)
            assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect())) != []
    finally:
        spark.conf.unset("spark.mallpulse.results.dir")
    tasks = [t.task_id for t in read_table(spark, base, "task_params").limit(2).collect()]
    one, other = (offline.kept_report(spark.createDataFrame([(t,)], "task_id string"), "r", scratch, t) for t in tasks)
    offline.kept_report(spark.createDataFrame([], "task_id string"), "r", scratch, tasks[0])
    assert other.count() == 1 and offline.kept_report(one, "copy", scratch).count() == 1
