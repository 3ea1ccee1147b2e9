"""Operators checked against brute-force versions: session order, distinct counts, percentiles."""

from __future__ import annotations

import math
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from mallpulse.operators.distinct import distinct_counts
from mallpulse.operators.session_order import with_next
from mallpulse.plans import sessions
from mallpulse.sources.tables import read_table


def _actions(spark, data_dir, sf="odd"):
    return read_table(spark, os.path.join(data_dir, sf), "user_visit_action")


def test_next_in_session_equals_plain_window_for_any_chunk(spark, data_dir):
    actions = _actions(spark, data_dir).select("session_id", "action_time", "action_id", "page_id")
    w = Window.partitionBy("session_id").orderBy("action_time", "action_id")
    want = actions.select("session_id", F.row_number().over(w).alias("seq"), "action_id", "page_id",
                          F.lead("page_id").over(w).alias("next_page_id"))
    for chunk in (1, 60, 86_400):
        got = with_next(actions, carry=["page_id"], chunk_seconds=chunk, with_seq=True).select(
            "session_id", "seq", "action_id", "page_id", "next_page_id")
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0, chunk


def test_distinct_counts_are_exact_when_small_and_close_when_large(spark):
    small = spark.range(0, 5000).select((F.col("id") % 7).alias("g"), (F.col("id") % 93).alias("v"))
    big = spark.range(0, 200_000).select(F.lit(100).alias("g"), F.col("id").alias("v"))
    df = small.unionByName(big)
    got = {r["g"]: r["n"] for r in distinct_counts(df, ["g"], {"n": "v"}).collect()}
    exact = {r["g"]: r["n"] for r in df.groupBy("g").agg(F.count_distinct("v").alias("n")).collect()}
    for g, n in exact.items():
        if n < 100:
            assert got[g] == n
        else:
            assert abs(got[g] - n) <= 0.05 * n


def test_category_distinct_sessions_within_tolerance(spark, data_dir):
    actions = _actions(spark, data_dir, "sf0.01")
    got = {r["category_id"]: (r["sessions"], r["users"]) for r in sessions.category_distinct_sessions(actions).collect()}
    clicks = actions.filter(F.col("click_category_id").isNotNull() & (F.col("click_category_id") != -1))
    exact = clicks.groupBy(F.col("click_category_id").cast("string").alias("c")).agg(
        F.count_distinct("session_id").alias("s"), F.count_distinct("user_id").alias("u")).collect()
    assert len(got) == len(exact)
    for r in exact:
        for est, n in zip(got[r["c"]], (r["s"], r["u"])):
            assert est == n if n < 100 else abs(est - n) <= 0.05 * n


def test_session_length_percentiles_within_rank_tolerance(spark, data_dir):
    actions = _actions(spark, data_dir, "sf0.01")
    got = sessions.session_length_percentiles(actions).collect()
    once = actions.dropDuplicates(["action_id"])
    per = once.groupBy("session_id").agg(F.count(F.lit(1)).alias("n"), F.min("action_time").alias("t0"),
                                         F.max("action_time").alias("t1")).collect()
    by_day: dict = {}
    for r in per:
        by_day.setdefault(r["t0"].date(), []).append((r["n"], int((r["t1"] - r["t0"]).total_seconds())))
    for r in got:
        values = by_day[r["day"]]
        assert r["sessions"] == len(values)
        tol = math.ceil(0.01 * len(values))
        rank = math.ceil(r["percentile"] / 100 * len(values))
        for idx, key in ((0, "actions_p"), (1, "seconds_p")):
            ordered = sorted(v[idx] for v in values)
            window = ordered[max(0, rank - 1 - tol):rank + tol]
            assert r[key] in window
