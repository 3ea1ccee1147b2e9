"""Plan shape: no Python evaluation or cartesian products, filters reach the scan, top-k trims early."""

from __future__ import annotations

import os

import pytest

from mallpulse.plans import ads, categories, pages, products, sessions, tasks


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [
    categories.run_category_top10, categories.run_category_top10_sessions, pages.run_page_conversion_rate,
    pages.run_session_page_hops, products.run_area_top3_products, sessions.run_session_summary,
    ads.run_ad_accepted_clicks, ads.run_ad_daily_area_top3, ads.run_ad_last_hour_trend,
], ids=lambda f: f.__name__)
def test_no_python_or_cartesian(spark, data_dir, fn):
    plan = _plan(fn(spark, os.path.join(data_dir, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_task_date_range_is_pushed_to_the_scan(spark, data_dir):
    df = tasks.run_task_filtered_actions(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(action_time), GreaterThanOrEqual(action_time" in plan


def test_per_group_top_k_trims_before_the_shuffle(spark, data_dir):
    df = categories.run_category_top10_sessions(spark, os.path.join(data_dir, "sf0.001"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan or "Partial" in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    df = categories.run_category_top10(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<click_category_id:bigint,order_category_ids:string,pay_category_ids:string>" in plan
