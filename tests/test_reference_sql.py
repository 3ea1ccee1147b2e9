"""Every report with reference SQL matches DuckDB over the sf0.01 tables, value for value."""

from __future__ import annotations

import pytest

from mallpulse.plans import ads, categories, customers, dashboard, ingest, pages, products, sessions, tasks
from tests.oracle import assert_same, duck

CASES = [
    (categories, "category_top10"), (categories, "category_action_counts"),
    (categories, "action_category_rows"), (categories, "category_session_clicks"),
    (categories, "category_top10_sessions"), (categories, "category_top10_by_day"),
    (categories, "area_top3_categories"), (categories, "category_top10_by_area"),
    (pages, "page_visit_counts"), (pages, "session_page_hops"), (pages, "page_hop_counts"),
    (pages, "page_conversion_rate"), (pages, "page_conversion_by_day"), (pages, "session_page_paths"),
    (products, "area_top3_products"), (products, "area_bottom3_products"), (products, "area_product_clicks"),
    (products, "area_product_city_clicks"), (products, "product_order_pay_counts"),
    (products, "product_top10_clicks"), (products, "click_actions_enriched"),
    (tasks, "task_conditions"), (tasks, "users_matching_profile"), (tasks, "task_filtered_actions"),
    (tasks, "category_top10_for_task"), (tasks, "category_top10_sessions_for_task"),
    (tasks, "page_conversion_for_task"),
    (sessions, "session_summary"), (sessions, "city_daily_active_users"), (sessions, "user_daily_activity"),
    (sessions, "keyword_top10"), (sessions, "search_then_click_rate"),
    (customers, "user_retention_cohorts"), (customers, "product_purchase_funnel"),
    (customers, "products_ordered_together"), (customers, "ad_order_attribution"),
    (dashboard, "site_daily_dashboard"),
    (ingest, "visit_action_ingest"), (ingest, "action_log_quality"),
    (ads, "ad_blacklist"), (ads, "ad_accepted_clicks"), (ads, "ad_user_day_counts"),
    (ads, "ad_daily_area_city_counts"), (ads, "ad_daily_counts_kv"), (ads, "ad_area_day_totals"),
    (ads, "ad_daily_area_top3_rows"), (ads, "ad_daily_area_top3"), (ads, "ad_minute_counts"),
    (ads, "ad_last_hour_trend"), (ads, "ad_last_hour_by_arrival"), (ads, "ad_hourly_area_counts"),
    (ads, "ad_area_city_shares"), (ads, "ad_blocked_clicks"), (ads, "ad_daily_counts_watermarked"),
    (ads, "ad_log_quality"), (ads, "ad_clicks_to_lines"),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(request, data_dir):
    import os
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path, duck(path)


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference_sql(spark, sf, module, name):
    path, con = sf
    df = getattr(module, f"run_{name}")(spark, path)
    assert_same(df, con, getattr(module, f"{name.upper()}_SQL"))
