"""Hand-derived answers on tiny inputs: precedence, list tokens, detours, ties, shares, bans."""

from __future__ import annotations

import datetime as dt

from mallpulse.plans import ads, categories, pages, products
from tests.rows import action, ad_records, frames


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_category_counts_follow_precedence_and_tokens(spark):
    actions, _, _ = frames(spark)
    got = _rows(categories.category_top10(actions), "category_id", "click_count", "order_count", "pay_count", "rank")
    # click beats order (action 8), order beats pay (11), repeats count, trailing comma adds nothing
    assert got == [("1", 4, 1, 1, 1), ("2", 2, 3, 1, 2), ("4", 0, 1, 0, 3)]


def test_top_sessions_per_category(spark):
    actions, _, _ = frames(spark)
    got = _rows(categories.category_top10_sessions(actions), "category_id", "session_id", "click_count", "rank")
    assert got == [("1", "s1", 2, 1), ("1", "s2", 1, 2), ("1", "s3", 1, 3), ("2", "s2", 1, 1), ("2", "s3", 1, 2)]


def test_page_conversion_counts_adjacent_hops_only(spark):
    actions, _, _ = frames(spark)
    got = _rows(pages.page_conversion_rate(actions, [1, 2, 3, 4, 5]), "page_flow", "hop_count", "visit_count",
                "rate_pct")
    # s2 goes 1 -> 9 -> 2, which is not a 1->2 hop; the last visit of s3 to page 1 is in the denominator
    assert got == [("1->2", 2, 4, "50.00%"), ("2->3", 1, 3, "33.33%"), ("3->4", 1, 1, "100.00%")]


def test_page_conversion_repeated_pair_and_self_hop(spark):
    rows = [action(1, "s", 2), action(2, "s", 2), action(3, "s", 3), action(4, "s", 2), action(5, "s", 3)]
    actions, _, _ = frames(spark, rows)
    got = _rows(pages.page_conversion_rate(actions, [2, 3, 2, 3, 2, 2]), "page_flow", "hop_count", "visit_count")
    assert got == [("2->2", 1, 3), ("2->3", 2, 3), ("3->2", 1, 2)]


def test_area_top_products_in_both_directions(spark):
    actions, cities, prods = frames(spark)
    top = _rows(products.area_top_products(actions, cities, prods), "product_name", "click_count",
                "city_remark", "rank")
    assert top == [("p10", 4, "A50.0%,B25.0%,其他25.0%", 1), ("p11", 1, "B100.0%,其他0.0%", 2),
                   ("p12", 1, "C100.0%,其他0.0%", 2)]
    low = _rows(products.area_top_products(actions, cities, prods, ascending=True), "product_name", "rank")
    assert low == [("p10", 3), ("p11", 1), ("p12", 1)]


def test_unknown_city_and_product_drop_out(spark):
    rows = [action(1, "s", 1, 1, 10, city=1), action(2, "s", 1, 1, 99, city=1), action(3, "s", 1, 1, 10, city=7)]
    actions, cities, prods = frames(spark, rows)
    got = _rows(products.area_product_clicks(actions, cities, prods), "product_name", "click_count")
    assert got == [("p10", 1)]


def test_four_to_one_split_is_never_negative(spark):
    rows = [action(i, "s", 1, 1, 10, city=1) for i in range(1, 5)] + [action(5, "s", 1, 1, 10, city=2)]
    actions, cities, prods = frames(spark, rows)
    got = _rows(products.area_product_clicks(actions, cities, prods), "city_remark")
    assert got == [("A80.0%,B20.0%,其他0.0%",)]


AD_LINES = [  # (batch, line), threshold 2, made up for the test
    (0, "1553126280000,N,A,100,1"), (0, "1553126290000,N,A,100,1"), (0, "1553126300000,N,A,100,1"),
    (0, "1553126340000,N,B,101,1"), (1, "1553126350000,N,A,100,2"), (1, "1553126360000,N,B,101,2"),
    (1, "1553126400000,N,B,101,1"),
]


def test_blacklist_bans_from_the_next_batch(spark):
    log = ad_records(spark, AD_LINES)
    assert _rows(ads.blacklist(log, threshold=2), "user_id", "banned_batch") == [("100", 0)]
    accepted = ads.accepted_clicks(log, threshold=2)
    assert accepted.count() == 6
    daily = _rows(ads.daily_area_city_counts(accepted), "day", "area", "city", "ad_id", "click_count")
    assert daily == [(dt.date(2019, 3, 20), "N", "A", "1", 3), (dt.date(2019, 3, 20), "N", "B", "1", 1),
                     (dt.date(2019, 3, 20), "N", "B", "2", 1), (dt.date(2019, 3, 21), "N", "B", "1", 1)]
    top = _rows(ads.daily_area_top_json(ads.daily_area_city_counts(accepted)), "day", "top_ads_json")
    assert top == [(dt.date(2019, 3, 20), '[{"1":4},{"2":1}]'), (dt.date(2019, 3, 21), '[{"1":1}]')]
    trend = _rows(ads.last_hour_trend(accepted), "ad_id", "minute_counts_json")
    assert trend == [("1", '[{"23:58":3},{"23:59":1},{"00:00":1}]'), ("2", '[{"23:59":1}]')]


def test_threshold_99_and_100(spark):
    lines = [(0, f"{1553126280000 + i},N,A,7,1") for i in range(99)] + [(1, "1553126390000,N,A,7,1")]
    lines += [(2, "1553126391000,N,A,7,3")]
    log = ad_records(spark, lines)
    assert _rows(ads.blacklist(log), "user_id", "banned_batch") == [("7", 1)]
    assert ads.accepted_clicks(log).count() == 100
    assert _rows(ads.blocked_clicks(log), "user_id", "accepted", "dropped") == [("7", 100, 1)]


def test_malformed_lines_go_to_rejects(spark):
    lines = [(0, ""), (0, "1553126280000,N,A"), (0, " 1553126280000,N,A,1,1"), (0, "NaN,N,A,1,1"),
             (0, "1553126280000;N;A;1;1"), (0, "1553126280000,N,A,1,1,app,extra"), (0, "1553126280000,N,A,1,1,,"),
             (0, "+1553126280000,N,,1,1"), (0, "99999999999999999999,N,A,1,1")]
    log = ad_records(spark, lines)
    rej = dict(_rows(ads.rejects(log), "value", "reason"))
    assert rej[""] == "short" and rej["1553126280000,N,A"] == "short"
    assert rej[" 1553126280000,N,A,1,1"] == "bad_time" and rej["NaN,N,A,1,1"] == "bad_time"
    assert rej["1553126280000;N;A;1;1"] == "short" and rej["99999999999999999999,N,A,1,1"] == "bad_time"
    decoded = _rows(ads.decode(log), "area", "city", "user_id", "ad_id")
    assert decoded == [("N", "", "1", "1"), ("N", "A", "1", "1"), ("N", "A", "1", "1")]


def test_lines_round_trip(spark):
    log = ad_records(spark, AD_LINES + [(2, "-5,N,A,1,1")])
    lines = ads.to_lines(ads.decode(log))
    again = ad_records(spark, [(0, r["value"]) for r in lines.orderBy("kafka_offset").collect()])
    cols = ("ts", "area", "city", "user_id", "ad_id")
    assert _rows(ads.decode(again), *cols) == _rows(ads.decode(log), *cols)


def test_empty_inputs_give_empty_results(spark):
    actions, cities, prods = frames(spark, [])
    assert categories.category_top10(actions).count() == 0
    assert pages.page_conversion_rate(actions).count() == 0
    assert products.area_top_products(actions, cities, prods).count() == 0
    assert ads.accepted_clicks(ad_records(spark, [])).count() == 0


def test_equal_times_order_by_action_id(spark):
    t = dt.datetime(2026, 3, 2, 10, 0, 0)
    rows = [action(3, "s", 3, t=t), action(1, "s", 1, t=t), action(2, "s", 2, t=t)]
    actions, _, _ = frames(spark, rows)
    hops = _rows(pages.session_page_hops(actions), "seq", "page_id", "next_page_id")
    assert hops == [(1, 1, 2), (2, 2, 3), (3, 3, None)]
