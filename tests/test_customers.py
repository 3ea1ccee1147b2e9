"""Hand-derived answers for what customers do after a visit, a click or an order (invented rows)."""

from __future__ import annotations

import datetime as dt

from mallpulse.plans import ads, customers
from tests.rows import T0, action, ad_records, frames

DAY = dt.timedelta(days=1)
MILLIS = int(T0.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_latest_click_within_the_lookback_gets_the_purchase(spark):
    lines = [f"{MILLIS},N,A,1,old", f"{MILLIS + 5000},N,A,1,first", f"{MILLIS + 5000},N,A,1,second", f"{MILLIS},N,A,01,other"]
    clicks = ads.accepted_clicks(ad_records(spark, [(0, line) for line in lines]))
    late = T0 + DAY
    actions, _, _ = frames(spark, [
        action(1, "s", 1, orders="1", t=T0 + dt.timedelta(seconds=5)),   # equal times: the smaller offset
        action(2, "s", 1, pays="1", t=T0),                              # a click at the same instant counts
        action(2, "s", 1, pays="1", t=T0),                              # a copy does not
        action(3, "s", 1, pays="1", t=late + dt.timedelta(seconds=4)),
        action(4, "s", 1, pays="1", t=late + dt.timedelta(seconds=5)),   # exactly a day later is too late
        action(5, "s", 1, pays="1", t=T0 - dt.timedelta(seconds=1)),
    ])
    got = _rows(customers.ad_order_attribution(clicks, actions))
    day = T0.date()
    assert got == [("first", day, 1, 1, 1, 1, 1.0), ("old", day, 1, 0, 1, 1, 1.0), ("other", day, 1, 0, 0, 0, 0.0),
                   ("second", day, 1, 0, 0, 0, 0.0)]


def test_funnel_counts_users_who_take_the_steps_in_order(spark):
    actions, _, products = frames(spark, [
        action(1, "a", 1, 1, 10, user=1), action(2, "a", 1, orders="1", order_products=" 10,x,10", user=1),
        action(3, "b", 1, pays="1", pay_products="10", user=1),
        action(4, "c", 1, orders="1", order_products="10", user=2), action(5, "c", 1, 1, 10, user=2),
        action(6, "c", 1, pays="1", pay_products="10", user=2), action(7, "c", 1, 1, 99, user=2)])
    assert _rows(customers.product_purchase_funnel(actions, products)) == [
        (10, "p10", 2, 1, 1, 0.5, 1.0), (99, None, 1, 0, 0, 0.0, None)]


def test_pairs_count_each_order_once_in_both_directions(spark):
    actions, _, _ = frames(spark, [
        action(1, "a", 1, orders="1", order_products="2,1,2"), action(1, "a", 1, orders="1", order_products="2,1,2"),
        action(2, "a", 1, orders="1", order_products="1"), action(3, "a", 1, orders="1", order_products="x,"),
        action(4, "a", 1, orders="1", order_products="3")])
    assert _rows(customers.products_ordered_together(actions)) == [(1, 2, 1, 2, 0.5, 1.5), (2, 1, 1, 1, 1.0, 1.5)]


def test_retention_counts_days_since_the_first_visit(spark):
    actions, _, _ = frames(spark, [
        action(1, "a", 1, user=1), action(2, "a", 1, user=1), action(3, "b", 1, user=1, t=T0 + 2 * DAY),
        action(4, "c", 1, user=2), action(5, "d", 1, user=3, t=T0 + DAY)])
    day = T0.date()
    assert _rows(customers.user_retention_cohorts(actions)) == [(day, 0, 2, 2, 1.0), (day, 2, 2, 1, 0.5), (day + DAY, 0, 1, 1, 1.0)]
