"""Small hand-made tables for the worked examples (invented rows, made up for the tests)."""

from __future__ import annotations

import datetime as dt

from mallpulse.sources.tables import AD_CLICK_LOG, CITY_INFO, PRODUCT_INFO, USER_VISIT_ACTION

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def action(aid, session, page, cat=-1, prod=-1, orders=None, pays=None, city=1, t=None, user=1,
           keyword=None, date=None, order_products=None, pay_products=None):
    when = t if t is not None else T0 + dt.timedelta(seconds=aid)
    return (aid, date or when.strftime("%Y-%m-%d"), user, session, page, when, keyword, cat, prod, orders,
            order_products, pays, pay_products, city)


def clickstream_rows():
    """Worked example: sessions s1-s4 over cities 1-3 (A, B, C) of area N, products 10-12."""
    return [
        action(1, "s1", 1, 1, 10, city=1), action(2, "s1", 2, 1, 10, city=1),
        action(3, "s1", 3, orders="1,2", city=1), action(4, "s1", 4, pays="1,2", city=1),
        action(5, "s2", 1, 1, 10, city=2), action(6, "s2", 9, 2, 11, city=2),
        action(7, "s2", 2, orders="2,2,", city=2),
        action(8, "s3", 1, 1, 10, orders="3", city=3), action(9, "s3", 2, 2, 12, city=3),
        action(10, "s3", 1, city=3), action(11, "s4", 5, orders="4", pays="5", city=3),
    ]


def frames(spark, rows=None):
    actions = spark.createDataFrame(rows if rows is not None else clickstream_rows(), USER_VISIT_ACTION)
    cities = spark.createDataFrame([(1, "A", "N"), (2, "B", "N"), (3, "C", "N")], CITY_INFO)
    products = spark.createDataFrame([(10, "p10", None), (11, "p11", None), (12, "p12", None)], PRODUCT_INFO)
    return actions, cities, products


def ad_records(spark, lines):
    """Ad-click records from (batch, text line) pairs, one record per line, arriving in its batch."""
    rows = []
    for i, (batch, line) in enumerate(lines):
        arrival = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=batch * 3000 + i)
        rows.append((i, 0, arrival, line))
    return spark.createDataFrame(rows, AD_CLICK_LOG)
