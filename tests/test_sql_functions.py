"""SQL functions give the same texts as the reports built from DataFrames."""

from __future__ import annotations

import os

from mallpulse.functions.sql import register_functions
from mallpulse.operators.shares import share_remark
from mallpulse.plans.products import area_product_clicks
from mallpulse.sources.tables import read_tables
from tests.oracle import rows_of_spark

AREA_PRODUCT_CLICKS = """
WITH per_city AS (
    SELECT area, product_name, city_name, count(*) AS clicks
    FROM user_visit_action JOIN city_info USING (city_id) JOIN product_info ON click_product_id = product_id
    WHERE click_product_id > -1
    GROUP BY area, product_name, city_name)
SELECT area, product_name, sum(clicks) AS click_count, share_remark(collect_list(struct(city_name, clicks)), 2) AS city_remark
FROM per_city GROUP BY area, product_name
"""


def test_plain_sql_gives_the_remarks_of_the_report(spark, data_dir):
    register_functions(spark)
    names = ["user_visit_action", "city_info", "product_info"]
    tables = read_tables(spark, os.path.join(data_dir, "sf0.01"), *names)
    for name, table in zip(names, tables):
        table.createOrReplaceTempView(name)
    got = rows_of_spark(spark.sql(AREA_PRODUCT_CLICKS))
    assert got and got == rows_of_spark(area_product_clicks(*tables))


def test_ties_halves_and_null_items(spark):
    register_functions(spark)
    rows = [("tie", "b", 1), ("tie", "a", 1), ("tie", "c", 1), ("half", "x", 1), ("half", "y", 1999), ("half up", "x", 3), ("half up", "y", 1997),
            ("one", "x", 5), ("null", None, 3), ("null", "x", 1), ("null", "y", 1)]
    counts = spark.createDataFrame(rows, "g string, item string, click_count bigint")
    counts.createOrReplaceTempView("given_counts")
    sql = spark.sql("SELECT g, sum(click_count), share_remark(collect_list(struct(item, click_count)), 2) FROM given_counts GROUP BY g")
    assert rows_of_spark(sql) == rows_of_spark(share_remark(counts, ["g"], "item"))
