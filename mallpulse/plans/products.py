"""Product reports: clicks per area and product name with city shares, rankings, order/pay counts.

Clicks are counted per (city, product id) before any join, so the joins to
the city and product tables see pre-aggregated rows, not the raw log. The
city table is small and broadcast behind a size check; the product table
grows with the catalogue and is joined by the planner's choice (adaptive
execution turns it into a broadcast when the runtime size allows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mallpulse.functions.actions import ORDER, PAY, action_kind, id_tokens, is_product_click
from mallpulse.operators.shares import share_remark
from mallpulse.operators.topk import rank_all, top_n, top_n_per_group
from mallpulse.sources.tables import read_table


def area_product_city_counts(actions: DataFrame, cities: DataFrame, products: DataFrame) -> DataFrame:
    """Clicks per (area, product name, city name); unknown cities and products drop out."""
    clicks = actions.filter(is_product_click()).select("city_id", "click_product_id")
    per_id = clicks.groupBy("city_id", "click_product_id").agg(F.count(F.lit(1)).alias("n"))
    named = (per_id
             .join(cities.select("city_id", "city_name", "area"), "city_id")
             .join(products.select(F.col("product_id").alias("click_product_id"), "product_name"),
                   "click_product_id"))
    return named.groupBy("area", "product_name", "city_name").agg(F.sum("n").alias("click_count"))


def area_product_clicks(actions: DataFrame, cities: DataFrame, products: DataFrame) -> DataFrame:
    """Clicks per (area, product name) with the two leading cities' shares as a remark."""
    per_city = area_product_city_counts(actions, cities, products)
    return share_remark(per_city, ["area", "product_name"], "city_name")


def area_product_city_clicks(actions: DataFrame, cities: DataFrame, products: DataFrame) -> DataFrame:
    """The city breakdown behind the remark: count, share of the group and city position."""
    per_city = area_product_city_counts(actions, cities, products)
    g = Window.partitionBy("area", "product_name")
    ranked = rank_all(per_city, ["area", "product_name"],
                      [F.col("click_count").desc(), F.col("city_name").asc()], "city_rank")
    return ranked.select("area", "product_name", "city_name", "click_count",
                         (F.col("click_count") / F.sum("click_count").over(g)).alias("share"),
                         F.col("city_rank").cast("int"))


def area_top_products(actions: DataFrame, cities: DataFrame, products: DataFrame,
                      n: int = 3, ascending: bool = False) -> DataFrame:
    """Products per area competition-ranked by clicks, kept to rank ``n``; ties may exceed ``n`` rows.

    ``ascending=True`` ranks the least-clicked first.
    """
    clicks = area_product_clicks(actions, cities, products)
    order = F.col("click_count").asc() if ascending else F.col("click_count").desc()
    ranked = top_n_per_group(clicks, ["area"], [order], n, ties=True)
    return ranked.select("area", "product_name", "click_count", "city_remark", F.col("rank").cast("int"))


def product_order_pay_counts(actions: DataFrame) -> DataFrame:
    """Order and pay counts per product id from the product lists of order and pay actions."""
    kind = action_kind()
    tokens = (F.when(kind == ORDER, id_tokens("order_product_ids"))
              .when(kind == PAY, id_tokens("pay_product_ids"))
              .otherwise(F.array().cast("array<bigint>")))
    rows = actions.select(kind.alias("kind"), F.explode(tokens).alias("product_id"))
    return rows.groupBy("product_id").agg(
        F.count_if(F.col("kind") == ORDER).alias("order_count"),
        F.count_if(F.col("kind") == PAY).alias("pay_count"))


def product_top10_clicks(actions: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most clicked product ids, named where the product table knows them."""
    counts = (actions.filter(is_product_click())
              .groupBy(F.col("click_product_id").alias("product_id"))
              .agg(F.count(F.lit(1)).alias("click_count")))
    best = top_n(counts, n, [F.col("click_count").desc(), F.col("product_id").asc()])
    named = best.join(products.select("product_id", "product_name"), "product_id", "left")
    return named.select("product_id", "product_name", "click_count", F.col("rank").cast("int"))


def click_actions_enriched(actions: DataFrame, cities: DataFrame, products: DataFrame) -> DataFrame:
    """Every product click with its city, area and product name (null where unknown)."""
    clicks = actions.filter(is_product_click()).select(
        "action_id", "session_id", "user_id", "action_time", "click_category_id", "click_product_id", "city_id")
    out = (clicks
           .join(cities.select("city_id", "city_name", "area"), "city_id", "left")
           .join(products.select(F.col("product_id").alias("click_product_id"), "product_name"),
                 "click_product_id", "left"))
    return out.select("action_id", "session_id", "user_id", "action_time", "click_category_id",
                      "click_product_id", "product_name", "city_id", "city_name", "area")


# Reference SQL (DuckDB) for the reports above, over views named as the tables.

_CITY_COUNTS_SQL = """
  city_counts AS (
    SELECT c.area, p.product_name, c.city_name, count(*) AS click_count
    FROM user_visit_action v
    JOIN city_info c ON v.city_id = c.city_id
    JOIN product_info p ON v.click_product_id = p.product_id
    WHERE v.click_product_id IS NOT NULL AND v.click_product_id > -1
    GROUP BY 1, 2, 3),
  ranked AS (
    SELECT *, row_number() OVER (PARTITION BY area, product_name ORDER BY click_count DESC, city_name) AS r,
           sum(click_count) OVER (PARTITION BY area, product_name) AS total
    FROM city_counts)"""


def _pct1_sql(n: str, d: str) -> str:
    # Exact half-to-even rounding of 1000 * n / d, from integers.
    q = f"(({n}) * 1000 // ({d}))"
    r = f"(({n}) * 1000 % ({d}))"
    rounded = (f"(CASE WHEN 2 * {r} > ({d}) OR (2 * {r} = ({d}) AND {q} % 2 = 1) "
               f"THEN {q} + 1 ELSE {q} END)")
    return f"(CAST({rounded} // 10 AS VARCHAR) || '.' || CAST({rounded} % 10 AS VARCHAR) || '%')"


AREA_PRODUCT_CLICKS_SQL = f"""
WITH {_CITY_COUNTS_SQL},
  groups AS (
    SELECT area, product_name, max(total) AS click_count,
           string_agg(city_name || {_pct1_sql('click_count', 'total')}, ',' ORDER BY r) AS lead_text,
           max(total) - sum(click_count) AS rest
    FROM ranked WHERE r <= 2 GROUP BY 1, 2)
SELECT area, product_name, click_count,
       lead_text || ',其他' || {_pct1_sql('rest', 'click_count')} AS city_remark
FROM groups
"""

AREA_TOP3_PRODUCTS_SQL = f"""
SELECT * FROM (
  SELECT area, product_name, click_count, city_remark,
         CAST(rank() OVER (PARTITION BY area ORDER BY click_count DESC) AS INTEGER) AS rank
  FROM ({AREA_PRODUCT_CLICKS_SQL}))
WHERE rank <= 3
"""

AREA_BOTTOM3_PRODUCTS_SQL = f"""
SELECT * FROM (
  SELECT area, product_name, click_count, city_remark,
         CAST(rank() OVER (PARTITION BY area ORDER BY click_count ASC) AS INTEGER) AS rank
  FROM ({AREA_PRODUCT_CLICKS_SQL}))
WHERE rank <= 3
"""

AREA_PRODUCT_CITY_CLICKS_SQL = f"""
WITH {_CITY_COUNTS_SQL}
SELECT area, product_name, city_name, click_count, click_count / total AS share,
       CAST(r AS INTEGER) AS city_rank
FROM ranked
"""

PRODUCT_ORDER_PAY_COUNTS_SQL = """
WITH rows AS (
  SELECT CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
              WHEN order_category_ids IS NOT NULL THEN 'order'
              WHEN pay_category_ids IS NOT NULL THEN 'pay' END AS kind,
         order_product_ids, pay_product_ids
  FROM user_visit_action),
  tokens AS (
    SELECT kind, trim(unnest(string_split(order_product_ids, ','))) AS t FROM rows WHERE kind = 'order'
    UNION ALL
    SELECT kind, trim(unnest(string_split(pay_product_ids, ','))) AS t FROM rows WHERE kind = 'pay')
SELECT TRY_CAST(t AS BIGINT) AS product_id,
       count(*) FILTER (WHERE kind = 'order') AS order_count,
       count(*) FILTER (WHERE kind = 'pay') AS pay_count
FROM tokens
WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
GROUP BY 1
"""

PRODUCT_TOP10_CLICKS_SQL = """
WITH counts AS (
  SELECT click_product_id AS product_id, count(*) AS click_count FROM user_visit_action
  WHERE click_product_id IS NOT NULL AND click_product_id > -1 GROUP BY 1),
  best AS (
    SELECT *, CAST(row_number() OVER (ORDER BY click_count DESC, product_id) AS INTEGER) AS rank
    FROM counts QUALIFY rank <= 10)
SELECT b.product_id, p.product_name, b.click_count, b.rank
FROM best b LEFT JOIN product_info p ON b.product_id = p.product_id
"""

CLICK_ACTIONS_ENRICHED_SQL = """
SELECT v.action_id, v.session_id, v.user_id, v.action_time, v.click_category_id, v.click_product_id,
       p.product_name, v.city_id, c.city_name, c.area
FROM user_visit_action v
LEFT JOIN city_info c ON v.city_id = c.city_id
LEFT JOIN product_info p ON v.click_product_id = p.product_id
WHERE v.click_product_id IS NOT NULL AND v.click_product_id > -1
"""


def _three(spark: SparkSession, base_dir: str):
    return (read_table(spark, base_dir, "user_visit_action"), read_table(spark, base_dir, "city_info"),
            read_table(spark, base_dir, "product_info"))


def run_area_top3_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return area_top_products(*_three(spark, base_dir))


def run_area_bottom3_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return area_top_products(*_three(spark, base_dir), ascending=True)


def run_area_product_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return area_product_clicks(*_three(spark, base_dir))


def run_area_product_city_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return area_product_city_clicks(*_three(spark, base_dir))


def run_product_order_pay_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_order_pay_counts(read_table(spark, base_dir, "user_visit_action"))


def run_product_top10_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_top10_clicks(read_table(spark, base_dir, "user_visit_action"),
                                read_table(spark, base_dir, "product_info"))


def run_click_actions_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    return click_actions_enriched(*_three(spark, base_dir))
