"""Category reports: action counts per category, the top ten, and their top sessions.

Each action counts toward categories by its kind (click, order, pay, in
that precedence). Rows are exploded to (kind, category) before the first
shuffle, and the counts are combined map-side, so skewed categories only
ship partial counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.functions.actions import CLICK, ORDER, PAY, action_kind, category_tokens, is_click
from mallpulse.functions.timeparts import utc_day
from mallpulse.operators.topk import top_n, top_n_per_group
from mallpulse.sources.tables import read_table

def count_order() -> list:
    """(clicks, orders, pays) descending, then category id ascending as text."""
    return [F.col("click_count").desc(), F.col("order_count").desc(),
            F.col("pay_count").desc(), F.col("category_id").asc()]


def action_category_rows(actions: DataFrame) -> DataFrame:
    """One row per (action, category it counts toward), with the action's kind."""
    return (actions.select("action_id", action_kind().alias("kind"),
                           F.explode(category_tokens()).alias("category_id")))


def category_action_counts(actions: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Click, order and pay counts per category (and per ``keys`` columns when given)."""
    rows = actions.select(*keys, action_kind().alias("kind"),
                          F.explode(category_tokens()).alias("category_id"))
    return rows.groupBy(*keys, "category_id").agg(
        F.count_if(F.col("kind") == CLICK).alias("click_count"),
        F.count_if(F.col("kind") == ORDER).alias("order_count"),
        F.count_if(F.col("kind") == PAY).alias("pay_count"))


def category_top10(actions: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` categories greatest by (clicks, orders, pays), ties by category id as text."""
    counts = category_action_counts(actions)
    return top_n(counts, n, count_order()).select(
        "category_id", "click_count", "order_count", "pay_count", F.col("rank").cast("int"))


def category_top10_by_day(actions: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` top categories for each UTC day of action time."""
    counts = category_action_counts(actions.withColumn("day", utc_day("action_time")), ("day",))
    ranked = top_n_per_group(counts, ["day"], count_order(), n)
    return ranked.select("day", "category_id", "click_count", "order_count", "pay_count",
                         F.col("rank").cast("int"))


def category_top10_by_area(actions: DataFrame, cities: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` top categories of each sales area; actions of unknown cities drop out.

    Counts are taken per (city, category) first and only then mapped to areas
    through the small city table, so the join sees pre-aggregated rows.
    """
    per_city = category_action_counts(actions, ("city_id",))
    areas = cities.select("city_id", "area")
    counts = per_city.join(areas, "city_id").groupBy("area", "category_id").agg(
        F.sum("click_count").cast("bigint").alias("click_count"),
        F.sum("order_count").cast("bigint").alias("order_count"),
        F.sum("pay_count").cast("bigint").alias("pay_count"))
    ranked = top_n_per_group(counts, ["area"], count_order(), n)
    return ranked.select("area", "category_id", "click_count", "order_count", "pay_count",
                         F.col("rank").cast("int"))


def category_session_clicks(actions: DataFrame) -> DataFrame:
    """Click counts per (category as text, session)."""
    clicks = actions.filter(is_click()).select(
        F.col("click_category_id").cast("string").alias("category_id"), "session_id")
    return clicks.groupBy("category_id", "session_id").agg(F.count(F.lit(1)).alias("click_count"))


def category_top_sessions(actions: DataFrame, top_categories: DataFrame, n: int = 10) -> DataFrame:
    """For each category of ``top_categories``, its ``n`` sessions with most clicks.

    ``top_categories`` is a top-k result (bounded rows), so it is broadcast to
    the semi join. Ties go to the smaller session id; ranks are not shared.
    """
    cats = F.broadcast(top_categories.select("category_id"))
    clicks = actions.filter(is_click()).select(
        F.col("click_category_id").cast("string").alias("category_id"), "session_id")
    counts = (clicks.join(cats, "category_id", "left_semi")
                    .groupBy("category_id", "session_id").agg(F.count(F.lit(1)).alias("click_count")))
    ranked = top_n_per_group(counts, ["category_id"],
                             [F.col("click_count").desc(), F.col("session_id").asc()], n)
    return ranked.select("category_id", "session_id", "click_count", F.col("rank").cast("int"))


def category_top10_sessions(actions: DataFrame, n_categories: int = 10, n_sessions: int = 10) -> DataFrame:
    """The top sessions of the top categories of the same actions."""
    return category_top_sessions(actions, category_top10(actions, n_categories), n_sessions)


def area_top3_categories(actions: DataFrame, cities: DataFrame, n: int = 3) -> DataFrame:
    """Per sales area, the categories with most clicks, competition-ranked up to ``n``."""
    clicks = actions.filter(is_click()).select(
        "city_id", F.col("click_category_id").cast("string").alias("category_id"))
    per_city = clicks.groupBy("city_id", "category_id").agg(F.count(F.lit(1)).alias("n"))
    with_area = per_city.join(cities.select("city_id", "area"), "city_id")
    counts = with_area.groupBy("area", "category_id").agg(F.sum("n").alias("click_count"))
    ranked = top_n_per_group(counts, ["area"], [F.col("click_count").desc()], n, ties=True)
    return ranked.select("area", "category_id", "click_count", F.col("rank").cast("int"))


# Reference SQL (DuckDB) for the reports above, over views named as the tables.

_CATEGORY_TOKENS_SQL = """
  rows AS (
    SELECT action_id, click_category_id, order_category_ids, pay_category_ids, action_time,
           CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
                WHEN order_category_ids IS NOT NULL THEN 'order'
                WHEN pay_category_ids IS NOT NULL THEN 'pay' END AS kind
    FROM user_visit_action),
  tokens AS (
    SELECT action_id, action_time, kind, CAST(click_category_id AS VARCHAR) AS category_id
    FROM rows WHERE kind = 'click'
    UNION ALL
    SELECT action_id, action_time, kind, unnest(string_split(order_category_ids, ','))
    FROM rows WHERE kind = 'order'
    UNION ALL
    SELECT action_id, action_time, kind, unnest(string_split(pay_category_ids, ','))
    FROM rows WHERE kind = 'pay'),
  kept AS (SELECT * FROM tokens WHERE category_id <> '')"""

ACTION_CATEGORY_ROWS_SQL = f"""
WITH {_CATEGORY_TOKENS_SQL}
SELECT action_id, kind, category_id FROM kept
"""

CATEGORY_ACTION_COUNTS_SQL = f"""
WITH {_CATEGORY_TOKENS_SQL}
SELECT category_id,
       count(*) FILTER (WHERE kind = 'click') AS click_count,
       count(*) FILTER (WHERE kind = 'order') AS order_count,
       count(*) FILTER (WHERE kind = 'pay') AS pay_count
FROM kept GROUP BY category_id
"""

CATEGORY_TOP10_SQL = f"""
WITH counts AS ({CATEGORY_ACTION_COUNTS_SQL})
SELECT category_id, click_count, order_count, pay_count,
       CAST(row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC,
                                        category_id) AS INTEGER) AS rank
FROM counts
QUALIFY rank <= 10
"""

CATEGORY_TOP10_BY_DAY_SQL = f"""
WITH {_CATEGORY_TOKENS_SQL},
  counts AS (
    SELECT CAST(timezone('UTC', action_time) AS DATE) AS day, category_id,
           count(*) FILTER (WHERE kind = 'click') AS click_count,
           count(*) FILTER (WHERE kind = 'order') AS order_count,
           count(*) FILTER (WHERE kind = 'pay') AS pay_count
    FROM kept GROUP BY 1, 2)
SELECT day, category_id, click_count, order_count, pay_count,
       CAST(row_number() OVER (PARTITION BY day ORDER BY click_count DESC, order_count DESC,
                               pay_count DESC, category_id) AS INTEGER) AS rank
FROM counts
QUALIFY rank <= 10
"""

CATEGORY_TOP10_BY_AREA_SQL = """
WITH rows AS (
    SELECT c.area, v.click_category_id, v.order_category_ids, v.pay_category_ids,
           CASE WHEN v.click_category_id IS NOT NULL AND v.click_category_id <> -1 THEN 'click'
                WHEN v.order_category_ids IS NOT NULL THEN 'order'
                WHEN v.pay_category_ids IS NOT NULL THEN 'pay' END AS kind
    FROM user_visit_action v JOIN city_info c ON v.city_id = c.city_id),
  tokens AS (
    SELECT area, kind, CAST(click_category_id AS VARCHAR) AS category_id FROM rows WHERE kind = 'click'
    UNION ALL
    SELECT area, kind, unnest(string_split(order_category_ids, ',')) FROM rows WHERE kind = 'order'
    UNION ALL
    SELECT area, kind, unnest(string_split(pay_category_ids, ',')) FROM rows WHERE kind = 'pay'),
  counts AS (
    SELECT area, category_id, count(*) FILTER (WHERE kind = 'click') AS click_count,
           count(*) FILTER (WHERE kind = 'order') AS order_count,
           count(*) FILTER (WHERE kind = 'pay') AS pay_count
    FROM tokens WHERE category_id <> '' GROUP BY 1, 2)
SELECT area, category_id, click_count, order_count, pay_count,
       CAST(row_number() OVER (PARTITION BY area ORDER BY click_count DESC, order_count DESC, pay_count DESC,
                               category_id) AS INTEGER) AS rank
FROM counts
QUALIFY rank <= 10
"""

CATEGORY_SESSION_CLICKS_SQL = """
SELECT CAST(click_category_id AS VARCHAR) AS category_id, session_id, count(*) AS click_count
FROM user_visit_action
WHERE click_category_id IS NOT NULL AND click_category_id <> -1
GROUP BY 1, 2
"""

CATEGORY_TOP10_SESSIONS_SQL = f"""
WITH top AS ({CATEGORY_TOP10_SQL}),
  counts AS ({CATEGORY_SESSION_CLICKS_SQL})
SELECT * FROM (
  SELECT c.category_id, c.session_id, c.click_count,
         CAST(row_number() OVER (PARTITION BY c.category_id
                                 ORDER BY c.click_count DESC, c.session_id) AS INTEGER) AS rank
  FROM counts c SEMI JOIN top t ON c.category_id = t.category_id)
WHERE rank <= 10
"""

AREA_TOP3_CATEGORIES_SQL = """
WITH counts AS (
  SELECT c.area, CAST(v.click_category_id AS VARCHAR) AS category_id, count(*) AS click_count
  FROM user_visit_action v JOIN city_info c ON v.city_id = c.city_id
  WHERE v.click_category_id IS NOT NULL AND v.click_category_id <> -1
  GROUP BY 1, 2)
SELECT area, category_id, click_count,
       CAST(rank() OVER (PARTITION BY area ORDER BY click_count DESC) AS INTEGER) AS rank
FROM counts
QUALIFY rank <= 3
"""


def run_action_category_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return action_category_rows(read_table(spark, base_dir, "user_visit_action"))


def run_category_action_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_action_counts(read_table(spark, base_dir, "user_visit_action"))


def run_category_top10(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_top10(read_table(spark, base_dir, "user_visit_action"))


def run_category_top10_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_top10_by_day(read_table(spark, base_dir, "user_visit_action"))


def run_category_top10_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_top10_by_area(read_table(spark, base_dir, "user_visit_action"),
                                  read_table(spark, base_dir, "city_info"))


def run_category_session_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_session_clicks(read_table(spark, base_dir, "user_visit_action"))


def run_category_top10_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_top10_sessions(read_table(spark, base_dir, "user_visit_action"))


def run_area_top3_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return area_top3_categories(read_table(spark, base_dir, "user_visit_action"),
                                read_table(spark, base_dir, "city_info"))
