"""Session and user activity reports, keyword rankings and search-to-click rates.

Reports that count each action once drop copies by ``action_id`` first (an
even hash shuffle), and then aggregate per session or user with map-side
partial aggregation, so the crawler-like session is summed in pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.functions.actions import CLICK, ORDER, PAY, SEARCH, action_kind, is_click, unique_actions
from mallpulse.functions.timeparts import utc_day
from mallpulse.operators.distinct import distinct_counts
from mallpulse.operators.session_order import with_next
from mallpulse.operators.topk import top_n
from mallpulse.sources.tables import read_table


def normalized_keyword(col: str = "search_keyword"):
    """Keyword trimmed of outer white space and lower-cased; null when empty."""
    trimmed = F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", "")
    # These two letters have a lower case of their own that does not depend on their neighbours.
    k = F.lower(F.translate(trimmed, "\u0130\u03a3", "i\u03c3"))
    return F.when(k != "", k)


def session_summary(actions: DataFrame) -> DataFrame:
    """One row per session: user, time span, actions by kind, distinct pages, main city."""
    once = unique_actions(actions, "session_id", "user_id", "action_time", "page_id", "city_id", "search_keyword",
                          "click_category_id", "order_category_ids", "pay_category_ids") \
        .withColumn("kind", action_kind(with_search=True))
    base = once.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("action_time").alias("first_time"), F.max("action_time").alias("last_time"),
        F.count(F.lit(1)).alias("actions"),
        F.count_if(F.col("kind") == CLICK).alias("clicks"),
        F.count_if(F.col("kind") == ORDER).alias("orders"),
        F.count_if(F.col("kind") == PAY).alias("pays"),
        F.count_if(F.col("kind") == SEARCH).alias("searches"))
    pages = (once.select("session_id", "page_id").distinct()
                 .groupBy("session_id").agg(F.count(F.lit(1)).alias("pages")))
    cities = (once.filter(F.col("city_id").isNotNull())
                  .groupBy("session_id", "city_id").agg(F.count(F.lit(1)).alias("n"))
                  .groupBy("session_id")
                  .agg(F.max_by("city_id", F.struct(F.col("n"), -F.col("city_id"))).alias("city_id")))
    out = base.join(pages, "session_id").join(cities, "session_id", "left")
    return out.select("session_id", "user_id", "first_time", "last_time", "actions", "clicks", "orders",
                      "pays", "searches", "pages", "city_id")


def session_length_percentiles(actions: DataFrame, percentiles=(50, 90, 99), accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of session length (actions) and duration (seconds) per start day."""
    once = unique_actions(actions, "session_id", "action_time")
    sessions = once.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_actions"),
        F.min("action_time").alias("first"), F.max("action_time").alias("last"))
    sessions = sessions.select(
        utc_day("first").alias("day"), "n_actions",
        ((F.unix_micros("last") - F.unix_micros("first")) / 1_000_000).cast("bigint").alias("seconds"))
    fractions = [p / 100 for p in percentiles]
    per_day = sessions.groupBy("day").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.percentile_approx("n_actions", fractions, accuracy).alias("_a"),
        F.percentile_approx("seconds", fractions, accuracy).alias("_s"))
    pct = F.array(*[F.lit(p) for p in percentiles])
    exploded = per_day.select("day", "sessions", F.posexplode(pct).alias("_i", "percentile"), "_a", "_s")
    return exploded.select("day", F.col("percentile").cast("int"), "sessions",
                           F.col("_a")[F.col("_i")].cast("bigint").alias("actions_p"),
                           F.col("_s")[F.col("_i")].cast("bigint").alias("seconds_p"))


def city_daily_active_users(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Distinct users, sessions and actions per (city, UTC day), with the city's name and area."""
    rows = actions.filter(F.col("city_id").isNotNull()).withColumn("day", utc_day("action_time"))
    counts = rows.groupBy("city_id", "day").agg(
        F.count_distinct("user_id").alias("users"), F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("action_id").alias("actions"))
    named = counts.join(cities.select("city_id", "city_name", "area"), "city_id", "left")
    return named.select("city_id", "day", "city_name", "area", "users", "sessions", "actions")


def user_daily_activity(actions: DataFrame) -> DataFrame:
    """Per (user, UTC day): distinct sessions, actions, and actions of each kind."""
    once = (unique_actions(actions, "user_id", "session_id", "action_time", "click_category_id",
                           "order_category_ids", "pay_category_ids")
            .withColumn("day", utc_day("action_time")).withColumn("kind", action_kind()))
    return once.groupBy("user_id", "day").agg(
        F.count_distinct("session_id").alias("sessions"), F.count(F.lit(1)).alias("actions"),
        F.count_if(F.col("kind") == CLICK).alias("clicks"),
        F.count_if(F.col("kind") == ORDER).alias("orders"),
        F.count_if(F.col("kind") == PAY).alias("pays"))


def keyword_top10(actions: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most searched keywords (trimmed, lower-cased), ties by keyword."""
    kw = actions.select(normalized_keyword().alias("keyword")).filter(F.col("keyword").isNotNull())
    counts = kw.groupBy("keyword").agg(F.count(F.lit(1)).alias("search_count"))
    best = top_n(counts, n, [F.col("search_count").desc(), F.col("keyword").asc()])
    return best.select("keyword", "search_count", F.col("rank").cast("int"))


def search_then_click_rate(actions: DataFrame) -> DataFrame:
    """Per keyword, searches and how many were followed in the session by a click."""
    rows = actions.select("session_id", "action_time", "action_id", "search_keyword", "click_category_id")
    nxt = with_next(rows, carry=["click_category_id"])
    searches = nxt.select(normalized_keyword().alias("keyword"),
                          is_click("next_click_category_id").alias("clicked")) \
                  .filter(F.col("keyword").isNotNull())
    out = searches.groupBy("keyword").agg(F.count(F.lit(1)).alias("searches"),
                                          F.count_if(F.col("clicked")).alias("clicked"))
    return out.withColumn("rate", F.col("clicked") / F.col("searches"))


def category_distinct_sessions(actions: DataFrame) -> DataFrame:
    """Per clicked category, distinct sessions and users (sketched when large, exact when small)."""
    clicks = actions.filter(is_click()).select(
        F.col("click_category_id").cast("string").alias("category_id"), "session_id", "user_id")
    out = distinct_counts(clicks, ["category_id"], {"sessions": "session_id", "users": "user_id"})
    return out.select("category_id", "sessions", "users")


# Reference SQL (DuckDB) for the reports above, over views named as the tables.

_KIND_SQL = """CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
                WHEN order_category_ids IS NOT NULL THEN 'order'
                WHEN pay_category_ids IS NOT NULL THEN 'pay'
                WHEN search_keyword IS NOT NULL THEN 'search' END"""

SESSION_SUMMARY_SQL = f"""
WITH once AS (SELECT DISTINCT ON (action_id) *, {_KIND_SQL} AS kind FROM user_visit_action),
  cities AS (SELECT session_id, city_id, count(*) AS n FROM once WHERE city_id IS NOT NULL GROUP BY 1, 2),
  main_city AS (SELECT session_id, arg_max(city_id, (n, -city_id)) AS city_id FROM cities GROUP BY 1)
SELECT o.session_id, min(user_id) AS user_id, min(action_time) AS first_time, max(action_time) AS last_time,
       count(*) AS actions, count(*) FILTER (WHERE kind = 'click') AS clicks,
       count(*) FILTER (WHERE kind = 'order') AS orders, count(*) FILTER (WHERE kind = 'pay') AS pays,
       count(*) FILTER (WHERE kind = 'search') AS searches, count(DISTINCT page_id) AS pages,
       any_value(m.city_id) AS city_id
FROM once o LEFT JOIN main_city m ON o.session_id = m.session_id
GROUP BY o.session_id
"""

CITY_DAILY_ACTIVE_USERS_SQL = """
SELECT v.city_id, CAST(timezone('UTC', v.action_time) AS DATE) AS day, any_value(c.city_name) AS city_name,
       any_value(c.area) AS area, count(DISTINCT v.user_id) AS users, count(DISTINCT v.session_id) AS sessions,
       count(DISTINCT v.action_id) AS actions
FROM user_visit_action v LEFT JOIN city_info c ON v.city_id = c.city_id
WHERE v.city_id IS NOT NULL
GROUP BY 1, 2
"""

USER_DAILY_ACTIVITY_SQL = f"""
WITH once AS (SELECT DISTINCT ON (action_id) *, {_KIND_SQL} AS kind FROM user_visit_action)
SELECT user_id, CAST(timezone('UTC', action_time) AS DATE) AS day, count(DISTINCT session_id) AS sessions,
       count(*) AS actions, count(*) FILTER (WHERE kind = 'click') AS clicks,
       count(*) FILTER (WHERE kind = 'order') AS orders, count(*) FILTER (WHERE kind = 'pay') AS pays
FROM once GROUP BY 1, 2
"""

_KEYWORD_SQL = "nullif(lower(regexp_replace(search_keyword, '^\\s+|\\s+$', '', 'g')), '')"

KEYWORD_TOP10_SQL = f"""
WITH counts AS (SELECT {_KEYWORD_SQL} AS keyword, count(*) AS search_count FROM user_visit_action
                WHERE {_KEYWORD_SQL} IS NOT NULL GROUP BY 1)
SELECT keyword, search_count,
       CAST(row_number() OVER (ORDER BY search_count DESC, keyword) AS INTEGER) AS rank
FROM counts QUALIFY rank <= 10
"""

SEARCH_THEN_CLICK_RATE_SQL = f"""
WITH ordered AS (
  SELECT {_KEYWORD_SQL} AS keyword,
         lead(click_category_id) OVER w AS next_cat, lead(action_id) OVER w AS next_id
  FROM user_visit_action WINDOW w AS (PARTITION BY session_id ORDER BY action_time, action_id))
SELECT keyword, count(*) AS searches,
       count(*) FILTER (WHERE next_cat IS NOT NULL AND next_cat <> -1) AS clicked,
       count(*) FILTER (WHERE next_cat IS NOT NULL AND next_cat <> -1) / count(*) AS rate
FROM ordered WHERE keyword IS NOT NULL GROUP BY 1
"""


def run_session_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return session_summary(read_table(spark, base_dir, "user_visit_action"))


def run_session_length_percentiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return session_length_percentiles(read_table(spark, base_dir, "user_visit_action"))


def run_city_daily_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return city_daily_active_users(read_table(spark, base_dir, "user_visit_action"),
                                   read_table(spark, base_dir, "city_info"))


def run_user_daily_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_daily_activity(read_table(spark, base_dir, "user_visit_action"))


def run_keyword_top10(spark: SparkSession, base_dir: str) -> DataFrame:
    return keyword_top10(read_table(spark, base_dir, "user_visit_action"))


def run_search_then_click_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return search_then_click_rate(read_table(spark, base_dir, "user_visit_action"))


def run_category_distinct_sessions_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_distinct_sessions(read_table(spark, base_dir, "user_visit_action"))
