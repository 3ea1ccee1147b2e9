"""Daily key figures of the site, kept up to date as date partitions of the action log land.

Each landed partition is reduced to one row per day, user and session, and
stored under its landing date. Landing it again replaces these rows, so
nothing counts twice. The figures of a day are then computed again from all
stored rows of that day, whichever partition brought them, but only for the
days that the new partitions touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.functions.actions import CLICK, ORDER, PAY, action_kind
from mallpulse.functions.timeparts import utc_day
from mallpulse.session import run_dir
from mallpulse.sinks.tables import replace_partitions, replace_table
from mallpulse.sources.tables import read_table

VISITS = "user_id bigint, session_id string, actions bigint, clicks bigint, orders bigint, pays bigint, day date, date string"
FIGURES = "users bigint, sessions bigint, actions bigint, clicks bigint, orders bigint, pays bigint, buyers bigint, day date"
NEWCOMERS = "day date, new_users bigint"


def visits(actions: DataFrame) -> DataFrame:
    """One row per landing date, UTC day, user and session, with its numbers of actions; copies of an action count once."""
    once = actions.select("action_id", "date", "user_id", "session_id", utc_day("action_time").alias("day"),
                          action_kind().alias("kind")).distinct()
    counts = [F.count_if(F.col("kind") == kind).alias(name) for kind, name in ((CLICK, "clicks"), (ORDER, "orders"), (PAY, "pays"))]
    return once.groupBy("date", "day", "user_id", "session_id").agg(F.count(F.lit(1)).alias("actions"), *counts)


def daily_figures(rows: DataFrame) -> DataFrame:
    """Users, sessions, actions of each kind and buyers per day, from rows of ``visits``."""
    sums = [F.sum(c).alias(c) for c in ("actions", "clicks", "orders", "pays")]
    return rows.groupBy("day").agg(
        F.count_distinct("user_id").alias("users"), F.count_distinct("session_id").alias("sessions"), *sums,
        F.count_distinct(F.when(F.col("pays") > 0, F.col("user_id"))).alias("buyers"))


def land(actions: DataFrame, path: str) -> None:
    """Bring the dashboard at ``path`` up to date with ``actions``, which hold all rows of one or more date partitions.

    A late row can move a user's first visit to an earlier day, which lowers
    the new users of a day that no new row touches. New users are therefore
    counted over all stored visits, reading only their users and days.
    A run that failed halfway is mended by landing its partitions again.
    """
    spark, path = actions.sparkSession, path.rstrip("/")
    replace_partitions(visits(actions).hint("rebalance", F.col("date")).sortWithinPartitions("date", "day"), f"{path}/visits", ["date"])
    stored = spark.read.schema(VISITS).parquet(f"{path}/visits")
    touched = [r["day"] for r in actions.select(utc_day("action_time").alias("day")).distinct().collect()]
    replace_partitions(daily_figures(stored.where(F.col("day").isin(touched))), f"{path}/figures", ["day"])
    first_days = stored.groupBy("user_id").agg(F.min("day").alias("day"))
    replace_table(first_days.groupBy("day").agg(F.count(F.lit(1)).alias("new_users")), f"{path}/newcomers")


def read_dashboard(spark: SparkSession, path: str) -> DataFrame:
    """The stored figures, one row per day with an action."""
    figures = spark.read.schema(FIGURES).parquet(f"{path.rstrip('/')}/figures")
    newcomers = spark.read.schema(NEWCOMERS).parquet(f"{path.rstrip('/')}/newcomers")
    return figures.join(newcomers, "day", "left").select(
        "day", "users", F.coalesce("new_users", F.lit(0)).cast("bigint").alias("new_users"), "sessions", "actions", "clicks",
        "orders", "pays", "buyers")


# Reference SQL (DuckDB), over a view named as the table.

SITE_DAILY_DASHBOARD_SQL = """
WITH once AS (
    SELECT DISTINCT ON (action_id) CAST(timezone('UTC', action_time) AS DATE) AS day, user_id, session_id,
           CASE WHEN click_category_id <> -1 THEN 'click' WHEN order_category_ids IS NOT NULL THEN 'order'
                WHEN pay_category_ids IS NOT NULL THEN 'pay' END AS kind
    FROM user_visit_action),
firsts AS (SELECT user_id, min(day) AS day FROM once GROUP BY user_id),
newcomers AS (SELECT day, count(*) AS new_users FROM firsts GROUP BY day)
SELECT day, count(DISTINCT user_id) AS users, coalesce(any_value(new_users), 0) AS new_users,
       count(DISTINCT session_id) AS sessions, count(*) AS actions, count(*) FILTER (WHERE kind = 'click') AS clicks,
       count(*) FILTER (WHERE kind = 'order') AS orders, count(*) FILTER (WHERE kind = 'pay') AS pays,
       count(DISTINCT user_id) FILTER (WHERE kind = 'pay') AS buyers
FROM once LEFT JOIN newcomers USING (day)
GROUP BY day
"""


def run_site_daily_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard after loading all earlier date partitions at once, and then the latest as a daily run does."""
    actions, path = read_table(spark, base_dir, "user_visit_action"), run_dir(spark, "site-dashboard")
    latest = actions.agg(F.max("date")).first()[0]
    land(actions.where(F.col("date") < latest), path)
    land(actions.where(F.col("date") == latest), path)
    return read_dashboard(spark, path)
