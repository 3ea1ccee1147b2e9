"""What customers do next: return visits, purchases after clicks, products bought together, orders after ads.

Every report first shrinks the log to one row per user and day, user and
product, or purchase. Only these rows are joined, so repeated clicks of one
busy user are combined before the first shuffle.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mallpulse.functions.actions import CLICK, ORDER, PAY, action_kind, id_tokens, is_product_click, unique_actions
from mallpulse.functions.timeparts import utc_day
from mallpulse.plans.ads import ACCEPTED_CTES, accepted_clicks
from mallpulse.sources.tables import read_table, read_tables

LOOKBACK = timedelta(hours=24)


def user_retention_cohorts(actions: DataFrame) -> DataFrame:
    """Per day of first visit and number of days since, how many of the day's new users were active again."""
    days = actions.select("user_id", utc_day("action_time").alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("user_id"))
    retained = (days.withColumn("cohort_day", first)
                .groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_n"))
                .agg(F.count(F.lit(1)).alias("retained")))
    size = F.max(F.when(F.col("day_n") == 0, F.col("retained"))).over(Window.partitionBy("cohort_day"))
    return (retained.withColumn("cohort_users", size)
            .select("cohort_day", "day_n", "cohort_users", "retained", (F.col("retained") / F.col("cohort_users")).alias("rate")))


def _first_after(events: DataFrame, earlier: DataFrame, since: str, name: str) -> DataFrame:
    """Per user and product, the first event at or after the time ``since`` of an earlier step."""
    return (events.join(earlier.select("user_id", "product_id", since), ["user_id", "product_id"])
            .where(F.col("action_time") >= F.col(since))
            .groupBy("user_id", "product_id").agg(F.min("action_time").alias(name)))


def product_purchase_funnel(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Per clicked product, how many users clicked it, then ordered it, then paid for it."""
    kind = action_kind()

    def listed(wanted: str, col: str) -> DataFrame:
        return actions.where(kind == wanted).select("user_id", "action_time", F.explode(id_tokens(col)).alias("product_id"))

    clicked = (actions.where((kind == CLICK) & is_product_click())
               .groupBy("user_id", F.col("click_product_id").alias("product_id")).agg(F.min("action_time").alias("clicked_at")))
    ordered = _first_after(listed(ORDER, "order_product_ids"), clicked, "clicked_at", "ordered_at")
    paid = _first_after(listed(PAY, "pay_product_ids"), ordered, "ordered_at", "paid_at")
    counts = (clicked.join(ordered, ["user_id", "product_id"], "left").join(paid, ["user_id", "product_id"], "left")
              .groupBy("product_id").agg(F.count("clicked_at").alias("clickers"), F.count("ordered_at").alias("orderers"),
                                         F.count("paid_at").alias("payers")))
    return (counts.join(products.select("product_id", "product_name"), "product_id", "left")
            .select("product_id", "product_name", "clickers", "orderers", "payers",
                    (F.col("orderers") / F.col("clickers")).alias("order_rate"),
                    F.try_divide("payers", "orderers").alias("pay_rate")))


def products_ordered_together(actions: DataFrame) -> DataFrame:
    """Pairs of products that share an order, in both directions, with confidence and lift.

    Pairs are formed inside each order's own row and counted once per pair;
    the second direction is added to the counts.
    """
    orders = unique_actions(actions.where(action_kind() == ORDER), "order_product_ids")
    baskets = orders.select(F.array_sort(F.array_distinct(id_tokens("order_product_ids"))).alias("items")).where(F.size("items") > 0)
    holding = baskets.select(F.explode("items").alias("product_id")).groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    pairs = (baskets.select("items", F.posexplode("items").alias("at", "a"))
             .select("a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("together")))
    both = (pairs.select(F.explode(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("with_product_id")),
                                           F.struct(F.col("b").alias("product_id"), F.col("a").alias("with_product_id")))).alias("p"),
                         "together").select("p.*", "together"))
    other = holding.select(F.col("product_id").alias("with_product_id"), F.col("baskets").alias("_other"))
    total = baskets.agg(F.count(F.lit(1)).cast("double")).scalar()
    return (both.join(holding, "product_id").join(other, "with_product_id")
            .select("product_id", "with_product_id", "together", "baskets",
                    (F.col("together") / F.col("baskets")).alias("confidence"),
                    (F.col("together") * total / (F.col("baskets").cast("double") * F.col("_other"))).alias("lift")))


def credited_purchases(clicks: DataFrame, actions: DataFrame, lookback: timedelta = LOOKBACK) -> DataFrame:
    """Orders and payments with the user's latest ad click in the ``lookback`` before them.

    Time is cut into spans as long as the lookback. A click is filed under its
    own span and the next, so each (user, span) finds its clicks alone and a
    busy user's history is spread over many tasks.
    """
    length = lookback // timedelta(microseconds=1)
    span = F.floor(F.col("at") / length)
    seen = (clicks.select("user_id", F.unix_micros("ts").alias("at"), "kafka_partition", "kafka_offset", "ad_id", "day")
            .withColumn("span", F.explode(F.array(span, span + 1))))
    bought = unique_actions(actions.withColumn("kind", action_kind()).where(F.col("kind").isin(ORDER, PAY)),
                            "user_id", "action_time", "kind")
    bought = (bought.select(F.col("user_id").cast("string").alias("user_id"), F.unix_micros("action_time").alias("at"), "kind")
              .withColumn("span", span))
    latest = Window.partitionBy("user_id", "span").orderBy(
        "at", F.col("kind").isNotNull(), F.desc("kafka_partition"), F.desc("kafka_offset")).rowsBetween(Window.unboundedPreceding, 0)
    click = F.when(F.col("kind").isNull(), F.struct("at", "kafka_partition", "kafka_offset", "ad_id", "day"))
    return (seen.unionByName(bought, allowMissingColumns=True).withColumn("click", F.last(click, ignorenulls=True).over(latest))
            .where(F.col("kind").isNotNull() & (F.col("click.at") > F.col("at") - length))
            .select("kind", "click.kafka_partition", "click.kafka_offset", "click.ad_id", "click.day"))


def ad_order_attribution(clicks: DataFrame, actions: DataFrame, lookback: timedelta = LOOKBACK) -> DataFrame:
    """Per ad and day of click: clicks, the orders and payments credited to them, and the share that led to any."""
    per_click = (credited_purchases(clicks, actions, lookback).groupBy("ad_id", "day", "kafka_partition", "kafka_offset")
                 .agg(F.count_if(F.col("kind") == ORDER).alias("orders"), F.count_if(F.col("kind") == PAY).alias("pays")))
    credits = per_click.groupBy("ad_id", "day").agg(F.sum("orders").alias("orders"), F.sum("pays").alias("pays"),
                                                    F.count(F.lit(1)).alias("converted"))
    out = clicks.groupBy("ad_id", "day").agg(F.count(F.lit(1)).alias("clicks")).join(credits, ["ad_id", "day"], "left")
    out = out.fillna(0, ["orders", "pays", "converted"])
    return out.select("ad_id", "day", "clicks", "orders", "pays", "converted", (F.col("converted") / F.col("clicks")).alias("rate"))


def run_user_retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_retention_cohorts(read_table(spark, base_dir, "user_visit_action"))


def run_product_purchase_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_purchase_funnel(*read_tables(spark, base_dir, "user_visit_action", "product_info"))


def run_products_ordered_together(spark: SparkSession, base_dir: str) -> DataFrame:
    return products_ordered_together(read_table(spark, base_dir, "user_visit_action"))


def run_ad_order_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    log, actions = read_tables(spark, base_dir, "ad_click_log", "user_visit_action")
    return ad_order_attribution(accepted_clicks(log), actions)


# Reference SQL (DuckDB).

_ONCE_SQL = """
  once AS (
    SELECT DISTINCT ON (action_id) *,
           CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
                WHEN order_category_ids IS NOT NULL THEN 'order'
                WHEN pay_category_ids IS NOT NULL THEN 'pay' END AS kind
    FROM user_visit_action),
  listed AS (
    SELECT action_id, user_id, action_time, kind, TRY_CAST(t AS BIGINT) AS product_id
    FROM (SELECT *, trim(unnest(string_split(CASE kind WHEN 'order' THEN order_product_ids ELSE pay_product_ids END, ','))) AS t
          FROM once WHERE kind IN ('order', 'pay'))
    WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL)"""

USER_RETENTION_COHORTS_SQL = """
WITH days AS (SELECT DISTINCT user_id, CAST(timezone('UTC', action_time) AS DATE) AS day FROM user_visit_action),
  firsts AS (SELECT user_id, min(day) AS cohort_day FROM days GROUP BY 1),
  sizes AS (SELECT cohort_day, count(*) AS cohort_users FROM firsts GROUP BY 1),
  active AS (SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS day_n, count(*) AS retained
             FROM days JOIN firsts USING (user_id) GROUP BY ALL)
SELECT cohort_day, day_n, cohort_users, retained, retained / cohort_users AS rate FROM active JOIN sizes USING (cohort_day)
"""

PRODUCT_PURCHASE_FUNNEL_SQL = f"""
WITH {_ONCE_SQL},
  clicked AS (SELECT user_id, click_product_id AS product_id, min(action_time) AS since FROM once
              WHERE kind = 'click' AND click_product_id > -1 GROUP BY ALL),
  ordered AS (SELECT user_id, product_id, min(action_time) AS since FROM listed JOIN clicked USING (user_id, product_id)
              WHERE kind = 'order' AND action_time >= since GROUP BY ALL),
  paid AS (SELECT DISTINCT user_id, product_id FROM listed JOIN ordered USING (user_id, product_id)
           WHERE kind = 'pay' AND action_time >= since),
  counts AS (SELECT c.product_id, count(*) AS clickers, count(o.user_id) AS orderers, count(p.user_id) AS payers
             FROM clicked c LEFT JOIN ordered o USING (user_id, product_id) LEFT JOIN paid p USING (user_id, product_id)
             GROUP BY 1)
SELECT product_id, product_name, clickers, orderers, payers, orderers / clickers AS order_rate,
       payers / nullif(orderers, 0) AS pay_rate
FROM counts LEFT JOIN product_info USING (product_id)
"""

PRODUCTS_ORDERED_TOGETHER_SQL = f"""
WITH {_ONCE_SQL},
  items AS (SELECT DISTINCT action_id, product_id FROM listed WHERE kind = 'order'),
  holding AS (SELECT product_id, count(*) AS baskets FROM items GROUP BY 1),
  pairs AS (SELECT a.product_id, b.product_id AS with_product_id, count(*) AS together
            FROM items a JOIN items b ON a.action_id = b.action_id AND a.product_id <> b.product_id GROUP BY ALL)
SELECT p.product_id, with_product_id, together, h.baskets, together / h.baskets AS confidence,
       together / h.baskets / (o.baskets / (SELECT count(DISTINCT action_id) FROM items)) AS lift
FROM pairs p JOIN holding h ON h.product_id = p.product_id JOIN holding o ON o.product_id = with_product_id
"""

AD_ORDER_ATTRIBUTION_SQL = f"""
WITH {ACCEPTED_CTES}, {_ONCE_SQL},
  candidates AS (
    SELECT p.kind, c.ad_id, c.day, c.kafka_partition, c.kafka_offset,
           row_number() OVER (PARTITION BY p.action_id ORDER BY epoch_us(c.ts) DESC, c.kafka_partition, c.kafka_offset) AS n
    FROM once p JOIN accepted c ON c.user_id = CAST(p.user_id AS VARCHAR)
         AND epoch_us(c.ts) <= epoch_us(p.action_time) AND epoch_us(c.ts) > epoch_us(p.action_time) - 86400000000
    WHERE p.kind IN ('order', 'pay')),
  credits AS (SELECT ad_id, day, count(*) FILTER (WHERE kind = 'order') AS orders, count(*) FILTER (WHERE kind = 'pay') AS pays,
                     count(DISTINCT (kafka_partition, kafka_offset)) AS converted
              FROM candidates WHERE n = 1 GROUP BY ALL),
  clicks AS (SELECT ad_id, day, count(*) AS clicks FROM accepted GROUP BY ALL)
SELECT ad_id, day, clicks, coalesce(orders, 0) AS orders, coalesce(pays, 0) AS pays, coalesce(converted, 0) AS converted,
       coalesce(converted, 0) / clicks AS rate
FROM clicks LEFT JOIN credits USING (ad_id, day)
"""
