"""Ad-click results in batch form: decoded clicks, bans, accepted clicks and what is served from them.

These are the final results of the real-time application over a whole
log (``mallpulse.streaming.ad_app`` computes the same results
incrementally). Micro-batches are 3-second arrival windows. All keys are
the text fields of the line, compared exactly.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mallpulse.functions.formatting import one_key_objects_json
from mallpulse.functions.timeparts import next_utc_midnight, utc_hh_mm, utc_hour, utc_minute
from mallpulse.operators.blacklist import DEFAULT_THRESHOLD, ban_batches, blocked, gate
from mallpulse.operators.distinct import distinct_counts
from mallpulse.operators.shares import share_remark
from mallpulse.operators.topk import rank_all, top_n_per_group
from mallpulse.sources.ad_log import (arrival_batch, batch_start, decode, distinct_records, rejects,
                                      to_lines, with_line_fields)
from mallpulse.sources.tables import read_table

_HOUR_MICROS = 3_600_000_000
_MINUTE_MICROS = 60_000_000


def decoded_clicks(log: DataFrame) -> DataFrame:
    """Distinct valid records with their arrival micro-batch.

    Bans are derived from the clicks and then applied to the same clicks. Both
    read the same exchange of distinct records, which Spark runs once.
    """
    return decode(distinct_records(log)).withColumn("batch", arrival_batch())


def blacklist(log: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Banned users with the batch that banned them and when that batch started."""
    bans = ban_batches(decoded_clicks(log), threshold)
    return bans.select("user_id", "banned_batch", batch_start(F.col("banned_batch")).alias("banned_at"))


def accepted_clicks(log: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Decoded clicks minus those of users banned in an earlier batch."""
    clicks = decoded_clicks(log)
    return gate(clicks, ban_batches(clicks, threshold))


def blocked_clicks(log: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Per banned user: accepted and dropped clicks, and the arrival span of the dropped ones."""
    clicks = decoded_clicks(log)
    bans = ban_batches(clicks, threshold)
    dropped = blocked(clicks, bans).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("dropped"), F.min("arrival_time").alias("first_dropped"),
        F.max("arrival_time").alias("last_dropped"))
    accepted = (gate(clicks, bans).join(bans.select("user_id"), "user_id", "left_semi")
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("accepted")))
    out = bans.join(accepted, "user_id", "left").join(dropped, "user_id", "left")
    return out.select("user_id", "banned_batch", F.coalesce("accepted", F.lit(0)).cast("bigint").alias("accepted"),
                      F.coalesce("dropped", F.lit(0)).cast("bigint").alias("dropped"),
                      "first_dropped", "last_dropped")


def user_day_counts(accepted: DataFrame) -> DataFrame:
    return accepted.groupBy("user_id", "day", "ad_id").agg(F.count(F.lit(1)).alias("click_count"))


def daily_area_city_counts(accepted: DataFrame) -> DataFrame:
    """Accepted clicks per (event day, area, city, ad)."""
    return accepted.groupBy("day", "area", "city", "ad_id").agg(F.count(F.lit(1)).alias("click_count"))


def daily_counts_kv(daily: DataFrame) -> DataFrame:
    """Serving entries keyed by 'day:area:city:ad'."""
    field = F.concat_ws(":", F.col("day").cast("string"), "area", "city", "ad_id")
    return daily.select(field.alias("field"), "click_count")


def area_day_totals(daily: DataFrame) -> DataFrame:
    """Per (day, area, ad) the total over cities, with the ad's position in its (day, area)."""
    totals = daily.groupBy("day", "area", "ad_id").agg(F.sum("click_count").cast("bigint").alias("click_count"))
    ranked = rank_all(totals, ["day", "area"], [F.col("click_count").desc(), F.col("ad_id").asc()])
    return ranked.select("day", "area", "ad_id", "click_count", F.col("rank").cast("int"))


def daily_area_top_rows(daily: DataFrame, n: int = 3) -> DataFrame:
    """Up to ``n`` ads per (day, area) by total clicks, ties by ad id; ranks not shared."""
    totals = daily.groupBy("day", "area", "ad_id").agg(F.sum("click_count").cast("bigint").alias("click_count"))
    ranked = top_n_per_group(totals, ["day", "area"], [F.col("click_count").desc(), F.col("ad_id").asc()], n)
    return ranked.select("day", "area", "ad_id", "click_count", F.col("rank").cast("int"))


def daily_area_top_json(daily: DataFrame, n: int = 3) -> DataFrame:
    """Per (day, area) the top ads as a JSON list of one-key objects, in rank order."""
    rows = daily_area_top_rows(daily, n)
    grouped = rows.groupBy("day", "area").agg(
        F.sort_array(F.collect_list(F.struct("rank", "ad_id", "click_count"))).alias("_t"))
    return grouped.select("day", "area", one_key_objects_json("_t", "ad_id", "click_count").alias("top_ads_json"))


def minute_counts(accepted: DataFrame) -> DataFrame:
    """Accepted clicks per (ad, event minute) with the minute's UTC 'HH:mm' label."""
    per = accepted.groupBy("ad_id", utc_minute("ts").alias("minute")).agg(F.count(F.lit(1)).alias("click_count"))
    return per.select("ad_id", "minute", utc_hh_mm("minute").alias("label"), "click_count")


def _as_of_col(accepted: DataFrame, column: str, as_of: datetime | None) -> Column:
    if as_of is not None:
        utc = as_of.replace(tzinfo=timezone.utc) if as_of.tzinfo is None else as_of
        micros = (utc - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)
        return F.timestamp_micros(F.lit(micros))
    return accepted.select(F.max(column)).scalar()


def last_hour_series(minutes: DataFrame, end_minute: Column) -> DataFrame:
    """Per ad, the JSON series of the 60 minutes ending with ``end_minute``, from per-minute counts."""
    start = F.timestamp_micros(F.unix_micros(end_minute) - 59 * _MINUTE_MICROS)
    per = (minutes.filter((F.col("minute") >= start) & (F.col("minute") <= end_minute))
           .withColumn("label", utc_hh_mm("minute")))
    grouped = per.groupBy("ad_id").agg(F.sort_array(F.collect_list(F.struct("minute", "label", "click_count")))
                                       .alias("_m"))
    return grouped.select("ad_id", one_key_objects_json("_m", "label", "click_count").alias("minute_counts_json"))


def last_hour_trend(accepted: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Per ad, counts of the 60 event-time minutes ending with ``as_of``'s minute, as a JSON series.

    ``as_of`` defaults to the latest event time among the accepted clicks.
    """
    end = utc_minute(_as_of_col(accepted, "ts", as_of))
    return last_hour_series(minute_counts(accepted), end)


def last_hour_by_arrival(accepted: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Per ad, the hour before ``as_of`` by arrival time, labelled by event minute."""
    end = _as_of_col(accepted, "arrival_time", as_of)
    start = F.timestamp_micros(F.unix_micros(end) - 60 * _MINUTE_MICROS)
    inside = accepted.filter((F.col("arrival_time") > start) & (F.col("arrival_time") <= end))
    per = inside.groupBy("ad_id", utc_hh_mm("ts").alias("label")).agg(
        F.min("ts").alias("first_ts"), F.count(F.lit(1)).alias("click_count"))
    grouped = per.groupBy("ad_id").agg(F.sort_array(F.collect_list(F.struct("first_ts", "label", "click_count")))
                                       .alias("_m"))
    return grouped.select("ad_id", one_key_objects_json("_m", "label", "click_count").alias("minute_counts_json"))


def hourly_area_counts(accepted: DataFrame) -> DataFrame:
    """Accepted clicks, distinct ads and distinct users per (area, event hour)."""
    return accepted.groupBy("area", utc_hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("clicks"), F.count_distinct("ad_id").alias("ads"),
        F.count_distinct("user_id").alias("users"))


def area_city_shares(daily: DataFrame) -> DataFrame:
    """Per (day, area, ad) the total and the two leading cities' shares as a remark."""
    out = share_remark(daily, ["day", "area", "ad_id"], "city")
    return out.select("day", "area", "ad_id", "click_count", "city_remark")


def daily_distinct_users(accepted: DataFrame) -> DataFrame:
    """Per (day, area, ad) distinct users (sketched when large, exact when small) and clicks."""
    out = distinct_counts(accepted, ["day", "area", "ad_id"], {"users": "user_id"},
                          extra_aggs=[F.count(F.lit(1)).alias("clicks")])
    return out.select("day", "area", "ad_id", "users", "clicks")


def daily_counts_watermarked(accepted: DataFrame, delay_seconds: int = 3600) -> DataFrame:
    """Daily area-city-ad counts, dropping clicks whose day closed before the batch's watermark.

    Before batch b the watermark is the largest event time of earlier
    batches minus ``delay_seconds``; a click of batch b is dropped when its
    UTC day ends at or before it. The per-batch table is small (one row per
    3-second batch), so its running maximum is a single ordered window.
    """
    per_batch = accepted.groupBy("batch").agg(F.max("ts").alias("_max_ts"))
    prior = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select("batch", F.max("_max_ts").over(prior).alias("_prior_max"))
    wm = F.timestamp_micros(F.unix_micros("_prior_max") - delay_seconds * 1_000_000)
    kept = (accepted.join(marks, "batch")
            .filter(F.col("_prior_max").isNull() | (next_utc_midnight("day") > wm)))
    return daily_area_city_counts(kept)


def log_quality(log: DataFrame) -> DataFrame:
    """Per topic partition: rows, copies, distinct records, rejected, late and early valid records."""
    rows = log.groupBy("kafka_partition").agg(F.count(F.lit(1)).alias("rows"))
    recs = with_line_fields(distinct_records(log))
    valid = decode(distinct_records(log))
    per = recs.groupBy("kafka_partition").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("reason").isNotNull()).alias("rejected"))
    timing = valid.groupBy("kafka_partition").agg(
        F.count_if(F.unix_micros("arrival_time") - F.unix_micros("ts") > _HOUR_MICROS).alias("late"),
        F.count_if(F.col("arrival_time") < F.col("ts")).alias("early"))
    out = rows.join(per, "kafka_partition").join(timing, "kafka_partition", "left")
    return out.select("kafka_partition", "rows", (F.col("rows") - F.col("records")).alias("copies"), "records",
                      "rejected", F.coalesce("late", F.lit(0)).cast("bigint").alias("late"),
                      F.coalesce("early", F.lit(0)).cast("bigint").alias("early"))


# Reference SQL (DuckDB) for the results above, over views named as the tables.

_DECODED_SQL = """
  rec AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM ad_click_log),
  split AS (SELECT *, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM rec),
  checked AS (
    SELECT *, CASE WHEN len(f) < 5 THEN 'short'
                   WHEN NOT regexp_full_match(f[1], '[+-]?[0-9]+') OR TRY_CAST(f[1] AS BIGINT) IS NULL
                   THEN 'bad_time' END AS reason
    FROM split),
  decoded AS (
    SELECT kafka_partition, kafka_offset, arrival_time, epoch_ms(CAST(f[1] AS BIGINT)) AS ts,
           CAST(epoch_ms(CAST(f[1] AS BIGINT)) AS DATE) AS day, f[2] AS area, f[3] AS city,
           f[4] AS user_id, f[5] AS ad_id, floor(epoch_ms(arrival_time) / 3000) AS batch
    FROM checked WHERE reason IS NULL)"""

ACCEPTED_CTES = _DECODED_SQL + """,
  per_batch AS (SELECT user_id, day, ad_id, batch, count(*) AS n FROM decoded GROUP BY ALL),
  running AS (SELECT *, sum(n) OVER (PARTITION BY user_id, day, ad_id ORDER BY batch) AS cum FROM per_batch),
  bans AS (SELECT user_id, min(batch) AS banned_batch FROM running WHERE cum >= 100 GROUP BY 1),
  accepted AS (SELECT d.* FROM decoded d LEFT JOIN bans b ON d.user_id = b.user_id
               WHERE b.banned_batch IS NULL OR d.batch <= b.banned_batch),
  daily AS (SELECT day, area, city, ad_id, count(*) AS click_count FROM accepted GROUP BY ALL)"""

AD_LOG_DECODE_SQL = f"""
WITH {_DECODED_SQL}
SELECT kafka_partition, kafka_offset, arrival_time, ts, day, area, city, user_id, ad_id FROM decoded
"""

AD_LOG_REJECTS_SQL = f"""
WITH {_DECODED_SQL}
SELECT kafka_partition, kafka_offset, arrival_time, value, reason FROM checked WHERE reason IS NOT NULL
"""

AD_BLACKLIST_SQL = f"""
WITH {ACCEPTED_CTES}
SELECT user_id, CAST(banned_batch AS BIGINT) AS banned_batch,
       make_timestamp(CAST(banned_batch AS BIGINT) * 3000000) AS banned_at FROM bans
"""

AD_BLACKLIST_DAILY_RESET_SQL = f"""
WITH {ACCEPTED_CTES},
  day_bans AS (SELECT user_id, day, min(batch) AS banned_batch FROM running WHERE cum >= 100 GROUP BY ALL)
SELECT user_id, day, CAST(banned_batch AS BIGINT) AS banned_batch,
       make_timestamp(CAST(banned_batch AS BIGINT) * 3000000) AS banned_at,
       count(*) FILTER (WHERE batch <= banned_batch) AS accepted, count(*) FILTER (WHERE batch > banned_batch) AS dropped
FROM decoded JOIN day_bans USING (user_id, day) GROUP BY ALL
"""

AD_ACCEPTED_CLICKS_SQL = f"""
WITH {ACCEPTED_CTES}
SELECT kafka_partition, kafka_offset, arrival_time, ts, day, area, city, user_id, ad_id,
       CAST(batch AS BIGINT) AS batch FROM accepted
"""

AD_USER_DAY_COUNTS_SQL = f"""
WITH {ACCEPTED_CTES}
SELECT user_id, day, ad_id, count(*) AS click_count FROM accepted GROUP BY ALL
"""

AD_DAILY_AREA_CITY_COUNTS_SQL = f"""
WITH {ACCEPTED_CTES}
SELECT * FROM daily
"""

AD_DAILY_COUNTS_KV_SQL = f"""
WITH {ACCEPTED_CTES}
SELECT CAST(day AS VARCHAR) || ':' || area || ':' || city || ':' || ad_id AS field, click_count FROM daily
"""

_TOTALS_SQL = """
  totals AS (SELECT day, area, ad_id, sum(click_count) AS click_count FROM daily GROUP BY ALL),
  ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY day, area ORDER BY click_count DESC, ad_id)
                            AS INTEGER) AS rank FROM totals)"""

AD_AREA_DAY_TOTALS_SQL = f"""
WITH {ACCEPTED_CTES}, {_TOTALS_SQL}
SELECT day, area, ad_id, CAST(click_count AS BIGINT) AS click_count, rank FROM ranked
"""

AD_DAILY_AREA_TOP3_ROWS_SQL = f"""
WITH {ACCEPTED_CTES}, {_TOTALS_SQL}
SELECT day, area, ad_id, CAST(click_count AS BIGINT) AS click_count, rank FROM ranked WHERE rank <= 3
"""

AD_DAILY_AREA_TOP3_SQL = f"""
WITH {ACCEPTED_CTES}, {_TOTALS_SQL}
SELECT day, area,
       '[' || string_agg('{{' || to_json(ad_id) || ':' || CAST(click_count AS BIGINT) || '}}', ',' ORDER BY rank)
       || ']' AS top_ads_json
FROM ranked WHERE rank <= 3 GROUP BY day, area
"""

_MINUTES_SQL = """
  minutes AS (SELECT ad_id, time_bucket(INTERVAL 1 MINUTE, ts) AS minute, strftime(ts, '%H:%M') AS label,
                     count(*) AS click_count FROM accepted GROUP BY ALL)"""

AD_MINUTE_COUNTS_SQL = f"""
WITH {ACCEPTED_CTES}, {_MINUTES_SQL}
SELECT ad_id, minute, label, click_count FROM minutes
"""

AD_LAST_HOUR_TREND_SQL = f"""
WITH {ACCEPTED_CTES}, {_MINUTES_SQL},
  edge AS (SELECT time_bucket(INTERVAL 1 MINUTE, max(ts)) AS m FROM accepted)
SELECT ad_id, '[' || string_agg('{{"' || label || '":' || click_count || '}}', ',' ORDER BY minute) || ']'
       AS minute_counts_json
FROM minutes, edge WHERE minute BETWEEN edge.m - INTERVAL 59 MINUTE AND edge.m
GROUP BY ad_id
"""

AD_LAST_HOUR_BY_ARRIVAL_SQL = f"""
WITH {ACCEPTED_CTES},
  edge AS (SELECT max(arrival_time) AS t FROM accepted),
  inside AS (SELECT a.* FROM accepted a, edge WHERE a.arrival_time > edge.t - INTERVAL 60 MINUTE
             AND a.arrival_time <= edge.t),
  labels AS (SELECT ad_id, strftime(ts, '%H:%M') AS label, min(ts) AS first_ts, count(*) AS n
             FROM inside GROUP BY ALL)
SELECT ad_id, '[' || string_agg('{{"' || label || '":' || n || '}}', ',' ORDER BY first_ts, label) || ']'
       AS minute_counts_json
FROM labels GROUP BY ad_id
"""

AD_HOURLY_AREA_COUNTS_SQL = f"""
WITH {ACCEPTED_CTES}
SELECT area, time_bucket(INTERVAL 1 HOUR, ts) AS hour, count(*) AS clicks, count(DISTINCT ad_id) AS ads,
       count(DISTINCT user_id) AS users
FROM accepted GROUP BY ALL
"""


def _pct1_sql(n: str, d: str) -> str:
    q = f"(({n}) * 1000 // ({d}))"
    r = f"(({n}) * 1000 % ({d}))"
    rounded = f"(CASE WHEN 2 * {r} > ({d}) OR (2 * {r} = ({d}) AND {q} % 2 = 1) THEN {q} + 1 ELSE {q} END)"
    return f"(CAST({rounded} // 10 AS VARCHAR) || '.' || CAST({rounded} % 10 AS VARCHAR) || '%')"


AD_AREA_CITY_SHARES_SQL = f"""
WITH {ACCEPTED_CTES},
  ranked AS (SELECT *, row_number() OVER (PARTITION BY day, area, ad_id ORDER BY click_count DESC, city) AS r,
                    sum(click_count) OVER (PARTITION BY day, area, ad_id) AS total FROM daily),
  groups AS (SELECT day, area, ad_id, max(total) AS total,
                    string_agg(city || {_pct1_sql('click_count', 'total')}, ',' ORDER BY r) AS lead_text,
                    max(total) - sum(click_count) AS rest
             FROM ranked WHERE r <= 2 GROUP BY ALL)
SELECT day, area, ad_id, CAST(total AS BIGINT) AS click_count,
       lead_text || ',其他' || {_pct1_sql('rest', 'total')} AS city_remark
FROM groups
"""

AD_BLOCKED_CLICKS_SQL = f"""
WITH {ACCEPTED_CTES},
  per_user AS (
    SELECT b.user_id, b.banned_batch,
           count(*) FILTER (WHERE d.batch <= b.banned_batch) AS accepted,
           count(*) FILTER (WHERE d.batch > b.banned_batch) AS dropped,
           min(d.arrival_time) FILTER (WHERE d.batch > b.banned_batch) AS first_dropped,
           max(d.arrival_time) FILTER (WHERE d.batch > b.banned_batch) AS last_dropped
    FROM bans b JOIN decoded d ON d.user_id = b.user_id GROUP BY ALL)
SELECT user_id, CAST(banned_batch AS BIGINT) AS banned_batch, accepted, dropped, first_dropped, last_dropped
FROM per_user
"""

AD_DAILY_COUNTS_WATERMARKED_SQL = f"""
WITH {ACCEPTED_CTES},
  batch_max AS (SELECT batch, max(ts) AS max_ts FROM accepted GROUP BY 1),
  marks AS (SELECT batch, max(max_ts) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                   AS prior_max FROM batch_max),
  kept AS (SELECT a.* FROM accepted a JOIN marks m ON a.batch = m.batch
           WHERE m.prior_max IS NULL OR CAST(a.day + 1 AS TIMESTAMP) > m.prior_max - INTERVAL 1 HOUR)
SELECT day, area, city, ad_id, count(*) AS click_count FROM kept GROUP BY ALL
"""

AD_LOG_QUALITY_SQL = f"""
WITH {_DECODED_SQL},
  r AS (SELECT kafka_partition, count(*) AS rows FROM ad_click_log GROUP BY 1),
  c AS (SELECT kafka_partition, count(*) AS records, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
        FROM checked GROUP BY 1),
  t AS (SELECT kafka_partition,
               count(*) FILTER (WHERE epoch_us(arrival_time) - epoch_us(ts) > 3600000000) AS late,
               count(*) FILTER (WHERE epoch_us(arrival_time) < epoch_us(ts)) AS early
        FROM decoded GROUP BY 1)
SELECT r.kafka_partition, r.rows, r.rows - c.records AS copies, c.records, c.rejected,
       coalesce(t.late, 0) AS late, coalesce(t.early, 0) AS early
FROM r JOIN c ON r.kafka_partition = c.kafka_partition LEFT JOIN t ON r.kafka_partition = t.kafka_partition
"""

AD_CLICKS_TO_LINES_SQL = f"""
WITH {_DECODED_SQL}
SELECT kafka_partition, kafka_offset, CAST(NULL AS BLOB) AS record_key,
       CAST(epoch_ms(ts) AS VARCHAR) || ',' || area || ',' || city || ',' || user_id || ',' || ad_id AS value
FROM decoded
"""


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ad_click_log")


def _accepted(spark: SparkSession, base_dir: str) -> DataFrame:
    return accepted_clicks(_log(spark, base_dir))


def run_ad_log_decode_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return decode(distinct_records(_log(spark, base_dir)))


def run_ad_log_rejects_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return rejects(distinct_records(_log(spark, base_dir)))


def run_ad_blacklist(spark: SparkSession, base_dir: str) -> DataFrame:
    return blacklist(_log(spark, base_dir))


def run_ad_accepted_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return _accepted(spark, base_dir)


def run_ad_blocked_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return blocked_clicks(_log(spark, base_dir))


def run_ad_user_day_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_day_counts(_accepted(spark, base_dir))


def run_ad_daily_area_city_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_area_city_counts(_accepted(spark, base_dir))


def run_ad_daily_counts_kv(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_counts_kv(daily_area_city_counts(_accepted(spark, base_dir)))


def run_ad_area_day_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return area_day_totals(daily_area_city_counts(_accepted(spark, base_dir)))


def run_ad_daily_area_top3_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_area_top_rows(daily_area_city_counts(_accepted(spark, base_dir)))


def run_ad_daily_area_top3(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_area_top_json(daily_area_city_counts(_accepted(spark, base_dir)))


def run_ad_minute_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return minute_counts(_accepted(spark, base_dir))


def run_ad_last_hour_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return last_hour_trend(_accepted(spark, base_dir))


def run_ad_last_hour_by_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    return last_hour_by_arrival(_accepted(spark, base_dir))


def run_ad_hourly_area_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return hourly_area_counts(_accepted(spark, base_dir))


def run_ad_area_city_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    return area_city_shares(daily_area_city_counts(_accepted(spark, base_dir)))


def run_ad_daily_distinct_users_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_distinct_users(_accepted(spark, base_dir))


def run_ad_daily_counts_watermarked(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_counts_watermarked(_accepted(spark, base_dir))


def run_ad_log_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_quality(_log(spark, base_dir))


def run_ad_clicks_to_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return to_lines(decode(distinct_records(_log(spark, base_dir))))
