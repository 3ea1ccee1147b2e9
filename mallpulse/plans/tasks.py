"""Task-driven reports: select actions by a task's conditions, then rank and convert them.

The date range becomes a literal range on ``action_time`` that reaches the
Parquet scan as a pushed filter. The profile conditions filter the user
table, which then semi-joins the actions on ``user_id``; session qualifiers
(keywords, clicked categories) select whole sessions through a semi join on
``session_id`` (adaptive execution splits a hot session on the probe side).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.functions.timeparts import utc_midnight
from mallpulse.plans.categories import category_top10, category_top_sessions
from mallpulse.plans.ingest import read_ingested, read_ingested_days
from mallpulse.plans.pages import flow_pairs, page_conversion_rate
from mallpulse.sources.tables import read_table
from mallpulse.sources.tasks import TaskConditions, default_task_id, load_task, task_conditions

def users_matching_profile(users: DataFrame, cond: TaskConditions) -> DataFrame:
    """Users meeting every profile condition the task sets; all users when it sets none."""
    out = users.select("user_id", "age", "professional", "gender")
    if not cond.valid:
        return out.filter(F.lit(False))
    if cond.start_age is not None:
        out = out.filter(F.col("age") >= cond.start_age)
    if cond.end_age is not None:
        out = out.filter(F.col("age") <= cond.end_age)
    if cond.professionals is not None:
        out = out.filter(F.col("professional").isin(list(cond.professionals)))
    if cond.gender is not None:
        out = out.filter(F.col("gender") == cond.gender)
    return out


def task_filtered_actions(actions: DataFrame, users: DataFrame, cond: TaskConditions) -> DataFrame:
    """The actions a task selects, with the table's columns unchanged."""
    if not cond.valid:
        return actions.filter(F.lit(False))
    out = actions.filter((F.col("action_time") >= utc_midnight(cond.start_date))
                         & (F.col("action_time") < utc_midnight(cond.end_date + dt.timedelta(days=1))))
    if cond.city_ids is not None:
        out = out.filter(F.col("city_id").isin(list(cond.city_ids)))
    if cond.has_profile:
        out = out.join(users_matching_profile(users, cond).select("user_id"), "user_id", "left_semi")
    if cond.keywords is not None or cond.category_ids is not None:
        hit = F.lit(False)
        if cond.keywords is not None:
            hit = hit | F.coalesce(F.col("search_keyword").isin(list(cond.keywords)), F.lit(False))
        if cond.category_ids is not None:
            hit = hit | F.coalesce(F.col("click_category_id").cast("string").isin(list(cond.category_ids)),
                                   F.lit(False))
        sessions = out.filter(hit).select("session_id").distinct()
        out = out.join(sessions, "session_id", "left_semi")
    return out.select(*actions.columns)


def task_actions_from_ingested(spark: SparkSession, path: str, users: DataFrame, cond: TaskConditions) -> DataFrame:
    """The actions a task selects from the ingested log; only partitions that can hold its days are opened."""
    if not cond.valid:
        return task_filtered_actions(read_ingested(spark, path), users, cond)
    return task_filtered_actions(read_ingested_days(spark, path, cond.start_date, cond.end_date), users, cond)


def category_top10_for_task(actions: DataFrame, cond: TaskConditions, n: int = 10) -> DataFrame:
    top = category_top10(actions, n)
    return top.select(F.lit(cond.task_id).alias("task_id"), *top.columns)


def category_top10_sessions_for_task(actions: DataFrame, cond: TaskConditions, n: int = 10) -> DataFrame:
    top = category_top_sessions(actions, category_top10(actions, n), n)
    return top.select(F.lit(cond.task_id).alias("task_id"), *top.columns)


def page_conversion_for_task(actions: DataFrame, cond: TaskConditions) -> DataFrame:
    flow = list(cond.page_flow or ())
    conv = page_conversion_rate(actions, flow if cond.valid and len(flow) >= 2 else [])
    return conv.select(F.lit(cond.task_id).alias("task_id"), "page_flow", "hop_count",
                       "visit_count", "rate", "rate_pct")


# Reference SQL (DuckDB) for the reports above, over views named as the tables.
# The conditions are parsed from the JSON text in SQL; ``{task}`` selects the task.

_DEFAULT_TASK = "(SELECT task_id FROM task_params ORDER BY created_at, task_id LIMIT 1)"


def _tokens_sql(x: str) -> str:
    toks = f"list_filter(list_transform(string_split({x}, ','), lambda s: trim(s)), lambda s: s <> '')"
    return f"(CASE WHEN len({toks}) > 0 THEN {toks} END)"


def _ints_sql(x: str, typ: str) -> str:
    toks = _tokens_sql(x)
    parsed = (f"list_transform({toks}, lambda s: CASE WHEN regexp_full_match(s, '[+-]?[0-9]+') "
              f"THEN TRY_CAST(s AS {typ}) END)")
    return f"(CASE WHEN NOT list_bool_or(list_transform({parsed}, lambda v: v IS NULL)) THEN {parsed} END)"


def _int_sql(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END)"


def _date_sql(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(TRY_STRPTIME({x}, '%Y-%m-%d') AS DATE) END)")


def conditions_sql(task_filter: str = "TRUE") -> str:
    """DuckDB query of the parsed conditions of the tasks matching ``task_filter``."""
    def raw(k):
        return f"nullif(trim(json_extract_string(task_param, '$.{k}')), '')"
    return f"""
    WITH r AS (
      SELECT task_id, {raw('startDate')} AS sd, {raw('endDate')} AS ed, {raw('startAge')} AS sa,
             {raw('endAge')} AS ea, {raw('professionals')} AS pr, coalesce({raw('city')}, {raw('cities')}) AS ci,
             {raw('gender')} AS ge, {raw('keywords')} AS kw, {raw('categoryIds')} AS ca,
             {raw('targetPageFlow')} AS fl
      FROM task_params WHERE {task_filter}),
    p AS (
      SELECT task_id, {_date_sql('sd')} AS start_date, {_date_sql('ed')} AS end_date,
             {_int_sql('sa')} AS start_age, {_int_sql('ea')} AS end_age,
             {_tokens_sql('pr')} AS professionals, {_ints_sql('ci', 'BIGINT')} AS city_ids, ge AS gender,
             {_tokens_sql('kw')} AS keywords, {_tokens_sql('ca')} AS category_ids,
             {_ints_sql('fl', 'BIGINT')} AS page_flow,
             (sa IS NOT NULL AND {_int_sql('sa')} IS NULL) OR (ea IS NOT NULL AND {_int_sql('ea')} IS NULL)
             OR (ci IS NOT NULL AND {_tokens_sql('ci')} IS NOT NULL AND {_ints_sql('ci', 'BIGINT')} IS NULL)
             OR (fl IS NOT NULL AND {_tokens_sql('fl')} IS NOT NULL AND {_ints_sql('fl', 'BIGINT')} IS NULL)
               AS bad
      FROM r)
    SELECT task_id,
           coalesce(start_date IS NOT NULL AND end_date IS NOT NULL AND end_date >= start_date AND NOT bad
                    AND NOT coalesce(start_age > end_age, FALSE), FALSE) AS valid,
           start_date, end_date, start_age, end_age, professionals, city_ids, gender, keywords,
           category_ids, page_flow
    FROM p"""


def _profile_users_sql(task: str) -> str:
    return f"""
    SELECT u.user_id, u.age, u.professional, u.gender
    FROM user_info u, ({conditions_sql(f"task_id = {task}")}) c
    WHERE c.valid
      AND (c.start_age IS NULL OR u.age >= c.start_age)
      AND (c.end_age IS NULL OR u.age <= c.end_age)
      AND (c.professionals IS NULL OR list_contains(c.professionals, u.professional))
      AND (c.gender IS NULL OR u.gender = c.gender)"""


def filtered_actions_sql(task: str = _DEFAULT_TASK) -> str:
    """DuckDB query of the actions selected by the task ``task`` (an SQL expression)."""
    return f"""
    WITH c AS ({conditions_sql(f"task_id = {task}")}),
    f0 AS (
      SELECT v.*, c.keywords, c.category_ids FROM user_visit_action v, c
      WHERE c.valid
        AND CAST(timezone('UTC', v.action_time) AS DATE) BETWEEN c.start_date AND c.end_date
        AND (c.city_ids IS NULL OR list_contains(c.city_ids, v.city_id))
        AND (coalesce(c.start_age, c.end_age) IS NULL AND c.professionals IS NULL AND c.gender IS NULL
             OR v.user_id IN (SELECT user_id FROM ({_profile_users_sql(task)}))))
    SELECT action_id, date, user_id, session_id, page_id, action_time, search_keyword, click_category_id,
           click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id
    FROM f0
    WHERE (keywords IS NULL AND category_ids IS NULL)
       OR session_id IN (SELECT session_id FROM f0
                         WHERE coalesce(list_contains(keywords, search_keyword), FALSE)
                            OR coalesce(list_contains(category_ids, CAST(click_category_id AS VARCHAR)), FALSE))"""


TASK_CONDITIONS_SQL = conditions_sql()
USERS_MATCHING_PROFILE_SQL = _profile_users_sql(_DEFAULT_TASK)
TASK_FILTERED_ACTIONS_SQL = filtered_actions_sql()


def _task(spark: SparkSession, base_dir: str, task_id: str | None):
    tasks = read_table(spark, base_dir, "task_params")
    return load_task(tasks, task_id or default_task_id(tasks))


def _filtered(spark: SparkSession, base_dir: str, task_id: str | None):
    cond = _task(spark, base_dir, task_id)
    actions = task_filtered_actions(read_table(spark, base_dir, "user_visit_action"),
                                    read_table(spark, base_dir, "user_info"), cond)
    return actions, cond


def run_task_conditions(spark: SparkSession, base_dir: str) -> DataFrame:
    return task_conditions(read_table(spark, base_dir, "task_params"))


def run_users_matching_profile(spark: SparkSession, base_dir: str, task_id: str | None = None) -> DataFrame:
    return users_matching_profile(read_table(spark, base_dir, "user_info"), _task(spark, base_dir, task_id))


def run_task_filtered_actions(spark: SparkSession, base_dir: str, task_id: str | None = None) -> DataFrame:
    return _filtered(spark, base_dir, task_id)[0]


def run_category_top10_for_task(spark: SparkSession, base_dir: str, task_id: str | None = None) -> DataFrame:
    actions, cond = _filtered(spark, base_dir, task_id)
    return category_top10_for_task(actions, cond)


def run_category_top10_sessions_for_task(spark: SparkSession, base_dir: str,
                                         task_id: str | None = None) -> DataFrame:
    actions, cond = _filtered(spark, base_dir, task_id)
    return category_top10_sessions_for_task(actions, cond)


def run_page_conversion_for_task(spark: SparkSession, base_dir: str, task_id: str | None = None) -> DataFrame:
    actions, cond = _filtered(spark, base_dir, task_id)
    return page_conversion_for_task(actions, cond)




def _on_task_actions(sql: str, task: str) -> str:
    return sql.replace("FROM user_visit_action", f"FROM ({filtered_actions_sql(task)})")


def category_top10_for_task_sql(task: str = _DEFAULT_TASK) -> str:
    from mallpulse.plans.categories import CATEGORY_TOP10_SQL
    return f"SELECT {task} AS task_id, * FROM ({_on_task_actions(CATEGORY_TOP10_SQL, task)})"


def category_top10_sessions_for_task_sql(task: str = _DEFAULT_TASK) -> str:
    from mallpulse.plans.categories import CATEGORY_TOP10_SESSIONS_SQL
    return f"SELECT {task} AS task_id, * FROM ({_on_task_actions(CATEGORY_TOP10_SESSIONS_SQL, task)})"


def page_conversion_for_task_sql(task: str = _DEFAULT_TASK) -> str:
    actions = f"({filtered_actions_sql(task)})"
    return f"""
    WITH c AS ({conditions_sql(f"task_id = {task}")}),
      pairs AS (SELECT DISTINCT page_flow[i] AS a, page_flow[i + 1] AS b
                FROM c, range(1, CAST(coalesce(len(page_flow), 0) AS BIGINT)) t(i) WHERE c.valid),
      fa AS (SELECT * FROM {actions}),
      ordered AS (SELECT page_id, lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, action_id)
                         AS next_page_id FROM fa),
      visits AS (SELECT page_id, count(*) AS visit_count FROM fa GROUP BY 1),
      hops AS (SELECT o.page_id, o.next_page_id, count(*) AS hop_count
               FROM ordered o JOIN pairs p ON o.page_id = p.a AND o.next_page_id = p.b GROUP BY 1, 2)
    SELECT {task} AS task_id, h.page_id || '->' || h.next_page_id AS page_flow, h.hop_count, v.visit_count,
           h.hop_count / v.visit_count AS rate, printf('%.2f%%', (h.hop_count / v.visit_count) * 100) AS rate_pct
    FROM hops h JOIN visits v ON h.page_id = v.page_id"""


CATEGORY_TOP10_FOR_TASK_SQL = category_top10_for_task_sql()
CATEGORY_TOP10_SESSIONS_FOR_TASK_SQL = category_top10_sessions_for_task_sql()
PAGE_CONVERSION_FOR_TASK_SQL = page_conversion_for_task_sql()
