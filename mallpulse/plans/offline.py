"""Reports that are kept: each run replaces the rows of its result table.

A report for a task replaces that task's rows only; the others replace their
whole table. Readers see the old rows until the new ones are complete, also
when a run fails half way. ``run_offline_reports`` does all of it for one task.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.plans import categories, pages, products, tasks
from mallpulse.plans.tasks import (category_top10_for_task, page_conversion_for_task,
                                   task_filtered_actions)
from mallpulse.session import results_dir, run_dir
from mallpulse.sinks.versions import VersionedTable
from mallpulse.sources.tables import read_table
from mallpulse.sources.tasks import default_task_id, load_task

_tables: dict[str, VersionedTable] = {}


def kept_report(report: DataFrame, name: str, out_dir: str | None = None, task_id: str | None = None) -> DataFrame:
    """Replace the rows of result table ``name``, or those of one task in it, with ``report``; return what is stored."""
    spark = report.sparkSession
    path = f"{(out_dir or results_dir(spark)).rstrip('/')}/{name}" + (f"/task_id={task_id}" if task_id else "")
    table = _tables.setdefault(path, VersionedTable(path, report.schema))
    table.replace(report)
    return table.read(spark)


def _for_task(report: Callable[[SparkSession, str], DataFrame], spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return kept_report(report(spark, base_dir), name, task_id=default_task_id(read_table(spark, base_dir, "task_params")))


def run_category_top10(spark: SparkSession, base_dir: str) -> DataFrame:
    return kept_report(categories.run_category_top10(spark, base_dir), "category_top10")


def run_category_top10_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return kept_report(categories.run_category_top10_sessions(spark, base_dir), "category_top10_session_count")


def run_page_conversion_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return kept_report(pages.run_page_conversion_rate(spark, base_dir), "page_conversion_rate")


def run_area_top3_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return kept_report(products.run_area_top3_products(spark, base_dir), "area_click_top10")


def run_category_top10_for_task(spark: SparkSession, base_dir: str) -> DataFrame:
    return _for_task(tasks.run_category_top10_for_task, spark, base_dir, "task_category_top10")


def run_category_top10_sessions_for_task(spark: SparkSession, base_dir: str) -> DataFrame:
    return _for_task(tasks.run_category_top10_sessions_for_task, spark, base_dir, "task_category_top10_session_count")


def run_page_conversion_for_task(spark: SparkSession, base_dir: str) -> DataFrame:
    return _for_task(tasks.run_page_conversion_for_task, spark, base_dir, "task_page_conversion_rate")


def run_offline_reports(spark: SparkSession, base_dir: str, out_dir: str, task_id: str | None = None) -> DataFrame:
    """Compute and store the four reports for ``task_id``; return rows written per report."""
    params = read_table(spark, base_dir, "task_params")
    cond = load_task(params, task_id or default_task_id(params))
    actions = task_filtered_actions(read_table(spark, base_dir, "user_visit_action"),
                                    read_table(spark, base_dir, "user_info"), cond)

    def keep(report: DataFrame, name: str) -> DataFrame:
        return kept_report(report, name, out_dir, cond.task_id)

    top = keep(category_top10_for_task(actions, cond), "category_top10")
    sessions = categories.category_top_sessions(actions, top.select("category_id"))
    stored = {
        "category_top10": top,
        "category_top10_session_count": keep(sessions.select(F.lit(cond.task_id).alias("task_id"), *sessions.columns),
                                             "category_top10_session_count"),
        "page_conversion_rate": keep(page_conversion_for_task(actions, cond), "page_conversion_rate"),
    }
    ranked = products.area_top_products(read_table(spark, base_dir, "user_visit_action"), read_table(spark, base_dir, "city_info"),
                                 read_table(spark, base_dir, "product_info"))
    stored["area_click_top10"] = kept_report(ranked, "area_click_top10", out_dir)
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), F.lit(cond.task_id).alias("task_id"), "rows")
              for name, df in stored.items()]
    return reduce(DataFrame.unionByName, counts)


def run_offline_report_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_offline_reports(spark, base_dir, run_dir(spark, "offline-reports"))
