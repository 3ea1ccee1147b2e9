"""Continuous ingestion of the action log and running category counts.

Ingestion appends each micro-batch's new actions to a date-partitioned
table. Copies of an action share its landing date, so a micro-batch is
de-duplicated within itself and then anti-joined to the rows already
stored in the same date partitions; a replayed micro-batch finds its own
rows there and adds nothing. The table is its own de-duplication state,
so no unbounded key set lives in the state store.

Category counts are a streaming aggregation in update mode; each trigger
merges the changed categories into the stored totals and replaces the served
top ten, re-ranked from these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.plans.categories import category_action_counts
from mallpulse.sinks.versions import KeyedTable, VersionedTable
from mallpulse.sources.tables import USER_VISIT_ACTION
from mallpulse.storage import exists
from mallpulse.streaming.common import start

_ACTION_COLUMNS = [f.name for f in USER_VISIT_ACTION.fields]
_ACTION_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in USER_VISIT_ACTION.fields)
COUNTS_SCHEMA = "category_id string, click_count bigint, order_count bigint, pay_count bigint"


class IngestBatch:
    """Append a micro-batch's actions not yet stored (a ``foreachBatch`` function)."""

    def __init__(self, table_path: str):
        self.table_path = table_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.dropDuplicates(["action_id"]).persist()
        try:
            if exists(spark, self.table_path):
                dates = [r["date"] for r in fresh.select("date").distinct().collect()]
                stored = (spark.read.schema(_ACTION_SCHEMA).parquet(self.table_path)
                          .filter(F.col("date").isin(dates)).select("action_id"))
                fresh_new = fresh.join(stored, "action_id", "left_anti")
            else:
                fresh_new = fresh
            fresh_new.select(*_ACTION_COLUMNS).write.mode("append").partitionBy("date").parquet(self.table_path)
        finally:
            fresh.unpersist()


def start_ingest(actions_stream: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None):
    writer = (actions_stream.writeStream.foreachBatch(IngestBatch(table_path))
              .option("checkpointLocation", checkpoint).queryName("action_ingest"))
    return start(writer, trigger)


def read_ingested_stream_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(_ACTION_SCHEMA).parquet(table_path).select(*_ACTION_COLUMNS)


def category_totals(path: str) -> KeyedTable:
    return KeyedTable(path, "category_id string", "click_count bigint, order_count bigint, pay_count bigint",
                      "concat_ws('.', pmod(xxhash64(category_id), 4))", add=False)


def top_categories(path: str) -> VersionedTable:
    return VersionedTable(path, f"{COUNTS_SCHEMA}, rank int")


class CategoryCountsBatch:
    """Merge changed category counts and replace the served top ten."""

    def __init__(self, counts_path: str, top10_path: str):
        self.counts, self.top10 = category_totals(counts_path), top_categories(top10_path)

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        self.counts.merge(changed, batch_id)
        current = self.counts.rows(changed.sparkSession, batch_id + 1)
        self.top10.replace(category_top10_from_counts(current), batch_id)


def category_top10_from_counts(counts: DataFrame, n: int = 10) -> DataFrame:
    from mallpulse.operators.topk import top_n
    from mallpulse.plans.categories import count_order
    return top_n(counts, n, count_order()).select(
        "category_id", "click_count", "order_count", "pay_count", F.col("rank").cast("int"))


def current_category_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    return category_totals(counts_path).rows(spark)


def start_category_counts(actions_stream: DataFrame, counts_path: str, top10_path: str, checkpoint: str,
                          trigger: dict | None = None):
    counts = category_action_counts(actions_stream)
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(CategoryCountsBatch(counts_path, top10_path))
              .option("checkpointLocation", checkpoint).queryName("category_counts"))
    return start(writer, trigger)


def served_top10(spark: SparkSession, top10_path: str) -> DataFrame:
    return top_categories(top10_path).read(spark)
