"""Explicit schemas and readers for the landed tables.

Every read passes a fixed schema, so no file is sampled for inference and
the scan reads only the columns a plan keeps (Catalyst prunes the rest and
pushes filters into the Parquet reader).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mallpulse.storage import is_folder

USER_VISIT_ACTION = T.StructType([
    T.StructField("action_id", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("action_time", T.TimestampType()),
    T.StructField("search_keyword", T.StringType()),
    T.StructField("click_category_id", T.LongType()),
    T.StructField("click_product_id", T.LongType()),
    T.StructField("order_category_ids", T.StringType()),
    T.StructField("order_product_ids", T.StringType()),
    T.StructField("pay_category_ids", T.StringType()),
    T.StructField("pay_product_ids", T.StringType()),
    T.StructField("city_id", T.LongType()),
])

CITY_INFO = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("area", T.StringType()),
])

PRODUCT_INFO = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("extend_info", T.StringType()),
])

USER_INFO = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("professional", T.StringType()),
    T.StructField("city_id", T.LongType()),
    T.StructField("gender", T.StringType()),
])

TASK_PARAMS = T.StructType([
    T.StructField("task_id", T.StringType()),
    T.StructField("task_name", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("task_param", T.StringType()),
])

AD_CLICK_LOG = T.StructType([
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "user_visit_action": USER_VISIT_ACTION,
    "city_info": CITY_INFO,
    "product_info": PRODUCT_INFO,
    "user_info": USER_INFO,
    "task_params": TASK_PARAMS,
    "ad_click_log": AD_CLICK_LOG,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet dataset each)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    """Read several landed tables, in the order named."""
    return [read_table(spark, base_dir, n) for n in names]


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table as a stream of newly arriving Parquet files.

    ``base_dir`` may hold the table as ``name.parquet`` (a file or a folder of
    part files); the file source watches the folder and picks up new files.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(base_dir, name)
    if is_folder(spark, path):
        return reader.option("pathGlobFilter", "*.parquet").parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
