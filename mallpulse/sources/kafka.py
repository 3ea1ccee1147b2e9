"""Reading the ad-click topic from Kafka as the record table the decoders expect.

The Kafka source needs the ``spark-sql-kafka`` package on the cluster. The
record's partition, offset and broker timestamp become ``kafka_partition``,
``kafka_offset`` and ``arrival_time``; the value is read as UTF-8 text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_options(bootstrap_servers: str, topic: str, starting_offsets: str = "latest",
                  extra: dict[str, str] | None = None) -> dict[str, str]:
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic,
            "startingOffsets": starting_offsets, "failOnDataLoss": "true"}
    opts.update(extra or {})
    return opts


def as_records(kafka_rows: DataFrame) -> DataFrame:
    """Kafka source rows as (kafka_offset, kafka_partition, arrival_time, value)."""
    return kafka_rows.select(F.col("offset").alias("kafka_offset"), F.col("partition").alias("kafka_partition"),
                             F.col("timestamp").alias("arrival_time"), F.col("value").cast("string").alias("value"))


def read_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "latest") -> DataFrame:
    """The topic as a stream of ad-click records."""
    reader = spark.readStream.format("kafka").options(**kafka_options(bootstrap_servers, topic, starting_offsets))
    return as_records(reader.load())
