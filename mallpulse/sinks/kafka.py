"""Publishing ad clicks as keyless comma-separated text records, to a topic or to text files."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_topic(lines: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send ``value`` (and the null ``record_key``) to a Kafka topic (needs the Kafka package)."""
    (lines.selectExpr("CAST(record_key AS BINARY) AS key", "value")
          .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
          .option("topic", topic).save())


def write_text(lines: DataFrame, path: str) -> None:
    """Write one text line per record, replacing the folder's contents."""
    lines.select("value").write.mode("overwrite").text(path)
