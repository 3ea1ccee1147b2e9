"""Writing report tables to a relational database through Spark's JDBC writer.

Each task writes its own partition of rows in parallel, batched per
partition, inside the database's transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def jdbc_options(url: str, table: str, user: str | None = None, password: str | None = None,
                 driver: str | None = None, batch_size: int = 1000) -> dict[str, str]:
    """Options for ``DataFrameWriter.format('jdbc')``."""
    opts = {"url": url, "dbtable": table, "batchsize": str(batch_size)}
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    if driver is not None:
        opts["driver"] = driver
    return opts


def replace_rows(df: DataFrame, url: str, table: str, **kw) -> None:
    """Empty the table and insert ``df``, keeping the table's definition (truncate, then insert)."""
    df.write.format("jdbc").options(**jdbc_options(url, table, **kw)).option("truncate", "true") \
        .mode("overwrite").save()


def recreate_table(df: DataFrame, url: str, table: str, **kw) -> None:
    """Drop the table and create it again from ``df``'s schema and rows."""
    df.write.format("jdbc").options(**jdbc_options(url, table, **kw)).mode("overwrite").save()


def append_rows(df: DataFrame, url: str, table: str, **kw) -> None:
    df.write.format("jdbc").options(**jdbc_options(url, table, **kw)).mode("append").save()
