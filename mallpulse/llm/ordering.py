"""Ranks and running totals within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows of one group that one task is meant to sort.
ROWS_PER_BUCKET = 50_000


def with_running_total(df: DataFrame, group: str, order: Sequence[str], value: str, into: str,
                       n_rows: int) -> DataFrame:
    """Add ``into``: the sum of ``value`` over the rows before this one in its group.

    A group's rows are dealt by a hash of ``order`` into buckets of about
    ``ROWS_PER_BUCKET`` rows and counted bucket after bucket, so a group that
    holds most of the table is still sorted by many tasks. ``n_rows`` is the
    table's row count. Rows equal in ``order`` follow each other in any
    order. ``group`` must not be null.
    """
    buckets = max(1, -(-n_rows // ROWS_PER_BUCKET))
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = (dealt.groupBy(group, "_bucket").agg(F.sum(value).alias("_total"))
             .select(group, "_bucket", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_base")))
    inside = Window.partitionBy(group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (dealt.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(bases, [group, "_bucket"])
            .withColumn(into, (F.col("_base") + F.col("_inside")).cast("bigint"))
            .drop("_bucket", "_inside", "_base"))
