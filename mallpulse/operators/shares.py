"""Share remarks: a group's leading items with their share of the group, plus the rest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mallpulse.functions.formatting import OTHER_LABEL, percent_text


def share_remark(counts: DataFrame, group: Sequence[str], item: str, count_col: str = "click_count",
                 top: int = 2, remark_col: str = "city_remark", total_col: str = "click_count",
                 decimals: int = 1) -> DataFrame:
    """One row per group: its total and a remark such as 'A50.0%,B25.0%,其他25.0%'.

    ``counts`` has one row per (group, item) with a count. The remark lists
    the ``top`` items with the largest counts (ties by item ascending), each
    as item + percent of the group total, then the "other" label with the
    percent of the remaining count, computed from integer counts so it is
    never negative. Percents round half to even on the exact ratio.
    Items per group must be bounded (cities per area, for instance): a
    group's items are ranked in one task.
    """
    g = list(group)
    w = Window.partitionBy(*g).orderBy(F.col(count_col).desc(), F.col(item).asc())
    ranked = (counts.withColumn("_r", F.row_number().over(w))
                    .withColumn("_total", F.sum(count_col).over(Window.partitionBy(*g))))
    lead = ranked.filter(F.col("_r") <= top)
    per_group = lead.groupBy(*g).agg(
        F.sort_array(F.collect_list(F.struct(F.col("_r"), F.col(item).alias("_item"),
                                             F.col(count_col).alias("_n")))).alias("_top"),
        F.first("_total").alias("_total"))
    total = F.col("_total")
    listed = F.transform(F.col("_top"), lambda e: F.concat(e["_item"], percent_text(e["_n"], total, decimals)))
    rest = total - F.aggregate(F.col("_top"), F.lit(0).cast("bigint"), lambda acc, e: acc + e["_n"])
    other = F.concat(F.lit(OTHER_LABEL), percent_text(rest, total, decimals))
    remark = F.array_join(F.concat(listed, F.array(other)), ",")
    return per_group.select(*g, total.cast("bigint").alias(total_col), remark.alias(remark_col))
