"""Approximate distinct counts by theta sketches, in one pass over the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A sketch keeps up to 2**14 hashes: counts below that are exact, larger ones off by about 0.8%.
LOG_ENTRIES = 14


def distinct_counts(df: DataFrame, group: Sequence[str], columns: dict[str, str], extra_aggs: Sequence = ()) -> DataFrame:
    """Per group, an estimate of the distinct values of each column (``{output: column}``).

    Sketches merge map-side, so a hot group ships one sketch per task.
    ``extra_aggs`` are further aggregate columns computed in the same pass.
    """
    return df.groupBy(*group).agg(*[
        F.theta_sketch_estimate(F.theta_sketch_agg(c, LOG_ENTRIES)).alias(o) for o, c in columns.items()], *extra_aggs)
