"""Global and per-group top-k.

Global top-k plans as ``TakeOrderedAndProject`` (each task keeps its own
best k, one task merges them). Per-group top-k with ``row_number`` or
``rank`` plans as ``WindowGroupLimit``: every task trims its rows to the
best k per group before the shuffle, so a hot group never ships whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, n: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` (a total order), numbered 1..n in ``rank_col``."""
    best = df.orderBy(*order).limit(n)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank", ties: bool = False) -> DataFrame:
    """Up to ``n`` rows per group by ``order``.

    ``ties=False`` numbers rows 1..n without sharing (``row_number``);
    ``ties=True`` keeps competition ranks up to ``n`` (``rank``), so ties at
    the cut can give a group more than ``n`` rows.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    fn = F.rank() if ties else F.row_number()
    return df.withColumn(rank_col, fn.over(w)).filter(F.col(rank_col) <= n)


def rank_all(df: DataFrame, group: Sequence[str], order: Sequence[Column],
             rank_col: str = "rank") -> DataFrame:
    """Number every row of each group by ``order`` (1, 2, ... never shared)."""
    return df.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
