"""Blacklisting abusive ad clickers, as a batch computation over micro-batches.

A click in micro-batch b is accepted unless its user was banned in an
earlier batch. After batch b a user is banned when some (user, day, ad) has
reached ``threshold`` accepted clicks in batches up to b; the ban covers
every ad and day and never expires, and the batch that crosses the
threshold passes whole. Before a user's ban every click of theirs is
accepted, so the ban batch is the first batch in which any of their
(day, ad) running counts reaches the threshold. That needs only per
(user, day, ad, batch) counts and a running sum over batches, not a replay
of the stream. ``prior_counts`` and ``prior_bans`` carry state from earlier
micro-batches when this runs inside a stream.

With ``ban_key=DAILY_BANS`` a ban covers one user on one event day only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_THRESHOLD = 100
COUNT_KEY = ["user_id", "day", "ad_id"]
LASTING_BANS = ("user_id",)
DAILY_BANS = ("user_id", "day")


def ban_batches(clicks: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                prior_counts: DataFrame | None = None, prior_bans: DataFrame | None = None,
                ban_key: Sequence[str] = LASTING_BANS) -> DataFrame:
    """New bans: ``ban_key`` and banned_batch for users who reach the threshold in ``clicks``.

    ``clicks`` has user_id, day, ad_id and batch. ``prior_counts`` holds
    accepted (user_id, day, ad_id, click_count) from before these clicks;
    what ``prior_bans`` (``ban_key``, banned_batch) covers is not banned again.
    """
    per_batch = clicks.groupBy(*COUNT_KEY, "batch").agg(F.count(F.lit(1)).alias("n"))
    if prior_bans is not None:
        per_batch = per_batch.join(prior_bans.select(*ban_key), list(ban_key), "left_anti")
    totals = per_batch.groupBy(*COUNT_KEY).agg(F.sum("n").alias("new"))
    if prior_counts is not None:
        totals = totals.join(prior_counts.select(*COUNT_KEY, F.col("click_count").alias("before")),
                             COUNT_KEY, "left")
    else:
        totals = totals.withColumn("before", F.lit(0).cast("bigint"))
    totals = totals.withColumn("before", F.coalesce("before", F.lit(0)))
    reaching = totals.filter(F.col("before") + F.col("new") >= threshold).select(*COUNT_KEY, "before")
    candidates = per_batch.join(reaching, COUNT_KEY)
    w = Window.partitionBy(*COUNT_KEY).orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
    running = candidates.withColumn("cum", F.col("before") + F.sum("n").over(w))
    crossing = running.filter(F.col("cum") >= threshold)
    return crossing.groupBy(*ban_key).agg(F.min("batch").alias("banned_batch"))


def _split(clicks: DataFrame, bans: DataFrame, ban_key: Sequence[str], how: str) -> DataFrame:
    b = bans.select(*[F.col(k).alias(f"_{k}") for k in ban_key], F.col("banned_batch").alias("_b"))
    cond = F.col("_b") < F.col("batch")
    for k in ban_key:
        cond &= F.col(k) == F.col(f"_{k}")
    return clicks.join(b, cond, how)


def gate(clicks: DataFrame, bans: DataFrame, ban_key: Sequence[str] = LASTING_BANS) -> DataFrame:
    """Drop clicks that a ban from a batch before the click's own covers."""
    return _split(clicks, bans, ban_key, "left_anti")


def blocked(clicks: DataFrame, bans: DataFrame, ban_key: Sequence[str] = LASTING_BANS) -> DataFrame:
    """Clicks the gate drops."""
    return _split(clicks, bans, ban_key, "left_semi")
