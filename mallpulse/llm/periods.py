"""Find passages that repeat with a fixed period, and keep one period of each.

A run is a stretch of words in which words a period apart are the same, long
enough to hold several periods. Such a run repeats a phrase of guaranteed
length at a distance of one period. So phrases of that length are indexed, and
each phrase paired with its next occurrence in the same document gives a
diagonal to follow: the distance, and where it starts. Following it word by
word tells how far the run goes. A table of the furthest word covered for each
distance keeps later pairs of the same run from following it again.

Longer periods guarantee longer phrases. With phrases at least one period long,
the next occurrence in a run is always exactly one (smallest) period away, so a
phrase that occurs a thousand times gives a thousand pairs, not a million.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 24
MIN_PERIODS = 3

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def shortest_phrase(min_words: int, min_periods: int) -> int:
    """The largest power of two that every run repeats at a distance of its period, however short that is."""
    least = min(max(min_words - q, (min_periods - 1) * q) for q in range(1, min_words + 1))
    return 1 << least.bit_length() - 1


def pairs_by_phrase(numbers: np.ndarray, shortest: int, most: int):
    """Yield positions and distances to the next equal phrase, for each phrase length and the distances that it serves.

    ``numbers`` tells words apart. Phrases of doubled length are numbered by
    the pair of halves that they consist of, so equal numbers mean equal
    phrases. Once all phrases of a length differ, longer ones do too.
    """
    length, names = 1, numbers
    while length < max(shortest + 1, 2 * most):
        if length >= shortest:
            order = np.argsort(names, kind="stable")
            same = names[order[1:]] == names[order[:-1]]
            at = order[:-1][same]
            lag = order[1:][same] - at
            served = (lag <= length) & ((lag > length // 2) | (length == shortest))
            by_place = np.argsort(at[served])
            yield at[served][by_place], lag[served][by_place]
        kinds, names = np.unique(names[:-length] * (int(names.max()) + 1) + names[length:], return_inverse=True)
        if len(kinds) == len(names):
            return
        length *= 2


def follow(numbers: np.ndarray, at: int, lag: int) -> int:
    """The first position from ``at`` on whose word differs from the one ``lag`` further, or has none."""
    step, last = 64, len(numbers) - lag
    while at < last:
        end = min(at + step, last)
        apart = np.flatnonzero(numbers[at:end] != numbers[at + lag:end + lag])
        if len(apart):
            return at + int(apart[0])
        at, step = end, 2 * step
    return last


def runs_of(words: list[bytes], min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """Every run as (start, length, period), ordered by start, then period."""
    if min_periods < 3:
        raise ValueError("a run needs at least three periods")
    if len(words) < min_words:
        return []
    known: dict[bytes, int] = {}
    numbers = np.array([known.setdefault(w, len(known)) for w in words], dtype=np.int64)
    found = []
    furthest: dict[int, int] = {}
    for starts, lags in pairs_by_phrase(numbers, shortest_phrase(min_words, min_periods), len(words) // min_periods):
        first = np.ones(len(starts), dtype=bool)
        first[1:] = (np.diff(starts) != 1) | (np.diff(lags) != 0)
        for at, lag in zip(starts[first].tolist(), lags[first].tolist()):
            if at < furthest.get(lag, 0):
                continue
            end = furthest[lag] = follow(numbers, at, lag)
            if end + lag - at >= max(min_words, min_periods * lag):
                found.append((at, end + lag - at, lag))
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by one blank, without those that a run has after its first period."""
    if not runs:
        return b" ".join(words)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return b" ".join([w for w, gone in zip(words, np.cumsum(edges[:-1]).tolist()) if not gone])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS,
                  min_periods: int = MIN_PERIODS) -> DataFrame:
    """Columns ``doc_id``, ``n_words``, ``runs`` (array of start, length, period) and ``collapsed`` (binary).

    There is one row for each row of ``docs``, whatever its id. A run has at
    least ``min_words`` words and ``min_periods`` periods (three or more), its
    period is the smallest, and no neighbouring word continues it. Null and
    empty texts have no words and no runs. A text is searched in one piece, in
    time that grows with its length times the logarithm of it.
    """
    runs_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search(batches):
        for batch in batches:
            for at in range(0, len(batch), 500):
                ids, texts = batch.slice(at, 500).columns
                words = [(t or b"").split() for t in texts.to_pylist()]
                runs = [runs_of(w, min_words, min_periods) for w in words]
                yield pa.RecordBatch.from_arrays([
                    ids, pa.array([len(w) for w in words], pa.int64()),
                    pa.array([[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs], runs_type),
                    pa.array(map(collapsed, words, runs), pa.binary())], names=["doc_id", "n_words", "runs", "collapsed"])

    return (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary"))
            .mapInArrow(search, f"doc_id bigint, n_words bigint, runs {RUNS}, collapsed binary"))


def strongest(runs: Column) -> Column:
    """The run with the most periods; ties go to the smallest start, then the smallest period. Null without runs."""
    return F.array_max(F.transform(runs, lambda r: F.struct(
        (r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("first"), (-r["period"]).alias("short"), r.alias("run"))))["run"]


def summarised(found: DataFrame) -> DataFrame:
    """One row for each row of ``periodic_runs``: its strongest run, and digests of all runs and of the collapsed text."""
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return (found.withColumn("run", strongest(F.col("runs")))
            .select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), "run.start", "run.length", "run.period",
                    F.expr("1000 * run.length div run.period").alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
