"""Ordering rows within sessions without putting a whole session in one task.

A session is every row sharing a session id, ordered by action time then
action id. A plain ``Window.partitionBy(session_id)`` sends each session to
a single task; one crawler-like session can hold a large share of the log,
so that task would hold it all. Here each session is cut into fixed time
chunks: the successor of a row is found inside its (session, chunk) group,
and only the last row of a chunk takes the first row of the session's next
non-empty chunk, looked up in a small per-chunk table. Chunks follow time,
so joining them in chunk order keeps the session's total order exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_SECONDS = 10


def _chunk(time_col: str, chunk_seconds: int):
    return F.floor(F.unix_micros(F.col(time_col)) / (chunk_seconds * 1_000_000))


def with_next(df: DataFrame, carry: Sequence[str], session: str = "session_id",
              order: Sequence[str] = ("action_time", "action_id"),
              chunk_seconds: int = DEFAULT_CHUNK_SECONDS, prefix: str = "next_",
              with_seq: bool = False) -> DataFrame:
    """Add ``next_<c>`` for each column ``c`` in ``carry``: its value on the next row of the session.

    The last row of a session gets nulls. Rows with equal order keys (exact
    copies) are adjacent. With ``with_seq`` a 1-based ``seq`` gives each
    row's position in its session.
    """
    time_col = order[0]
    ord_struct = F.struct(*[F.col(c) for c in order])
    payload = F.struct(*[F.col(c).alias(c) for c in carry])
    w = Window.partitionBy(session, "_chunk").orderBy(*[F.col(c) for c in order])
    rows = (df.withColumn("_chunk", _chunk(time_col, chunk_seconds))
              .withColumn("_next", F.lead(payload).over(w)))
    if with_seq:
        rows = rows.withColumn("_pos", F.row_number().over(w))

    aggs = [F.min_by(payload, ord_struct).alias("_first")]
    if with_seq:
        aggs.append(F.count(F.lit(1)).alias("_n"))
    chunks = rows.groupBy(session, "_chunk").agg(*aggs)
    wc = Window.partitionBy(session).orderBy("_chunk")
    links = chunks.withColumn("_succ", F.lead("_first").over(wc))
    cols = [session, "_chunk", "_succ"]
    if with_seq:
        links = links.withColumn(
            "_offset",
            F.coalesce(F.sum("_n").over(wc.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        cols.append("_offset")
    links = links.select(*cols)

    joined = rows.join(links, [session, "_chunk"], "left")
    nxt = F.coalesce(F.col("_next"), F.col("_succ"))
    out = joined
    for c in carry:
        out = out.withColumn(f"{prefix}{c}", nxt[c])
    if with_seq:
        out = out.withColumn("seq", (F.col("_pos") + F.col("_offset")).cast("bigint"))
    return out.drop("_chunk", "_next", "_succ", "_pos", "_offset")
