"""Page reports: visits per page, page-to-page hops, and single-hop conversion along a flow.

A hop is an action and the next action of its session, in the unfiltered
session: pages are never filtered before the pairing, since dropping a
page in between would invent hops. The pairing uses
``operators.session_order.with_next``, which keeps hot sessions split.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mallpulse.functions.actions import unique_actions
from mallpulse.functions.formatting import percent_text
from mallpulse.functions.timeparts import utc_day
from mallpulse.operators.session_order import with_next
from mallpulse.sources.tables import read_table

DEFAULT_FLOW = (1, 2, 3, 4, 5, 6, 7)


def flow_pairs(flow: Sequence[int]) -> list[tuple[int, int]]:
    """Consecutive pairs of a page flow, each distinct pair once, in flow order."""
    pairs: list[tuple[int, int]] = []
    for a, b in zip(flow, flow[1:]):
        if (a, b) not in pairs:
            pairs.append((int(a), int(b)))
    return pairs


def page_visit_counts(actions: DataFrame) -> DataFrame:
    """Number of actions on each page (every action is a visit)."""
    return actions.groupBy("page_id").agg(F.count(F.lit(1)).alias("visit_count"))


def session_page_hops(actions: DataFrame) -> DataFrame:
    """Every action with its position in the session and the next action's page."""
    rows = actions.select("session_id", "action_time", "action_id", "page_id")
    hops = with_next(rows, carry=["page_id"], with_seq=True)
    return hops.select("session_id", "seq", "action_id", "page_id", "next_page_id")


def _pair_counts(actions: DataFrame, keys: Sequence[str] = (), sources: Sequence[int] | None = None) -> DataFrame:
    """Rows per (keys, page, next page); the next page is null on a session's last row."""
    rows = actions.select("session_id", "action_time", "action_id", "page_id", *keys)
    hops = with_next(rows, carry=["page_id"])
    if sources is not None:
        hops = hops.filter(F.col("page_id").isin(list(sources)))
    return hops.groupBy(*keys, "page_id", "next_page_id").agg(F.count(F.lit(1)).alias("n"))


def _with_visits(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each source page's visits: the sum of its pair counts (last rows included).

    The pair-count table is small (pages x pages per key), so a window over it
    replaces a second aggregate and a join, and the log is paired only once.
    """
    return pairs.withColumn("visit_count", F.sum("n").over(Window.partitionBy(*keys, "page_id")))


def page_hop_counts(actions: DataFrame) -> DataFrame:
    """All observed page pairs with hop counts, the source page's visits and the rate."""
    out = _with_visits(_pair_counts(actions), ()).filter(F.col("next_page_id").isNotNull())
    return out.select(F.col("page_id").alias("from_page"), F.col("next_page_id").alias("to_page"),
                      F.col("n").alias("hop_count"), "visit_count",
                      (F.col("n") / F.col("visit_count")).alias("rate"))


def _conversion(pairs_df: DataFrame, pairs: list[tuple[int, int]], keys: Sequence[str]) -> DataFrame:
    wanted = reduce(lambda a, b: a | b,
                    [(F.col("page_id") == a) & (F.col("next_page_id") == b) for a, b in pairs])
    out = _with_visits(pairs_df, keys).filter(wanted)
    return out.select(
        *keys,
        F.concat_ws("->", F.col("page_id").cast("string"), F.col("next_page_id").cast("string")).alias("page_flow"),
        F.col("page_id").alias("from_page"), F.col("next_page_id").alias("to_page"),
        F.col("n").alias("hop_count"), "visit_count",
        (F.col("n") / F.col("visit_count")).alias("rate"),
        percent_text(F.col("n"), F.col("visit_count"), 2).alias("rate_pct"))


def page_conversion_rate(actions: DataFrame, flow: Sequence[int] = DEFAULT_FLOW) -> DataFrame:
    """Single-hop conversion for each consecutive pair of ``flow`` that was observed.

    The rate of a->b is the hops a->b over all actions on page a, last actions
    of sessions included. Hops are independent, not a cumulative funnel.
    """
    pairs = flow_pairs(flow)
    empty = actions.sparkSession.createDataFrame(
        [], "page_flow string, from_page bigint, to_page bigint, hop_count bigint, "
            "visit_count bigint, rate double, rate_pct string")
    if not pairs:
        return empty
    sources = sorted({a for a, _ in pairs})
    return _conversion(_pair_counts(actions, sources=sources), pairs, ())


def page_conversion_by_day(actions: DataFrame, flow: Sequence[int] = DEFAULT_FLOW) -> DataFrame:
    """Single-hop conversion per UTC day of the source action."""
    pairs = flow_pairs(flow)
    sources = sorted({a for a, _ in pairs})
    dated = actions.withColumn("day", utc_day("action_time"))
    out = _conversion(_pair_counts(dated, keys=("day",), sources=sources), pairs, ("day",))
    return out.select("day", "page_flow", "hop_count", "visit_count", "rate", "rate_pct")


def session_page_paths(actions: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """Each session's pages in time order (copies of an action kept once).

    Pages are first gathered per (session, time chunk) in parallel and the
    chunk lists then concatenated in chunk order.
    """
    rows = unique_actions(actions, "session_id", "action_time", "page_id")
    chunk = F.floor(F.unix_micros("action_time") / (chunk_seconds * 1_000_000))
    parts = (rows.withColumn("_chunk", chunk)
                 .groupBy("session_id", "_chunk")
                 .agg(F.sort_array(F.collect_list(F.struct("action_time", "action_id", "page_id"))).alias("_p")))
    paths = parts.groupBy("session_id").agg(F.sort_array(F.collect_list(F.struct("_chunk", "_p"))).alias("_c"))
    pages = F.flatten(F.transform(F.col("_c"), lambda c: F.transform(c["_p"], lambda p: p["page_id"])))
    return paths.select("session_id", pages.alias("pages")).withColumn("length", F.size("pages").cast("bigint"))


# Reference SQL (DuckDB) for the reports above, over views named as the tables.

_ORDERED_SQL = """
  ordered AS (
    SELECT *, lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, action_id) AS next_page_id,
           row_number() OVER (PARTITION BY session_id ORDER BY action_time, action_id) AS seq
    FROM user_visit_action)"""

PAGE_VISIT_COUNTS_SQL = """
SELECT page_id, count(*) AS visit_count FROM user_visit_action GROUP BY page_id
"""

SESSION_PAGE_HOPS_SQL = f"""
WITH {_ORDERED_SQL}
SELECT session_id, seq, action_id, page_id, next_page_id FROM ordered
"""

PAGE_HOP_COUNTS_SQL = f"""
WITH {_ORDERED_SQL},
  visits AS (SELECT page_id, count(*) AS visit_count FROM user_visit_action GROUP BY 1),
  hops AS (SELECT page_id, next_page_id, count(*) AS hop_count FROM ordered
           WHERE next_page_id IS NOT NULL GROUP BY 1, 2)
SELECT h.page_id AS from_page, h.next_page_id AS to_page, h.hop_count, v.visit_count,
       h.hop_count / v.visit_count AS rate
FROM hops h JOIN visits v ON h.page_id = v.page_id
"""


def _pct2_sql(n: str, d: str) -> str:
    return f"printf('%.2f%%', ({n} / {d}) * 100)"


PAGE_CONVERSION_RATE_SQL = f"""
WITH {_ORDERED_SQL},
  pairs(a, b) AS (VALUES (1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (6, 7)),
  visits AS (SELECT page_id, count(*) AS visit_count FROM user_visit_action GROUP BY 1),
  hops AS (SELECT o.page_id, o.next_page_id, count(*) AS hop_count
           FROM ordered o JOIN pairs p ON o.page_id = p.a AND o.next_page_id = p.b GROUP BY 1, 2)
SELECT h.page_id || '->' || h.next_page_id AS page_flow, h.page_id AS from_page,
       h.next_page_id AS to_page, h.hop_count, v.visit_count,
       h.hop_count / v.visit_count AS rate, {_pct2_sql('h.hop_count', 'v.visit_count')} AS rate_pct
FROM hops h JOIN visits v ON h.page_id = v.page_id
"""

PAGE_CONVERSION_BY_DAY_SQL = f"""
WITH {_ORDERED_SQL},
  pairs(a, b) AS (VALUES (1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (6, 7)),
  dated AS (SELECT *, CAST(timezone('UTC', action_time) AS DATE) AS day FROM ordered),
  visits AS (SELECT day, page_id, count(*) AS visit_count FROM dated GROUP BY 1, 2),
  hops AS (SELECT d.day, d.page_id, d.next_page_id, count(*) AS hop_count
           FROM dated d JOIN pairs p ON d.page_id = p.a AND d.next_page_id = p.b GROUP BY 1, 2, 3)
SELECT h.day, h.page_id || '->' || h.next_page_id AS page_flow, h.hop_count, v.visit_count,
       h.hop_count / v.visit_count AS rate, {_pct2_sql('h.hop_count', 'v.visit_count')} AS rate_pct
FROM hops h JOIN visits v ON h.day = v.day AND h.page_id = v.page_id
"""

SESSION_PAGE_PATHS_SQL = """
WITH once AS (SELECT DISTINCT ON (action_id) * FROM user_visit_action)
SELECT session_id, list(page_id ORDER BY action_time, action_id) AS pages, count(*) AS length
FROM once GROUP BY session_id
"""


def run_page_visit_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_visit_counts(read_table(spark, base_dir, "user_visit_action"))


def run_session_page_hops(spark: SparkSession, base_dir: str) -> DataFrame:
    return session_page_hops(read_table(spark, base_dir, "user_visit_action"))


def run_page_hop_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_hop_counts(read_table(spark, base_dir, "user_visit_action"))


def run_page_conversion_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_conversion_rate(read_table(spark, base_dir, "user_visit_action"))


def run_page_conversion_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_conversion_by_day(read_table(spark, base_dir, "user_visit_action"))


def run_session_page_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    return session_page_paths(read_table(spark, base_dir, "user_visit_action"))
