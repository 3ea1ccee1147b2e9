"""SQL functions that give plain SQL queries the same texts as the reports."""

from __future__ import annotations

from pyspark.sql import SparkSession

from mallpulse.functions.formatting import OTHER_LABEL

# The exact share in thousandths, rounded half to even, as text such as '12.5%'.
_THOUSANDTHS = """(e.n * 1000 div g.total + CASE WHEN 2 * (e.n * 1000 % g.total) > g.total THEN 1
    WHEN 2 * (e.n * 1000 % g.total) = g.total THEN e.n * 1000 div g.total % 2 ELSE 0 END)"""

SHARE_REMARK = f"""
CREATE OR REPLACE TEMPORARY FUNCTION share_remark(counts ARRAY<STRUCT<item: STRING, n: BIGINT>>, top INT)
RETURNS STRING
COMMENT 'The top items with their share of all counts, then the rest: A50.0%,B25.0%,{OTHER_LABEL}25.0%'
RETURN transform(transform(
    array(named_struct('total', aggregate(counts, 0L, (s, x) -> s + x.n),
                       'lead', slice(array_sort(transform(counts, x -> named_struct('_order', -x.n, 'item', x.item, 'n', x.n))), 1, top))),
    g -> named_struct('total', g.total, 'parts', concat(
        transform(g.lead, x -> named_struct('item', x.item, 'n', x.n)),
        array(named_struct('item', '{OTHER_LABEL}', 'n', g.total - aggregate(g.lead, 0L, (s, x) -> s + x.n)))))),
    g -> array_join(transform(g.parts, e -> concat(e.item, {_THOUSANDTHS} div 10, '.', {_THOUSANDTHS} % 10, '%')), ','))[0]
"""


def register_functions(spark: SparkSession) -> None:
    """Add ``share_remark(counts, top)`` to the session's SQL functions.

    ``counts`` holds an item and its count for each item of a group, as
    ``collect_list(struct(city_name, clicks))`` gives them after a first
    ``GROUP BY`` that includes the item. So a group brings one entry for each
    item, not one for each row.
    """
    spark.sql(SHARE_REMARK)
