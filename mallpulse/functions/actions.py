"""Expressions over action-log rows.

An action is of at most one kind, with the precedence click, order, pay:
a click that also carries an order list counts only as a click.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLICK, ORDER, PAY, SEARCH = "click", "order", "pay", "search"


def is_click(col: str = "click_category_id") -> Column:
    """A click row has a click category that is neither null nor -1."""
    c = F.col(col)
    return c.isNotNull() & (c != -1)


def is_product_click(col: str = "click_product_id") -> Column:
    """A product click has a click product id that is not null and above -1."""
    c = F.col(col)
    return c.isNotNull() & (c > -1)


def action_kind(with_search: bool = False) -> Column:
    """'click', 'order' or 'pay' by precedence; null for other rows.

    With ``with_search`` a remaining row with a search keyword is 'search'.
    """
    kind = (F.when(is_click(), F.lit(CLICK))
            .when(F.col("order_category_ids").isNotNull(), F.lit(ORDER))
            .when(F.col("pay_category_ids").isNotNull(), F.lit(PAY)))
    if with_search:
        kind = kind.when(F.col("search_keyword").isNotNull(), F.lit(SEARCH))
    return kind


def list_tokens(col: str | Column) -> Column:
    """Split a comma list into its non-empty tokens, untrimmed, repeats kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.filter(F.split(c, ",", -1), lambda t: t != F.lit(""))


def id_tokens(col: str | Column) -> Column:
    """Comma-list tokens trimmed of blanks and parsed as base-10 64-bit ids; others dropped."""
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.transform(F.split(c, ",", -1), lambda t: F.trim(t))
    ints = F.filter(trimmed, lambda t: t.rlike(r"\A[+-]?[0-9]+\z"))
    parsed = F.transform(ints, lambda t: t.try_cast("bigint"))
    return F.filter(parsed, lambda v: v.isNotNull())


def category_tokens() -> Column:
    """The categories an action counts toward, as text, by its kind.

    A click gives its category as decimal text; an order or pay gives the
    non-empty tokens of its category list. Lists of lower-precedence kinds on
    the same row are ignored; other rows give an empty array.
    """
    return (F.when(is_click(), F.array(F.col("click_category_id").cast("string")))
            .when(F.col("order_category_ids").isNotNull(), list_tokens("order_category_ids"))
            .when(F.col("pay_category_ids").isNotNull(), list_tokens("pay_category_ids"))
            .otherwise(F.array().cast("array<string>")))


def unique_actions(actions, *cols: str):
    """One row per action id with the given columns.

    Rows sharing an action id are exact copies, so a ``distinct`` over the
    id and the needed columns keeps one of each, shuffling only those
    columns, and combines copies map-side.
    """
    keep = ["action_id", *[c for c in cols if c != "action_id"]]
    return actions.select(*keep).distinct()
