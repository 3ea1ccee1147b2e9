"""Drop lines that a site repeats on many of its pages.

A line is boilerplate where the share of the site's pages that contain it
exceeds a ratio. That holds for sites of every size, but a line on a single
page is never boilerplate. Pages with identical text count once, so a page
that was copied many times does not turn its own text into boilerplate.
Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.llm.words import read_corpus, stored

MAX_SHARE = 0.05


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(F.translate(line, "\r\t", "  ")))


def boilerplate(docs: DataFrame, text_col: str = "text", site_col: str = "source", max_share: float = MAX_SHARE) -> DataFrame:
    """Hashes of each site's boilerplate lines: columns ``site``, ``lines`` (array of bigint).

    An array is bounded by the site's mean number of lines per page divided
    by ``max_share``. Lines of white space are left out.
    """
    pages = docs.select(F.col(site_col).alias("site"), F.xxhash64(text_col).alias("page"),
                        F.array_distinct(F.transform(F.filter(_lines(F.col(text_col)), lambda x: F.trim(F.translate(x, "\r\t", "  ")) != ""), _key)).alias("lines"))
    totals = pages.select("site", "page").distinct().groupBy("site").agg(F.count("*").alias("pages"))
    counts = (pages.select("site", "page", F.explode("lines").alias("line")).distinct()
              .groupBy("site", "line").agg(F.count("*").alias("n")).where(F.col("n") > 1))
    return (counts.join(totals.withColumnRenamed("site", "_site"), F.col("site").eqNullSafe(F.col("_site")))
            .where(F.col("n") > F.col("pages") * max_share).groupBy("site").agg(F.collect_list("line").alias("lines")))


def without_boilerplate(docs: DataFrame, text_col: str = "text", site_col: str = "source", **limits) -> DataFrame:
    """Columns ``doc`` (the row of ``docs``), ``text`` (without boilerplate lines), ``n_lines``, ``n_removed``.

    Other lines keep their text and order. A document that loses every line
    stays, with an empty text. A null text stays null, with no lines. A null
    site is a site of its own.
    """
    found = stored(boilerplate(docs, text_col, site_col, **limits), "boilerplate").withColumnRenamed("site", "_site")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs[site_col].alias("_own"), docs[text_col].alias("_text"))
    kept = F.when(F.col("lines").isNull(), _lines(F.col("_text"))).otherwise(
        F.filter(_lines(F.col("_text")), lambda x: ~F.array_contains(F.col("lines"), _key(x))))
    return (rows.join(found, F.col("_own").eqNullSafe(F.col("_site")), "left").withColumn("_kept", kept)
            .select("doc", F.array_join("_kept", "\n").alias("text"),
                    F.coalesce(F.size(_lines(F.col("_text"))), F.lit(0)).alias("n_lines"), F.size("_kept").alias("_left"))
            .select("doc", "text", "n_lines", F.when(F.col("text").isNull(), 0).otherwise(F.col("n_lines") - F.col("_left")).alias("n_removed")))


def deduplicated_lines(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` with boilerplate lines gone from its text; an ``n_chars`` column follows the new text."""
    fresh = {text_col: F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return without_boilerplate(docs, text_col, **options).select(*[
        (fresh[c] if c in fresh else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def run_line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the lines that their source repeats."""
    return without_boilerplate(read_corpus(spark, base_dir)).select("doc.doc_id", "doc.source", "text", "n_lines", "n_removed")
