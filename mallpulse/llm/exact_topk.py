"""Exact search for the largest inner products, with candidates ruled out by pivot distances.

The distances of every vector to a few dozen pivots are stored. For a query
and a candidate, the largest difference of their distances to one pivot is a
lower bound of their own distance, which gives an upper bound of their inner
product. Candidates are evaluated in the order of that bound, until it falls
below the k-th best product found. Vectors are filed under their nearest
pivot, and whole files are ruled out in the same way.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mallpulse.llm.words import read_corpus, stored

PIVOTS = 32
TOP = 20
SCALE = 64

# Candidates, and queries, that one task compares at a time.
FILE_ROWS = 32_768
QUERY_ROWS = 32_768

# Share of the squared lengths by which rounding may lower a bound.
SLACK = 1e-5


def scaled_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = SCALE) -> DataFrame:
    """Columns ``id`` and ``v``: whole numbers ``floor(scale * x)``, padded with zeros to one length.

    Null vectors and those with null or non-finite components take no part,
    nor do null ids. If an id is repeated, its smallest vector counts.
    """
    whole = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = table.where(usable & F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id"), whole.alias("v"))
    rows = rows.groupBy("id").agg(F.min("v").alias("v"))
    width = rows.agg(F.max(F.size("v"))).first()[0] or 0
    return rows.select("id", F.concat("v", F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("v"))).alias("v"))


def _matrix(column, rows: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    a, b = vectors.astype(float), pivots.astype(float)
    return np.sqrt(np.maximum((a ** 2).sum(1)[:, None] + (b ** 2).sum(1) - 2 * a @ b.T, 0))


def _exact_in_floats(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether all inner products of two tables' rows are whole numbers that doubles hold exactly."""
    return float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2.0 ** 53


def best_products(ids: np.ndarray, vectors: np.ndarray, squares: np.ndarray, far: np.ndarray, query_id: int, query: np.ndarray,
                  query_far: np.ndarray, least: float, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and products of the ``top`` best candidates with at least ``least``, by product and then id.

    ``squares`` are the candidates' squared lengths. Whole numbers as doubles
    multiply faster; products of 64-bit integers wrap around beyond 64 bits.
    """
    own = float((query.astype(float) ** 2).sum())
    bound = ((squares + own) * (1 + SLACK) - np.abs(far - query_far).max(1, initial=0) ** 2) / 2
    order = np.flatnonzero((bound >= least) & (ids != query_id))
    order = order[np.argsort(-bound[order])]
    found, done, step = np.empty(0, dtype=vectors.dtype), 0, 4 * top
    while done < len(order) and bound[order[done]] >= least:
        found = np.append(found, vectors[order[done:done + step]] @ query)
        done, step = done + step, step * 2
        if len(found) >= top:
            least = max(least, float(np.partition(found, -top)[-top]))
    good = np.flatnonzero(found >= least)
    good = good[np.lexsort((ids[order[good]], -found[good]))][:top]
    return ids[order[good]], found[good].astype(np.int64)


class PivotTable:
    """Vectors filed under their nearest pivot, with their distances to all pivots."""

    def __init__(self, vectors: DataFrame, pivots: int = PIVOTS):
        chosen = vectors.orderBy(F.xxhash64("id"), "id").limit(pivots).toArrow()
        self.pivots = _matrix(chosen["v"], len(chosen)) if len(chosen) else np.zeros((1, 0))
        points = self.pivots

        def file(batches):
            for batch in batches:
                if len(batch):
                    far = _distances(_matrix(batch.column(1), len(batch)), points)
                    lists = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * far.shape[1], far.ravel())
                    yield pa.RecordBatch.from_arrays([*batch.columns, lists, pa.array(far.argmin(1).astype(np.int32))], ["id", "v", "far", "file"])

        self.rows = stored(vectors.mapInArrow(file, "id bigint, v array<bigint>, far array<double>, file int"), "pivot-table")
        length = F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
        ends = [f(F.col("far")[i]).alias(f"{n}{i}") for n, f in (("low", F.min), ("high", F.max)) for i in range(len(points))]
        files = self.rows.groupBy("file").agg(F.count("*").alias("n"), F.max(length).alias("square"), *ends).collect()
        self.files = np.array([r["file"] for r in files], dtype=np.int32)
        self.parts = np.array([-(-r["n"] // FILE_ROWS) for r in files], dtype=np.int32)
        self.squares = np.array([r["square"] for r in files])
        self.low, self.high = (np.array([[r[f"{n}{i}"] for i in range(len(points))] for r in files]) for n in ("low", "high"))

    def search(self, queries: DataFrame, top: int, elsewhere: bool) -> DataFrame:
        """Best products of ``queries`` (rows of the table, with ``least``): in their own files, or in all others
        that can reach ``least``. Columns ``query_id``, ``id``, ``score``."""
        files, parts, squares, low, high = self.files, self.parts, self.squares, self.low, self.high

        def route(batches):
            for batch in batches:
                if not len(batch):
                    continue
                v, far = _matrix(batch.column(1), len(batch)), _matrix(batch.column(2), len(batch))
                own = batch.column(3).to_numpy()[:, None] == files
                apart = np.maximum(np.maximum(low - far[:, None], far[:, None] - high), 0).max(2, initial=0)
                bound = (((v.astype(float) ** 2).sum(1)[:, None] + squares) * (1 + SLACK) - apart ** 2) / 2
                row, at = np.nonzero(~own & (bound >= batch.column(4).to_numpy()[:, None]) if elsewhere else own)
                sent = np.repeat(np.arange(len(row)), parts[at])
                part = np.arange(len(sent)) - np.repeat(np.cumsum(parts[at]) - parts[at], parts[at])
                taken = batch.take(pa.array(row[sent]))
                yield pa.RecordBatch.from_arrays([*(taken.column(i) for i in (0, 1, 2, 4)), pa.array(files[at[sent]]), pa.array(part.astype(np.int32))],
                                                 ["id", "v", "far", "least", "file", "part"])

        def compare(asked: pa.Table, table: pa.Table) -> pa.Table:
            rows: list[list[np.ndarray]] = [[np.empty(0, dtype=np.int64)] for _ in range(3)]
            if len(asked) and len(table):
                ids, v, far = table["id"].to_numpy(), _matrix(table["v"], len(table)), _matrix(table["far"], len(table))
                asked_v = _matrix(asked["v"], len(asked))
                squares = (v.astype(float) ** 2).sum(1)
                if _exact_in_floats(v, asked_v):
                    v, asked_v = v.astype(float), asked_v.astype(float)
                for q, qv, qfar, least in zip(asked["id"].to_numpy(), asked_v, _matrix(asked["far"], len(asked)), asked["least"].to_numpy()):
                    near, score = best_products(ids, v, squares, far, q, qv, qfar, least, top)
                    for column, values in zip(rows, (np.full(len(near), q), near, score)):
                        column.append(values)
            return pa.table({n: np.concatenate(c) for n, c in zip(("query_id", "id", "score"), rows)})

        def of_file(values: dict) -> Column:
            pairs = [F.lit(int(x)) for pair in values.items() for x in pair]
            return F.create_map(*pairs)[F.col("file")] if pairs else F.lit(None).cast("int")

        routed = (queries.select("id", "v", "far", "file", "least")
                  .mapInArrow(route, "id bigint, v array<bigint>, far array<double>, least double, file int, part int"))
        # A file is copied once for each share of the queries that ask for it; others are not read.
        asking = routed.where("part = 0").groupBy("file").count().collect()
        turns = of_file({r["file"]: -(-r["count"] // QUERY_ROWS) for r in asking})
        routed = routed.withColumn("turn", F.pmod(F.xxhash64("id"), turns).cast("int"))
        filed = (self.rows.where(turns.isNotNull()).withColumn("part", F.pmod(F.xxhash64("id"), of_file(dict(zip(files, parts)))).cast("int"))
                 .withColumn("turn", F.explode(F.sequence(F.lit(0), turns - 1))))
        return (routed.groupBy("file", "part", "turn").cogroup(filed.groupBy("file", "part", "turn"))
                .applyInArrow(compare, "query_id bigint, id bigint, score bigint"))


def top_products(table: DataFrame, is_query, id_col: str = "vec_id", vector_col: str = "embedding", top: int = TOP,
                 scale: int = SCALE, pivots: int = PIVOTS) -> DataFrame:
    """For each row with ``is_query`` (a condition on ``id``), its ``top`` largest products with all other rows.

    Columns ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``; ties go to the smaller id.
    """
    index = PivotTable(scaled_vectors(table, id_col, vector_col, scale), pivots)
    queries = index.rows.where(is_query).withColumn("least", F.lit(float("-inf")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    near = index.search(queries, top, False).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).checkpoint()
    least = near.where(F.col("rank") == top).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("found"))
    others = index.search(queries.join(least, "id", "left").withColumn("least", F.coalesce("found", "least")), top, True)
    return (near.drop("rank").union(others).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("query_id", "rank", F.col("id").alias("vec_id"), "score"))


def run_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 largest products for every twentieth vector, against all vectors."""
    return top_products(read_corpus(spark, base_dir, "embeddings"), "id % 20 = 0")
