"""Exact top-k search against all products."""

from __future__ import annotations

import math

import numpy as np
import pytest

from mallpulse.llm import exact_topk

SCHEMA = "vec_id bigint, embedding array<float>, id string"


def plain(rows, every: int, top: int):
    vectors = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v, _ in rows
               if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in (i for i in vectors if i % every == 0):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:top]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    return sorted(out)


@pytest.mark.parametrize("file_rows", [7, 1000])
def test_matches_all_products(spark, monkeypatch, file_rows):
    monkeypatch.setattr(exact_topk, "FILE_ROWS", file_rows)
    monkeypatch.setattr(exact_topk, "QUERY_ROWS", file_rows)
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(4, 8))
    rows = [(i, [float(x) for x in centres[i % 4] + rng.normal(size=8) * 0.2], "clash") for i in range(240)]
    rows += [(240 + i, rows[20][1], None) for i in range(60)]
    rows += [(400, None, None), (420, [1.0, None], None), (440, [float("nan")] * 8, None), (460, [float("inf")] * 8, None),
             (480, [], None), (500, [0.5, -0.5], None), (None, rows[0][1], None), rows[0]]
    got = exact_topk.top_products(spark.createDataFrame(rows, SCHEMA), "id % 20 = 0", top=5, pivots=6).collect()
    assert sorted(tuple(r) for r in got) == plain(rows, 20, 5)


def test_few_and_no_rows(spark):
    table = spark.createDataFrame([(0, [1.0], ""), (1, [2.0], ""), (2, [2.0], "")], SCHEMA)
    assert [tuple(r) for r in exact_topk.top_products(table, "id = 0").orderBy("rank").collect()] == [(0, 1, 1, 8192), (0, 2, 2, 8192)]
    assert exact_topk.top_products(table.limit(1), "id = 0").count() == 0
    assert exact_topk.top_products(table.limit(0), "id = 0").count() == 0
