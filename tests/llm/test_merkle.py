"""Dataset manifest against a tree that is built level by level."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from mallpulse.llm import merkle


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and each leaf's siblings from the bottom up."""
    level, at, proofs = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for i, node in enumerate(at):
            if node ^ 1 < len(level):
                proofs[i].append(level[node ^ 1])
        level = [h(*level[i:i + 2]) for i in range(0, len(level), 2)]
        at = [node // 2 for node in at]
    return level[0], proofs


def test_every_node_is_where_the_formula_says():
    for n in [*range(1, 40), 100, 127, 129]:
        leaves = [h(str(i)).encode() for i in range(n)]
        for levels in {(n - 1).bit_length(), 8}:
            log = np.frombuffer(merkle.write_log(leaves, levels), dtype="S64")
            assert len(log) == merkle.subtree_size(n, levels)
            level = leaves
            for i in range(levels + 1):
                assert log[merkle.place(i, np.arange(len(level)), n)].tolist() == level
                level = [merkle.parent(*level[k:k + 2]) for k in range(0, len(level), 2)]


ROWS = "doc_id bigint, lang string, text string, n_chars bigint, steps int"


def documents() -> list[tuple]:
    rng = random.Random(3)
    rows = [(i, rng.choice(["en", "en", "en", "de", "é"]), f"text {i}", i, 0) for i in rng.sample(range(1000), 90)]
    return rows + [(7000, None, "", None, 0), (None, "en", None, 3, 0), (None, "en", "x", 3, 0), (7001, "one", "x" * 300_000, 1, 0),
                   (7002, "two", "same", 1, 0), (7002, "two", "same", 1, 0), (7002, "two", "é", 1, 0)]


def told(row: tuple) -> str:
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:4]])


@pytest.mark.parametrize("levels", [2, 10])
def test_proofs_lead_to_the_root(spark, levels):
    rows = documents()
    trees: dict = {}
    for row in rows:
        trees.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, told(row)))
    order = sorted(trees, key=lambda k: (k is not None, (k or "").encode()))
    subroots, own = zip(*[plain_tree([leaf for *_, leaf in sorted(trees[k])]) for k in order])
    root, higher = plain_tree(list(subroots))
    want = sorted((leaf, subroot, root, h(*path, *up)) for k, subroot, paths, up in zip(order, subroots, own, higher)
                  for (*_, leaf), path in zip(sorted(trees[k]), paths))
    docs = spark.createDataFrame(rows, ROWS).repartition(5)
    leaves = docs.select("doc_id", F.col("lang").alias("tree"), merkle.row_digest(["doc_id", "lang", "text", "n_chars"]).alias("digest"))
    changed = F.coalesce(F.col("doc_id") % 2 == 0, F.lit(False))
    proved = merkle.manifest(leaves.withColumn("seen", F.when(changed, F.sha2("digest", 256)).otherwise(F.col("digest"))), ["doc_id"], levels)
    got = merkle.checked(proved, "seen").withColumn("changed", changed).collect()
    assert sorted((r.digest, r.subroot, r.root, r.proof_sha256) for r in got) == want
    assert all(r.verified is (not r.changed) for r in got) and {r.verified for r in got} == {True, False}


def test_one_row_and_none(spark):
    leaves = spark.createDataFrame([(1, "en", h("a"))], "doc_id bigint, tree string, digest string")
    row = merkle.checked(merkle.manifest(leaves, ["doc_id"]), "digest").first()
    assert row.digest == row.subroot == row.root == row.folded_root and row.steps == [] and row.proof_sha256 == h("")
    assert merkle.manifest(leaves.limit(0), ["doc_id"]).count() == 0
