"""A manifest of a dataset: a tree of digests with which any single row can be proved.

The rows of each group are leaves in a fixed order. Every two neighbouring
nodes make the next one up, until one is left; the groups' roots make the root
of the dataset in the same way. Leaves are dealt into aligned blocks. One
builder for each block appends its nodes to a log as they are completed, which
is postorder, so a node's place follows from its level and number alone. The
proof of a leaf is read from those places. A block's top node is a leaf of the
tree above, whose blocks are logged in the same way, so no task and no table
row ever holds more than one block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mallpulse.llm.words import stored

# Levels of the tree that one block covers; 1024 leaves.
BLOCK_LEVELS = 10

DIGEST = 64
STEPS = "array<struct<before: string, after: string>>"


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of a row's values as text, each with its length in bytes before it, or ``-`` for null."""
    def told(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*[told(c) for c in columns]), 256)


def parent(*nodes: bytes) -> bytes:
    return hashlib.sha256(b"".join(nodes)).hexdigest().encode()


def subtree_size(leaves, level: int):
    """Nodes of a tree over ``leaves`` leaves that ends at ``level``."""
    return sum(-(-leaves // (1 << j)) for j in range(level + 1))


def place(level: int, number: np.ndarray, leaves: int) -> np.ndarray:
    """Where the log of a tree over ``leaves`` leaves has the node ``number`` of ``level``, counted from 0.

    Before it come the complete trees to its left and its own subtree.
    """
    before = number << level
    own = np.minimum(1 << level, leaves - before)
    return 2 * before - np.bitwise_count(before) + subtree_size(own, level) - 1


def write_log(leaves: Sequence[bytes], levels: int) -> bytes:
    """All nodes of a tree of ``levels`` levels above its leaves, in the order in which they are completed.

    A node's last child is always the latest entry; its first child, if there
    are two, comes before the last child's subtree.
    """
    log: list[bytes] = []
    n = len(leaves)
    for done, leaf in enumerate(leaves, 1):
        log.append(leaf)
        for level in range(1, levels + 1):
            if done % (1 << level):
                break
            log.append(parent(log[-(1 << level)], log[-1]))
    for level in range(1, levels + 1):
        if over := n % (1 << level):
            last = over - (1 << level - 1)
            log.append(parent(log[-1 - subtree_size(last, level - 1)], log[-1]) if last > 0 else parent(log[-1]))
    return b"".join(log)


def read_proofs(log: bytes, leaves: int, levels: int) -> list[list[dict[str, str]]]:
    """For each leaf and each level up to the top, the node ``before`` and ``after`` its own, empty where there is none."""
    nodes = np.frombuffer(log, dtype=f"S{DIGEST}")
    steps = []
    for level in range(levels):
        number = np.arange(leaves) >> level
        other = number ^ 1
        there = other < -(-leaves // (1 << level))
        found = np.where(there, nodes[place(level, np.where(there, other, 0), leaves)], b"").astype(str)
        left = other < number
        steps.append((np.where(left, found, "").tolist(), np.where(left, "", found).tolist()))
    return [[{"before": before[i], "after": after[i]} for before, after in steps] for i in range(leaves)]


def numbered(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``number``, a leaf's place in its ``tree`` by ``order``, and ``leaves``, how many the tree has.

    Sorting by range spreads a large tree over many tasks. Rows equal in
    ``order`` keep any order among them.
    """
    rows = stored(leaves.withColumn("_row", F.monotonically_increasing_id()), "manifest-leaves")
    ordered = stored(rows.orderBy("tree", *order, "_row").withColumn("_at", F.monotonically_increasing_id()), "manifest-order")
    share = F.shiftright("_at", 33)
    shares = ordered.groupBy(F.col("tree").alias("_tree"), share.alias("_share")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("_tree")
    earlier = tree.orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    shares = shares.select("_tree", "_share", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_base"),
                           F.sum("_n").over(tree).alias("leaves"))
    return (ordered.join(shares, F.col("tree").eqNullSafe(F.col("_tree")) & (share == F.col("_share")))
            .withColumn("number", F.col("_at") + F.col("_base")).select(*leaves.columns, "number", "leaves"))


def with_steps(leaves: DataFrame, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Add ``top``, the last node of a leaf's tree, and ``steps``, its proof up to there.

    ``leaves`` has ``tree``, ``number`` (from 0, without gaps), ``leaves``
    (in the tree) and ``digest``; other columns stay.
    """
    size = 1 << levels
    dealt = leaves.withColumn("block", F.expr(f"number div {size}"))

    def tall(of_tree: int, in_block: int) -> int:
        return levels if of_tree > size else (in_block - 1).bit_length()

    def build(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("number")
        n, of_tree = len(table), table["leaves"][0].as_py()
        log = write_log([d.encode() for d in table["digest"].to_pylist()], tall(of_tree, n))
        return pa.table({"tree": table["tree"][:1], "number": table["block"][:1], "leaves": pa.array([-(-of_tree // size)], pa.int64()),
                         "digest": [log[-DIGEST:].decode()], "log": pa.array([log], pa.binary())})

    tree_type = leaves.schema["tree"].dataType.simpleString()
    logs = stored(dealt.select("tree", "block", "number", "leaves", "digest").groupBy("tree", "block").applyInArrow(
        build, f"tree {tree_type}, number bigint, leaves bigint, digest string, log binary"), "manifest-log")
    tops = logs.drop("log")
    if tops.where("leaves > 1").isEmpty():
        above = tops.withColumn("top", F.col("digest")).withColumn("steps", F.array().cast(STEPS))
    else:
        above = with_steps(tops, levels)
    above = above.select(F.col("tree").alias("_tree"), F.col("number").alias("block"), "top", "steps")
    logs = logs.select("tree", F.col("number").alias("_number"), "log").join(
        above, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("_number") == F.col("block"))).select("tree", "block", "log", "top", "steps")

    def prove(key: tuple, table: pa.Table, log: pa.Table) -> pa.Table:
        table = table.sort_by("number")
        n, higher = len(table), log["steps"][0].as_py()
        steps = [own + higher for own in read_proofs(log["log"][0].as_py(), n, tall(table["leaves"][0].as_py(), n))]
        kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        return table.drop_columns(["block"]).append_column("top", pa.array([log["top"][0].as_py()] * n)).append_column("steps", pa.array(steps, kind))

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in leaves.schema)
    return (dealt.groupBy("tree", "block").cogroup(logs.groupBy("tree", "block"))
            .applyInArrow(prove, f"{columns}, top string, steps {STEPS}"))


def manifest(leaves: DataFrame, order: Sequence[str], levels: int = BLOCK_LEVELS) -> DataFrame:
    """Add ``subroot``, ``root`` and ``steps`` (the proof from leaf to root) to a table of leaves.

    ``leaves`` has ``tree`` (the group), ``digest`` (of the row) and the
    columns of ``order``, which place a leaf in its group; leaves equal in
    these go by digest. Other columns stay. Groups go in ascending order, null
    first. A null in ``order`` comes first too, and repeated rows are leaves
    of their own. An empty table has no root and gives no rows.
    """
    proved = with_steps(numbered(leaves, [*order, "digest"]), levels).withColumnRenamed("top", "subroot")
    proved = stored(proved.withColumnRenamed("steps", "_own"), "manifest-proofs")
    groups = proved.groupBy("tree").agg(F.first("subroot").alias("digest")).select(
        F.lit(0).alias("tree"), F.col("tree").alias("_group"), "digest")
    roots = with_steps(numbered(groups, ["_group"]), levels).select("_group", F.col("top").alias("root"), F.col("steps").alias("_higher"))
    return (proved.join(roots, F.col("tree").eqNullSafe(F.col("_group")))
            .select(*leaves.columns, "subroot", "root", F.concat("_own", "_higher").alias("steps")))


def siblings(steps: Column) -> Column:
    """The digests of a proof as one text, from the leaf up."""
    return F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), "")


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and a proof lead to: the manifest's, if the leaf is the one that was proved."""
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def checked(proved: DataFrame, presented: str) -> DataFrame:
    """Tell which presented rows are those of the manifest.

    ``proved`` comes from ``manifest`` and has the digest of the row to check
    in ``presented``. Adds ``proof_sha256``, ``folded_root`` and ``verified``.
    """
    return (proved.withColumn("proof_sha256", F.sha2(siblings(F.col("steps")), 256))
            .withColumn("folded_root", folded(F.col(presented), F.col("steps")))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
