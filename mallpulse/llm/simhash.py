"""Near duplicates by SimHash: fingerprints, and links found by bit-sliced comparison.

Two fingerprints within ``radius`` bits agree on at least two of ``radius +
2`` equal slices of their bits. So each distinct fingerprint is filed once
for every pair of slices, and fingerprints that share a file are compared
with each other. A file keeps its fingerprints as bit planes: plane b holds
bit b of 64 fingerprints in one machine word. Adding the differing planes
into a few carry-save counter planes updates 64 distances at once, and words
whose 64 distances all exceed the radius are given up early.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.llm.components import connected_components
from mallpulse.llm.words import read_corpus, with_row_number

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42

# Fingerprints that one comparison takes on average, and the most before a file is split.
FILE_ROWS = 2048
SPLIT_ROWS = 8192

FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in over half of the text's shingle hashes; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        shingles = [joined]
    else:
        ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1)
        starts = np.concatenate(([0], ends[:-shingle_words]))
        shingles = [joined[a:b] for a, b in zip(starts.tolist(), (ends[shingle_words - 1:] - 1).tolist())]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), dtype="<u8", count=len(shingles))
    ones = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Columns ``doc_id`` and ``fingerprint`` (bigint holding 64 bits), a row for each document."""
    schema = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())])

    def run(batches):
        for batch in batches:
            values = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], schema=schema)

    return (docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("binary"))
            .mapInArrow(run, "doc_id bigint, fingerprint bigint"))


def close_pairs(values: np.ndarray, radius: int) -> np.ndarray:
    """Bit matrix (rows packed into 64-bit words) of which fingerprints lie within ``radius`` bits."""
    n, words = len(values), -(-len(values) // 64)
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    planes = np.zeros((64, words * 64), dtype=np.uint8)
    planes[:, :n] = bits.T
    planes = np.packbits(planes, axis=1, bitorder="little").view("<u8")
    flips = bits.astype(np.uint64) * FULL
    counters = max(1, radius.bit_length())
    start = (1 << counters) - 1 - radius  # a counter then overflows exactly when the distance exceeds the radius
    near = np.zeros((n, words), dtype=np.uint64)
    unused = np.zeros(words, dtype=np.uint64)
    if n % 64:
        unused[-1] = FULL << np.uint64(n % 64)

    def add(sums, over, differing):
        for c in range(counters):
            sums[c], differing = sums[c] ^ differing, sums[c] & differing
        over |= differing

    for first in range(0, n, 256):
        rows = flips[first:first + 256]
        sums = [np.full((len(rows), words), FULL if start >> c & 1 else 0, dtype=np.uint64) for c in range(counters)]
        over = np.repeat(unused[None], len(rows), axis=0)
        own = np.arange(len(rows))
        over[own, (own + first) // 64] |= np.uint64(1) << ((own + first) % 64).astype(np.uint64)
        for b in range(16):
            add(sums, over, planes[b][None] ^ rows[:, b, None])
        row, word = np.nonzero(over != FULL)
        sums, over = [s[row, word] for s in sums], over[row, word]
        for b in range(16, 64):
            add(sums, over, planes[b][word] ^ rows[row, b])
            if b % 8 == 7:
                going = over != FULL
                if not going.all():
                    row, word, over, sums = row[going], word[going], over[going], [s[going] for s in sums]
                if not len(row):
                    break
        near[first + row, word] = ~over
    return near


def local_components(values: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, the first position that it reaches over links within ``radius`` bits."""
    near, n = close_pairs(values, radius), len(values)
    label = np.arange(n)
    fresh = near.any(axis=1)
    for i in np.flatnonzero(fresh):
        if not fresh[i]:
            continue
        front = np.array([i])
        while len(front):
            fresh[front], label[front] = False, i
            reached = np.bitwise_or.reduce(near[front], axis=0)
            front = np.flatnonzero(np.unpackbits(reached.view(np.uint8), bitorder="little")[:n].astype(bool) & fresh)
    return label


def linked_fingerprints(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``(a, b)`` between ``node`` values whose fingerprints differ in ``radius`` bits or fewer.

    ``distinct`` has one row for each fingerprint: ``node``, ``fingerprint``.
    The links tie together exactly the nodes that are close, directly or over
    others, with about one row for each node and file instead of one for each
    pair. A file with over ``SPLIT_ROWS`` rows is dealt into parts, and every
    two parts are compared in a group of their own.
    """
    parts = np.array_split(np.arange(64), radius + 2)
    masks = [sum(1 << int(b) for p in kept for b in p) for kept in combinations(parts, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    files = max(1, distinct.count() * len(masks) // FILE_ROWS)
    filed = distinct.select("node", "fingerprint", F.explode(F.array(*[
        F.pmod(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))), F.lit(files))
        for i, m in enumerate(signed)])).alias("file"))
    large = (filed.groupBy("file").count().where(F.col("count") > SPLIT_ROWS)
             .select("file", F.ceil(F.col("count") / SPLIT_ROWS).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    grouped = (filed.join(large, "file", "left")
               .withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("part", part)
               .select("node", "fingerprint", "file", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
               .select("node", "fingerprint", "file", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j")))

    def compare(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        values, at = np.unique(table.column("fingerprint").to_numpy().view(np.uint64), return_index=True)
        label = local_components(values, radius)
        tied = np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"a": nodes[at[tied]], "b": nodes[at[label[tied]]]})

    return grouped.groupBy("file", "i", "j").applyInArrow(compare, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """A row for each document: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``.

    ``component_id`` is the smallest id that the document reaches over links of
    ``radius`` bits or fewer, its own included. Null texts and texts without
    words have fingerprint zero, which links like any other. Documents with a
    null id are kept, and take the component of their fingerprint (null if no
    document there has an id). Repeated rows stay repeated.
    """
    marked = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    found = connected_components(linked_fingerprints(distinct.where("node is not null"), radius))
    classes = (distinct.join(found, "node", "left")
               .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return marked.join(classes, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group, the first row stays, whatever the ids are."""
    rows, number = with_row_number(docs)
    classes = near_duplicates(rows, number, text_col, **options)
    kept = classes.where("doc_id = component_id").select(F.col("doc_id").alias(number))
    return rows.join(kept, number, "left_semi").select(*docs.columns)


def run_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicates(read_corpus(spark, base_dir))
