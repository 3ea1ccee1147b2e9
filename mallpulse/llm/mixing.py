"""Mix sources to target weights by drawing fixed-length blocks of words.

The words of each source, document after document, are cut into blocks of
equal length. Every output shard draws how many blocks it takes from each
source. The draws are numbered through per source, and a pseudorandom
permutation of the source's block indexes tells which block each draw takes.
A source drawn beyond its last block starts a new pass with a new
permutation, so no block is ever taken two times more often than another.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.llm.ordering import with_running_total
from mallpulse.llm.words import read_corpus, with_row_number, word_count

WEIGHTS = (1.0, 2.0, 3.0)
MAX_REPEATS = 3
BLOCK_WORDS = 128
SHARDS = 64
SEED = 42

# Draws that one row of the plan stands for at most.
DRAWS_PER_ROW = 1 << 20


def target_sizes(sizes: Sequence[int], weights: Sequence[float], max_repeats: float = MAX_REPEATS) -> list[float]:
    """Share the sum of ``sizes`` by weight; no target exceeds ``max_repeats`` times its size.

    What a capped source can't take is shared among the others by weight,
    again and again until no target is above its cap.
    """
    targets, open_, left = [0.0] * len(sizes), list(range(len(sizes))), float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        capped = [i for i in open_ if weights[i] * unit > max_repeats * sizes[i]]
        for i in capped or open_:
            targets[i] = float(max_repeats * sizes[i]) if capped else weights[i] * unit
        if not capped:
            break
        left -= sum(targets[i] for i in capped)
        open_ = [i for i in open_ if i not in capped]
    return targets


def permuted(index: np.ndarray, size: int, key: int | Sequence[int]) -> np.ndarray:
    """Pseudorandom permutation of ``range(size)``, chosen by ``key``.

    A four-round Feistel network permutes the next power of four; values that
    fall outside go round again until they land inside.
    """
    half = np.uint64(max(1, -(-(size - 1).bit_length() // 2)))
    mask, values = (np.uint64(1) << half) - np.uint64(1), index.astype(np.uint64)
    keys = np.random.SeedSequence(key).generate_state(4, np.uint64)
    going = np.arange(len(values))
    while len(going):
        high, low = values[going] >> half, values[going] & mask
        for k in keys:
            turned = (low + k) * np.uint64(0x9E3779B97F4A7C15)
            high, low = low, high ^ ((turned ^ turned >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32) & mask)
        values[going] = high << half | low
        going = going[values[going] >= np.uint64(size)]
    return values.astype(np.int64)


def shard_draws(draws: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """Multinomial draws for each shard (rows) and source (columns) that use up ``draws`` exactly."""
    rng, left = np.random.default_rng(seed), np.array(draws, dtype=np.int64)
    counts = np.zeros((shards, len(left)), dtype=np.int64)
    for shard in range(shards):
        want = int(left.sum()) // (shards - shard)
        while want and shard < shards - 1:
            got = np.minimum(rng.multinomial(want, left / left.sum()), left)
            counts[shard] += got
            left -= got
            want -= int(got.sum())
    counts[-1] = left
    return counts


def drawn_blocks(spark: SparkSession, blocks: Sequence[int], draws: Sequence[int], shards: int = SHARDS,
                 seed: int = SEED) -> DataFrame:
    """The mix as a row for each draw: ``shard``, ``source_no``, ``draw``, ``block``."""
    counts = shard_draws(draws, shards, seed)
    plan = []
    for s in range(len(blocks)):
        first = 0
        for shard in range(shards):
            last = first + int(counts[shard, s])
            plan += [(shard, s, blocks[s], a, min(last, a + DRAWS_PER_ROW)) for a in range(first, last, DRAWS_PER_ROW)]
            first = last
    schema = pa.schema([("shard", pa.int32()), ("source_no", pa.int32()), ("draw", pa.int64()), ("block", pa.int64())])

    def draw(batches):
        for batch in batches:
            for row in batch.to_pylist():
                size = row["blocks"]
                for a in range(row["first"], row["last"], 65536):
                    at = np.arange(a, min(a + 65536, row["last"]))
                    taken = np.empty(len(at), dtype=np.int64)
                    for turn in range(int(at[0]) // size, int(at[-1]) // size + 1):
                        own = at // size == turn
                        taken[own] = permuted(at[own] % size, size, (seed, row["source_no"], turn))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(at), row["shard"], dtype=np.int32)),
                        pa.array(np.full(len(at), row["source_no"], dtype=np.int32)),
                        pa.array(at), pa.array(taken)], schema=schema)

    return (spark.createDataFrame(plan, "shard int, source_no int, blocks bigint, first bigint, last bigint")
            .mapInArrow(draw, "shard int, source_no int, draw bigint, block bigint"))


class SourceMix:
    """A planned mix of a document table.

    The number of sources is taken to be small enough to list on the driver;
    everything that grows with the documents stays in tables.

    - ``places``: a row for each document with ``doc_id``, ``source_no``,
      ``size`` (words), ``source_size``, ``target`` and ``start``, the
      document's first word in its source's stream;
    - ``draws``: the blocks that each output shard takes, in order.

    Null texts have no words and are never drawn. A null source is a source
    of its own and comes last. Null ids and repeated rows are placed like any
    other row. An empty table gives an empty mix.
    """

    def __init__(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                 weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS,
                 shards: int = SHARDS, seed: int = SEED):
        spark = docs.sparkSession
        sized = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                            word_count(text_col).alias("size")).checkpoint()
        totals = sorted(((r.source, r.size, r.n) for r in sized.groupBy("source")
                         .agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()),
                        key=lambda r: (r[0] is None, r[0] or ""))
        sizes = [size for _, size, _ in totals]
        targets = target_sizes(sizes, [weights[i % len(weights)] for i in range(len(sizes))], max_repeats)
        blocks = [-(-size // block_words) for size in sizes]
        draws = [min(max_repeats * b, round(t * b / size)) if size else 0 for t, b, size in zip(targets, blocks, sizes)]
        table = spark.createDataFrame(
            [(name, i, size, targets[i]) for i, (name, size, _) in enumerate(totals)],
            "source string, source_no int, source_size bigint, target double")
        numbered = sized.join(F.broadcast(table), sized["source"].eqNullSafe(table["source"])).drop("source")
        self.block_words = block_words
        self.places = with_running_total(numbered, "source_no", ["doc_id", "size"], "size", "start",
                                         sum(n for _, _, n in totals))
        self.draws = drawn_blocks(spark, blocks, draws, shards, seed)

    def pieces(self) -> DataFrame:
        """What each draw takes from each document: ``shard``, ``draw``, ``source_no``, ``doc_id``, ``start``,
        ``first_word`` (in the document) and ``words``."""
        n = F.lit(self.block_words)
        low, high = F.col("block") * n, (F.col("block") + 1) * n
        end = F.col("start") + F.col("size")
        first = F.expr(f"start div {self.block_words}")
        last = F.expr(f"(start + size - 1) div {self.block_words}")
        filed = (self.places.where("size > 0").select("doc_id", "source_no", "size", "start", F.explode(F.sequence(first, last)).alias("block"))
                 .withColumn("first_word", F.greatest(low, "start") - F.col("start"))
                 .withColumn("words", F.least(high, end) - F.greatest(low, "start")))
        return self.draws.join(filed, ["source_no", "block"]).select(
            "shard", "draw", "source_no", "doc_id", "start", "first_word", "words")

    def taken(self) -> DataFrame:
        """``places`` with ``taken``: the words that the mix takes from each document, repeats counted."""
        sums = self.pieces().groupBy("source_no", "start").agg(F.sum("words").alias("taken"))
        used = self.places.withColumn("start", F.when(F.col("size") > 0, F.col("start")))
        return used.join(sums, ["source_no", "start"], "left").withColumn("taken", F.coalesce("taken", F.lit(0)))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, each about as often as the mix takes its words; documents stay whole.

    A document is used as often as the mix takes all of it. What the mix takes
    of documents in part is added up for each source, and as many of these
    documents are used once more. So each source is within one document of its
    target. Documents without words are never drawn, which leaves them out.
    Rows with equal or null ids are used each on its own.
    """
    rows, number = with_row_number(docs)
    taken = (SourceMix(rows, number, **options).taken().where("size > 0")
             .select("doc_id", "source_no", "size", F.expr("taken div size").alias("uses"), (F.col("taken") % F.col("size")).alias("part"))
             .checkpoint())
    partly = taken.where("part > 0")
    missing = partly.groupBy("source_no").agg(F.sum("part").alias("missing"))
    more = (with_running_total(partly, "source_no", ["doc_id"], "size", "before", partly.count()).join(missing, "source_no")
            .where(F.col("before") + F.col("size") / 2 <= F.col("missing")).select("doc_id", F.lit(1).cast("bigint").alias("uses")))
    uses = (taken.select("doc_id", "uses").unionByName(more).groupBy(F.col("doc_id").alias(number))
            .agg(F.sum("uses").cast("int").alias("_uses")).where("_uses > 0"))
    drawn = rows.select(F.struct(*docs.columns).alias("doc"), number).join(uses, number)
    return drawn.select("doc", F.explode(F.sequence(F.lit(1), "_uses"))).select("doc.*")


def run_source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix of all documents takes from each of them."""
    return SourceMix(read_corpus(spark, base_dir)).taken().select("doc_id", "size", "source_size", "target", "taken")
