"""Pack tokenized documents into sequences by column generation, with hardly any padding.

How many pieces there are of each length is a cutting-stock problem: patterns
of lengths are to be cut from sequences of fixed capacity, as few as possible.
A linear program chooses how often to use each pattern. Its prices for the
lengths tell by dynamic programming which pattern would help most; that one
joins the program, until none helps. Rounded, the patterns say which ranks
within a length go where, and pieces take these places by their rank. Pieces
that no well-filled pattern takes follow each other in one stream, which is
cut at the capacity.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mallpulse.llm.ordering import with_running_total
from mallpulse.llm.packing import byte_ranks
from mallpulse.llm.words import read_corpus, stored

CAPACITY = 4096
END_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"

# Rows of the linear program. With more lengths than this, close ones share a row.
SIZES = 64
# The program ends once it needs at most this share more sequences than the tokens would fill.
NEAR = 0.0005
# A sequence made from a pattern is padded by at most this share; with more to pad, its pieces join the stream.
MOST_PADDING = 0.005

# Words whose characters have one normal form and one lower case, are told apart by Python's word characters, and
# don't name a special token.
PLAIN_WORD = re.compile("[\x21-\x3b=-\x7e\xa1-\xb1\xb4-\xb8\xba\xbb\xbf-\u012f\u0131-\u024f]+")
# How the tokenizer splits such a word, once it is in lower case.
WORD_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\x01]|_)+")
WORD_END = b"</w>"

# Words whose ids a process remembers; about 50 MB.
KNOWN_WORDS = 1 << 18


class WordTokenizer:
    """Token ids of texts as little-endian 32-bit numbers, by a tokenizer file with word ends.

    The tokenizer drops white space and never joins characters across it, so
    the ids of a text are those of its words, one after another. New words go
    to ``tiktoken`` together. It knows no word ends: a zero byte stands for
    them, and a one byte ends each whole word. Words that aren't plain go to
    ``tokenizers``, several times slower.
    """

    def __init__(self, path: str):
        ranks = {token[:-len(WORD_END)] + b"\0" if token.endswith(WORD_END) else token: number
                 for token, number in byte_ranks(path).items()}
        self._fast = tiktoken.Encoding("word_bpe", pat_str=r"[^\x00\x01]+\x00|\x01", mergeable_ranks=ranks, special_tokens={})
        self._steady = Tokenizer.from_file(path)
        self._last = ranks[b"\1"]
        self._known: dict[bytes, bytes] = {}

    def _learn(self, words: list[bytes]) -> None:
        texts = [w.decode() for w in words]
        plain = [t for t in texts if PLAIN_WORD.fullmatch(t)]
        ids = np.array(self._fast.encode_ordinary(WORD_PARTS.sub("\\g<0>\0", "\1".join([*plain, ""]).lower())), dtype="<u4")
        ends = np.flatnonzero(ids == self._last)
        joined = ids.tobytes()
        self._known.update(zip([t.encode() for t in plain], [
            joined[4 * a:4 * b] for a, b in zip([0, *(ends + 1).tolist()], ends.tolist())]))
        for word, text in zip(words, texts):
            if word not in self._known:
                self._known[word] = np.array(self._steady.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        words = [t.split() for t in texts]
        distinct = set().union(*words)
        new = distinct.difference(self._known)
        if len(self._known) + len(new) > KNOWN_WORDS:
            self._known, new = {}, distinct
        self._learn(list(new))
        return [b"".join(map(self._known.__getitem__, w)) for w in words]


_tokenizers: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of ``path``, loaded once for each process."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def tokenized(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY,
              tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of each document and an end id, in pieces of at most ``capacity``.

    Columns ``doc_id``, ``start`` (ids before the piece), ``length``,
    ``doc_tokens`` and ``ids`` (binary, little-endian unsigned 32-bit). A null
    text counts as empty and gives the end id alone.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary())])
    end = np.array([END_ID], dtype="<u4").tobytes()

    def encode(batches):
        encode_texts = word_tokenizer(path)
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = []
                doc_ids, texts = (c.to_pylist() for c in batch.slice(at, 500).columns)
                for doc_id, ids in zip(doc_ids, encode_texts([t or b"" for t in texts])):
                    ids += end
                    n = len(ids) // 4
                    rows += [(doc_id, a, min(capacity, n - a), n, ids[4 * a:4 * (a + capacity)]) for a in range(0, n, capacity)]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return (docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("binary"))
            .mapInArrow(encode, "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"))


def size_classes(lengths: np.ndarray, counts: np.ndarray, most: int = SIZES) -> np.ndarray:
    """The class of each length (ascending): its own, or shared with close ones where pieces are rare."""
    if len(lengths) <= most:
        return np.arange(len(lengths))
    weight = np.cumsum(np.sqrt(counts))
    return np.unique(np.minimum(weight / weight[-1] * most, most - 1).astype(int), return_inverse=True)[1]


def best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """How many pieces of each size to put into one sequence for the highest total price (a knapsack)."""
    worth, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    taken = np.zeros(capacity + 1, dtype=int)
    for i in np.flatnonzero(prices > 1e-12).tolist():
        times, size = 1, int(sizes[i])
        while times * size <= capacity:
            room = times * size
            offer = worth[:-room] + times * prices[i]
            better = np.flatnonzero(offer > worth[room:] + 1e-12)
            worth[better + room], last[better + room], taken[better + room] = offer[better], i, times
            times *= 2
    pattern, left = np.zeros(len(sizes)), capacity
    while last[left] >= 0:
        pattern[last[left]] += taken[left]
        left -= int(taken[left] * sizes[last[left]])
    return pattern


def solve(sizes: np.ndarray, counts: np.ndarray, capacity: int, near: float = NEAR) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (as columns) and how often to use each, so that all pieces are placed in the fewest sequences.

    Simplex steps on the program's own patterns; the next one always comes
    from the current prices. Stopping early leaves a valid plan.
    """
    own = capacity // sizes
    patterns, inverse, amounts = np.diag(own).astype(float), np.diag(1 / own), counts / own
    least = (sizes * counts).sum() / capacity
    for _ in range(20 * len(sizes)):
        if amounts.sum() <= (1 + near) * least:
            break
        prices = inverse.sum(axis=0)
        pattern = best_pattern(sizes, prices, capacity)
        if prices @ pattern <= 1 + 1e-9:
            break
        change = inverse @ pattern
        able = change > 1e-9
        steps = np.where(able, amounts / np.where(able, change, 1), np.inf)
        out = int(steps.argmin())
        step = steps[out]
        amounts = np.maximum(amounts - step * change, 0)
        amounts[out] = step
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        patterns[:, out] = pattern
    return patterns.astype(int), amounts


class Pool:
    """How many pieces of each length have no place yet; they leave in the order of their ranks."""

    def __init__(self, histogram: dict[int, int]):
        self.left = dict(histogram)
        self.rank = dict.fromkeys(histogram, 0)
        self._there = sum(1 << length for length in histogram)

    def longest(self, most: int) -> int:
        """The longest piece of at most ``most`` tokens; 0 if there is none."""
        return max(0, (self._there & (2 << most) - 1).bit_length() - 1)

    def take(self, length: int, n: int) -> int:
        """Take ``n`` pieces; returns the first one's rank."""
        first = self.rank[length]
        self.rank[length] += n
        self.left[length] -= n
        if not self.left[length]:
            self._there ^= 1 << length
        return first


def filled(pool: Pool, sizes: list[int], times: int, capacity: int):
    """Fill ``times`` sequences with pieces close to ``sizes``, the last of them chosen to fit what is left.

    Yields (sequences, room left, [(length, first rank), ...]) for each group
    of sequences with the same lengths.
    """
    groups: list[tuple[int, int, list[tuple[int, int]]]] = [(times, capacity, [])]
    while groups:
        n, room, pieces = groups.pop()
        at = len(pieces)
        length = pool.longest(min(room, sizes[at]) if at < len(sizes) - 1 else room)
        if not length:
            if pieces:
                yield n, room, pieces
            continue
        served = min(n, pool.left[length])
        if served < n:
            groups.append((n - served, room, [(size, rank + served) for size, rank in pieces]))
        groups.append((served, room - length, [*pieces, (length, pool.take(length, served))]))


def plan(histogram: dict[int, int], capacity: int = CAPACITY, most_padding: float = MOST_PADDING):
    """Where the pieces of each length go, from how many there are.

    Returns rows of (length, first rank, count, first sequence, offset) for
    pieces placed by a pattern, one in each sequence from the first on, rows
    of (length, first rank, count, stream position) for the others, and the
    number of sequences that patterns fill.
    """
    if not histogram:
        return [], [], 0
    lengths = np.array(sorted(histogram))
    counts = np.array([histogram[n] for n in lengths.tolist()])
    own = size_classes(lengths, counts)
    sizes = lengths[np.flatnonzero(np.append(np.diff(own), 1))]
    patterns, amounts = solve(sizes, np.bincount(own, counts), capacity)
    pool, placed, streamed, sequences = Pool(histogram), [], [], 0
    for p in np.argsort(-amounts, kind="stable").tolist():
        wanted = np.repeat(sizes, patterns[:, p])[::-1].tolist()
        for n, room, pieces in filled(pool, wanted, int(np.ceil(amounts[p] - 1e-6)), capacity):
            if room > most_padding * capacity:
                streamed += [(length, rank, n) for length, rank in pieces]
                continue
            offset = 0
            for length, rank in pieces:
                placed.append((length, rank, n, sequences, offset))
                offset += length
            sequences += n
    streamed += [(length, pool.rank[length], n) for length, n in pool.left.items() if n]
    rows, at = [], 0
    for length, rank, n in streamed:
        rows.append((length, rank, n, at))
        at += length * n
    return placed, rows, sequences


def tail_edges(total: int, capacity: int) -> list[int]:
    """Where the sequences at the end of a stream begin: the last full multiple, then one for each power of two."""
    edges = [total - total % capacity]
    for bit in reversed(range(capacity.bit_length())):
        if total % capacity >> bit & 1:
            edges.append(edges[-1] + (1 << bit))
    return edges


def pack_cut(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Places of tokenized pieces: ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``.

    ``pieces`` comes from ``tokenized``. Each sequence is filled from offset 0
    without gaps. Those made from patterns are padded by at most
    ``MOST_PADDING``; those cut from the stream are full, but for the last
    ones, whose lengths are powers of two. Only pieces in the stream are cut.
    Rows with equal or null ids have places of their own.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces.withColumn("row", F.monotonically_increasing_id()).withColumn("ids_crc32", F.crc32("ids")), "tokens")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    placed, streamed, sequences = plan(histogram, capacity)
    total = sum(length * n for length, _, n, _ in streamed)
    plans = spark.createDataFrame([(*r, None) for r in placed] + [(*r[:3], None, None, r[3]) for r in streamed],
                                  "size bigint, first_rank bigint, n bigint, first_sequence bigint, offset bigint, position bigint")
    ranked = with_running_total(pieces.drop("ids").withColumn("_one", F.lit(1)), "length", ["row"], "_one", "_rank", sum(histogram.values()))
    place = F.col("_rank") - F.col("first_rank")
    found = stored(ranked.join(F.broadcast(plans), (F.col("length") == F.col("size")) & (place >= 0) & (place < F.col("n")))
                   .withColumn("sequence_id", F.col("first_sequence") + place).withColumn("position", F.col("position") + place * F.col("length")), "places")
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    # Where the sequences begin that a piece of the stream could touch.
    full = F.expr(f"position div {capacity} * {capacity}")
    tail = [F.lit(e).cast("bigint") for e in tail_edges(total, capacity)]
    begins = F.array_sort(F.array_distinct(F.concat(F.filter(F.array(full, full + capacity), lambda e: e < tail[0]), F.array(*tail))))
    parts = (found.where("position is not null").select("row", "position", (F.col("position") + F.col("length")).alias("end"), begins.alias("begins"))
             .select("*", F.posexplode("begins").alias("i", "begin"))
             .withColumn("from", F.greatest("begin", "position"))
             .withColumn("to", F.least("end", F.coalesce(F.get("begins", F.col("i") + 1), "end"))).where(F.col("from") < F.col("to")))
    cuts = stored(parts.select("row", (F.col("from") - F.col("position")).alias("skip"), (F.col("to") - F.col("from")).alias("part"),
                               (F.col("begin") + sequences).alias("sequence_id"), (F.col("from") - F.col("begin")).alias("offset")), "cuts")
    cut = (pieces.join(cuts, "row").withColumn("ids_crc32", F.crc32(F.expr("substring(ids, int(4 * skip + 1), int(4 * part))")))
           .withColumn("start", F.col("start") + F.col("skip")).withColumn("length", F.col("part")))
    return found.where("position is null").select(*columns).unionByName(cut.select(*columns))


def run_cutting_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places of all documents' tokens in training sequences of 4096."""
    return pack_cut(tokenized(read_corpus(spark, base_dir)))
