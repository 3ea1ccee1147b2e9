"""Pack tokenized documents into few training sequences of fixed capacity.

Only the number of pieces of each length matters for a good packing, so
best-fit decreasing runs over that histogram, which has at most one entry for
each length up to the capacity. The resulting plan says which ranks within a
length go to which sequences and places. Pieces then take their slots by a
join on their length and their rank within it.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.llm.ordering import with_running_total
from mallpulse.llm.words import read_corpus

CAPACITY = 1024
END_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"


# Where a byte-level tokenizer cuts a text before it merges bytes.
TOKEN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space too long for the faster library's pattern search, and names of special tokens, which it doesn't know.
STEADY_ONLY = re.compile(r"\s{1000}|<\|")


def byte_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a byte-level tokenizer file: the bytes of each token, and its id.

    The file writes bytes that are visible Latin-1 characters as themselves
    and the others, in order, as the characters from 256 on.
    """
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    value = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    return {bytes(map(value.__getitem__, token)): number for token, number in vocabulary.items()}


class TokenIds:
    """Token ids of texts as little-endian 32-bit numbers, by a byte-level BPE tokenizer file.

    ``tiktoken`` gives the same ids as ``tokenizers`` in a third of the time,
    but fails on very long white space and knows no special tokens; texts with
    such go to ``tokenizers``.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self._fast = tiktoken.Encoding("byte_bpe", pat_str=TOKEN_PATTERN, mergeable_ranks=byte_ranks(path), special_tokens={})
        self._steady = Tokenizer.from_file(path)

    def __call__(self, text: str) -> bytes:
        if STEADY_ONLY.search(text):
            ids = self._steady.encode(text, add_special_tokens=False).ids
        else:
            ids = self._fast.encode_ordinary(text)
        return np.array(ids, dtype="<u4").tobytes()


_loaded: dict[str, TokenIds] = {}


def token_ids(path: str) -> TokenIds:
    """The tokenizer of ``path``, loaded once for each process."""
    if path not in _loaded:
        _loaded[path] = TokenIds(path)
    return _loaded[path]


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY,
                 tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of each document and an end id, in pieces of at most ``capacity``.

    Columns ``doc_id``, ``piece``, ``start`` (ids before it), ``length`` and
    ``ids`` (binary, little-endian unsigned 32-bit). Only documents over the
    capacity are cut; their first piece takes what does not fill a piece. A
    null text counts as empty and gives the end id alone.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids", pa.binary())])
    end = np.array([END_ID], dtype="<u4").tobytes()

    def cut(batches):
        encode = token_ids(path)
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = []
                for doc_id, text in zip(*(c.to_pylist() for c in batch.slice(at, 500).columns)):
                    ids = encode(text or "") + end
                    n = len(ids) // 4
                    first = n % capacity or capacity
                    edges = [0, *range(first, n + 1, capacity)]
                    rows += [(doc_id, i, a, b - a, ids[4 * a:4 * b]) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return (docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string"))
            .mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary"))


def plan_slots(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over counts: rows of (length, first rank, count, first sequence, offset).

    The pieces of a length with ranks from ``first rank`` on go, one each, to
    the sequences from ``first sequence`` on, at ``offset``.
    """
    room: dict[int, list[tuple[int, int]]] = {}
    free: list[int] = []
    plan, sequences = [], 0

    def leave(left: int, first: int, count: int) -> None:
        if left and count:
            if left not in room:
                room[left] = []
                insort(free, left)
            room[left].append((first, count))

    for length in sorted(histogram, reverse=True):
        rank, n = 0, histogram[length]
        while n and (at := bisect_left(free, length)) < len(free):
            left = free[at]
            first, count = room[left].pop()
            if not room[left]:
                del room[left], free[at]
            used = min(n, count)
            plan.append((length, rank, used, first, capacity - left))
            leave(left - length, first, used)
            leave(left, first + used, count - used)
            rank, n = rank + used, n - used
        each = capacity // length
        for per, count in ((each, n // each), (n % each, 1)):
            if per and count:
                for i in range(per):
                    plan.append((length, rank, count, sequences, i * length))
                    rank += count
                leave(capacity - per * length, sequences, count)
                sequences += count
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a table of pieces with ``doc_id``, ``piece`` and ``length``.

    Lengths lie between 1 and ``capacity``. Each sequence is filled from
    offset 0 without gaps. Pieces equal in id, number and length, as repeated
    rows give, take slots of their own. The table is read three times: pass a
    stored one.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = pieces.sparkSession.createDataFrame(
        plan_slots(histogram, capacity), "length bigint, first_rank bigint, n bigint, first_sequence bigint, offset bigint")
    ranked = with_running_total(pieces.withColumn("_one", F.lit(1)), "length", ["doc_id", "piece", "start"], "_one", "_rank",
                                sum(histogram.values()))
    place = F.col("_rank") - F.col("first_rank")
    return (ranked.join(F.broadcast(plan), (ranked["length"] == plan["length"]) & (place >= 0) & (place < F.col("n")))
            .select(*[ranked[c] for c in pieces.columns], (F.col("first_sequence") + place).alias("sequence_id"), "offset"))


def run_packing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places of all documents' pieces in training sequences, with a checksum of each piece's ids."""
    pieces = token_pieces(read_corpus(spark, base_dir)).withColumn("ids_crc32", F.crc32("ids")).drop("ids").checkpoint()
    return pack(pieces)
