"""Remove passages that occur more than once in a corpus, word by word.

A passage of ``window`` words that occurs twice contains the same phrase
twice: the one with the smallest hash in it. Only such phrases are counted
over the whole corpus. Around those that recur, every window is counted, which
confirms the recurring passages. Documents are dealt into blocks of bounded
size, and so are the phrases that the passages of a block contain. Each block
compiles how its phrases begin into an Aho-Corasick automaton over word
numbers, and streams its documents through it. That locates every occurrence;
only the words around these are compared with the confirmed passages.
"""

from __future__ import annotations

from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mallpulse.llm.words import read_corpus, run_hashes, word_hashes

WINDOW = 35

# Words of a phrase that the automaton looks for.
ANCHOR_WORDS = 6
# Stretches of text that are no further apart are hashed as one.
NEAR_WORDS = 200

# Text that one task holds at a time.
BLOCK_BYTES = 8 << 20


def smallest_phrases(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Phrase hashes by position, and for each window the position of its smallest phrase (the first, if tied)."""
    words = window // 2 + 1
    phrases = run_hashes(hashes, words)
    each = window - words + 1
    if len(phrases) < each:
        return phrases, np.empty(0, dtype=np.int64)
    return phrases, np.lib.stride_tricks.sliding_window_view(phrases, each).argmin(axis=1) + np.arange(len(phrases) - each + 1)


def covered(starts: np.ndarray, lengths: np.ndarray | int, n_words: int) -> np.ndarray:
    """Which of ``n_words`` words lie in one of the runs."""
    edges = np.zeros(n_words + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + lengths, -1)
    return np.cumsum(edges[:-1]) > 0


def _tally(found: list[np.ndarray], block: int, anchors: dict[int, bytes] | None = None) -> pa.Table:
    """Count keys, and add the beginning of each phrase, which always counts as recurring."""
    keys, counts = np.unique(np.concatenate([*found, np.empty(0, dtype=np.uint64)]), return_counts=True)
    anchors = anchors or {}
    keys = np.concatenate([keys, np.fromiter(anchors, dtype=np.uint64, count=len(anchors))])
    return pa.table({"key": keys.view(np.int64), "block": np.full(len(keys), block, dtype=np.int32),
                     "n": np.concatenate([counts, np.full(len(anchors), 2)]),
                     "anchor": pa.array([None] * len(counts) + list(anchors.values()), pa.binary())})


def _keys(table: pa.Table) -> np.ndarray:
    return np.sort(table.column("key").to_numpy().view(np.uint64))


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), dtype=bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _recurring(tallies: DataFrame) -> DataFrame:
    """Keys counted twice or more in all, with every block that has them; a key has one row for each block."""
    return (tallies.withColumn("all", F.sum("n").over(Window.partitionBy("key", F.col("anchor").isNull())))
            .where("all > 1").select("key", "block", "anchor"))


def passage_finder(anchors: list[bytes], passages: np.ndarray, window: int) -> Callable[[list[bytes]], np.ndarray]:
    """Compile how phrases begin; the result marks the words of a text that lie in one of ``passages``.

    ``passages`` are sorted hashes of ``window`` words each.
    """
    split = [anchor.split() for anchor in anchors]
    if not split:
        return lambda words: np.zeros(len(words), dtype=bool)
    # Each word is a number of so many digits, so no node of the automaton has more children than there are digits.
    distinct = list({w for anchor in split for w in anchor})
    digits = -(-len(distinct).bit_length() // 6)
    codes = {w: "".join(chr(i >> 6 * k & 63) for k in range(digits)) for i, w in enumerate(distinct, 1)}
    unknown = chr(0) * digits
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for anchor in split:
        automaton.add_word("".join([codes[w] for w in anchor]))
    automaton.make_automaton()
    phrase = window // 2 + 1

    def find(words: list[bytes]) -> np.ndarray:
        gone = np.zeros(len(words), dtype=bool)
        text = "".join([codes.get(w, unknown) for w in words])
        hits = np.array([end - length + 1 for end, length in automaton.iter(text)], dtype=np.int64)
        hits = hits[hits % digits == 0] // digits
        if len(hits):
            # A window with the phrase in it begins at most this far before the phrase. Close hits share a stretch to hash.
            hits.sort()
            starts, ends = np.maximum(hits - (window - phrase), 0), np.minimum(hits + window, len(words))
            apart = np.flatnonzero(starts[1:] > ends[:-1] + NEAR_WORDS)
            for a, b in zip(starts[np.append(0, apart + 1)].tolist(), ends[np.append(apart, len(ends) - 1)].tolist()):
                repeated = _among(run_hashes(word_hashes(words[a:b]), window), passages)
                gone[a:b] |= covered(np.flatnonzero(repeated), window, b - a)
        return gone

    return find


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
                    block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Columns ``doc_id``, ``n_words``, ``n_removed``, ``kept`` (binary): a row for each document.

    Every word is removed that lies in a run of ``window`` words whose
    sequence also starts elsewhere, in the same document or another. ``kept``
    has the other words joined by one blank. Null and empty texts have no
    words. Rows with equal or null ids are texts of their own.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = size // block_bytes + 1
    dealt = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"),
                        F.pmod(F.xxhash64(id_col), F.lit(blocks)).cast("int").alias("block"))

    def words_of(table: pa.Table) -> list[list[bytes]]:
        return [(t or b"").split() for t in table.column("text").to_pylist()]

    def count_phrases(key: tuple, table: pa.Table) -> pa.Table:
        found = []
        for words in words_of(table):
            phrases, at = smallest_phrases(word_hashes(words), window)
            found.append(phrases[np.unique(at)])
        return _tally(found, key[0].as_py())

    def count_windows(key: tuple, table: pa.Table, phrases: pa.Table) -> pa.Table:
        known, found, anchors = _keys(phrases), [], {}
        for words in words_of(table) if len(known) else ():
            hashes = word_hashes(words)
            own, at = smallest_phrases(hashes, window)
            near = _among(own, known)[at]
            found.append(run_hashes(hashes, window)[near])
            places = np.unique(at[near])
            for phrase, i in zip(own[places].tolist(), places.tolist()):
                if phrase not in anchors:
                    anchors[phrase] = b" ".join(words[i:i + ANCHOR_WORDS])
        return _tally(found, key[0].as_py(), anchors)

    def remove(key: tuple, table: pa.Table, windows: pa.Table) -> pa.Table:
        texts, is_passage = words_of(table), windows.column("anchor").is_null()
        find = passage_finder(windows.column("anchor").drop_null().to_pylist(), _keys(windows.filter(is_passage)), window)
        rows: list[list] = [[], [], []]
        for words in texts:
            gone = find(words)
            rows[0].append(len(words))
            rows[1].append(int(gone.sum()))
            rows[2].append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if gone.any() else words))
        return pa.table({"doc_id": table.column("doc_id"), "n_words": pa.array(rows[0], pa.int64()),
                         "n_removed": pa.array(rows[1], pa.int64()), "kept": pa.array(rows[2], pa.binary())})

    tally = "key bigint, block int, n bigint, anchor binary"
    phrases = _recurring(dealt.groupBy("block").applyInArrow(count_phrases, tally))
    windows = _recurring(dealt.groupBy("block").cogroup(phrases.groupBy("block")).applyInArrow(count_windows, tally))
    return (dealt.groupBy("block").cogroup(windows.groupBy("block"))
            .applyInArrow(remove, "doc_id bigint, n_words bigint, n_removed bigint, kept binary"))


def run_substring_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document repeat elsewhere, and a digest of the rest."""
    return without_repeats(read_corpus(spark, base_dir)).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
