"""Score documents by how much better a target language model predicts them than a background model.

Both models are interpolated bigram models over one vocabulary, built and
smoothed alike. The background counts every document, the target those marked
as the wanted kind. The score is the difference of the two losses per token:
the lower, the more a text resembles the target. A document's own counts are
taken out of both models before it is scored.

Every word and pair has a count of its own, so the models grow with the
corpus and no process holds them whole. Documents are gathered into chunks.
Each chunk sends its distinct words and pairs, sorted by hash and cut into
ranges, to be added up range by range, and gets the sums back for its scores.
A word that every document uses is thus sent once per chunk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.llm.quality import read_labels
from mallpulse.llm.words import mix, read_corpus, stored

PAIR_WEIGHT = 0.7
SMOOTHING = 0.1

# A chunk is closed once it has this many tokens.
CHUNK_TOKENS = 1 << 20
# Tokens of the corpus for each range of hashes, and the least number of ranges.
RANGE_TOKENS = 1 << 21
LEAST_RANGES = 64

_EDGE = 0x1D8E4E27C47D124F


def packed(values: np.ndarray) -> bytes:
    """Compressed integers; bytes of equal significance lie together, as the high ones hardly differ."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpacked(data: bytes, dtype: type) -> np.ndarray:
    """The integers that ``packed`` was given."""
    n, width = int.from_bytes(data[:8], "little"), np.dtype(dtype).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], n * width, "zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(width, n).T).view(dtype).reshape(n)


class Vocabulary(dict):
    """Numbers words from 1 in the order in which they are first asked for; 0 is the edge of a text."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self) + 1
        return number

    def hashes(self) -> np.ndarray:
        """64-bit hashes by number."""
        return np.array([_EDGE, *map(xxhash.xxh64_intdigest, self)], dtype=np.uint64)


def chunked(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` binary) as rows of many documents each.

    The tokens are the lower-cased words. ``words`` has their numbers, document
    after document, ``hashes`` the hashes of the numbered words.
    """
    schema = pa.schema([("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("n_tokens", pa.int64()),
                        ("words", pa.binary()), ("hashes", pa.binary())])

    def gather(batches):
        def row():
            values = (ids, sizes, n_tokens, packed(np.concatenate(words)), packed(vocabulary.hashes()))
            return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(values, schema)], schema=schema)

        ids, sizes, words, vocabulary, n_tokens = [], [], [], Vocabulary(), 0
        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                tokens = (text or b"").lower().split()
                ids.append(doc_id)
                sizes.append(len(tokens))
                words.append(np.fromiter(map(vocabulary.__getitem__, tokens), np.int32, len(tokens)))
                n_tokens += len(tokens)
                if n_tokens >= CHUNK_TOKENS:
                    yield row()
                    ids, sizes, words, vocabulary, n_tokens = [], [], [], Vocabulary(), 0
        if ids:
            yield row()

    return (docs.select("doc_id", "text")
            .mapInArrow(gather, "doc_ids array<bigint>, sizes array<bigint>, n_tokens bigint, words binary, hashes binary")
            .withColumn("chunk", F.monotonically_increasing_id()))


def target_marks(chunks: DataFrame, wanted: DataFrame) -> DataFrame:
    """For each chunk, which of its documents are the target's (``wanted``), and how many tokens these have.

    Only ids move for it, not texts.
    """
    ids = wanted.select(F.col("doc_id").alias("_id")).where("_id is not null").distinct()
    docs = chunks.select("chunk", F.posexplode(F.arrays_zip("doc_ids", "sizes")).alias("at", "doc"))
    held = F.col("_id").isNotNull()
    return (docs.join(ids, F.col("doc.doc_ids") == F.col("_id"), "left").groupBy("chunk")
            .agg(F.sort_array(F.collect_list(F.struct("at", held.alias("held")))).alias("marks"),
                 F.sum(F.when(held, F.col("doc.sizes")).otherwise(0)).alias("n_wanted"))
            .select("chunk", F.col("marks.held").alias("wanted"), "n_wanted"))


def countables(words: np.ndarray, sizes: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What a chunk counts: sorted keys, and for each token the places of its word, the word before it and the pair.

    Only the keys of words are odd. Keys are 63-bit hashes and taken to be distinct.
    """
    n = len(hashes)
    before = np.concatenate(([0], words[:-1])).astype(np.int64)[:len(words)]
    before[(np.cumsum(sizes) - sizes)[sizes > 0]] = 0
    pairs, pair = np.unique(before * n + words, return_inverse=True)
    firsts = mix(hashes + np.uint64(1))
    even = ~np.uint64(1)
    keys = np.concatenate((mix(hashes) | np.uint64(1), firsts & even, mix(firsts[pairs // n] + hashes[pairs % n]) & even))
    order = np.argsort(keys)
    places = np.empty(len(keys), dtype=np.int64)
    places[order] = np.arange(len(keys))
    return keys[order], np.stack((places[words], places[before + n], places[pair + 2 * n]))


def corpus_counts(chunks: DataFrame, ranges: int) -> DataFrame:
    """For each chunk and range of keys, how often the whole corpus (``everything``) and the target have each key.

    The counts are packed in the order of the chunk's keys. ``new_words`` adds up to the number of distinct words.
    """
    step = np.uint64((1 << 64) // ranges + 1)
    sent = pa.schema([("range", pa.int64()), ("chunk", pa.int64()), ("keys", pa.binary()), ("everything", pa.binary()), ("target", pa.binary())])
    returned = pa.schema([("range", pa.int64()), ("chunk", pa.int64()), ("everything", pa.binary()), ("target", pa.binary()), ("new_words", pa.int64())])

    def send(batches):
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["sizes"], dtype=np.int64)
                keys, places = countables(unpacked(row["words"], np.int32), sizes, unpacked(row["hashes"], np.uint64))
                held = np.repeat(np.array(row["wanted"], dtype=bool), sizes)
                counts = [np.bincount(x.ravel(), minlength=len(keys)) for x in (places, places[:, held])]
                ends = np.append(np.searchsorted(keys, np.arange(ranges, dtype=np.uint64) * step), len(keys))
                rows = [(i, row["chunk"], *(packed(x[a:b]) for x in (keys, *counts)))
                        for i, (a, b) in enumerate(zip(ends[:-1], ends[1:])) if a < b]
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), sent)], schema=sent)

    def add_up(table: pa.Table) -> pa.Table:
        parts = [unpacked(x, np.uint64) for x in table["keys"].to_pylist()]
        keys, at = np.unique(np.concatenate(parts), return_inverse=True)
        ends = np.cumsum([len(x) for x in parts])[:-1]
        sums = []
        for name in ("everything", "target"):
            total = np.zeros(len(keys), dtype=np.int64)
            np.add.at(total, at, np.concatenate([unpacked(x, np.int64) for x in table[name].to_pylist()]))
            sums.append(total)
        new_words = np.zeros(len(parts), dtype=np.int64)
        new_words[0] = np.count_nonzero((keys & np.uint64(1) == 1) & (sums[0] > 0))
        return pa.Table.from_arrays([table["range"], table["chunk"], *(
            pa.array([packed(x) for x in np.split(total[at], ends)], pa.binary()) for total in sums), pa.array(new_words)], schema=returned)

    return (chunks.select("chunk", "sizes", "wanted", "words", "hashes")
            .mapInArrow(send, "range bigint, chunk bigint, keys binary, everything binary, target binary")
            .groupBy("range").applyInArrow(add_up, "range bigint, chunk bigint, everything binary, target binary, new_words bigint"))


def own_counts(places: np.ndarray, zeros: np.ndarray) -> np.ndarray:
    """How often each place occurs in ``places``; ``zeros`` has an entry for every place, and is all zero again afterwards."""
    np.add.at(zeros, places, 1)
    found = zeros[places]
    zeros[places] = 0
    return found


def token_losses(seen: np.ndarray, total: int, vocabulary: int) -> np.ndarray:
    """Loss of each token in nats, from the counts of its word, of the word before it and of the pair."""
    alone = (seen[0] + SMOOTHING) / (total + SMOOTHING * vocabulary)
    after = seen[2] / np.maximum(seen[1], 1)
    return -np.log(PAIR_WEIGHT * after + (1 - PAIR_WEIGHT) * alone)


def scored_documents(docs: DataFrame, wanted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss``, ``score``; a row for each document.

    ``wanted`` lists the ids (``doc_id``) of the target's documents. Losses are
    means over the document's tokens; a document without words has none, and
    null losses and score. Without target documents every word is equally
    unknown to the target model.
    """
    chunks = stored(chunked(docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))),
                    "scoring-chunks")
    marks = stored(target_marks(chunks, wanted), "scoring-marks")
    n_tokens, n_wanted = (t.agg(F.sum(n)).first()[0] or 0 for t, n in ((chunks, "n_tokens"), (marks, "n_wanted")))
    marked = chunks.join(marks.select("chunk", "wanted"), "chunk")
    counts = stored(corpus_counts(marked, max(LEAST_RANGES, n_tokens // RANGE_TOKENS)), "scoring-counts")
    vocabulary = counts.agg(F.sum("new_words")).first()[0] or 0
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("target_loss", pa.float64()), ("background_loss", pa.float64())])

    def score(chunk: pa.Table, found: pa.Table) -> pa.Table:
        row, found = chunk.to_pylist()[0], found.sort_by("range")
        sizes = np.array(row["sizes"], dtype=np.int64)
        keys, places = countables(unpacked(row["words"], np.int32), sizes, unpacked(row["hashes"], np.uint64))
        everything, target = (np.concatenate([unpacked(x, np.int64) for x in found[name].to_pylist()]) for name in ("everything", "target"))
        zeros, losses, end = np.zeros(len(keys), dtype=np.int64), ([], []), 0
        for n, held in zip(row["sizes"], row["wanted"]):
            own, end = places[:, end:end + n], end + n
            repeats = own_counts(own, zeros) if n else None
            for into, model, total, counted in ((losses[0], target, n_wanted, held), (losses[1], everything, n_tokens, True)):
                seen = model[own] - repeats if n and counted else model[own]
                into.append(float(token_losses(seen, total - n * counted, vocabulary).mean()) if n else None)
        return pa.Table.from_arrays([pa.array(x, f.type) for x, f in zip((row["doc_ids"], row["sizes"], *losses), schema)], schema=schema)

    return (marked.select("chunk", "doc_ids", "sizes", "wanted", "words", "hashes").groupBy("chunk")
            .cogroup(counts.select("chunk", "range", "everything", "target").groupBy("chunk"))
            .applyInArrow(score, "doc_id bigint, n_tokens bigint, target_loss double, background_loss double")
            .withColumn("score", F.col("target_loss") - F.col("background_loss")))


def run_lm_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all documents against those labelled good."""
    return scored_documents(read_corpus(spark, base_dir), read_labels(spark, base_dir).where("good"))
