"""Quality classifier: text evidence combined with what is known of a document's site.

A logistic regression over word features, trained on labelled documents,
gives each document's evidence. Grouped sums over all documents give every
host and every path below it an expected share of good documents. Sparse
groups are shrunk towards the level above them, hosts towards the whole
corpus. A document is judged by what the others of its site are like, so its
own evidence is left out of the shares that it meets. Its posterior odds are
its evidence times the prior odds of its path.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.llm.words import WordCache, read_corpus, stored

FEATURE_BITS = 20
# A word counts as a whole and by its first bytes, for each of these lengths.
STEM_BYTES = (4, 7)
# Longer words may be sentences of a script without blanks; they count by every run of so many characters too.
LONG_WORD_BYTES = 24
GRAM_CHARS = 3

# Labelled documents that the classifier is fitted on, chosen by a hash of their ids.
TRAINING_DOCS = 20_000
STEPS = 200
# Only features whose log frequencies in the two classes differ by more than this, and by more than so many
# standard errors, carry weight.
LEAST_RATIO = 1.0
LEAST_ERRORS = 2.5


def _slot(kind: bytes, value: bytes) -> int:
    return xxhash.xxh64_intdigest(kind + value) & (1 << FEATURE_BITS) - 1


_stems = WordCache(lambda stem: _slot(b"stem ", stem))
_PLAIN = bytes(range(48, 58)) + bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)) + b" \n\t\r.,"
_CAPITALS = bytes(range(65, 91))


def features(text: bytes | None) -> np.ndarray:
    """Distinct feature numbers of a text: its words, how they begin, and coarse shares of its make-up.

    The first bytes of a word stand in for its stem, so inflected forms of a
    rare word support each other. Longer beginnings and the whole word tell
    words apart that only start alike.
    """
    text = text or b""
    words = text.lower().split()
    size, n = max(1, len(text)), max(1, len(words))
    different = set(words)
    stems = [_stems[s] for length in STEM_BYTES for s in {w[:length] for w in different}]
    for word in different:
        if len(word) > LONG_WORD_BYTES:
            chars = word.decode(errors="replace")
            stems += {_slot(b"chars ", chars[i:i + GRAM_CHARS].encode()) for i in range(len(chars) - GRAM_CHARS + 1)}
    whole = np.fromiter(map(xxhash.xxh32_intdigest, different), dtype=np.uint32, count=len(different)) >> np.uint32(32 - FEATURE_BITS)
    shares = {
        b"symbols ": len(text.translate(None, _PLAIN)) / size,
        b"capitals ": (len(text) - len(text.translate(None, _CAPITALS))) / size,
        b"distinct ": len(different) / n ** 0.8,
        b"length ": size / n / 40,
    }
    made_up = [_slot(name, b"%d" % min(20, int(20 * share))) for name, share in shares.items()]
    return np.unique(np.concatenate([np.array(stems + made_up, dtype=np.int32), whole.astype(np.int32)]))


def fit(rows: Sequence[np.ndarray], good: Sequence[bool], steps: int = STEPS, penalty: float = 3e-4) -> np.ndarray:
    """Weights of a logistic regression; the last is the intercept.

    Each feature is scaled by the log ratio of its frequencies in good and
    other documents, so features that tell the classes apart count from the
    start. If one class is missing, all weights are 0.
    """
    n_slots = 1 << FEATURE_BITS
    weights = np.zeros(n_slots + 1)
    y = np.asarray(good, dtype=bool)
    if not len(y) or y.min() == y.max():
        return weights
    counts = np.zeros((2, n_slots), dtype=np.int32)
    for row, mine in zip(rows, y.astype(int).tolist()):
        counts[mine, row] += 1
    no, yes = counts
    scale = np.log((yes + 1) / (y.sum() + 2)) - np.log((no + 1) / ((~y).sum() + 2))
    scale[abs(scale) < np.maximum(LEAST_RATIO, LEAST_ERRORS * np.sqrt(1 / (yes + 1) + 1 / (no + 1)))] = 0
    telling = [row[scale[row] != 0] for row in rows]
    doc, slots = np.repeat(np.arange(len(y)), [len(row) for row in telling]), np.concatenate(telling)
    used, at = np.unique(slots, return_inverse=True)
    x = scale[slots]
    w, mean, square = np.zeros(len(used) + 1), np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    each = np.where(y, 0.5 / y.sum(), 0.5 / (~y).sum())
    for step in range(1, steps + 1):
        z = np.bincount(doc, x * w[at], len(y)) + w[-1]
        miss = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y) * each
        slope = np.append(np.bincount(at, x * miss[doc], len(used)), miss.sum()) + penalty * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        w -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    weights[used], weights[-1] = w[:-1] * scale[used], w[-1]
    return weights


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          training_docs: int = TRAINING_DOCS) -> tuple[np.ndarray, float]:
    """Weights, and the share of good documents, from labelled documents.

    ``labels`` has ``doc_id`` and ``good`` (boolean). At most ``training_docs``
    of them are used, those with the smallest hashes of their ids. Without
    labels, or with one class only, the weights are 0.
    """
    chosen = (labels.where("doc_id is not null and good is not null").select(F.col("doc_id").alias("_id"), "good")
              .orderBy(F.xxhash64("_id"), "_id", "good").limit(training_docs))

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array((features(t.as_py()).tobytes() for t in texts), pa.binary())

    rows = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("binary").alias("_text"))
            .join(F.broadcast(chosen), "_id").select("_id", "good", packed("_text").alias("features")).toArrow())
    good, ids = rows["good"].to_numpy(), rows["_id"].to_numpy()
    slots = [np.frombuffer(f.as_py(), dtype=np.int32) for f in rows["features"]]
    order = np.lexsort(([len(s) for s in slots], good, ids)).tolist()
    return fit([slots[i] for i in order], good[order].tolist()), (good.sum() + 1) / (len(good) + 2)


def _log_odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def _shrinkage(groups: DataFrame, overall: float, levels_above: int) -> float:
    """How many documents the level above counts for, from how much the groups' shares differ beyond chance.

    ``groups`` has ``n``, ``good`` and ``centre``, the share of the group above; there are ``levels_above`` of those.
    """
    row = groups.agg(F.sum(F.col("n") * (F.col("good") / F.col("n") - F.col("centre")) ** 2), F.sum("n"), F.count("*")).first()
    chance = overall * (1 - overall)
    beyond = (row[0] - chance * (row[2] - levels_above)) / row[1]
    return float(np.clip(chance / max(beyond, 1e-9) - 1, 1, 1e6))


def judged(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           host_col: str = "source", path_col: str = "lang", training_docs: int = TRAINING_DOCS,
           carried: Sequence[str] | None = None) -> DataFrame:
    """The posterior of each document: columns ``doc`` (the row of ``docs``, or its ``carried`` columns), ``evidence``,
    ``host_share``, ``path_share``, ``quality``.

    The evidence is worked out once and stored with what is carried.

    ``evidence`` is the log likelihood ratio of good to bad text.
    ``host_share`` and ``path_share`` are the expected shares of good ones
    among the other documents of its host and of its path there; ``quality``
    is the posterior probability that the document is good. Null texts are judged as
    empty ones. Null hosts and paths form groups of their own.
    """
    weights, base = train(docs, labels, id_col, text_col, training_docs)
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    @F.arrow_udf("double")
    def evidence(texts: pa.Array) -> pa.Array:
        w = shared.value
        return pa.array((float(w[features(t.as_py())].sum(dtype=np.float64) + w[-1]) for t in texts), pa.float64())

    scored = docs.select(F.struct(*[docs[c] for c in carried or docs.columns]).alias("doc"), docs[host_col].alias("_host"),
                         docs[path_col].alias("_path"), evidence(docs[text_col].cast("binary")).alias("evidence"))
    scored = stored(scored, "quality-evidence").withColumn("_good", 1 / (1 + F.exp(-(F.col("evidence") + float(np.log(base / (1 - base)))))))
    paths = stored(scored.groupBy("_host", "_path").agg(F.count("*").alias("n"), F.sum("_good").alias("good")), "quality-paths")
    hosts = paths.groupBy(F.col("_host").alias("h")).agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    priors = stored(paths.join(hosts, F.col("_host").eqNullSafe(F.col("h"))).select(
        "h", F.col("_path").alias("p"), "n", "good", "host_n", "host_good"), "quality-priors")
    n, good, n_hosts = hosts.agg(F.sum("host_n"), F.sum("host_good"), F.count("*")).first()
    overall = (good + base) / (n + 1) if n else base
    for_hosts = for_paths = 1.0
    if n:
        for_hosts = _shrinkage(hosts.select(F.col("host_n").alias("n"), F.col("host_good").alias("good"), F.lit(overall).alias("centre")), overall, 1)
        for_paths = _shrinkage(priors.withColumn("centre", F.col("host_good") / F.col("host_n")), overall, n_hosts)

    def share(good: str, n: str, above: Column, weight: float) -> Column:
        """Expected share of good documents in a group without this one."""
        return (F.greatest(F.col(good) - F.col("_good"), F.lit(0.0)) + weight * above) / (F.col(n) - 1 + weight)

    odds = F.col("evidence") + _log_odds(F.col("path_share"))
    return (scored.join(priors, F.col("_host").eqNullSafe(F.col("h")) & F.col("_path").eqNullSafe(F.col("p")))
            .withColumn("host_share", share("host_good", "host_n", F.lit(overall), for_hosts))
            .withColumn("path_share", share("good", "n", F.col("host_share"), for_paths))
            .select("doc", "evidence", "host_share", "path_share", (1 / (1 + F.exp(-odds))).alias("quality")))


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5, **options) -> DataFrame:
    """The rows of ``docs`` whose posterior reaches ``least``, all columns unchanged."""
    return judged(docs, labels, **options).where(F.col("quality") >= least).select("doc.*")


def read_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels as ``doc_id`` and ``good``: of good quality and not toxic."""
    return read_corpus(spark, base_dir, "labels").select("doc_id", F.expr("quality = 1 and toxic = 0").alias("good"))


def run_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posterior quality of all documents, and whether each is kept."""
    return judged(read_corpus(spark, base_dir), read_labels(spark, base_dir), carried=["doc_id"]).select(
        "doc.doc_id", "evidence", "host_share", "path_share", "quality", (F.col("quality") >= 0.5).alias("keep"))
