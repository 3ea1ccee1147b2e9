"""Substring de-duplication against a plain search of all windows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mallpulse.llm import substring_dedup
from mallpulse.llm.words import run_hashes, word_hashes

N = substring_dedup.WINDOW


def plain(texts: list[str | None]) -> list[tuple[int, int, str]]:
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + N]) for w in words for i in range(len(w) - N + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - N + 1) if seen[tuple(w[i:i + N])] > 1 for j in range(i, i + N)}
        kept = b" ".join(x for j, x in enumerate(w) if j not in gone)
        out.append((len(w), len(gone), hashlib.sha256(kept).hexdigest()))
    return out


def corpus() -> list[str | None]:
    rng = random.Random(4)

    def fresh(n: int) -> str:
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))

    passages = [fresh(n) for n in (34, 35, 36, 60, 200)]
    texts = [None, "", " \n ", "one", "tick " * 34, "tock " * 35, "knock " * 36, fresh(3000)]
    for _ in range(60):
        texts.append("\n".join(rng.choice([fresh(rng.randrange(1, 50)), rng.choice(passages), *passages[3:]]) for _ in range(4)))
    texts += [texts[20]] * 9 + [texts[21] + " x", texts[21].replace(" ", "\t", 5)]
    words = passages[4].split()
    return texts + [" ".join(words[i:i + 70]) for i in range(0, 160, 20)]


@pytest.mark.parametrize("block_bytes", [1 << 12, 1 << 30])
def test_matches_plain_search(spark, block_bytes):
    texts = corpus()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id bigint, text string, block string")
    got = substring_dedup.without_repeats(docs, block_bytes=block_bytes).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("d")).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.d) for r in got} == dict(enumerate(plain(texts)))


def test_run_hashes_tell_runs_apart():
    words = [b"%d" % (i % 7) for i in range(500)]
    hashes = run_hashes(word_hashes(words), 5)
    assert len(hashes) == 496 and len(np.unique(hashes)) == 7
    assert not len(run_hashes(word_hashes(words[:4]), 5))


def test_odd_ids_and_empty_table(spark):
    text = " ".join(map(str, range(40)))
    docs = spark.createDataFrame([(None, text), (None, text), (1, "a"), (1, "a")], "doc_id bigint, text string")
    assert sorted(r.n_removed for r in substring_dedup.without_repeats(docs).collect()) == [0, 0, 40, 40]
    assert substring_dedup.without_repeats(docs.limit(0)).count() == 0
