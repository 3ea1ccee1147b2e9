"""Language-model scores: losses against those from plain counts, separation of held-out texts, odd rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np

from mallpulse.llm import lm_scoring


def texts(words: list[str], n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(rng.choices(words, k=60)) for _ in range(n)]


def corpus():
    # Made-up vocabularies that share half of their words.
    both, tea, cars = (["the", "of", "and", "is", "very"], ["leaf", "cup", "brew", "steam"], ["wheel", "road", "brake", "fuel"])
    wanted = texts(both + tea, 120, 1)
    return wanted + texts(both + cars, 120, 2)


def test_held_out_documents_of_the_target_kind_score_lower(spark):
    rows = list(enumerate(corpus()))
    odd = [(1000, None), (1001, " \n"), (None, "leaf cup"), (1002, "leaf " * 100_000), (0, rows[0][1])]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows + odd], "doc_id bigint, text string, wanted string")
    wanted = spark.createDataFrame([(i,) for i in range(60)] + [(None,), (3,)], "doc_id bigint")
    got = lm_scoring.scored_documents(docs, wanted).collect()
    assert len(got) == len(rows) + len(odd)
    score = {r.doc_id: r.score for r in got}
    assert max(score[i] for i in range(60, 120)) < min(score[i] for i in range(120, 240))
    assert score[1000] is None and score[1001] is None and score[None] is not None


def plain_scores(rows: list[tuple[int, str]], wanted: set[int]) -> dict[int, tuple[float, float]]:
    """Target and background loss of each document, from plain counts of the other documents."""
    tokens = {i: ["", *t.lower().split()] for i, t in rows}
    grams = {i: Counter(t[1:]) + Counter(zip(t[:-1], t[1:])) + Counter((w,) for w in t[:-1]) for i, t in tokens.items()}
    n_words = len({w for t in tokens.values() for w in t[1:]})
    models = [sum((grams[i] for i in ids), Counter()) for ids in (wanted, tokens)]
    sizes = [sum(len(tokens[i]) - 1 for i in ids) for ids in (wanted, tokens)]
    found = {}
    for i, t in tokens.items():
        losses = []
        for model, size, held in zip(models, sizes, (i in wanted, True)):
            own, n = (grams[i], len(t) - 1) if held else (Counter(), 0)
            seen = {g: model[g] - own[g] for g in grams[i]}
            losses.append(-sum(math.log(lm_scoring.PAIR_WEIGHT * seen[a, b] / max(1, seen[a,]) + (1 - lm_scoring.PAIR_WEIGHT)
                                        * (seen[b] + lm_scoring.SMOOTHING) / (size - n + lm_scoring.SMOOTHING * n_words))
                               for a, b in zip(t[:-1], t[1:])) / (len(t) - 1))
        found[i] = tuple(losses)
    return found


def test_losses_match_plain_counts_of_many_different_pairs(spark, monkeypatch):
    # Made-up words, most of whose pairs occur once.
    rng = random.Random(3)
    rows = list(enumerate(corpus()[::6] + [" ".join(f"w{int(rng.paretovariate(0.3)) % 10**6}" for _ in range(15_000)) for _ in range(20)]))
    wanted = {i for i, _ in rows if i % 3 == 0}
    monkeypatch.setattr(lm_scoring, "RANGE_TOKENS", 3000)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    got = {r.doc_id: (r.target_loss, r.background_loss) for r in
           lm_scoring.scored_documents(docs, spark.createDataFrame([(i,) for i in wanted], "doc_id bigint")).collect()}
    want = plain_scores(rows, wanted)
    assert got.keys() == want.keys()
    for i in want:
        np.testing.assert_allclose(got[i], want[i], rtol=1e-9)


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string"), spark.createDataFrame([], "doc_id bigint")
    assert lm_scoring.scored_documents(docs, none).first().n_tokens == 2
    assert lm_scoring.scored_documents(docs.limit(0), none).count() == 0
