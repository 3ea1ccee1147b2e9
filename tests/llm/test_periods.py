"""Periodic runs against a search of every start and period."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from mallpulse.llm import periods


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    n, found = len(words), {}
    for q in range(1, n // 3 + 1):
        at = 0
        while at + q < n:
            end = at
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end + q - at >= max(24, 3 * q):
                found.setdefault((at, end + q - at), q)
            at = end + 1
    return sorted((s, length, q) for (s, length), q in found.items())


def plain_collapse(words: list[bytes], runs) -> bytes:
    gone = {i for s, length, q in runs for i in range(s + q, s + length)}
    return b" ".join(w for i, w in enumerate(words) if i not in gone)


def some_words(rng: random.Random) -> list[bytes]:
    """Made-up words: stretches with periods inside periods, sometimes broken by another word."""
    out: list[bytes] = []
    for _ in range(rng.randrange(1, 6)):
        phrase = [b"%d" % rng.randrange(rng.choice((1, 2, 3, 50))) for _ in range(rng.choice((1, 2, 5, 8, 9, 15, 16, 17, 31, 33, 40)))]
        if rng.random() < 0.4:
            phrase = phrase * rng.randrange(2, 5) + [b"x"]
        part = phrase * rng.randrange(1, 7)
        if rng.random() < 0.3:
            part[rng.randrange(len(part))] = b"odd"
        out += part[:rng.randrange(1, len(part) + 1)]
    return out


def test_finds_every_run():
    rng, total = random.Random(5), 0
    for _ in range(400):
        words = some_words(rng)
        runs = periods.runs_of(words)
        assert runs == plain_runs(words)
        assert periods.collapsed(words, runs) == plain_collapse(words, runs)
        total += len(runs)
    assert total > 300


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from([b"a", b"b"]), max_size=12), st.integers(1, 14), st.lists(st.sampled_from([b"a", b"b"]), max_size=40))
def test_few_different_words(phrase, times, rest):
    words = phrase * times + rest
    assert periods.runs_of(words) == plain_runs(words)


def test_phrases_that_recur_within_a_period():
    a, b, c = ([b"%d" % (100 * k + i) for i in range(20)] for k in range(3))
    words = (a + b + a + c) * 4 + a
    assert periods.runs_of(words) == plain_runs(words) == [(0, 340, 80)]


def test_odd_rows(spark):
    long = "tick tock " * 60_000
    rows = [(1, None, 0), (2, "", 0), (3, " \n ", 0), (4, "ha " * 23, 0), (5, "ha\t" * 24, 0), (None, "a b " * 12, 0),
            (None, "a b " * 12, 0), (6, long, 0), (7, "Ha " + "ha " * 24 + "b " * 24, 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs int")
    found = periods.periodic_runs(docs)
    got = {}
    for r in found.collect():
        got.setdefault(r.doc_id, []).append(([tuple(x) for x in r.runs], bytes(r.collapsed)))
    assert got[1] == got[2] == got[3] == [([], b"")]
    assert got[4] == [([], b" ".join([b"ha"] * 23))] and got[5] == [([(0, 24, 1)], b"ha")]
    assert got[None] == [([(0, 24, 2)], b"a b")] * 2
    assert got[6] == [([(0, 120_000, 2)], b"tick tock")]
    assert got[7] == [([(1, 24, 1), (25, 24, 1)], b"Ha ha b")]
    rows = {r.doc_id: r for r in periods.summarised(found).collect()}
    assert (rows[7].n_runs, rows[7].start, rows[7].length, rows[7].period, rows[7].exponent_milli) == (2, 1, 24, 1, 24_000)
    assert rows[1].n_runs == 0 and rows[1].start is rows[1].exponent_milli is None and rows[1].runs_sha256 is not None
    assert periods.periodic_runs(docs.limit(0)).count() == 0
