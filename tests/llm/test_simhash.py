"""SimHash: fingerprints against a plain reckoning, links and classes against all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from mallpulse.llm import simhash


def plain_fingerprint(text: str | None, n: int = 3) -> int:
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_classes(marks: dict[int, int], radius: int) -> dict[int, int]:
    label = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for i in marks:
            for j in marks:
                if label[j] < label[i] and (marks[i] ^ marks[j]).bit_count() <= radius:
                    label[i], changed = label[j], True
    return label


def test_fingerprint_matches_plain_reckoning():
    for text in (None, "", " \n\t", "One", "One TWO", "a b c", "A b c d\x0be É é f g a b c", "x " * 500):
        assert simhash.fingerprint(None if text is None else text.encode()) == plain_fingerprint(text)


def test_bit_sliced_distances_match_plain_distances():
    rng = np.random.default_rng(5)
    for n in (1, 2, 63, 64, 65, 300):
        values = rng.integers(0, 1 << 63, n, dtype=np.uint64)
        values[n // 2:] = values[:n - n // 2] ^ (np.uint64(1) << rng.integers(0, 64, n - n // 2).astype(np.uint64))
        for radius in (0, 1, 2, 3, 5):
            bits = np.unpackbits(simhash.close_pairs(values, radius).view(np.uint8), axis=1, bitorder="little")
            want = [[i != j and (int(a) ^ int(b)).bit_count() <= radius for j, b in enumerate(values)]
                    for i, a in enumerate(values)]
            assert (bits[:, :n].astype(bool) == np.array(want)).all()


def test_links_reach_across_split_files(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SPLIT_ROWS", 20)
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(160):
        values.append(rng.choice(values) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    marks = {i: v for i, v in enumerate(dict.fromkeys(values))}
    rows = [(i, v - (1 << 64) if v >> 63 else v) for i, v in marks.items()]
    links = simhash.linked_fingerprints(spark.createDataFrame(rows, "node bigint, fingerprint bigint"))
    found = {r.node: r.component for r in simhash.connected_components(links).collect()}
    assert {i: found.get(i, i) for i in marks} == plain_classes(marks, 2)


def test_near_duplicates_over_odd_rows(spark):
    rng = random.Random(1)
    base = " ".join(rng.choice(["sun", "Moon", "tide", "river", "stone", "leaf"]) for _ in range(600))
    texts = {1: base, 2: base.replace("sun", "sun", 1) + " end", 3: base.upper(), 4: None, 5: "", 6: "\t\n", 7: "solo",
             8: " ".join(rng.choice("abcdefgh") for _ in range(50))}
    rows = [(i, t, "clash") for i, t in texts.items()] + [(1, base, "clash"), (None, base, "clash")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string")).collect()
    assert len(got) == len(rows)
    want = plain_classes({i: plain_fingerprint(t) for i, t in texts.items()}, 2)
    for r in got:
        assert r.component_id == (want[r.doc_id] if r.doc_id else 1)
        assert r.fingerprint == f"{plain_fingerprint(texts[r.doc_id or 1]):016x}"


def test_near_duplicates_of_nothing(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_one_of_each_group_stays_whatever_the_ids(spark):
    rows = [(1, "a b c d", 0), (1, "a b c d", 0), (None, "a b c d", 0), (None, "e f g h", 0), (2, None, 0), (3, "", 0), (4, "x y z", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, _row int").coalesce(1)
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, (docs.collect()[i] for i in (0, 3, 4, 6))))
    assert simhash.one_of_each(docs.limit(0)).count() == 0
