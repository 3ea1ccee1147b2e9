"""Version sketches against plain set differences."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from mallpulse.llm import version_sketch as vs


def pieces(text: str | None) -> set[str]:
    return {line[i:i + vs.PIECE_CHARS] for line in (text or "").split("\n") for i in range(0, len(line), vs.PIECE_CHARS)}


def pairs() -> list[tuple[str | None, str | None]]:
    rng = random.Random(8)
    out = [(None, None), ("", None), ("a", None), ("a\nb\na", "b\na"), ("é" * 450, "é" * 250 + "x" * 200), ("\n\n", "\n")]
    for n in (3, 10, 20, 60, 300):
        old = [f"paragraph {rng.random()}" for _ in range(n)]
        for share in (0, 0.1, 0.5, 1):
            out.append(("\n".join(old), "\n".join(f"new {rng.random()}" if rng.random() < share else p for p in old)))
    return out


def test_recovers_the_differing_paragraphs(spark):
    rows = [(i, a, b, "clash") for i, (a, b) in enumerate(pairs())]
    df = spark.createDataFrame(rows, "doc_id bigint, old string, new string, sketch string")
    digest = {r.p: r.d for r in spark.createDataFrame([(p,) for a, b in pairs() for p in pieces(a) | pieces(b)], "p string")
              .select("p", vs.digests(F.col("p"))[0].alias("d")).collect()}
    got = {r.row.doc_id: r for r in vs.compare_versions(df, "old", "new").collect()}
    for i, a, b, _ in rows:
        old, new = pieces(a), pieces(b)
        assert set(got[i].removed) == {digest[p] for p in old - new} and set(got[i].added) == {digest[p] for p in new - old}
        assert got[i].likeness == (len(old & new) / len(old | new) if old | new else 1)


def test_sections_hold_every_digest_once(spark):
    df = spark.range(1).select(F.transform(F.sequence(F.lit(1), F.lit(5000)), lambda i: F.xxhash64(i)).alias("a"))
    found = df.select("a", vs.sections(F.col("a"), F.slice("a", 1, 100)).alias("s")).first()
    assert sorted(x for s in found.s for x in s.a) == sorted(found.a) and sum(len(s.b) for s in found.s) == 100
    assert len(found.s) == 512 and max(len(s.a) for s in found.s) < 40


def test_without_larger_tables_digests_are_compared(spark, monkeypatch):
    monkeypatch.setattr(vs, "LARGER_CELLS", ())
    old, new = [f"a{i}" for i in range(300)], [f"a{i}" for i in range(200, 450)]
    row = vs.compare_versions(spark.createDataFrame([("\n".join(old), "\n".join(new))], "old string, new string"), "old", "new").first()
    assert (len(row.removed), len(row.added), row.likeness) == (200, 150, 100 / 450)


def test_small_tables_fail_rather_than_err(spark):
    df = vs.with_fingerprint(spark.range(500).select(F.array_join(F.transform(F.sequence(F.lit(1), F.pmod("id", F.lit(40)) + 1), lambda i: F.concat_ws("-", i, "id")), "\n").alias("text")))
    found = df.select("digests", vs.recovered(F.col("sketch")).alias("found")).collect()
    assert all(r.found is None or set(r.found) == set(r.digests) for r in found)
    assert any(r.found is None for r in found) and sum(r.found is not None for r in found) > 150


def test_empty_table(spark):
    assert vs.compare_versions(spark.createDataFrame([], "a string, b string"), "a", "b").count() == 0
