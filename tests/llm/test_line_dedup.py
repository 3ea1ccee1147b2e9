"""Line de-duplication against a plain count over small sites."""

from __future__ import annotations

from collections import defaultdict

from mallpulse.llm import line_dedup

SCHEMA = "doc_id bigint, text string, source string, n_chars bigint, lines string"


def corpus():
    rows = [(i, f"menu | home\nown line {i}\nshared by {i // 2}\n\n end {i} ", "a.example", 1, "clash") for i in range(60)]
    rows += [(100 + i, f"menu | home\nother {i}", "b.example" if i % 30 else "a.example", None, None) for i in range(3)]
    rows += [(200 + i, "one copied page\nwith two lines", "a.example", None, None) for i in range(40)]
    rows += [(300 + i, f"footer\r\nnews {i}", None, None, None) for i in range(9)]
    return rows + [(400, None, "a.example", None, None), (401, "", "a.example", None, None), (None, "menu | home", "a.example", 3, None),
                   (402, "\n".join(f"long {i}" for i in range(20_000)) + "\n  menu | home", "a.example", None, None)]


def plain(rows, share):
    pages, seen = defaultdict(set), defaultdict(set)
    for _, text, site, *_ in rows:
        pages[site].add(text)
        for line in (text or "").split("\n"):
            if line.strip():
                seen[site, line.strip()].add(text)

    bad = {k for k, v in seen.items() if len(v) > max(1, share * len(pages[k[0]]))}
    return [None if t is None else "\n".join(x for x in t.split("\n") if (s, x.strip()) not in bad) for _, t, s, *_ in rows]


def test_matches_plain_count(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    out = line_dedup.deduplicated_lines(docs)
    assert out.columns == docs.columns
    got = sorted(((r.doc_id, r.text, r.n_chars) for r in out.collect()), key=str)
    want = [(r[0], t, None if t is None else len(t)) for r, t in zip(corpus(), plain(corpus(), 0.05))]
    assert got == sorted(want, key=str)
    assert ("one copied page\nwith two lines") in {t for _, t, _ in got}


def test_the_ratio_decides_on_sites_of_every_size(spark):
    sizes = [(2, 2), (2, 8), (2, 39), (2, 40), (3, 59), (3, 60), (4, 50), (5, 99), (5, 100), (1, 1), (1, 3)]
    rows = [(i, f"page {i}" + "\nmenu" * (i < n), f"{n} of {size}", 1, None) for n, size in sizes for i in range(size)]
    out = line_dedup.deduplicated_lines(spark.createDataFrame(rows, SCHEMA)).where("text like '%menu'").select("source").distinct()
    assert {r.source for r in out.collect()} == {"2 of 40", "3 of 60", "5 of 100", "1 of 1", "1 of 3"}
    assert sorted(plain(rows, 0.05)) == sorted(r.text for r in line_dedup.deduplicated_lines(spark.createDataFrame(rows, SCHEMA)).collect())


def test_counts_lines(spark):
    rows = {r.doc.doc_id: (r.n_lines, r.n_removed) for r in line_dedup.without_boilerplate(spark.createDataFrame(corpus(), SCHEMA)).collect()}
    assert rows[0] == (5, 1) and rows[400] == (0, 0) and rows[401] == (1, 0) and rows[None] == (1, 1)


def test_empty_table(spark):
    assert line_dedup.deduplicated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
