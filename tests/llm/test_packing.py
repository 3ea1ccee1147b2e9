"""Packing: token ids against the tokenizer itself, slots against the rules of a packing."""

from __future__ import annotations

import os
import random
import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mallpulse.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


def plain_ids(text: str) -> list[int]:
    return Tokenizer.from_file(PATH).encode(text, add_special_tokens=False).ids


@settings(max_examples=150, deadline=None)
@given(st.text(st.one_of(st.sampled_from(" \n\t \x1c'sa1é.!…中 _"), st.characters(exclude_categories=["Cs"])), max_size=40))
def test_ids_equal_the_tokenizers(text):
    assert np.frombuffer(packing.token_ids(PATH)(text), dtype="<u4").tolist() == plain_ids(text)


def test_ids_of_very_long_runs():
    for text in (" " * 300_000 + "x", "a\n" + "\n" * 300_000, "é" * 50_000, "!" * 50_000, "<|endoftext|> x"):
        assert np.frombuffer(packing.token_ids(PATH)(text), dtype="<u4").tolist() == plain_ids(text)


def plain_best_fit(histogram: dict[int, int], top: int) -> int:
    room: list[int] = []
    for length in sorted((k for k, v in histogram.items() for _ in range(v)), reverse=True):
        at = bisect_left(room, length)
        left = room.pop(at) if at < len(room) else top
        insort(room, left - length)
    return len(room)


def test_plan_gives_each_piece_one_place():
    rng = random.Random(2)
    for top in (5, 64, 1024):
        histogram = {n: rng.randrange(1, 90) for n in rng.sample(range(1, top + 1), top * 2 // 3)}
        used, ranks = defaultdict(list), defaultdict(list)
        for length, rank, n, first, offset in packing.plan_slots(histogram, top):
            ranks[length] += range(rank, rank + n)
            for s in range(first, first + n):
                used[s].append((offset, length))
        assert {k: sorted(v) for k, v in ranks.items()} == {k: list(range(v)) for k, v in histogram.items()}
        for places in used.values():
            end = 0
            for offset, length in sorted(places):
                assert offset == end
                end += length
            assert end <= top
        assert len(used) == plain_best_fit(histogram, top)


def test_special_tokens_keep_their_ids():
    assert np.frombuffer(packing.token_ids(PATH)("a<|endoftext|>"), dtype="<u4")[-1] == 50256


def test_packs_odd_rows(spark):
    long = " ".join(str(i) for i in range(3000))
    rows = [(1, "hello world", 5), (2, None, 5), (3, "", None), (4, long, 5), (1, "hello world", 5), (None, "no id", 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, piece int")
    pieces = packing.token_pieces(docs).checkpoint()
    got = packing.pack(pieces).collect()
    assert len(got) == pieces.count()
    ids = b"".join(r.ids for r in sorted((r for r in got if r.doc_id == 4), key=lambda r: r.piece))
    assert np.frombuffer(ids, dtype="<u4").tolist() == plain_ids(long) + [2]
    assert sorted(r.length for r in got if r.doc_id == 4)[1:] == [1024] * (len(ids) // 4096)
    assert [r.length for r in got if r.doc_id in (2, 3)] == [1, 1]
    filled = defaultdict(list)
    for r in got:
        filled[r.sequence_id].append((r.offset, r.length))
    for places in filled.values():
        assert [o for o, _ in sorted(places)] == [sum(n for _, n in sorted(places)[:i]) for i in range(len(places))]


def test_checksum_is_over_the_stored_ids(spark, data_dir):
    got = packing.run_packing(spark, f"{data_dir}/sf0.001").where("doc_id < 40 and start = 0").collect()
    texts = {r.doc_id: r.text for r in packing.read_corpus(spark, f"{data_dir}/sf0.001").where("doc_id < 40").collect()}
    assert {r.doc_id for r in got} == set(texts)
    for r in got:
        ids = np.array([*plain_ids(texts[r.doc_id]), 2], dtype="<u4")
        assert r.ids_crc32 == zlib.crc32(ids[:r.length].tobytes())


def test_empty_table(spark):
    assert packing.pack(packing.token_pieces(spark.createDataFrame([], "doc_id bigint, text string"))).count() == 0
