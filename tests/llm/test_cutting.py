"""Column-generation packing: ids against the tokenizer, the plan and the table against the rules of a packing."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mallpulse.llm import cutting

PATH = os.path.join(os.environ["TOKENIZER_DIR"], cutting.TOKENIZER_FILE)
TOKENIZER = Tokenizer.from_file(PATH)


def plain_ids(text: str | None) -> list[int]:
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, cutting.END_ID]


def own_ids(text: str) -> list[int]:
    return np.frombuffer(cutting.word_tokenizer(PATH)([text.encode()])[0], dtype="<u4").tolist()


@settings(max_examples=400, deadline=None)
@given(st.text(st.one_of(st.sampled_from(" \n\t'sStdreDLém1é.!…中_İΣ ́<|>\0"), st.characters(exclude_categories=["Cs"])), max_size=30))
def test_ids_equal_the_tokenizers(text):
    assert own_ids(text) == plain_ids(text)[:-1]


def test_ids_of_special_and_long_words():
    for text in ("<|endoftext|>", "a<|startoftext|>b", "They'LL don't", "x" * 20_000, "</w> w</w>", "ÀÉÎÕÜ Straße ſ ŉ ǅ"):
        assert own_ids(text) == plain_ids(text)[:-1]


def histograms():
    rng = random.Random(1)
    yield {n: rng.randrange(1, 60) for n in rng.sample(range(1, 4097), 900)}
    yield {n: rng.randrange(1, 2000) for n in range(1, 500)}
    yield {3000: 5000, 700: 3000, 50: 200, 4096: 3}
    yield {2049: 100}
    yield {1: 1}


@pytest.mark.parametrize("histogram", list(histograms()), ids=lambda h: f"{len(h)} lengths")
def test_plan_gives_each_piece_one_place(histogram):
    placed, streamed, sequences = cutting.plan(histogram)
    ranks = defaultdict(list)
    for length, rank, n, *_ in [*placed, *streamed]:
        ranks[length] += range(rank, rank + n)
    assert {k: sorted(v) for k, v in ranks.items()} == {k: list(range(v)) for k, v in histogram.items()}
    used = defaultdict(list)
    for length, _, n, first, offset in placed:
        for s in range(first, first + n):
            used[s].append((offset, length))
    assert sorted(used) == list(range(sequences))
    for places in used.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert (1 - cutting.MOST_PADDING) * 4096 <= end <= 4096
    if len(histogram) > 400 and max(histogram) < 1000:
        assert sum(length * n for length, _, n, _ in streamed) < 0.05 * sum(k * v for k, v in histogram.items())


def test_program_is_optimal():
    # 3 of 30 or 2 of 40 fit in 100, and 1 of 40 with 2 of 30 fills it: 10 + 5 sequences for 20 and 15 pieces at best.
    patterns, amounts = cutting.solve(np.array([30, 40]), np.array([20, 15]), 100, near=0)
    assert (patterns @ amounts >= [20 - 1e-9, 15 - 1e-9]).all() and (np.array([30, 40]) @ patterns <= 100).all()
    assert abs(amounts.sum() - 12.5) < 1e-9


def check_packing(rows, texts: Counter, capacity: int) -> tuple[int, int]:
    """Every id is in one piece, sequences have no gaps, checksums hold; returns how much is padded, and the pieces."""
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    padding = 0
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end and length > 0
            end += length
        assert end <= capacity
        padding += 0 if end & end - 1 == 0 else capacity - end
    documents = defaultdict(Counter)
    for r in rows:
        documents[r.doc_id][r.start, r.length, r.ids_crc32, r.doc_tokens] += 1
    for doc_id, pieces in documents.items():
        if texts[doc_id] is not False:
            ids, end = plain_ids(texts[doc_id]), 0
            for (start, length, crc, n), times in sorted(pieces.items()):
                assert (start, n, times) == (end, len(ids), 1)
                assert crc == zlib.crc32(np.array(ids[start:start + length], dtype="<u4").tobytes())
                end += length
            assert end == len(ids)
    return padding, len(rows)


@pytest.mark.parametrize("capacity", [64, 4096])
def test_packs_odd_rows(spark, capacity):
    rng = random.Random(6)
    texts = {i: " ".join(rng.choice(("word", "thing's", "12", "é")) for _ in range(rng.choice((3, 10, 40, 90, 700)))) for i in range(150)}
    texts |= {1000: None, 1001: "", 1002: " \n", 1003: "far " * 50_000}
    rows = [(i, t, 9) for i, t in texts.items()] + [(None, "no id", 9), (None, "no id", 9), (2000, "twice", 9), (2000, "twice", 9)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, row int").repartition(3)
    got = cutting.pack_cut(cutting.tokenized(docs, capacity=capacity), capacity).collect()
    padding, _ = check_packing(got, texts | {None: False, 2000: False}, capacity)
    assert padding <= cutting.MOST_PADDING * sum(r.length for r in got)
    assert sum(r.length for r in got if r.doc_id is None) == 2 * len(plain_ids("no id"))


def test_packs_a_table(spark, data_dir):
    texts = {r.doc_id: r.text for r in cutting.read_corpus(spark, f"{data_dir}/sf0.001").collect()}
    got = cutting.run_cutting_stock(spark, f"{data_dir}/sf0.001").collect()
    padding, pieces = check_packing(got, texts, 4096)
    tokens = sum(r.length for r in got)
    assert {r.doc_id for r in got} == set(texts) and padding < 0.002 * tokens
    assert pieces < len(texts) + 2 * tokens / 4096


def test_empty_table(spark):
    assert cutting.pack_cut(cutting.tokenized(spark.createDataFrame([], "doc_id bigint, text string"))).count() == 0
