"""Source mix: targets, permutations and draws against plain reckoning."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from pyspark.sql import functions as F

from mallpulse.llm import mixing

SCHEMA = "doc_id bigint, text string, source string, size string"


def test_targets_share_the_excess_of_capped_sources():
    assert mixing.target_sizes([100, 100, 100], [1, 2, 3]) == [50, 100, 150]
    assert mixing.target_sizes([600, 10, 10], [1, 2, 3]) == [560, 30, 30]
    assert mixing.target_sizes([0, 7], [3, 1]) == [0, 7]
    assert mixing.target_sizes([0, 0], [1, 2]) == [0, 0] and mixing.target_sizes([], []) == []


def test_permutations_are_complete_and_differ():
    for n in (1, 2, 3, 17, 64, 1000):
        assert sorted(mixing.permuted(np.arange(n), n, 9)) == list(range(n))
    assert list(mixing.permuted(np.arange(99), 99, 1)) != list(mixing.permuted(np.arange(99), 99, 2))


def test_shards_use_up_the_draws():
    counts = mixing.shard_draws([1000, 0, 17, 4000], 7, 1)
    assert counts.sum(axis=0).tolist() == [1000, 0, 17, 4000]
    assert counts.sum(axis=1).max() - counts.sum(axis=1).min() <= 1
    assert mixing.shard_draws([0], 3, 1).sum() == 0


def corpus():
    rows = [(i, " ".join(["word"] * (i * 37 % 400)), "abc"[i % 7 % 3], "clash") for i in range(300)]
    return rows + [(1000, None, "a", None), (1001, "", None, None), (1002, "one two\tthree", None, None),
                   (None, "no id here", "b", None), (7, rows[7][1], "a", "clash")]


def test_each_source_comes_near_its_target(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    rows = mixing.SourceMix(docs, shards=5).taken().collect()
    assert len(rows) == len(corpus())
    taken, about = defaultdict(int), {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source_no] += r.taken
        about[r.source_no] = (r.target, r.source_size)
    for s, (target, size) in about.items():
        assert abs(taken[s] - target) <= 2 * mixing.BLOCK_WORDS and target <= 3 * size
    again = mixing.SourceMix(docs.repartition(7), shards=5).taken().collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_pieces_cover_whole_blocks(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    words = defaultdict(int)
    for r in mixing.SourceMix(docs, shards=3).pieces().collect():
        words[r.source_no, r.draw] += r.words
    short = [n for n in words.values() if n != mixing.BLOCK_WORDS]
    assert len(short) <= 3 * 4


def test_mixed_documents_stay_whole(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    out = mixing.mixed_documents(docs)
    assert out.columns == docs.columns
    assert {(r.doc_id, r.text) for r in out.collect()} <= {(r[0], r[1]) for r in corpus()}


def test_whole_documents_meet_the_targets(spark, data_dir):
    docs = mixing.read_corpus(spark, f"{data_dir}/sf0.01")
    wanted = {r.source: r for r in mixing.SourceMix(docs).taken().join(docs.select("doc_id", "source"), "doc_id")
              .groupBy("source").agg(F.first("target").alias("target"), F.max("size").alias("longest")).collect()}
    got = mixing.mixed_documents(docs).groupBy("source").agg(F.sum(mixing.word_count("text")).alias("words")).collect()
    assert {r.source for r in got} == set(wanted)
    for r in got:
        assert abs(r.words - wanted[r.source].target) <= wanted[r.source].longest + 2 * mixing.BLOCK_WORDS


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mixing.SourceMix(docs).taken().count() == 0 and mixing.mixed_documents(docs).count() == 0
