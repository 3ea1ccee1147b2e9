"""Quality classifier: held-out accuracy, shrinkage of sparse sites, odd rows."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from mallpulse.llm import quality
from mallpulse.llm.words import read_corpus

SCHEMA = "doc_id bigint, text string, lang string, source string, quality string"


def test_held_out_accuracy(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    labels = quality.read_labels(spark, base)
    docs = read_corpus(spark, base).join(labels.select("doc_id"), "doc_id")
    got = quality.judged(docs, labels.where("doc_id % 10 > 0")).select("doc.doc_id", "quality").where("doc_id % 10 = 0")
    rows = got.join(labels, "doc_id").collect()
    good, bad = ([r.quality >= 0.5 for r in rows if r.good == g] for g in (True, False))
    assert len(good) > 200 and len(bad) > 50
    assert sum(good) / len(good) > 0.99 and sum(bad) / len(bad) < 0.1


def corpus():
    # Made-up texts: "fine" and "awful" mark the two classes.
    rows = [(i, f"fine words number {i} and more" if i % 4 else f"awful awful junk {i} sold here", "en", "good.example", "x")
            for i in range(200)]
    rows += [(1000 + i, f"awful awful junk {i} sold here", "en", "bad.example", None) for i in range(100)]
    return rows + [(2000, "words here", "en", "bad.example", None), (2001, "words here", "en", "good.example", None),
                   (2002, "words here", "en", "new.example", None)]


def test_sites_move_the_posterior_and_sparse_ones_stay_near_the_corpus(spark):
    labels = spark.createDataFrame([(i, bool(i % 4)) for i in range(200)], "doc_id bigint, good boolean")
    rows = {r.doc_id: r for r in quality.judged(spark.createDataFrame(corpus(), SCHEMA), labels)
            .select("doc.doc_id", "evidence", "host_share", "quality").where("doc_id >= 2000").collect()}
    assert rows[2000].evidence == rows[2001].evidence == rows[2002].evidence
    assert rows[2000].host_share < rows[2002].host_share < rows[2001].host_share
    assert rows[2000].quality < rows[2002].quality < rows[2001].quality


def plain_shares(rows, base):
    """Shares by host and path without the document itself, from the evidence of all."""
    def mean_weight(groups, overall):
        groups = [(len(g), sum(g), centre) for g, centre in groups]
        n, above = sum(g[0] for g in groups), len({g[2] for g in groups})
        beyond = sum(k * (good / k - centre) ** 2 for k, good, centre in groups) - overall * (1 - overall) * (len(groups) - above)
        return min(max(overall * (1 - overall) / max(beyond / n, 1e-9) - 1, 1), 1e6)

    good = [1 / (1 + math.exp(-r.evidence) * (1 - base) / base) for r in rows]
    hosts, paths = defaultdict(list), defaultdict(list)
    for r, g in zip(rows, good):
        hosts[r.source].append(g)
        paths[r.source, r.lang].append(g)
    overall = (sum(good) + base) / (len(good) + 1)
    for_hosts = mean_weight([(g, overall) for g in hosts.values()], overall)
    for_paths = mean_weight([(g, sum(hosts[k[0]]) / len(hosts[k[0]])) for k, g in paths.items()], overall)
    for r, g in zip(rows, good):
        host, path = hosts[r.source], paths[r.source, r.lang]
        above = (sum(host) - g + for_hosts * overall) / (len(host) - 1 + for_hosts)
        share = (sum(path) - g + for_paths * above) / (len(path) - 1 + for_paths)
        yield above, share, 1 / (1 + math.exp(-r.evidence) * (1 - share) / share)


def test_shares_equal_a_plain_count(spark):
    rows = corpus() + [(4000 + i, "fine words" if i % 3 else "awful junk", f"l{i % 2}", f"s{i % 5}.example", None) for i in range(60)]
    labels = spark.createDataFrame([(i, bool(i % 4)) for i in range(200)], "doc_id bigint, good boolean")
    got = (quality.judged(spark.createDataFrame(rows, SCHEMA), labels)
           .select("doc.source", "doc.lang", "evidence", "host_share", "path_share", "quality").collect())
    for r, want in zip(got, plain_shares(got, 151 / 202)):
        assert (r.host_share, r.path_share, r.quality) == pytest.approx(want, rel=1e-6)


def test_words_without_blanks(spark):
    # Made-up sentences: the phrase that tells the classes apart is never at the beginning.
    start = ["今天天气很好我们", "他们昨天去了学校", "这本书是关于历史"]
    rows = [(i, start[i % 3] + ("有毒广告内容" if i % 2 else "一起学习知识") + start[(i + 1) % 3], "zh", f"s{i % 3}", None) for i in range(120)]
    labels = spark.createDataFrame([(i, i % 2 == 0) for i in range(90)], "doc_id bigint, good boolean")
    kept = {r.doc_id for r in quality.good_documents(spark.createDataFrame(rows, SCHEMA), labels).collect()}
    assert kept == {i for i in range(0, 120, 2)}


def test_good_documents_keep_their_columns(spark):
    odd = [(3000, None, None, None, None), (3001, "", "en", None, None), (None, "fine words", None, "good.example", None),
           (1, corpus()[1][1], "en", "good.example", "x"), (3002, "fine " * 200_000, "en", "good.example", None)]
    docs = spark.createDataFrame(corpus() + odd, SCHEMA)
    labels = spark.createDataFrame([(i, bool(i % 4)) for i in range(200)] + [(None, True), (5, None)], "doc_id bigint, good boolean")
    kept = quality.good_documents(docs, labels)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert {i for i in range(200) if i % 4} <= set(ids) and ids.count(1) == 2 and None in ids and 3002 in ids
    assert not {i for i in range(0, 200, 4)} & set(ids)
    assert quality.judged(docs, labels).count() == docs.count()


def test_without_labels_or_documents(spark):
    none = spark.createDataFrame([], "doc_id bigint, good boolean")
    assert quality.good_documents(spark.createDataFrame(corpus(), SCHEMA), none).count() == len(corpus())
    assert quality.good_documents(spark.createDataFrame([], SCHEMA), none).count() == 0
