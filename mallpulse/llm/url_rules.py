"""Judge urls by a rule list held in cascades of Bloom filters.

A cascade answers exactly, and without a join, whether a key is listed. Its
first level encodes the listed keys. The second encodes the keys of the
corpus that pass the first level although they are not listed, the third the
listed keys that pass the second, and so on until a level has no false
positives among all keys that the corpus can ask for. The first level that a
key fails gives the answer. Everything runs as DataFrame functions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.llm.words import read_corpus

# Rules as (host, path, verdict).
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
DEFAULT_VERDICT = "allow"


def host_of(url: str | Column) -> Column:
    """Lower-cased host: what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"\A[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str | Column) -> Column:
    """Path: what follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(_after_scheme(url), r"\A[^/?#]*([^?#]*)", 1)


def _after_scheme(url: str | Column) -> Column:
    url = F.col(url) if isinstance(url, str) else url
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def candidate_rules(host: str, path: str, path_lengths: Sequence[int], depth: int) -> Column:
    """Every rule that could fit, longest first: the host's domains of up to ``depth`` labels with each path beginning in use."""
    domains = F.array_distinct(F.array(*[F.substring_index(F.col(host), ".", -n) for n in range(1, depth + 1)]))
    lengths = F.filter(F.array(*[F.lit(x) for x in sorted(path_lengths, reverse=True)]), lambda x: x <= F.length(path))
    keys = F.flatten(F.transform(domains, lambda d: F.transform(lengths, lambda x: F.concat(d, F.substring(F.col(path), F.lit(1), x)))))
    ranked = F.array_sort(F.transform(keys, lambda k: F.struct((-F.length(k)).alias("order"), k.alias("key"))))
    return F.transform(ranked, lambda x: x["key"])


class FilterLevel:
    """One Bloom filter: its bits as a constant, and how a key is looked up in it.

    It takes about 30 bits a key against a thousand billion others: less than
    the list of rules, which the caller holds.
    """

    def __init__(self, keys: DataFrame, n_keys: int, false_share: float, seed: int):
        self.words, self.seed = math.ceil(-n_keys * math.log(false_share) / math.log(2) ** 2 / 64) + 1, seed
        self.probes = F.array(*[F.lit(i) for i in range(max(1, round(-math.log2(false_share))))])
        places = keys.select(F.explode(F.transform(self.probes, lambda i: self._place(F.col("key"), i))).alias("at"))
        filled = (places.groupBy(F.expr("at div 64").alias("word"))
                  .agg(F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))")).alias("bits")).toArrow())
        table = np.zeros(self.words, dtype="<i8")
        table[filled["word"].to_numpy()] = filled["bits"].to_numpy()
        self.bits = F.lit(table.tobytes())

    def _place(self, key: Column, probe: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(self.seed), probe, key), F.lit(64 * self.words))

    def has(self, key: Column) -> Column:
        def is_set(probe: Column) -> Column:
            at = self._place(key, probe)
            byte = F.conv(F.hex(F.substring(self.bits, F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
            return F.getbit(byte, (at % 8).cast("int")) == 1

        return F.forall(self.probes, is_set)


class FilterCascade:
    """Exact membership in ``listed`` for every key of ``universe``; both have one column ``key``.

    The first level lets about as many unlisted keys pass as there are listed
    ones, so the size of all levels follows the list, and the corpus only by
    its logarithm.
    """

    def __init__(self, listed: DataFrame, universe: DataFrame):
        self.levels: list[FilterLevel] = []
        inside = listed.where("key is not null").distinct().checkpoint()
        n, m = inside.count(), universe.agg(F.approx_count_distinct("key")).first()[0]
        if not n:
            return
        self.levels.append(FilterLevel(inside, n, min(0.5, n / (1.5 * max(m, 1))), 0))
        outside = (universe.where(self.levels[0].has(F.col("key"))).distinct()
                   .join(inside, "key", "left_anti").checkpoint())
        while n := outside.count():
            self.levels.append(FilterLevel(outside, n, 0.5, len(self.levels)))
            inside, outside = outside, inside.where(self.levels[-1].has(F.col("key"))).checkpoint()

    def has(self, key: Column) -> Column:
        """Whether a key of the universe is listed: told by the first level that it fails."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for i in reversed(range(len(self.levels))):
            answer = F.when(self.levels[i].has(key), answer).otherwise(F.lit(i % 2 == 1))
        return answer


def judged_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, id_col: str = "page_id", url_col: str = "url",
                default: str = DEFAULT_VERDICT) -> DataFrame:
    """Columns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``: a row for each page.

    A rule fits its host and all subdomains if the url's path starts with the
    rule's; the longest rule wins. ``rule`` is its host and path, or null
    where none fits and ``default`` is the verdict. A null url or one without
    ``://`` has an empty host and path, which no rule fits. Urls may be of any
    length: no more domains of a host are looked up than the deepest rule has.
    No pages give no rows.
    """
    spark = pages.sparkSession
    urls = pages.select(F.col(id_col).alias("page_id"), host_of(pages[url_col]).alias("host"), path_of(pages[url_col]).alias("path"))
    depth = max((host.count(".") + 1 for host, _, _ in rules), default=1)
    asked = urls.withColumn("keys", candidate_rules("host", "path", {len(path) for _, path, _ in rules} or {1}, depth))
    universe = asked.select(F.explode("keys").alias("key"))
    listed = spark.createDataFrame([(h + p, v) for h, p, v in rules], "key string, verdict string")
    known = FilterCascade(listed.select("key"), universe)
    blocked = FilterCascade(listed.where("verdict = 'block'").select("key"), listed.select("key"))
    return (asked.withColumn("rule", F.get(F.filter("keys", known.has), F.lit(0)))
            .select("page_id", "host", "path", "rule", F.when(F.col("rule").isNull(), default)
                    .when(blocked.has(F.col("rule")), "block").otherwise("allow").alias("verdict")))


def run_url_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict on every page's url."""
    return judged_urls(read_corpus(spark, base_dir, "pages"))
