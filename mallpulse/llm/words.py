"""Words, word hashes and stored tables shared by the text operators.

A word is a run of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return. That is how ``bytes.split()`` cuts UTF-8, so
texts travel to Python as binary and are never decoded there.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.session import run_dir
from mallpulse.sources.tables import table_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Entries that a per-process cache holds before it starts afresh; about 20 MB.
CACHE_ENTRIES = 1 << 17


def read_corpus(spark: SparkSession, base_dir: str, name: str = "documents") -> DataFrame:
    """Read a text table; Spark takes its schema from the Parquet footer."""
    return spark.read.parquet(table_path(base_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder of this run and read it back, so that its size is known to the planner."""
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_number(df: DataFrame) -> tuple[DataFrame, str]:
    """The stored rows of ``df`` with a unique number each, and the name of its column, which no other has.

    Ids may be null or repeated; these numbers are not.
    """
    name = "_row"
    while name.lower() in {c.lower() for c in df.columns}:
        name += "_"
    return stored(df.withColumn(name, F.monotonically_increasing_id()), "numbered-rows"), name


def word_count(text: str | Column) -> Column:
    """Number of words in a text column; null counts as no words."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


class WordCache(dict):
    """Remembers ``make(word)`` for each word it is asked for, up to a bound."""

    def __init__(self, make: Callable[[bytes], object], limit: int = CACHE_ENTRIES):
        super().__init__()
        self._make, self._limit = make, limit

    def __missing__(self, word):
        if len(self) >= self._limit:
            self.clear()
        self[word] = made = self._make(word)
        return made


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, by the position of its first word.

    Sums of word hashes times powers of an odd number, which has an inverse
    modulo 2**64, turn each run into a difference of two running sums.
    """
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    base = 0x9E3779B97F4A7C15
    powers = np.full(len(hashes), base, dtype=np.uint64)
    inverses = np.full(n, pow(base, -1, 1 << 64), dtype=np.uint64)
    powers[0] = inverses[0] = 1
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * np.cumprod(powers, dtype=np.uint64), dtype=np.uint64, out=sums[1:])
    return mix((sums[length:] - sums[:n]) * np.cumprod(inverses, dtype=np.uint64))
