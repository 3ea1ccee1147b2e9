"""Turn raw documents into packed training sequences, stage by stage.

Each stage reads what its predecessor kept, does its work on all of it, and
writes its result as Parquet before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mallpulse.llm.line_dedup import deduplicated_lines
from mallpulse.llm.mixing import mixed_documents
from mallpulse.llm.packing import pack, token_pieces
from mallpulse.llm.quality import good_documents, read_labels
from mallpulse.llm.simhash import one_of_each
from mallpulse.llm.words import read_corpus, stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return good_documents(docs, read_labels(spark, sf_dir))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats."""
    return deduplicated_lines(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, one document."""
    return one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Whole documents, repeated or left out so that sources near their target weights."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their place in training sequences of 1024 tokens."""
    return pack(stored(token_pieces(docs), "token-pieces"))


STAGES = [
    ("quality classifier", keep_good),
    ("line de-duplication", drop_boilerplate),
    ("near-duplicate removal", keep_one_of_each),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored in the shared folder of the run."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
