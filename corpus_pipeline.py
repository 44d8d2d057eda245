"""Turns raw documents into a training corpus, stage by stage.

Poor documents go first, then exact and near copies, then documents that leak
benchmark passages; what is left is mixed by source. Each stage reads what the
one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logbrook.llm.exact import DigestIndex, drop_repeats
from logbrook.llm.leaks import drop_leaks
from logbrook.llm.mixing import mix_sources, tempered_rates
from logbrook.llm.quality import train_quality
from logbrook.llm.simhash import keep_one
from logbrook.llm.store import stored
from logbrook.session import read_table


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return train_quality(docs, read_table(spark, data_dir, "labels")).keep_good(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_repeats(docs, DigestIndex(spark))


def distinct_fingerprints(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The corpus: sources weighted by the square root of their size, in random order."""
    return mix_sources(docs, tempered_rates(docs))


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", distinct_texts),
    ("near dedup", distinct_fingerprints),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", mixed_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
