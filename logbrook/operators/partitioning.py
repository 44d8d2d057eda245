"""Partitioning and materialisation: repartition, cache, lineage cuts."""

from __future__ import annotations

import contextlib

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logbrook.session import ensure_checkpoint_dir


def repartition_table(df: DataFrame, n: int, *keys: str, shuffle: bool = True) -> DataFrame:
    """Change the partition count: a hash shuffle (optionally by keys), or
    with ``shuffle=False`` a narrowing ``coalesce`` that moves no data."""
    if not shuffle:
        return df.coalesce(n)
    return df.repartition(n, *keys) if keys else df.repartition(n)


def partition_sizes(df: DataFrame) -> DataFrame:
    """partition_id, rows: how rows are spread over partitions (one aggregate, no collect)."""
    return df.groupBy(F.spark_partition_id().alias("partition_id")).agg(F.count(F.lit(1)).alias("rows"))


@contextlib.contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Keep ``df`` for several actions inside the block, then release it.

    Use it for inputs shared by several outputs that are small compared with
    memory (aggregates, filtered days); large inputs are better re-read.
    """
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


def checkpoint_table(df: DataFrame, eager: bool = True) -> DataFrame:
    """Save ``df`` under the shared checkpoint folder and cut its lineage.

    The folder is ``spark.checkpoint.dir``, readable by every executor, so
    the saved partitions survive the loss of the executor that wrote them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=eager)
