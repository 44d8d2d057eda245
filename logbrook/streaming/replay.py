"""Replay a table as a stream in several batches.

A dump written as one file is one micro-batch. Splitting it into parts
written one after another (in timestamp order) lets a file stream with
``maxFilesPerTrigger`` consume it in several batches, e.g. to backfill a
stream in controlled steps or to exercise stop and restart.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logbrook.operators.ordered import ranked
from logbrook.streaming.runner import read_or_empty


def split_dump(df: DataFrame, folder: str, parts: int, order: str = "timestamp") -> str:
    """Write ``df`` as ``parts`` sub-folders of ``folder`` by ranges of ``order``.

    Range bounds come from a distributed approximate quantile, so no single
    task sorts the table; each part is written by its own job, so file
    modification times follow the order. Returns the glob that matches the
    written files, for a file stream.
    """
    key = F.unix_micros(F.col(order).cast("timestamp")) if order == "timestamp" else F.col(order)
    keyed = df.withColumn("_k", key)
    bounds = keyed.approxQuantile("_k", [i / parts for i in range(1, parts)], 0.001) if parts > 1 else []
    part_no = F.lit(1)
    for b in bounds:
        part_no = part_no + F.when(F.col("_k") > F.lit(b), 1).otherwise(0)
    keyed = keyed.withColumn("_part", part_no)
    for i in range(1, parts + 1):
        keyed.where(F.col("_part") == i).drop("_k", "_part").write.mode("overwrite").parquet(
            f"{folder}/part-{i:04d}"
        )
        time.sleep(1.0)  # distinct modification times, one second apart
    return f"{folder}/part-*/*.parquet"


def untaken_parts(messages: DataFrame, taken: str, most: int, folder: str) -> Iterator[DataFrame]:
    """Messages of a topic that aren't in the folder ``taken`` yet, in order of time, at most ``most`` at once.

    The caller appends each part to ``taken``. Within a part, the messages of a
    partition keep their order. ``folder`` is a new folder for the order of all.
    """
    known = read_or_empty(messages.sparkSession, taken, messages.schema).select("partition", "offset")
    left = messages.select("timestamp", "partition", "offset").join(known, ["partition", "offset"], "left_anti")
    order = ranked(left.withColumn("one", F.lit(1)), [F.col(c) for c in ("timestamp", "partition", "offset")], "one", folder)
    new = messages.join(order.select("partition", "offset", "rank"), ["partition", "offset"])
    for start in range(0, order.count(), most):
        part = new.where(F.col("rank").between(start + 1, start + most)).select(messages.columns)
        yield part.repartition("partition").sortWithinPartitions("partition", "offset")
