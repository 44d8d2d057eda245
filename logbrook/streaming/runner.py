"""Starting, replaying and collecting streaming queries.

Sinks here are idempotent per batch: each batch writes a folder or
partition named by its batch id with overwrite, so a batch replayed after a
failure replaces its own output instead of duplicating it.
"""

from __future__ import annotations

import contextlib
import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType


@contextlib.contextmanager
def state_partitions(spark: SparkSession, n: int | None):
    """Shuffle partitions for a stateful query's first start.

    A stream keeps the number it started with in its checkpoint, so this
    only matters before the first batch; size it for the state, not the
    batch. It changes the stream's own session for the moment of the start;
    build streams in a child session
    (:func:`logbrook.streaming.jobs.stream_session`) to leave a shared
    session untouched.
    """
    if n is None:
        yield
        return
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def start(stream: DataFrame, checkpoint: str, output_mode: str = "append", *,
          name: str | None = None, foreach_batch: Callable[[DataFrame, int], None] | None = None,
          fmt: str | None = None, path: str | None = None, trigger: dict | None = None,
          partitions: int | None = None, options: dict | None = None) -> StreamingQuery:
    """Start a query with a stable checkpoint; ``trigger`` as for ``DataStreamWriter.trigger``."""
    w = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if foreach_batch is not None:
        w = w.foreachBatch(foreach_batch)
    elif fmt:
        w = w.format(fmt)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if trigger:
        w = w.trigger(**trigger)
    with state_partitions(stream.sparkSession, partitions):
        return w.start(path) if path else w.start()


def run_available(stream: DataFrame, checkpoint: str, output_mode: str = "append", **kw) -> StreamingQuery:
    """Process everything available now, in as many batches as the source caps allow, then stop."""
    q = start(stream, checkpoint, output_mode, trigger={"availableNow": True}, **kw)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def wait_for_batches(q: StreamingQuery, n: int) -> None:
    """Block until the query has completed ``n`` batches with input, or has ended."""
    while q.isActive and sum(p.get("numInputRows", 0) > 0 for p in q.recentProgress) < n:
        time.sleep(0.2)


def run_until_signal(spark: SparkSession, start_available: Callable[[], StreamingQuery], marker: str,
                     pause_s: float = 10.0) -> None:
    """Keep processing new input until the file ``marker`` exists (on any Hadoop file system).

    ``start_available`` starts the query with an available-now trigger and a
    fixed checkpoint. Stopping a running query cancels its batch, so the marker
    is only looked for when a run has ended and all its batches are committed.
    """
    path, fs = _fs(spark, marker)
    while not fs.exists(path):
        q = start_available()
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
        deadline = time.monotonic() + pause_s
        while time.monotonic() < deadline and not fs.exists(path):
            time.sleep(min(pause_s, 0.5))


def console_query(stream: DataFrame, output_mode: str = "update", rows: int = 20,
                  checkpoint: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Print the first ``rows`` rows of each batch's output (append, update or complete)."""
    w = stream.writeStream.outputMode(output_mode).format("console").option("numRows", rows).option(
        "truncate", "false")
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def memory_query(stream: DataFrame, name: str, output_mode: str = "append",
                 trigger: dict | None = None) -> StreamingQuery:
    """Keep the output in a driver-side table named ``name``; for tests and small demos only."""
    w = stream.writeStream.outputMode(output_mode).format("memory").queryName(name)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


# ---------------------------------------------------------------- per-batch sinks

def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    where, fs = _fs(spark, path)
    return fs.exists(where)


def committed_batches(spark: SparkSession, folder: str) -> list[int]:
    """Ids of the batches that have been written to ``folder`` in full."""
    path, fs = _fs(spark, folder)
    found = fs.listStatus(path) if fs.exists(path) else []
    names = [f.getPath().getName() for f in found if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(f.getPath(), "_SUCCESS"))]
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("batch_id="))


def snapshot_writer(folder: str) -> Callable[[DataFrame, int], None]:
    """Each batch writes a full snapshot to ``folder/batch_id=N`` (complete-mode tables).

    A snapshot is never overwritten in place, so readers always find a
    complete one (:func:`read_snapshot` takes the newest with a success
    marker); a replayed batch rewrites only its own version. Versions this
    writer wrote earlier are removed once a newer one is committed.
    """
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{folder}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(target)
        spark = batch.sparkSession
        for old in [w for w in written if w != target]:
            try:
                path, fs = _fs(spark, old)
            except AttributeError:  # no JVM gateway (e.g. Spark Connect): keep old versions
                break
            fs.delete(path, True)
            written.remove(old)
        if target not in written:
            written.append(target)

    return write


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The newest committed snapshot written by :func:`snapshot_writer`
    (committed = carrying the output committer's success marker)."""
    try:
        path, fs = _fs(spark, folder)
    except AttributeError:  # no JVM gateway (e.g. Spark Connect): pick the newest version with Spark
        every = spark.read.parquet(folder)
        newest = every.agg(F.max("batch_id")).first()[0]
        return every.where(F.col("batch_id") == newest).drop("batch_id")
    versions, committed = [], []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("batch_id="):
            n = int(name.split("=", 1)[1])
            versions.append(n)
            if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                committed.append(n)
    # Without success markers at all (a cluster may switch them off), the
    # newest version is taken; older versions are only removed after a newer
    # one is written, so it is complete unless its batch is still running.
    candidates = committed or versions
    if not candidates:
        raise FileNotFoundError(f"no snapshot under {folder}")
    best = max(candidates)
    return spark.read.parquet(f"{folder}/batch_id={best}")


def batch_partition_writer(folder: str, skip_empty: bool = True) -> Callable[[DataFrame, int], None]:
    """Each batch writes its rows to ``folder/batch_id=N`` (replaced on replay)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if skip_empty and batch.isEmpty():
            return
        batch.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    return write


def read_batches(spark: SparkSession, folder: str, schema: StructType | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """All rows written by :func:`batch_partition_writer`, with their batch_id.

    With the ``schema`` of a batch, a folder that no batch has written to yet has no rows.
    """
    r = spark.read.format(fmt).option("basePath", folder)
    if schema is None:
        return r.load(folder)
    every = StructType([f for f in schema.fields if f.name != "batch_id"] + [StructField("batch_id", IntegerType())])
    try:
        return r.schema(every).load(folder)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], every)


def read_or_empty(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The rows of a Parquet folder, none if nothing has been written to it yet."""
    return spark.read.schema(schema).parquet(folder) if exists(spark, folder) else spark.createDataFrame([], schema)


def latest_per_key(updates: DataFrame, keys: list[str], order: str = "batch_id") -> DataFrame:
    """The last emitted row of every key in an update log.

    An aggregate (``max_by``) rather than a window, so each task keeps one
    row per key before the shuffle however often a key was updated.
    """
    values = [c for c in updates.columns if c not in keys and c != order]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(order)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
