"""Session settings and shared-folder helpers.

Jobs that must materialise data (stream checkpoints, sink folders, lineage
cuts) write under the folder the cluster names in ``spark.checkpoint.dir``.
That folder is read from the session and is never invented here, so on a
cluster every executor sees the same shared storage.
"""

from __future__ import annotations

import contextlib
import datetime as _dt
import uuid

from pyspark.sql import SparkSession

# Settings a job on this library expects; a cluster's own defaults may add
# to them. AQE coalesces small shuffles and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def is_local(spark: SparkSession) -> bool:
    """Whether the application runs on a single machine."""
    sc = getattr(spark, "sparkContext", None)
    return sc is not None and sc.master.startswith("local")


_LOCAL_DIRS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode application without the setting (a single machine, as in
    tests) gets one fresh temporary folder for its lifetime; on a cluster the
    setting is required, since only the cluster knows which storage every
    executor can reach.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base and is_local(spark):
        import tempfile

        sc = spark.sparkContext
        base = _LOCAL_DIRS.get(sc.applicationId)
        if base is None:
            base = _LOCAL_DIRS[sc.applicationId] = tempfile.mkdtemp(prefix="logbrook-")
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage every executor can reach"
        )
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a named job under the shared folder."""
    return f"{shared_dir(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write to the shared folder."""
    sc = getattr(spark, "sparkContext", None)
    if sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark) + "/rdd")


@contextlib.contextmanager
def session_conf(spark: SparkSession, key: str, value: str):
    """Set a session setting for the duration of a block, then restore it."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def yesterday() -> str:
    """The day before today (UTC) as yyyy-MM-dd, the default report day."""
    return (_dt.datetime.now(_dt.timezone.utc).date() - _dt.timedelta(days=1)).isoformat()


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(spark: SparkSession, folder: str, name: str) -> str:
    """What a file stream reads to follow a table of a folder, or those that match a pattern.

    A table stored as a folder of part files is read as that folder, so that
    its partition columns and committed files are known. A file stream can't
    start from a single file, so that one is named by a pattern.
    """
    path = f"{folder.rstrip('/')}/{name}"
    try:
        where = spark._jvm.org.apache.hadoop.fs.Path(path)
        if where.getFileSystem(spark._jsc.hadoopConfiguration()).isDirectory(where):
            return path
    except AttributeError:  # no JVM gateway (e.g. Spark Connect): the pattern matches folders too
        pass
    return f"{folder.rstrip('/')}/{{{name}}}"


def read_table(spark: SparkSession, data_dir: str, name: str):
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))
