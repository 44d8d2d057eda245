"""Message-broker records: Kafka sources and sinks, and topic dumps on files.

Records have Kafka's column layout: key and value as bytes, topic,
partition, offset, timestamp and timestampType. A production job reads the
broker with :func:`kafka_stream`; the same transformations run on a dump of
those records stored as Parquet (:func:`dump_stream`, :func:`read_dump`),
which is how the jobs are replayed and tested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from logbrook.functions.text import utf8
from logbrook.session import stream_path


def _normalise(df: DataFrame) -> DataFrame:
    # Dumps store broker time without a zone; the session is pinned to UTC,
    # so the cast keeps the wall-clock value and gives a watermark-able type.
    return df.withColumn("timestamp", F.col("timestamp").cast("timestamp"))


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """A topic dump as a table."""
    return _normalise(spark.read.parquet(path))


def dump_stream(spark: SparkSession, folder: str, glob: str | None = None,
                max_files_per_trigger: int | None = None, schema=None) -> DataFrame:
    """A folder of dump files as a stream; new files become new batches.

    ``glob`` selects dumps inside the folder by name, each a file or a folder
    of part files; ``max_files_per_trigger`` caps each batch, the file-source
    counterpart of Kafka's ``maxOffsetsPerTrigger``.
    """
    path = stream_path(spark, folder, glob) if glob else folder
    if schema is None:
        schema = spark.read.parquet(path).schema
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _normalise(r.parquet(path))


def kafka_stream(spark: SparkSession, servers: str, topics: str | list[str],
                 starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None,
                 options: dict | None = None) -> DataFrame:
    """Subscribe to topics with an optional cap on offsets per batch.

    Needs the Spark Kafka connector on the class path.
    """
    topics = topics if isinstance(topics, str) else ",".join(topics)
    r = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("subscribe", topics).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        r = r.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        r = r.option(k, v)
    return r.load()


def topic(records: DataFrame, name: str) -> DataFrame:
    """One topic's records with the value decoded as UTF-8 ``text``."""
    return records.where(F.col("topic") == F.lit(name)).select(
        "topic", "partition", "offset", "timestamp", "key", utf8("value").alias("text")
    )


def kafka_writer(stream: DataFrame, servers: str, topic_name: str) -> DataStreamWriter:
    """A stream writer publishing ``value`` (and ``key`` when present) to a topic."""
    cols = [c for c in ("key", "value") if c in stream.columns]
    return (stream.select(*[F.col(c).cast("string") for c in cols]).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic_name))
