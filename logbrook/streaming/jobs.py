"""Streaming jobs over the broker topics and text streams.

Each ``*_job(spark, data_dir)`` replays the topic dump (or text table) found
in ``data_dir`` as a file stream, runs the streaming query to the end of the
available input, and returns the final result read back from the sink. Given
the same ``checkpoint`` and ``output`` folders again, a job goes on where it
stopped and handles only what is new; without them each run starts afresh in
the shared folder. In production the same transformations read
:func:`logbrook.sources.broker.kafka_stream` and keep running; only the source
and trigger change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logbrook.session import read_table, run_dir, stream_path
from logbrook.sources import broker
from logbrook.streaming import keyed_state, parsers, replay, runner, transforms
from logbrook.streaming.update_log import UpdateLog, latest_rows

DUMP = "broker_messages.parquet"


def stream_session(spark: SparkSession, state_partitions: int | None = None) -> SparkSession:
    """A child session for one streaming query: same cluster and settings,
    its own shuffle width. A stateful query keeps the width of its first start
    for its whole life: ``state_partitions``, or the session's shuffle partitions.

    Setting the width on the child leaves the caller's session untouched,
    so concurrent work in it is not affected.
    """
    child = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.sql.") and spark.conf.isModifiable(key):
            child.conf.set(key, value)
    if state_partitions:
        child.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    return child


def records_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    return broker.dump_stream(spark, data_dir, glob=DUMP, max_files_per_trigger=max_files)


def topic_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    return broker.topic(records_stream(spark, data_dir, max_files), name)


def topic_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return broker.topic(broker.read_dump(spark, f"{data_dir.rstrip('/')}/{DUMP}"), name)


def text_stream(spark: SparkSession, folder: str, glob: str | None = "text_lines.parquet",
                max_files: int | None = None) -> DataFrame:
    """Lines (``value``) of Parquet text tables, each a file or a folder of part files, arriving in a folder."""
    r = spark.readStream.schema("value string")
    if max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    return r.parquet(stream_path(spark, folder, glob) if glob else folder)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP text socket (for demonstrations; it offers no replay)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def people_stream(spark: SparkSession, folder: str, sep: str = ";") -> DataFrame:
    """Delimited people files (name, age, hobby) arriving in a folder."""
    schema = T.StructType([
        T.StructField("name", T.StringType()), T.StructField("age", T.IntegerType()),
        T.StructField("hobby", T.StringType()),
    ])
    return (spark.readStream.schema(schema)
            .options(sep=sep, ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
            .csv(folder))


def _folders(spark: SparkSession, name: str, checkpoint: str | None, output: str | None) -> tuple[str, str]:
    """The folders a query resumes from, or new ones for this run."""
    if bool(checkpoint) != bool(output):
        raise ValueError("give both checkpoint and output, or neither")
    base = run_dir(spark, name)
    return (checkpoint, output) if checkpoint else (base + "/checkpoint", base + "/out")


def _run_snapshot(spark: SparkSession, stream: DataFrame, folders: tuple[str, str]) -> DataFrame:
    checkpoint, output = folders
    runner.run_available(stream, checkpoint, "complete", foreach_batch=runner.snapshot_writer(output))
    return runner.read_snapshot(spark, output)


def _run_updates(spark: SparkSession, stream: DataFrame, folders: tuple[str, str], keys: list[str]) -> DataFrame:
    checkpoint, output = folders
    log = UpdateLog(output, stream.schema, latest_rows(keys))
    runner.run_available(stream, checkpoint, "update", foreach_batch=log.write)
    return log.read(spark)


def _run_append(spark: SparkSession, stream: DataFrame, folders: tuple[str, str]) -> DataFrame:
    checkpoint, output = folders
    runner.run_available(stream, checkpoint, "append", fmt="parquet", path=output)
    return spark.read.schema(stream.schema).parquet(output)


# ---------------------------------------------------------------- topic parsing (tables)

def search_stream_parse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed search records with a real timestamp from the search-log topic."""
    return parsers.search_records(topic_table(spark, data_dir, "search-log"))


def call_log_parse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed call records from the station-log topic."""
    return parsers.call_records(topic_table(spark, data_dir, "station-log"))


def device_json_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device JSON fields as text by JSON path."""
    return parsers.device_fields(topic_table(spark, data_dir, "device-signal"))


# ---------------------------------------------------------------- keyword totals

def keyword_totals_job(spark: SparkSession, data_dir: str,
                       checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """Complete mode: every keyword's total after each batch."""
    ss = stream_session(spark)
    totals = transforms.keyword_totals(topic_stream(ss, data_dir, "search-log"))
    return _run_snapshot(spark, totals, _folders(spark, "stream_keyword_totals", checkpoint, output))


def keyword_updates_job(spark: SparkSession, data_dir: str, idle_ms: int | None = None,
                        checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """Update mode: each batch emits only keywords seen in it; result is the last total per keyword.

    With ``idle_ms``, a keyword not seen for so long is forgotten and starts again from 0.
    """
    ss = stream_session(spark)
    if idle_ms:  # such a state asks for empty batches without end; it can wait for the next message
        ss.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    search = topic_stream(ss, data_dir, "search-log")
    totals = keyed_state.expiring_keyword_totals(search, idle_ms) if idle_ms else transforms.keyword_totals(search)
    return _run_updates(spark, totals, _folders(spark, "stream_keyword_updates", checkpoint, output), ["keyword"])


def keyword_region_totals_job(spark: SparkSession, data_dir: str,
                              checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """Complete mode: searches per (province, keyword) after each batch."""
    ss = stream_session(spark)
    ranges = read_table(ss, data_dir, "ip_ranges")
    totals = transforms.keyword_region_totals(topic_stream(ss, data_dir, "search-log"), ranges)
    return _run_snapshot(spark, totals, _folders(spark, "stream_keyword_region_totals", checkpoint, output))


def checkpoint_resume_job(spark: SparkSession, data_dir: str, interval: str = "5 seconds", name: str = "keyword_totals",
                          checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """Keyword totals as a named query with a fixed trigger, stopped after its
    first batch and restarted from the same checkpoint.

    With ``checkpoint`` and ``output``, the query follows the table itself, one
    file a batch, and a later call goes on where this one stopped. Without them,
    the topic is first split in two, so that the stop falls between two batches.
    """
    ss = stream_session(spark)
    folders = _folders(spark, "stream_checkpoint_resume", checkpoint, output)
    if checkpoint:
        source = (data_dir, DUMP)
    else:
        messages = broker.read_dump(spark, f"{data_dir.rstrip('/')}/{DUMP}").where(F.col("topic") == "search-log")
        source = (replay.split_dump(messages, folders[1] + "-input", 2), None)
    checkpoint, out = folders

    def query():
        s = broker.topic(broker.dump_stream(ss, *source, max_files_per_trigger=1), "search-log")
        return runner.start(transforms.keyword_totals(s), checkpoint, "complete", name=name,
                            foreach_batch=runner.snapshot_writer(out), trigger={"processingTime": interval})

    if not runner.committed_batches(spark, out):
        q = query()
        runner.wait_for_batches(q, 1)
        q.stop()
    q = query()
    q.processAllAvailable()
    q.stop()
    return runner.read_snapshot(spark, out)


# ---------------------------------------------------------------- other topics

def deduplicate_job(spark: SparkSession, data_dir: str,
                    checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """Complete mode: one count per distinct (userID, eventType) of the user-events topic."""
    ss = stream_session(spark)
    events = parsers.user_events(topic_stream(ss, data_dir, "user-events"))
    counts = transforms.first_events_count(events)
    return _run_snapshot(spark, counts, _folders(spark, "stream_deduplicate", checkpoint, output))


def device_stats_job(spark: SparkSession, data_dir: str, threshold: float = 30,
                     checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """Complete mode: readings above the threshold and their mean signal per device type."""
    ss = stream_session(spark)
    readings = parsers.device_readings(topic_stream(ss, data_dir, "device-signal"))
    stats = transforms.device_stats(readings, threshold)
    return _run_snapshot(spark, stats, _folders(spark, "stream_device_stats", checkpoint, output))


def device_minute_stats_job(spark: SparkSession, data_dir: str, watermark: str = "1 day",
                            checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """Per-minute signal statistics per device type, by reading time; the last update of each.

    A minute is closed, and leaves the state, once readings are ``watermark`` past it.
    """
    ss = stream_session(spark)
    readings = parsers.device_readings(topic_stream(ss, data_dir, "device-signal"))
    stats = transforms.device_minute_stats(readings.withWatermark("reading_time", watermark))
    return _run_updates(spark, stats, _folders(spark, "stream_device_minute_stats", checkpoint, output),
                        ["window_start", "window_end", "deviceType"])


def device_stats_sql_job(spark: SparkSession, data_dir: str, threshold: float = 30,
                         checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """The device statistics as SQL text over a view registered on the stream."""
    ss = stream_session(spark)
    readings = parsers.device_readings(topic_stream(ss, data_dir, "device-signal"))
    stats = transforms.device_stats_sql(ss, readings, "device_readings", threshold)
    return _run_snapshot(spark, stats, _folders(spark, "stream_device_stats_sql", checkpoint, output))


def station_call_stats_job(spark: SparkSession, data_dir: str, watermark: str = "1 day",
                           checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """Hourly call outcomes and successful talk time per station; the last update of each.

    An hour is closed, and leaves the state, once calls are ``watermark`` past it.
    """
    ss = stream_session(spark)
    calls = parsers.call_records(topic_stream(ss, data_dir, "station-log"))
    stats = transforms.station_call_stats(calls.withWatermark("call_time", watermark))
    return _run_updates(spark, stats, _folders(spark, "stream_station_call_stats", checkpoint, output),
                        ["window_start", "window_end", "station_id"])


def call_filter_job(spark: SparkSession, data_dir: str,
                    checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """Successful calls forwarded unchanged to an output topic (a dump folder here)."""
    kept = parsers.successful_calls(topic_stream(spark, data_dir, "station-log"))
    return _run_append(spark, kept, _folders(spark, "stream_call_filter", checkpoint, output))


def start_call_filter_continuous(stream: DataFrame, checkpoint: str, servers: str | None = None,
                                 topic_name: str | None = None, epoch: str = "1 second"):
    """The call filter under a continuous trigger with ``epoch`` checkpoints.

    Continuous processing needs a continuous source (Kafka or rate) and a
    Kafka, memory or foreach sink; the plan is a projection and filter
    only, which is what that mode accepts.
    """
    kept = parsers.successful_calls(stream)
    if servers:
        w = broker.kafka_writer(kept, servers, topic_name)
    else:
        w = kept.writeStream.format("memory").queryName(topic_name or "successful_calls")
    return w.option("checkpointLocation", checkpoint).trigger(continuous=epoch).start()


def call_filter_continuous_job(spark: SparkSession, data_dir: str,
                               checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """The continuous call filter's plan replayed over the topic dump.

    File dumps have no continuous mode, so the replay runs the same
    map-only plan to the end of the dump; :func:`start_call_filter_continuous`
    runs it against a live broker.
    """
    kept = parsers.successful_calls(topic_stream(spark, data_dir, "station-log"))
    return _run_append(spark, kept, _folders(spark, "stream_call_filter_continuous", checkpoint, output))


def search_etl_job(spark: SparkSession, data_dir: str, checkpoint: str | None = None,
                   output: str | None = None) -> DataFrame:
    """Search-log lines with ',province,city', one text folder per non-empty batch."""
    ranges = read_table(spark, data_dir, "ip_ranges")
    lines = transforms.search_etl_lines(topic_stream(spark, data_dir, "search-log"), ranges)
    checkpoint, output = _folders(spark, "stream_search_etl", checkpoint, output)

    def write(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            batch.write.mode("overwrite").text(f"{output}/batch_id={batch_id}")

    runner.run_available(lines, checkpoint, "append", foreach_batch=write)
    return runner.read_batches(spark, output, lines.schema, fmt="text").select("value")


def start_order_etl(records: DataFrame, ranges: DataFrame, checkpoint: str, *, servers: str | None = None,
                    topic_name: str = "orders-etl", folder: str | None = None,
                    trigger: dict | None = None):
    """Start the order ETL on a record stream (Kafka or a dump folder).

    Output goes to a Kafka topic (``servers``) or, without one, is appended
    to ``folder`` in the same key/value layout. The checkpoint records the
    offsets of each batch, so a restart resumes after the last committed
    batch; within a topic partition messages keep their order. For a graceful
    stop, run it under :func:`logbrook.streaming.runner.run_until_signal`.
    """
    out = transforms.open_orders_json(parsers.order_records(broker.topic(records, "order-events")), ranges)
    if servers:
        w = broker.kafka_writer(out, servers, topic_name).option("checkpointLocation", checkpoint)
        if trigger:
            w = w.trigger(**trigger)
        return w.start()
    return runner.start(out, checkpoint, "append", fmt="parquet", path=folder, trigger=trigger)


def order_etl_job(spark: SparkSession, data_dir: str, max_messages: int = 1_000_000, stop_signal: str | None = None,
                  checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """Open orders with region, as key and JSON value, appended to an output topic folder.

    The topic is handled in the order of its timestamps, at most ``max_messages``
    a batch (the dump counterpart of Kafka's ``maxOffsetsPerTrigger``). If the
    file ``stop_signal`` exists, the job ends after the current batch; called
    again with the same folders, it goes on with the next one.
    """
    checkpoint, output = _folders(spark, "stream_order_etl", checkpoint, output)
    ranges = read_table(spark, data_dir, "ip_ranges")
    messages = broker.read_dump(spark, f"{data_dir.rstrip('/')}/{DUMP}").where(F.col("topic") == "order-events")
    taken = output + "-input"

    def etl(records: DataFrame) -> DataFrame:
        return transforms.open_orders_json(parsers.order_records(broker.topic(records, "order-events")), ranges)

    for part in replay.untaken_parts(messages, taken, max_messages, run_dir(spark, "order_parts")):
        if stop_signal and runner.exists(spark, stop_signal):
            break
        part.write.mode("append").parquet(taken)
        new = etl(broker.dump_stream(spark, taken, schema=messages.schema))
        runner.run_available(new, checkpoint, "append", fmt="parquet", path=output)
    return runner.read_or_empty(spark, output, etl(messages).schema).select("key", "value")


def overdue_orders_job(spark: SparkSession, data_dir: str, limit_s: int = 1800,
                       checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """Orders that stay open for more than half an hour, each reported once, when its time is up."""
    orders = parsers.order_records(topic_stream(stream_session(spark), data_dir, "order-events"))
    checkpoint, output = _folders(spark, "stream_overdue_orders", checkpoint, output)
    runner.run_available(keyed_state.order_times(orders), checkpoint, "complete", foreach_batch=keyed_state.overdue_writer(output, limit_s))
    return runner.read_batches(spark, output, keyed_state.OVERDUE).drop("batch_id")


STORE_FIELDS = ["orderId", "userId", "orderTime", "ip", "orderMoney", "orderStatus", "province", "city"]


def store_documents(batch: DataFrame) -> DataFrame:
    """Decode ETL output into eight text fields; blank values and rows without id are skipped."""
    schema = T.StructType([T.StructField(f, T.StringType()) for f in STORE_FIELDS])
    return (
        batch.where(F.col("value").isNotNull() & F.col("value").rlike(r"\S"))
        .select("timestamp", "partition", "offset", F.from_json("value", schema).alias("d"))
        .select("timestamp", "partition", "offset", "d.*")
        .where(F.col("orderId").isNotNull())
    )


def order_store_job(spark: SparkSession, data_dir: str, checkpoint: str | None = None,
                    output: str | None = None) -> DataFrame:
    """Index enriched open orders by orderId; the newest message per id wins."""
    checkpoint, output = _folders(spark, "stream_order_store", checkpoint, output)
    ranges = read_table(spark, data_dir, "ip_ranges")
    etl = transforms.open_orders_json(parsers.order_records(topic_stream(spark, data_dir, "order-events")), ranges)
    runner.run_available(etl, checkpoint + "/etl", "append", fmt="parquet", path=output + "/etl")

    etl_stream = spark.readStream.schema(etl.schema).parquet(output + "/etl")
    docs = store_documents(etl_stream)

    log = UpdateLog(output + "/store", docs.schema, latest_documents)
    runner.run_available(docs, checkpoint + "/store", "append", foreach_batch=lambda b, i: log.write(latest_documents(b), i))
    return log.read(spark).select(*STORE_FIELDS)


def document_store_writer(target: str, id_col: str = "orderId", fmt: str = "es",
                          options: dict | None = None):
    """A per-batch action upserting the batch's newest document per id into a
    document store through its Spark connector (``fmt``, e.g. Elasticsearch's
    ``es`` with the id as the document id), for use with ``foreachBatch``."""
    opts = {"es.mapping.id": id_col, "es.write.operation": "upsert", **(options or {})}

    def write(batch: DataFrame, batch_id: int) -> None:
        latest_documents(batch).write.format(fmt).options(**opts).mode("append").save(target)

    return write


def latest_documents(docs: DataFrame) -> DataFrame:
    """One document per orderId: the one with the greatest (timestamp, partition, offset)."""
    order = F.struct("timestamp", "partition", "offset")
    cols = [c for c in docs.columns if c not in ("orderId", "batch_id")]
    latest = docs.groupBy("orderId").agg(F.max_by(F.struct(*cols), order).alias("d"))
    return latest.select("orderId", "d.*")


def order_totals_job(spark: SparkSession, data_dir: str,
                     checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """Complete mode: new-order count and money overall, per province and per city."""
    ss = stream_session(spark)
    ranges = read_table(ss, data_dir, "ip_ranges")
    orders = parsers.order_records(topic_stream(ss, data_dir, "order-events"))
    totals = transforms.order_totals_by_region(orders, ranges)
    return _run_snapshot(spark, totals, _folders(spark, "stream_order_totals", checkpoint, output))


def offset_ranges_job(spark: SparkSession, data_dir: str, max_files: int | None = None,
                      checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """Each batch's offset range per topic partition, printed and kept; combined at the end."""
    checkpoint, output = _folders(spark, "stream_offset_ranges", checkpoint, output)
    write_batch = runner.batch_partition_writer(output)
    # Named before the per-batch action, the columns are all that is read of the messages.
    records = records_stream(spark, data_dir, max_files).select("topic", "partition", "offset")
    schema = transforms.offset_ranges(records).schema

    def report(batch: DataFrame, batch_id: int) -> None:
        ranges = transforms.offset_ranges(batch)
        write_batch(ranges, batch_id)
        # One row per topic partition: small enough to print.
        for r in runner.read_batches(spark, f"{output}/batch_id={batch_id}", schema).collect():
            print(f"batch {batch_id} {r.topic}/{r.partition}: [{r.from_offset}, {r.until_offset}) {r.messages}")

    runner.run_available(records, checkpoint, "append", foreach_batch=report)
    per_batch = runner.read_batches(spark, output, schema)
    return per_batch.groupBy("topic", "partition").agg(
        F.min("from_offset").alias("from_offset"), F.max("until_offset").alias("until_offset"),
        F.sum("messages").alias("messages"),
    )


def topic_union_job(spark: SparkSession, data_dir: str,
                    checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """The search-log and station-log streams merged, duplicates kept."""
    a = topic_stream(spark, data_dir, "search-log").select("topic", F.col("text").alias("value"))
    b = topic_stream(spark, data_dir, "station-log").select("topic", F.col("text").alias("value"))
    return _run_append(spark, a.unionByName(b), _folders(spark, "stream_topic_union", checkpoint, output))


# ---------------------------------------------------------------- timed words

def sliding_window_job(spark: SparkSession, data_dir: str, size: str = "10 seconds",
                       slide: str = "5 seconds",
                       checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """Complete mode: word counts per sliding event-time window, no watermark."""
    ss = stream_session(spark)
    words = parsers.timed_words(topic_stream(ss, data_dir, "word-lines"))
    counts = transforms.window_word_counts(words, size, slide)
    out = _run_snapshot(spark, counts, _folders(spark, "stream_sliding_window", checkpoint, output))
    return out.orderBy("window_start", "word")


def sliding_window_watermark_job(spark: SparkSession, data_dir: str, size: str = "10 seconds",
                                 slide: str = "5 seconds", watermark: str = "10 minutes",
                                 checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """Window counts that drop lines older than the watermark; last update per window and word."""
    ss = stream_session(spark)
    words = parsers.timed_words(topic_stream(ss, data_dir, "word-lines"))
    counts = transforms.window_word_counts(words, size, slide, watermark)
    return _run_updates(spark, counts, _folders(spark, "stream_sliding_window_watermark", checkpoint, output),
                        ["window_start", "window_end", "word"])


# ---------------------------------------------------------------- text streams

def word_count_stream_job(spark: SparkSession, data_dir: str,
                          checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """Update mode: running word counts; the last total per word."""
    ss = stream_session(spark)
    counts = transforms.running_word_count(text_stream(ss, data_dir))
    return _run_updates(spark, counts, _folders(spark, "stream_word_count", checkpoint, output), ["word"])


def batch_word_count_job(spark: SparkSession, data_dir: str, checkpoint: str | None = None,
                         output: str | None = None) -> DataFrame:
    """Counts within each micro-batch only: batch_id, word, count."""
    from logbrook.plans.text import word_count

    checkpoint, output = _folders(spark, "stream_batch_word_count", checkpoint, output)
    write_batch = runner.batch_partition_writer(output)
    lines = text_stream(spark, data_dir)
    runner.run_available(lines, checkpoint, "append", foreach_batch=lambda b, i: write_batch(word_count(b), i))
    return runner.read_batches(spark, output, word_count(lines).schema).select("batch_id", "word", "count")


def socket_word_count_job(spark: SparkSession, data_dir: str, rows: int = 20,
                          checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """Running word counts printed after each batch.

    The line source is a socket in production (:func:`socket_lines`); here
    the text table is replayed as the line stream.
    """
    ss = stream_session(spark)
    checkpoint, output = _folders(spark, "stream_socket_word_count", checkpoint, output)
    counts = transforms.running_word_count(text_stream(ss, data_dir))
    snapshot = runner.snapshot_writer(output)

    def show(batch: DataFrame, batch_id: int) -> None:
        snapshot(batch, batch_id)
        runner.read_snapshot(spark, output).orderBy(F.desc("count"), "word").show(rows, truncate=False)

    runner.run_available(counts, checkpoint, "complete", foreach_batch=show)
    return runner.read_snapshot(spark, output)


def word_count_upsert_job(spark: SparkSession, data_dir: str, url: str | None = None,
                          table: str = "word_counts", checkpoint: str | None = None) -> DataFrame:
    """Changed words' absolute totals upserted into a database table after each batch."""
    from logbrook.sources.jdbc import local_database, upsert
    from logbrook.sources.jdbc import read_table as read_jdbc

    ss = stream_session(spark)
    base = run_dir(spark, "stream_word_count_upsert")
    url = url or local_database(spark, base)
    counts = transforms.running_word_count(text_stream(ss, data_dir))
    runner.run_available(counts, checkpoint or base + "/checkpoint", "update",
                         foreach_batch=lambda b, i: upsert(b, url, table, ["word"]))
    return read_jdbc(spark, url, table).select(F.col("word").cast("string"), F.col("count").cast("bigint"))


def word_count_overwrite_job(spark: SparkSession, data_dir: str, url: str | None = None,
                             table: str = "word_counts", checkpoint: str | None = None) -> DataFrame:
    """Each non-empty batch's changed words overwrite a database table.

    In update mode the table then holds only the last batch's changed
    words; complete mode would give a full snapshot instead.
    """
    from logbrook.sources.jdbc import local_database, write_table
    from logbrook.sources.jdbc import read_table as read_jdbc

    ss = stream_session(spark)
    base = run_dir(spark, "stream_word_count_overwrite")
    url = url or local_database(spark, base)
    counts = transforms.running_word_count(text_stream(ss, data_dir))

    def write(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            write_table(batch, url, table, mode="overwrite")

    runner.run_available(counts, checkpoint or base + "/checkpoint", "update", foreach_batch=write)
    return read_jdbc(spark, url, table).select(F.col("word").cast("string"), F.col("count").cast("bigint"))


def hobby_ranking_stream(spark: SparkSession, folder: str, max_age: int = 25,
                         checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    """Hobby ranking over ';'-separated people files arriving in ``folder``."""
    ss = stream_session(spark)
    ranking = transforms.hobby_ranking(people_stream(ss, folder), max_age)
    out = _run_snapshot(spark, ranking, _folders(spark, "hobby_ranking", checkpoint, output))
    return out.orderBy(F.desc("count"), "hobby")
