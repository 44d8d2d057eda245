"""Stream transformations; each is DataFrame -> DataFrame and also runs on tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbrook.functions.mathx import mean_half_up
from logbrook.functions.text import tokens
from logbrook.operators.geo import attach_region
from logbrook.streaming import parsers


def keyword_totals(search: DataFrame) -> DataFrame:
    """keyword, total over kept search-log messages (keyword = field 4 as written)."""
    kw = F.try_element_at(F.col("_f"), F.lit(4))
    return parsers.search_fields(search).groupBy(kw.alias("keyword")).agg(F.count(F.lit(1)).alias("total"))


def keyword_region_totals(search: DataFrame, ranges: DataFrame) -> DataFrame:
    """province, keyword, total: running searches per keyword and province.

    The address is resolved with the broadcast range lookup before the
    aggregation, so the stream is shuffled once, already reduced per task.
    """
    f = parsers.search_fields(search).select(
        F.try_element_at("_f", F.lit(2)).alias("ip"), F.try_element_at("_f", F.lit(4)).alias("keyword")
    )
    return (attach_region(f, ranges, "ip", ("province",))
            .groupBy("province", "keyword").agg(F.count(F.lit(1)).alias("total")))


def station_call_stats(calls: DataFrame, size: str = "1 hour") -> DataFrame:
    """Per station and event-time window: calls, successful calls, other
    outcomes and the total duration of successful calls (status compared
    case-insensitively)."""
    ok = F.lower("status") == "success"
    return (
        calls.groupBy(F.window("call_time", size).alias("w"), "station_id")
        .agg(F.count(F.lit(1)).alias("calls"), F.count_if(ok).alias("successful"),
             F.count_if(~ok).alias("unsuccessful"),
             F.coalesce(F.sum(F.when(ok, F.col("duration_ms"))), F.lit(0)).alias("success_duration_ms"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "station_id",
                "calls", "successful", "unsuccessful", "success_duration_ms")
    )


def running_word_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """word, count over all lines seen so far."""
    words = lines.select(F.explode(tokens(col)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def window_word_counts(words: DataFrame, size: str = "10 seconds", slide: str = "5 seconds",
                       watermark: str | None = None) -> DataFrame:
    """Words per event-time window [start, start + size), windows every ``slide``.

    Without ``watermark`` late lines always count and state is kept; with it,
    lines older than the watermark are dropped and old windows are retired.
    """
    if watermark:
        words = words.withWatermark("event_time", watermark)
    return (
        words.groupBy(F.window("event_time", size, slide).alias("w"), "word")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count")
    )


def first_events(events: DataFrame, keys=("userID", "eventType"), watermark: tuple[str, str] | None = None) -> DataFrame:
    """The first event of every key, whole rows kept.

    State holds every key seen (no expiry) unless ``watermark`` = (column,
    delay) is given, which retires keys older than the watermark. Every row
    is shuffled by key before the state lookup, so use it when the rows
    themselves are needed downstream.
    """
    if watermark:
        events = events.withWatermark(*watermark)
        return events.dropDuplicatesWithinWatermark(list(keys))
    return events.dropDuplicates(list(keys))


def first_events_count(events: DataFrame, keys=("userID", "eventType")) -> DataFrame:
    """Keep the first event per key, then count per key, so every count is 1.

    Only the keys reach the output, so the deduplication is written as an
    aggregate over the keys: its state holds each key once (no expiry, like
    the deduplication state) and each task combines its rows before the
    shuffle, so a key carrying a third of the stream costs one row per task
    instead of moving all its events.
    """
    return events.groupBy(*keys).agg(F.least(F.count(F.lit(1)), F.lit(1)).cast("bigint").alias("count"))


def device_stats(readings: DataFrame, threshold: float = 30) -> DataFrame:
    """Per deviceType: readings with signal > threshold and their mean (2 decimals, half-up)."""
    return (
        readings.where(F.col("signal") > F.lit(threshold))
        .groupBy("deviceType")
        .agg(F.count(F.lit(1)).alias("count_device"), mean_half_up("signal").alias("avg_signal"))
    )


def device_minute_stats(readings: DataFrame, size: str = "1 minute") -> DataFrame:
    """Per deviceType and event-time window: readings, mean signal (2
    decimals, half-up) and largest signal; readings without a time are left out."""
    return (
        readings.where(F.col("reading_time").isNotNull())
        .groupBy(F.window("reading_time", size).alias("w"), "deviceType")
        .agg(F.count(F.lit(1)).alias("readings"), mean_half_up("signal").alias("avg_signal"),
             F.max("signal").alias("max_signal"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "deviceType",
                "readings", "avg_signal", "max_signal")
    )


DEVICE_STATS_SQL_TEXT = """
SELECT deviceType, count(*) AS count_device,
       coalesce(
           CASE WHEN count(TRY_CAST(signal AS DECIMAL(30, 8))) = count(signal)
                THEN CAST(round(try_avg(TRY_CAST(signal AS DECIMAL(30, 8))), 2) AS DOUBLE) END,
           round(avg(signal), 2)) AS avg_signal
FROM {view} WHERE signal > {threshold} GROUP BY deviceType
"""


def device_stats_sql(spark: SparkSession, readings: DataFrame, view: str = "device_readings",
                     threshold: float = 30) -> DataFrame:
    """The device statistics as SQL text over a view registered on the stream."""
    readings.createOrReplaceTempView(view)
    return spark.sql(DEVICE_STATS_SQL_TEXT.format(view=view, threshold=float(threshold)))


def search_etl_lines(search: DataFrame, ranges: DataFrame) -> DataFrame:
    """'session,ip,time,keyword,province,city' lines for kept search-log messages."""
    f = parsers.search_fields(search).select(F.col("_f"), F.try_element_at("_f", F.lit(2)).alias("ip"))
    enriched = attach_region(f, ranges, "ip")
    return enriched.select(
        F.concat_ws(",", F.array_join("_f", ","), "province", "city").alias("value")
    )


def open_orders_json(orders: DataFrame, ranges: DataFrame) -> DataFrame:
    """key = orderId, value = order JSON with province and city; open orders only.

    orderMoney leaves as a JSON string such as "281.4"; orderStatus as the
    number 0; null fields are left out.
    """
    kept = orders.where(F.col("orderId").isNotNull() & (F.col("orderStatus") == 0))
    enriched = attach_region(kept, ranges, "ip")
    body = F.struct(
        "orderId", "userId", "orderTime", "ip",
        parsers.money_text(F.col("orderMoney")).alias("orderMoney"),
        F.col("orderStatus").alias("orderStatus"),
        "province", "city",
    )
    return enriched.select(F.col("orderId").alias("key"), F.to_json(body).alias("value"),
                           "partition", "offset", "timestamp")


def order_totals_by_region(orders: DataFrame, ranges: DataFrame) -> DataFrame:
    """Running count and money of new orders: overall, per province and per (province, city).

    An order counts once, when it first appears open (status 0): later
    status changes and redelivered copies are dropped by orderId. Each order
    is then expanded to its three scopes before one aggregation, so all
    levels share one state store and one shuffle.
    """
    kept = (orders.where(F.col("orderId").isNotNull() & (F.col("orderStatus") == 0))
            .dropDuplicates(["orderId"]))
    enriched = attach_region(kept, ranges, "ip").withColumn(
        "_money", F.col("orderMoney").try_cast("decimal(38,2)")
    )
    scoped = enriched.select(
        "_money",
        F.explode(
            F.array(
                F.struct(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("province"),
                         F.lit(None).cast("string").alias("city")),
                F.struct(F.lit("province").alias("scope"), F.col("province"), F.lit(None).cast("string").alias("city")),
                F.struct(F.lit("city").alias("scope"), F.col("province"), F.col("city")),
            )
        ).alias("s"),
    ).select("s.*", "_money")
    return scoped.groupBy("scope", "province", "city").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("_money").alias("total_money")
    )


def rate_stream(spark: SparkSession, rows_per_second: int = 10, partitions: int = 2) -> DataFrame:
    """Spark's built-in generator: (timestamp, value) rows at a fixed rate."""
    return (spark.readStream.format("rate").option("rowsPerSecond", rows_per_second)
            .option("numPartitions", partitions).load())


def offset_ranges(records: DataFrame) -> DataFrame:
    """Per topic partition: smallest offset, largest + 1 (exclusive) and count."""
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("messages"),
    )


def hobby_ranking(people: DataFrame, max_age: int = 25) -> DataFrame:
    """Hobbies of people younger than ``max_age``, most common first."""
    return (
        people.where(F.col("age") < max_age)
        .groupBy("hobby")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), "hobby")
    )
