"""Parsers for the broker topics; each works on a table or a stream.

Input is the output of :func:`logbrook.sources.broker.topic` (partition,
offset, timestamp, key, text). Every parser is a projection and filter, so
it keeps Spark's generated code and runs under any trigger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logbrook.functions.text import field, number, split_fields, tokens
from logbrook.functions.timefmt import from_epoch_millis, parse_compact_millis, parse_timestamp

WHOLE_NUMBER = r"^[+-]?[0-9]+$"

DEVICE_SCHEMA = T.StructType(
    [
        T.StructField("device", T.StringType()),
        T.StructField("deviceType", T.StringType()),
        T.StructField("signal", T.StringType()),
        T.StructField("time", T.StringType()),
    ]
)

ORDER_SCHEMA = T.StructType(
    [
        T.StructField("orderId", T.StringType()),
        T.StructField("userId", T.StringType()),
        T.StructField("orderTime", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("orderMoney", T.StringType()),
        T.StructField("orderStatus", T.StringType()),
    ]
)

USER_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("eventTime", T.StringType()),
        T.StructField("eventType", T.StringType()),
        T.StructField("userID", T.StringType()),
    ]
)


def is_json_object(text: Column) -> Column:
    """True for text that is one JSON object and nothing else.

    JSON functions stop after the first value. As an element of an array, the
    text has to leave exactly one element, and a second one when it is followed by 0.
    """

    def elements(end: str) -> Column:
        return F.size(F.from_json(F.concat(F.lit("["), text, F.lit(end)), "array<string>"))

    alone = F.json_object_keys(text).isNotNull() & (elements("]") == 1) & (elements(",0]") == 2)
    return F.coalesce(alone, F.lit(False))


def _search_fields(text: Column) -> Column:
    """The four comma fields of a search-log message (trailing commas dropped), else null."""
    f = split_fields(text, ",", drop_trailing_separators=True)
    return F.when(F.size(f) == 4, f)


def _call_fields(text: Column) -> Column:
    """The six comma fields of a station-log message with a whole-number time and duration, else null."""
    f = split_fields(text, ",")
    whole = [field(f, n).rlike(WHOLE_NUMBER) & field(f, n).try_cast("bigint").isNotNull() for n in (5, 6)]
    return F.when((F.size(f) == 6) & whole[0] & whole[1], f)


def _timed_line(text: Column) -> Column:
    """Time and words of a word-lines message, null without exactly these two fields or with another first one."""
    f = split_fields(text, ",", drop_trailing_separators=True)
    at = parse_timestamp(field(f, 1), "yyyy-MM-dd HH:mm:ss")
    return F.when((F.size(f) == 2) & at.isNotNull(), F.struct(at.alias("event_time"), field(f, 2).alias("words")))


def _identified(text: Column) -> Column:
    """The text if it is one JSON object with an orderId, else null."""
    known = F.from_json(text, "orderId string")["orderId"].isNotNull()
    return F.when(is_json_object(text) & known, text)


#: For each topic, what its parser reads of a message's text: null if the message is malformed.
CONTENT = {
    "search-log": _search_fields,
    "station-log": _call_fields,
    "word-lines": _timed_line,
    "device-signal": lambda text: F.when(is_json_object(text), text),
    "user-events": lambda text: F.when(is_json_object(text), text),
    "order-events": _identified,
}


def _well_formed(msgs: DataFrame, topic: str) -> DataFrame:
    """The topic's well-formed messages, with what was read of them in ``_f``."""
    return msgs.withColumn("_f", CONTENT[topic](F.col("text"))).where(F.col("_f").isNotNull())


def search_fields(msgs: DataFrame) -> DataFrame:
    """Search-log messages with exactly four comma fields (trailing commas dropped)."""
    return _well_formed(msgs, "search-log")


def search_records(msgs: DataFrame) -> DataFrame:
    """partition, offset, session_id, ip, search_time, keyword.

    search_time reads 17-digit yyyyMMddHHmmssSSS text as UTC; other text
    leaves it null and keeps the row.
    """
    f = search_fields(msgs)
    ts = parse_compact_millis(field(F.col("_f"), 3))
    return f.select(
        "partition", "offset",
        field(F.col("_f"), 1).alias("session_id"),
        field(F.col("_f"), 2).alias("ip"),
        ts.alias("search_time"),
        field(F.col("_f"), 4).alias("keyword"),
    )


def call_records(msgs: DataFrame) -> DataFrame:
    """Station call records: six fields, whole-number time (epoch ms) and duration.

    A time outside the years 1 to 9999 is null."""
    f = F.col("_f")
    return _well_formed(msgs, "station-log").select(
        "partition", "offset",
        field(f, 1).alias("station_id"),
        field(f, 2).alias("caller"),
        field(f, 3).alias("callee"),
        field(f, 4).alias("status"),
        from_epoch_millis(field(f, 5)).alias("call_time"),
        field(f, 6).try_cast("bigint").alias("duration_ms"),
    )


def successful_calls(msgs: DataFrame, status: str = "success") -> DataFrame:
    """Messages with six comma fields whose fourth is exactly ``status``, unchanged."""
    f = split_fields(F.col("text"), ",")
    return msgs.where((F.size(f) == 6) & (field(f, 4) == F.lit(status))).select(F.col("text").alias("value"))


def device_fields(msgs: DataFrame) -> DataFrame:
    """Top-level device JSON fields as text, by JSON path (numbers as written)."""
    ok = is_json_object(F.col("text"))
    return msgs.select(
        "partition", "offset",
        *[F.when(ok, F.get_json_object("text", f"$.{n}")).alias(n) for n in ("device", "deviceType", "signal", "time")],
    )


def device_readings(msgs: DataFrame) -> DataFrame:
    """deviceType, device, a numeric signal and the reading time (epoch ms,
    null when not a whole number); invalid JSON and non-numeric signals dropped."""
    j = F.from_json("_f", DEVICE_SCHEMA)
    return (
        _well_formed(msgs, "device-signal")
        .select(j.alias("j"))
        .select(F.col("j.device").alias("device"), F.col("j.deviceType").alias("deviceType"),
                number("j.signal").alias("signal"),
                F.when(F.col("j.time").rlike(WHOLE_NUMBER), from_epoch_millis("j.time")).alias("reading_time"))
        .where(F.col("signal").isNotNull())
    )


def money_text(c: Column) -> Column:
    """Amount as text with no trailing zeros but one decimal at least ('281.40' -> '281.4', 12 -> '12.0')."""
    d = c.try_cast("decimal(38,10)")
    plain = F.regexp_replace(F.regexp_replace(d.cast("string"), r"0+$", ""), r"\.$", ".0")
    return F.when(d.isNotNull(), F.when(F.instr(plain, ".") > 0, plain).otherwise(F.concat(plain, F.lit(".0"))))


def order_records(msgs: DataFrame) -> DataFrame:
    """Orders with an id, as text fields; money is a number or a numeric string."""
    j = F.from_json("_f", ORDER_SCHEMA)
    return (
        _well_formed(msgs, "order-events")
        .select("partition", "offset", "timestamp", j.alias("j"))
        .select("partition", "offset", "timestamp", "j.*")
        .withColumn("orderStatus", F.col("orderStatus").try_cast("int"))
    )


def user_events(msgs: DataFrame) -> DataFrame:
    """eventTime, eventType, userID from valid JSON objects."""
    j = F.from_json("_f", USER_EVENT_SCHEMA)
    return _well_formed(msgs, "user-events").select(j.alias("j")).select("j.*")


def timed_words(msgs: DataFrame) -> DataFrame:
    """event_time, word from 'yyyy-MM-dd HH:mm:ss,words' (trailing commas dropped)."""
    lines = _well_formed(msgs, "word-lines").select("_f.event_time", F.col("_f.words").alias("_words"))
    return lines.select("event_time", F.explode(tokens("_words")).alias("word"))
