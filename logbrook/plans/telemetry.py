"""Station calls and device signals over the whole topic: peak load and alarms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbrook.operators.ordered import running_total
from logbrook.streaming.jobs import topic_table
from logbrook.streaming.parsers import call_records, device_readings

HOUR_MS = 3_600_000


def peak_calls(calls: DataFrame, width_ms: int = HOUR_MS) -> DataFrame:
    """Largest number of simultaneous calls per station and when it was first reached.

    ``calls`` are call records. Successful calls of some length count, each
    once however often it was delivered. A call occupies its station from its
    start until just before its end.
    """
    start = F.unix_millis("call_time").alias("start")
    distinct = (
        calls.where("status = 'success' AND duration_ms > 0 AND call_time IS NOT NULL")
        .select("station_id", "caller", "callee", start, "duration_ms")
        .distinct()
    )
    # A length past all times is a call without an end.
    ends = F.try_add("start", "duration_ms")
    changes = F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(ends.alias("at"), F.lit(-1).alias("change"))
    ))
    steps = (
        distinct.select("station_id", changes.alias("step")).where("step.at IS NOT NULL")
        .groupBy("station_id", F.col("step.at").alias("at")).agg(F.sum("step.change").alias("change"))
    )
    load = running_total(steps, ["station_id"], "at", "change", width_ms, "calls")
    best = F.max(F.struct("calls", (-F.col("at")).alias("earliest")))
    return load.groupBy("station_id").agg(best.alias("best")).select(
        "station_id", F.col("best.calls").alias("peak_calls"), F.timestamp_millis(-F.col("best.earliest")).alias("peak_time")
    )


def alarm_episodes(readings: DataFrame, threshold: float = 30, width_ms: int = HOUR_MS) -> DataFrame:
    """Unbroken runs of readings above the threshold, in time order, per device.

    Of several readings at the same time the highest counts. A reading at or
    below the threshold ends a run, a pause doesn't.
    """
    at = F.unix_millis("reading_time").alias("at")
    single = (
        readings.where("device IS NOT NULL AND reading_time IS NOT NULL")
        .groupBy("device", at).agg(F.max("signal").alias("signal"))
        .withColumn("calm", (F.col("signal") <= threshold).cast("long"))
    )
    # Readings of one run have seen equally many calm ones.
    runs = running_total(single, ["device"], "at", "calm", width_ms, "run").where("calm = 0")
    return runs.groupBy("device", "run").agg(
        F.timestamp_millis(F.min("at")).alias("start_time"), F.timestamp_millis(F.max("at")).alias("end_time"),
        F.count(F.lit(1)).alias("readings"), F.max("signal").alias("peak_signal"),
    ).drop("run")


# ---------------------------------------------------------------- jobs

def peak_calls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest number of simultaneous calls per station and when it was first reached."""
    return peak_calls(call_records(topic_table(spark, data_dir, "station-log")))


def alarm_episodes_job(spark: SparkSession, data_dir: str, threshold: float = 30) -> DataFrame:
    """Runs of device readings above the threshold, with duration and peak."""
    return alarm_episodes(device_readings(topic_table(spark, data_dir, "device-signal")), threshold)
