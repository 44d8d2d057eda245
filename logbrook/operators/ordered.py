"""Running values over events in time order, in two levels.

A plain window sorts all events of a key in one task, however many they are.
Here the events of a key are first handled in ranges of time, each in a task of
its own; then one row per range carries over what came before. A busy key is
spread over as many tasks as it has ranges.

Keys must not be null, and times are whole numbers in any unit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE = "_range"


def _in_ranges(events: DataFrame, time: str, width: int) -> DataFrame:
    return events.withColumn(RANGE, F.floor(F.col(time) / width))


def _carry(local: DataFrame, ranges: DataFrame, keys: list[str], carried: Column, columns: list[str], name: str) -> DataFrame:
    """Adds to each event's running value in its range what the earlier ranges bring."""
    before = ranges.select(*keys, RANGE, carried.alias("_before"))
    return local.join(before, [*keys, RANGE]).select(*columns, (F.col("_before") + F.col("_here")).alias(name))


def running_total(events: DataFrame, keys: list[str], time: str, value: str, width: int, name: str = "total") -> DataFrame:
    """Adds the sum of ``value`` over a key's events up to this one's time.

    Events at the same time share one total. ``width`` is the length of the time ranges.
    """
    local = _in_ranges(events, time, width)
    local = local.withColumn("_here", F.sum(value).over(Window.partitionBy(*keys, RANGE).orderBy(time)))
    ranges = local.groupBy(*keys, RANGE).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*keys).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("_sum").over(earlier), F.lit(0))
    return _carry(local, ranges, keys, carried, events.columns, name)


def split_at_pauses(events: DataFrame, keys: list[str], time: str, gap: int, width: int, name: str = "run") -> DataFrame:
    """Adds the number of a key's pauses, longer than ``gap``, before this event.

    Events with equal keys and numbers belong together. A pause of exactly
    ``gap`` splits nothing.
    """
    window = Window.partitionBy(*keys, RANGE).orderBy(time)
    local = _in_ranges(events, time, width)
    local = local.withColumn("_pause", F.coalesce((F.col(time) - F.lag(time).over(window) > gap).cast("long"), F.lit(0)))
    local = local.withColumn("_here", F.sum("_pause").over(window))
    ranges = local.groupBy(*keys, RANGE).agg(
        F.min(time).alias("_first"), F.max(time).alias("_last"), F.sum("_pause").alias("_sum")
    )
    order = Window.partitionBy(*keys).orderBy(RANGE)
    pause = F.coalesce((F.col("_first") - F.lag("_last").over(order) > gap).cast("long"), F.lit(0))
    ranges = ranges.withColumn("_entry", pause)
    carried = F.sum(F.col("_entry") + F.col("_sum")).over(order) - F.col("_sum")
    return _carry(local, ranges, keys, carried, events.columns, name)


def ranked(rows: DataFrame, order: list[Column], value: str, folder: str) -> DataFrame:
    """Adds each row's rank in the whole table, from 1, and ``before``, the sum of ``value`` over the rows ahead of it.

    ``order`` must tell all rows apart. The rows are dealt out by range and
    written to ``folder``, so that ranks don't change if a task is run again;
    only one row per range is handled in a single task.
    """
    spark = rows.sparkSession
    dealt = rows.repartitionByRange(*order).withColumn(RANGE, F.spark_partition_id())
    dealt.write.parquet(folder)
    dealt = spark.read.schema(dealt.schema).parquet(folder)
    earlier = Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    sums = dealt.groupBy(RANGE).agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_sum"))
    ahead = sums.select(RANGE, F.sum("_n").over(earlier).alias("_rows"), F.sum("_sum").over(earlier).alias("_value"))
    here = Window.partitionBy(RANGE).orderBy(*order)
    zero = F.lit(0)
    return dealt.join(ahead, RANGE).select(
        *rows.columns,
        (F.coalesce("_rows", zero) + F.row_number().over(here)).alias("rank"),
        (F.coalesce("_value", zero) + F.coalesce(F.sum(value).over(here.rowsBetween(Window.unboundedPreceding, -1)), zero)).alias("before"),
    )
