"""Date and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def previous_day(day: Column | None = None) -> Column:
    """The day before ``day`` (default: today in the session time zone) as yyyy-MM-dd.

    With no argument the value is a constant of the query, folded once at
    planning time.
    """
    base = F.current_date() if day is None else F.to_date(day)
    return F.date_format(F.date_sub(base, 1), "yyyy-MM-dd")


def parse_timestamp(c, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Text to timestamp, null when the text does not fit the pattern."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_to_timestamp(c, F.lit(pattern))


def parse_compact_millis(c) -> Column:
    """17-digit yyyyMMddHHmmssSSS text to a timestamp (null otherwise).

    The pattern has no separator before the milliseconds, which the parser
    cannot split, so a dot is inserted first.
    """
    c = F.col(c) if isinstance(c, str) else c
    dotted = F.concat(F.substring(c, 1, 14), F.lit("."), F.substring(c, 15, 3))
    return F.when(c.rlike(r"^[0-9]{17}$"), F.try_to_timestamp(dotted, F.lit("yyyyMMddHHmmss.SSS")))


def from_epoch_millis(c) -> Column:
    """Epoch milliseconds, as a number or text, to a timestamp; null outside the years 1 to 9999."""
    millis = (F.col(c) if isinstance(c, str) else c).try_cast("bigint")
    return F.when(millis.between(-62_135_596_800_000, 253_402_300_799_999), F.timestamp_millis(millis))


def batch_time_label(ts) -> Column:
    """A batch time as a folder-friendly label, e.g. 20260301-120005."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(ts, "yyyyMMdd-HHmmss")
