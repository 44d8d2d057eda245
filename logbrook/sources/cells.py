"""Wide-column cells: (row_key, family, qualifier, value) with byte values.

Rows are turned into one cell per (row, column) with ``stack``, values
written as UTF-8 text (a count of 11 is the two bytes '11'). Cells are
stored as a Parquet folder by default; with ``format`` a wide-column store
connector on the class path (for example an HBase Spark connector) receives
the same DataFrame instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def to_cells(df: DataFrame, key: str, family: str, columns: list[str]) -> DataFrame:
    """row_key (bytes of ``key``), family, qualifier (column name), value (bytes of its text)."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in columns)
    stacked = df.select(
        F.col(key).cast("string").alias("_key"),
        F.expr(f"stack({len(columns)}, {pairs}) AS (qualifier, _text)"),
    )
    return stacked.select(
        F.encode("_key", "UTF-8").alias("row_key"),
        F.lit(family).alias("family"),
        "qualifier",
        F.encode("_text", "UTF-8").alias("value"),
    )


def write_cells(cells: DataFrame, target: str, format: str | None = None, options: dict | None = None) -> None:
    """Hand cells to a store: a Parquet folder, or a connector ``format``."""
    if format is None:
        cells.write.mode("overwrite").parquet(target)
    else:
        cells.write.format(format).options(**(options or {})).mode("append").save(target)


def read_cells(spark: SparkSession, source: str, format: str | None = None, options: dict | None = None) -> DataFrame:
    """Scan stored cells."""
    if format is None:
        return spark.read.parquet(source)
    return spark.read.format(format).options(**(options or {})).load(source)


def decode_cells(cells: DataFrame) -> DataFrame:
    """row_key, family, qualifier and value as text."""
    return cells.select(
        F.decode("row_key", "UTF-8").alias("row_key"),
        F.col("family").cast("string").alias("family"),
        F.col("qualifier").cast("string").alias("qualifier"),
        F.decode("value", "UTF-8").alias("value"),
    )
