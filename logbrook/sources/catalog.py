"""Catalog tables: save by name, read by name or through SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def save_table(df: DataFrame, name: str, mode: str = "overwrite", path: str | None = None,
               partition_by: list[str] | None = None) -> None:
    """Register ``df`` as a catalog table; ``path`` keeps its files on shared storage."""
    w = df.write.mode(mode).format("parquet")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if path:
        w = w.option("path", path)
    w.saveAsTable(name)


def read_by_name(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def read_by_sql(spark: SparkSession, name: str) -> DataFrame:
    return spark.sql(f"SELECT * FROM {name}")
