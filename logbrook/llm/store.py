"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logbrook.session import run_dir, session_conf


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame as Parquet under the shared folder and read it back.

    Later stages then neither repeat the work nor depend on the executors
    that did it, and the job's shuffle files are freed at once.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    with session_conf(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
