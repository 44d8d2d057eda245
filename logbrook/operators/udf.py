"""User-defined functions and per-partition transforms.

Pipelines prefer built-in functions; these exist for callers that need
their own code. Scalar functions are Arrow-batched pandas UDFs, never
row-at-a-time Python.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def lower_text(s: pd.Series) -> pd.Series:
    """Unicode lower-casing; null stays null instead of failing."""
    return s.str.lower()


def register_lower(spark: SparkSession, name: str = "lower_text") -> str:
    """Register the lower-casing function for SQL text under ``name``."""
    spark.udf.register(name, lower_text)
    return name


def struct_udf(fn: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType):
    """Wrap a function from a column batch to a frame as a struct-returning UDF.

    The caller unpacks the result with ``select('s.*')``.
    """

    @F.pandas_udf(schema)
    def _wrapped(*cols: pd.Series) -> pd.DataFrame:
        return fn(pd.concat(cols, axis=1))

    return _wrapped


def map_partitions(df: DataFrame, fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
                   schema: T.StructType | str) -> DataFrame:
    """Run ``fn`` over each partition's Arrow batches; set-up inside ``fn``
    runs once per partition rather than once per row."""
    return df.mapInPandas(fn, schema)
