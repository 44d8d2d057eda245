"""logbrook: log and event-stream analytics on Spark DataFrames.

The package is organised by role:

* ``logbrook.functions`` - Column expressions (text, network addresses, JSON,
  time, rounding) that stay inside Spark's generated code.
* ``logbrook.operators`` - DataFrame -> DataFrame building blocks (range
  lookups, aggregates, top-k, joins, segmentation, partitioning helpers).
* ``logbrook.sources`` - readers and writers (files, catalog, JDBC,
  message-broker layout, wide-column cells).
* ``logbrook.plans`` - the batch reports and ETL jobs built from those parts.
* ``logbrook.streaming`` - Structured Streaming jobs, sinks and replay tools.

Every job function that takes ``(spark, data_dir)`` reads its input tables
from ``data_dir`` (one Parquet file or folder per table) and returns a
DataFrame, so it can be timed, tested or written anywhere by the caller.
"""

__version__ = "0.1.0"

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
