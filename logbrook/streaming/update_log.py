"""The current rows of a table that a stream updates batch by batch.

Each batch writes the rows it changed. Every so many batches, the current rows
are folded into one snapshot, so that a reader opens the newest snapshot and the
few batches after it, however long the stream has been running.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from logbrook.streaming import runner


class UpdateLog:
    """Batches under ``folder/changes`` and snapshots under ``folder/current``.

    ``schema`` is that of a batch. ``newest`` reduces rows of several batches,
    which also have a batch_id, to the current ones. It may see rows that it has
    kept before, whose batch_id is then that of the snapshot. A batch that is run
    again replaces its own rows, and a snapshot counts once it is complete.
    """

    def __init__(self, folder: str, schema: StructType, newest: Callable[[DataFrame], DataFrame], every: int = 20):
        self.changes, self.current = folder + "/changes", folder + "/current"
        self.schema, self.newest, self.every = schema, newest, every

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """The per-batch action of the stream."""
        runner.batch_partition_writer(self.changes)(batch, batch_id)
        spark = batch.sparkSession
        if batch_id - self._folded(spark) >= self.every:
            self.read(spark).write.mode("overwrite").parquet(f"{self.current}/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The current rows."""
        folded = self._folded(spark)
        late = [f"{self.changes}/batch_id={n}" for n in runner.committed_batches(spark, self.changes) if n > folded]
        rows = None
        if folded >= 0:
            rows = self._rows(spark, self.current, [f"{self.current}/batch_id={folded}"])
        if late or rows is None:
            new = self._rows(spark, self.changes, late)
            rows = new if rows is None else rows.unionByName(new)
        return self.newest(rows)

    def _folded(self, spark: SparkSession) -> int:
        return max(runner.committed_batches(spark, self.current), default=-1)

    def _rows(self, spark: SparkSession, base: str, paths: list[str]) -> DataFrame:
        schema = StructType([*self.schema.fields, StructField("batch_id", IntegerType())])
        if not paths:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).option("basePath", base).parquet(*paths)


def latest_rows(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Keeps the row of each key from its last batch."""
    return lambda rows: runner.latest_per_key(rows, keys).select([c for c in rows.columns if c != "batch_id"])
