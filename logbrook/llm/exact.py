"""Exact deduplication against a persistent index of text digests.

The index is a table of one row per distinct text, bucketed and sorted by
digest. A new batch is reduced to its own distinct digests, those already in
the index are removed by a sort-merge anti-join that reads the index without
shuffling it, and the rest is appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logbrook.llm.store import stored
from logbrook.session import run_dir

INDEX_SCHEMA = "digest binary, keep_id long, group_size long"


def text_digest(text_col: str) -> Column:
    """SHA-256 of a text's UTF-8 bytes; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(text_col).cast("string"), F.lit("")), 256))


class DigestIndex:
    """An index of texts seen so far, kept as a bucketed table.

    ``table`` is its catalog name and ``path`` the shared folder of its files;
    both default to new ones. ``buckets`` sets the width of later anti-joins
    and cannot change afterwards. One writer may add batches at a time.
    """

    def __init__(self, spark: SparkSession, table: str | None = None, path: str | None = None, buckets: int = 64):
        self.spark, self.buckets = spark, buckets
        self.table = table or f"digest_index_{uuid.uuid4().hex[:12]}"
        self.path = path or run_dir(spark, self.table)

    def _known(self) -> DataFrame:
        """The index table, created empty or over the files of its folder where the catalog lacks it."""
        if not self.spark.catalog.tableExists(self.table):
            place = self.path.replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(
                f"CREATE TABLE {self.table} ({INDEX_SCHEMA}) USING parquet "
                f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{place}'"
            )
        return self.spark.table(self.table)

    def _append(self, rows: DataFrame) -> None:
        (
            rows.repartition(self.buckets, "digest")
            .write.format("parquet")
            .mode("append")
            .option("path", self.path)
            .bucketBy(self.buckets, "digest")
            .sortBy("digest")
            .saveAsTable(self.table)
        )

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Add a batch and say for each of its rows which document stays.

        Returns (id, digest, keep_id, group_size, kept), one row per input row.
        Texts are equal when their UTF-8 bytes are; null counts as empty. A
        text seen in an earlier batch keeps its earlier document. Otherwise the
        largest id of the batch stays, and ``group_size`` counts its equals in
        that first batch. Where an id is repeated, each row that carries the
        kept id is marked as kept; a text seen only without ids keeps all rows.
        """
        digests = stored(
            docs.select(
                F.col(id_col).cast("long").alias("id"),
                text_digest(text_col).alias("digest"),
            ),
            "digests",
        )
        found = digests.groupBy("digest").agg(
            F.max("id").alias("keep_id"), F.count("*").alias("group_size")
        )
        known = self._known().select("digest")
        self._append(found.join(known.hint("merge"), "digest", "left_anti"))
        # Read by path, the index is an ordinary table: the join shuffles both
        # sides and Spark can split a digest that holds much of the batch.
        index = self.spark.read.schema(INDEX_SCHEMA).parquet(self.path)
        same = F.col("id").eqNullSafe(F.col("keep_id"))
        return digests.join(index, "digest").select("id", "digest", "keep_id", "group_size", same.alias("kept"))


def drop_repeats(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of a batch whose text is new to the index, one per text, with all their columns.

    Rows are told apart by id and text. Where both are repeated, one of the rows
    stays, and so it is for a text that comes without any id.
    """
    dropped = index.add(docs, id_col, text_col).where("not kept").select(F.struct("id", "digest").alias("key"))
    rows = docs.select(
        F.struct("*").alias("row"),
        F.struct(F.col(id_col).cast("long").alias("id"), text_digest(text_col).alias("digest")).alias("key"),
    )
    return rows.join(dropped, "key", "left_anti").dropDuplicates(["key"]).select("row.*")
