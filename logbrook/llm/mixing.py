"""Mixing document sources to target weights by Poisson replication.

Each source gets a rate: how often one of its documents should appear on
average. Each document then draws its number of copies from a Poisson
distribution with that mean, by inverting the distribution at a uniform number
hashed from the document itself. No counts have to be balanced across tasks,
a rerun draws the same copies, and any rate works, above or below one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logbrook.llm.store import stored

#: A larger mean is drawn as the sum of several equal, independent parts.
LARGEST_PART = 16


def tempered_rates(docs: DataFrame, source_col: str = "source", exponent: float = 0.5, size: int | None = None) -> DataFrame:
    """(source, rate) for weights in proportion to each source's rows to the power ``exponent``.

    1 keeps the natural mix, 0 gives every source the same weight. The mix has
    ``size`` rows on average, by default as many as the input.
    """
    rows = docs.groupBy(F.col(source_col).cast("string").alias("source")).agg(F.count("*").alias("n"))
    rows = rows.withColumn("weight", F.pow("n", F.lit(exponent)))
    return target_rates(rows, size)


def target_rates(sources: DataFrame, size: int | None = None) -> DataFrame:
    """(source, rate) from (source, n, weight): rows per source and any non-negative weights.

    The rate is null where a source has no rows or no weight is above zero.
    """
    rows, weights = sources.agg(F.sum("n"), F.sum("weight").cast("double")).first()
    total = F.lit(float(rows or 0) if size is None else float(size))
    share = F.try_divide(F.col("weight").cast("double"), F.lit(weights))
    return sources.select("source", F.try_divide(total * share, F.col("n")).alias("rate"))


def _with_distribution(rates: DataFrame) -> DataFrame:
    """Add the number of parts and the cumulative Poisson probabilities of one part."""
    parts = F.greatest(F.ceil(F.col("rate") / LARGEST_PART), F.lit(1)).cast("int")
    return rates.select(
        F.col("source").alias("mix_source"), parts.alias("parts"), (F.col("rate") / parts).alias("mean")
    ).selectExpr(
        "mix_source",
        "parts",
        # 84 steps reach the last double below 1 for means up to LARGEST_PART.
        """aggregate(sequence(1, 84), struct(exp(-mean) AS p, array(exp(-mean)) AS sums),
               (acc, k) -> struct(acc.p * mean / k AS p,
                                  array_append(acc.sums, element_at(acc.sums, -1) + acc.p * mean / k) AS sums),
               acc -> acc.sums) AS sums""",
    )


def _uniform(*keys: Column) -> Column:
    """A number in [0, 1) hashed from the keys."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(1 << 53))


def mix_sources(
    docs: DataFrame,
    rates: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    copy_col: str | None = None,
    seed: int = 7,
) -> DataFrame:
    """Repeat each document by its source's rate and shuffle the result globally.

    ``rates`` has (source, rate); documents of sources without a row or with a
    null, zero or negative rate are left out. A null source is a source of its
    own. Rows equal in id and text draw the same number of copies. Returns the input
    columns, and the copy's number from 1 in ``copy_col`` if that is given.
    """
    table = stored(_with_distribution(rates.where("rate > 0").select("source", "rate")), "rates")
    key = F.xxhash64(F.col(id_col), F.col(text_col), F.lit(seed))
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).cast("string").alias("source"), key.alias("key"))
    copies = F.aggregate(
        F.sequence(F.lit(1), F.col("parts")),
        F.lit(0),
        lambda total, part: total
        + F.size(F.filter("sums", lambda p: p <= _uniform(F.col("key"), part))),
    )
    # The rates are read from a table of known size: Spark broadcasts them
    # while they are few and otherwise joins by shuffling both sides.
    drawn = rows.join(table, F.col("source").eqNullSafe(F.col("mix_source"))).select(
        "row", "key", copies.alias("copies")
    )
    repeated = drawn.where("copies > 0").select(
        "row", "key", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")
    )
    place = F.xxhash64("key", "copy", F.lit("place"))
    shuffled = repeated.withColumn("place", place).repartition("place").sortWithinPartitions("place")
    return shuffled.select("row.*", *([F.col("copy").alias(copy_col)] if copy_col else []))
