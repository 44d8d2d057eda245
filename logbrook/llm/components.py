"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logbrook.llm.store import stored


def _round(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over links with node > other.

    Every step replaces links by links to the smallest node seen, so the
    number of links never grows. Minima combine before the shuffle, and the
    joins back are sort-merge joins whose hot nodes Spark can split. No side is
    broadcast: a stored table takes many times its file size in memory.
    """
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    large = (
        both.join(least.hint("merge"), "node")
        .where(F.col("other") > F.col("node"))
        .select(F.col("other").alias("node"), F.least("node", "least").alias("other"))
        .distinct()
    )
    root = large.groupBy("node").agg(F.min("other").alias("least"))
    hooked = large.join(root.hint("merge"), "node").where(F.col("other") != F.col("least"))
    return (
        hooked.select(F.col("other").alias("node"), F.col("least").alias("other"))
        .unionByName(root.withColumnRenamed("least", "other"))
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two columns of the same integer type, one row per link in
    either direction; self-links, repeats and nulls are ignored. Returns
    (node, component) for each node that has a link and isn't its own label.
    The links stay distributed; the driver sees one checksum per round, and
    rounds grow with the logarithm of the longest path.
    """
    a, b = (F.col(c) for c in links.columns)
    links = stored(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct(),
        "components",
    )
    check = [F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))]
    seen = links.agg(*check).first()
    while seen[0]:
        links = stored(_round(links), "components")
        now = links.agg(*check).first()
        if now == seen:
            break
        seen = now
    return links.withColumnRenamed("other", "component")
