"""Item recommendations learned from who rated what, and when.

An item's chance to be rated next is its share of all ratings, raised by what
the user rated before: items that users rate close after each other more often
than chance explains are neighbours, and a user's items vouch for their
neighbours. The work grows with the number of ratings. Users and items are not
paired in full: candidates are the neighbours of a user's items and as many
popular items as are sure to leave enough new ones.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logbrook.operators.ordered import ranked
from logbrook.plans.ratings import parse_ratings
from logbrook.session import read_table, run_dir

#: Ratings at most so many steps apart, within a period of so many seconds, count as close.
STEPS, PERIOD_S = 5, 30 * 86_400
#: Neighbours kept for an item, and ratings that stand against the evidence for one.
NEIGHBOURS, PRIOR = 20, 10.0


@dataclass
class Shares:
    """Of the users with a withheld item, the share that finds it among its rows."""

    users: int
    recommended: float
    popular: float


def latest_pairs(ratings: DataFrame) -> DataFrame:
    """user_id, item_id and ts of a user's latest rating of an item."""
    return ratings.groupBy("user_id", "item_id").agg(F.max("ts").alias("ts"))


def withheld(pairs: DataFrame) -> DataFrame:
    """The latest item of each user with several (ties: the largest item_id)."""
    last = pairs.groupBy("user_id").agg(F.max(F.struct("ts", "item_id")).alias("last"), F.count(F.lit(1)).alias("n"))
    return last.where("n > 1").select("user_id", "last.item_id")


def neighbours(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """other, item_id, n, rank and excess: how much likelier the item is near the other one than by chance.

    ``items`` has each item's number of ratings n and its rank. Only items seen
    together clearly more often than expected are neighbours.
    """
    order = Window.partitionBy("user_id", F.floor(F.col("ts") / PERIOD_S)).orderBy("ts", "item_id")
    later = F.array(*[F.lead("item_id", s).over(order) for s in range(1, STEPS + 1)])
    steps = pairs.select(F.col("item_id").alias("other"), later.alias("later")).select("other", F.explode("later").alias("item_id"))
    steps = steps.where("item_id IS NOT NULL")
    both = steps.union(steps.select(F.col("item_id").alias("other"), F.col("other").alias("item_id")))
    seen = both.groupBy("other", "item_id").agg(F.count(F.lit(1)).alias("together"))
    near = seen.groupBy("other").agg(F.sum("together").alias("near"))
    whole = items.agg(F.sum("n")).first()[0] or 1
    expected = F.col("near") * F.col("n") / F.lit(whole)
    found = (
        seen.where("together > 1").join(near, "other").join(items, "item_id")
        .where(F.col("together") > expected + 3 * F.sqrt(expected) + 1)
        .withColumn("excess", (F.col("together") - expected) / (expected + PRIOR))
    )
    place = F.row_number().over(Window.partitionBy("other").orderBy(F.desc("excess"), "item_id"))
    return found.withColumn("place", place).where(F.col("place") <= NEIGHBOURS).select("other", "item_id", "n", "rank", "excess")


def scored_candidates(pairs: DataFrame, k: int, folder: str) -> DataFrame:
    """user_id, item_id, n and score of items that a user hasn't rated, at least ``k`` if there are as many."""
    items = ranked(
        pairs.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")), [F.desc("n"), F.asc("item_id")], "n", folder + "/items"
    ).select("item_id", "n", "rank")
    sizes = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("size"))
    users = sizes.agg(F.count(F.lit(1))).first()[0] or 1
    # A user has rated at most ``size`` of the first size + k items.
    popular = sizes.select("user_id", F.explode(F.sequence(F.lit(1).cast("long"), F.col("size") + k)).alias("rank")).join(items, "rank")
    near = pairs.select("user_id", F.col("item_id").alias("other")).join(neighbours(pairs, items), "other")
    columns = ["user_id", "item_id", "n", "excess", "own"]
    rows = (
        popular.select("user_id", "item_id", "n", F.lit(0.0).alias("excess"), F.lit(0).alias("own"))
        .unionByName(near.select("user_id", "item_id", "n", "excess", F.lit(0).alias("own")))
        .unionByName(pairs.select("user_id", "item_id", F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("excess"), F.lit(1).alias("own")))
        .select(columns)
    )
    merged = rows.groupBy("user_id", "item_id").agg(F.max("n").alias("n"), F.sum("excess").alias("excess"), F.max("own").alias("own"))
    score = F.col("n") / F.lit(users) * (1 + F.col("excess"))
    return merged.where("own = 0").select("user_id", "item_id", "n", score.alias("score"))


def best(scored: DataFrame, by: str, k: int) -> DataFrame:
    """Each user's ``k`` candidates with the largest ``by``, with their rank."""
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc(by), "item_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k)


def recommend(ratings: DataFrame, k: int, folder: str) -> tuple[DataFrame, Shares]:
    """The ``k`` best new items of each user, and how often they hold the user's next item.

    The latest item of each user with several is withheld from learning.
    Returns user_id, rank, item_id and score, and the share of these users that
    finds it, beside the share reached by the most rated items. ``folder`` is a
    new folder for intermediate tables.
    """
    spark = ratings.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    pairs = stored(latest_pairs(ratings), "pairs")
    hidden = withheld(pairs)
    known = stored(pairs.join(hidden, ["user_id", "item_id"], "left_anti"), "known")
    scored = stored(scored_candidates(known, k, folder), "scored")
    rows = stored(best(scored, "score", k).select("user_id", "rank", "item_id", "score"), "recommended")
    users = hidden.count()
    found = [hidden.join(r, ["user_id", "item_id"]).count() / max(users, 1) for r in (rows, best(scored, "n", k))]
    return rows, Shares(users, *found)


# ---------------------------------------------------------------- jobs

def item_recommendations_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ten new items for each user; logs how many users find their withheld next item."""
    ratings, _ = parse_ratings(read_table(spark, data_dir, "rating_lines"))
    rows, shares = recommend(ratings, k, run_dir(spark, "item_recommendations"))
    logging.getLogger(__name__).warning(
        "%d users with a withheld item: %.4f find it among their rows, %.4f among the most rated items",
        shares.users, shares.recommended, shares.popular,
    )
    return rows
