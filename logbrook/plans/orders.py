"""Orders over the whole topic: which customers bring most of the income."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbrook.operators.ordered import ranked
from logbrook.session import run_dir
from logbrook.streaming.jobs import topic_table
from logbrook.streaming.parsers import order_records

COMPLETE = 3
#: Customers belong to the first group whose share of the income isn't used up by those ranked before them.
GROUP_SHARES = {"A": 80, "B": 95}


def customer_totals(orders: DataFrame) -> DataFrame:
    """userId, orders and total_money of completed orders; the latest message of an order counts."""
    latest = F.max_by(F.struct("orderStatus", "userId", "orderMoney"), F.struct("timestamp", "partition", "offset"))
    money = F.coalesce(F.round(F.col("o.orderMoney").try_cast("decimal(38,18)"), 2), F.lit(0)).cast("decimal(28,2)")
    return (
        orders.where("orderId IS NOT NULL").groupBy("orderId").agg(latest.alias("o"))
        .where((F.col("o.orderStatus") == COMPLETE) & F.col("o.userId").isNotNull())
        .groupBy("o.userId").agg(F.count(F.lit(1)).alias("orders"), F.sum(money).cast("decimal(38,2)").alias("total_money"))
    )


def value_groups(totals: DataFrame, folder: str) -> DataFrame:
    """Adds rank and value_group: A up to 80 % of all money, B up to 95 %, then C.

    ``folder`` is a new folder for the customers in order.
    """
    order = [F.desc("total_money"), F.asc("userId")]
    rows = ranked(totals, order, "total_money", folder)
    # Shares compare as products of exact numbers.
    whole = totals.agg(F.coalesce(F.sum("total_money"), F.lit(0)).cast("decimal(34,2)")).first()[0]
    before = F.col("before").cast("decimal(34,2)") * 100
    group = F.lit("C")
    for name, share in reversed(GROUP_SHARES.items()):
        group = F.when(before < F.lit(whole * share), F.lit(name)).otherwise(group)
    return rows.select("userId", "orders", "total_money", "rank", group.alias("value_group"))


# ---------------------------------------------------------------- jobs

def customer_value_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers ranked by the money of their completed orders, in groups by share."""
    orders = order_records(topic_table(spark, data_dir, "order-events"))
    return value_groups(customer_totals(orders), run_dir(spark, "customer_value_groups"))
