"""Pairing harvests with that day's prices.

A harvest row pairs with every price row of equal ``date`` and equal
``fruit``. NULL keys never match, not even each other; a harvest whose key has
two prices appears twice (each price adds revenue); harvests without a price
and prices without a harvest drop out.

Spark broadcasts the price side while it is below
``spark.sql.autoBroadcastJoinThreshold``, and the harvest, the table that
grows, is then joined where it lies. A larger price side is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pomona.functions.scalars import line_revenue, month_key
from pomona.sources.records import same_date_type

JOIN_KEYS = ["date", "fruit"]


def harvest_price_join(harvest: DataFrame, prices: DataFrame) -> DataFrame:
    """Inner join on exact ``(date, fruit)``: ``(gatherer, date, fruit, amount, price)``."""
    harvest, prices = same_date_type(harvest, prices)
    side = prices.select("date", "fruit", "price")
    return harvest.select("gatherer", "date", "fruit", "amount").join(side, JOIN_KEYS, "inner").select(
        "gatherer", "date", "fruit", "amount", "price"
    )


def priced_lines(harvest: DataFrame, prices: DataFrame) -> DataFrame:
    """Harvest pairs with revenue: ``(gatherer, date, fruit, amount, price, revenue)``."""
    return harvest_price_join(harvest, prices).withColumn("revenue", line_revenue("amount", "price"))


def revenue_facts(harvest: DataFrame, prices: DataFrame) -> DataFrame:
    """Priced harvest lines with revenue and month, the base of every revenue report."""
    return priced_lines(harvest, prices).withColumn("month", month_key("date"))


def harvest_with_prices(harvest: DataFrame, prices: DataFrame) -> DataFrame:
    """Every harvest row with each of its prices, or once when it has none.

    Columns: ``gatherer, date, fruit, amount, revenue, priced, first``.
    ``amount`` stands only beside the first price of the day, where ``first``
    is true, so that weights add up once while every price adds revenue.
    ``revenue`` is NULL without a price or with a NULL amount or price.
    """
    harvest, prices = same_date_type(harvest, prices)
    number = F.row_number().over(Window.partitionBy(*JOIN_KEYS).orderBy("price"))
    side = prices.where(F.col("date").isNotNull() & F.col("fruit").isNotNull()).select(*JOIN_KEYS, "price", number.alias("number"))
    first = F.coalesce("number", F.lit(1)) == 1
    return harvest.join(side, JOIN_KEYS, "left").select(
        "gatherer",
        "date",
        "fruit",
        F.when(first, F.col("amount")).alias("amount"),
        line_revenue("amount", "price").alias("revenue"),
        F.col("number").isNotNull().alias("priced"),
        first.alias("first"),
    )
