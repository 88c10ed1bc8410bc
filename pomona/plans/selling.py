"""When to sell: price levels over time, and what waiting for a better market day would earn.

A fruit's price on a day is the lowest of that day's rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pomona.functions.scalars import month_key, total
from pomona.sources.tables import load_harvest, load_prices

_SPELLS = "fruit string, from_date date, to_date date, market_days long, usual_price double"


def daily_prices(prices: DataFrame) -> DataFrame:
    """``(fruit, date, price)`` with one row for each fruit and day that has a price."""
    return prices.select("fruit", F.to_date("date").alias("date"), "price").dropna().groupBy("fruit", "date").agg(F.min("price").alias("price"))


def gain_by_waiting(harvest: DataFrame, prices: DataFrame, days: int = 7) -> DataFrame:
    """Revenue per (month, fruit) as sold, and if each harvest were kept for the best of ``days`` market days.

    Columns: ``month, fruit, revenue, best_revenue, average_wait``. The days
    run from the picking day on; of equal prices the earliest counts. Harvests
    without amount, or without a price on their day, do not.
    """
    day = F.unix_date("date")
    ahead = Window.partitionBy("fruit").orderBy(day).rangeBetween(0, days - 1)
    # Prices have one row a day, so a fruit's window is as long as the calendar.
    best = daily_prices(prices).withColumn("best", F.max(F.struct("price", (-day).alias("day"))).over(ahead))
    best = best.select("fruit", "date", "price", F.col("best.price").alias("best_price"), (-F.col("best.day") - day).alias("wait"))
    sold = harvest.where("amount IS NOT NULL").withColumn("date", F.to_date("date")).join(best, ["fruit", "date"])
    return sold.groupBy(F.trunc("date", "MM").alias("month"), "fruit").agg(
        total(F.col("amount") * F.col("price")).alias("revenue"),
        total(F.col("amount") * F.col("best_price")).alias("best_revenue"),
        F.avg("wait").alias("average_wait"),
    ).withColumn("month", month_key("month"))


def spells(values: np.ndarray, cost: float) -> list[int]:
    """Where to begin each spell so that squared deviations from the spells' means, plus ``cost`` for each, are least.

    The best split up to a day is the best split up to some earlier day and
    one more spell. Days that can no longer be that earlier one are dropped.
    """
    values = values - values.mean()
    sums, squares = (np.concatenate(([0.0], np.cumsum(v))) for v in (values, values * values))
    least, begins, open_days = np.zeros(len(values) + 1), np.zeros(len(values) + 1, int), np.zeros(1, int)
    least[0] = -cost
    for day in range(1, len(values) + 1):
        spread = squares[day] - squares[open_days] - (sums[day] - sums[open_days]) ** 2 / (day - open_days)
        costs = least[open_days] + spread
        best = int(np.argmin(costs))
        least[day], begins[day] = costs[best] + cost, open_days[best]
        open_days = np.append(open_days[costs <= least[day]], day)
    found, day = [], len(values)
    while day:
        day = int(begins[day])
        found.append(day)
    return found[::-1]


def price_levels(prices: DataFrame, cost: float = 1.0) -> DataFrame:
    """``(fruit, from_date, to_date, market_days, usual_price)``: spells in which a fruit's price kept its level.

    The spells of a fruit cover its market days, in order. They are chosen so
    that the squared deviations of the price's logarithm from each spell's
    mean, plus ``cost`` for every spell, are least: a higher cost gives fewer
    and longer spells. ``usual_price`` is the geometric mean. Prices of zero or
    less do not count.
    """

    def split(group: pa.Table) -> pa.Table:
        group = group.sort_by("date")
        logs = np.asarray(group["log"])
        begins = spells(logs, cost)
        ends = [*begins[1:], len(logs)]
        return pa.table(
            {
                "fruit": group["fruit"].take(begins),
                "from_date": group["date"].take(begins),
                "to_date": group["date"].take([e - 1 for e in ends]),
                "market_days": pa.array([e - b for b, e in zip(begins, ends, strict=True)], pa.int64()),
                "usual_price": [float(np.exp(logs[b:e].mean())) for b, e in zip(begins, ends, strict=True)],
            }
        )

    logs = daily_prices(prices.where("price > 0")).select("fruit", "date", F.log(F.col("price").cast("double")).alias("log"))
    return logs.groupBy("fruit").applyInArrow(split, _SPELLS)


def best_sale_day_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gain by waiting up to a week, over the ``harvest`` and ``prices`` tables."""
    return gain_by_waiting(load_harvest(spark, tables_dir), load_prices(spark, tables_dir))


def price_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price levels in the ``prices`` table."""
    return price_levels(load_prices(spark, tables_dir))


# DuckDB SQL stating what the first query returns, over views named ``harvest`` and ``prices``. SQL cannot state the second's least cost.

BEST_SALE_DAY_GAIN_SQL = """
WITH p AS (SELECT fruit, date, min(CAST(price AS DECIMAL(18,6))) AS price FROM prices WHERE price IS NOT NULL AND fruit IS NOT NULL AND date IS NOT NULL GROUP BY ALL),
b AS (SELECT p.fruit, p.date, p.price, q.price AS best_price, q.date - p.date AS wait FROM p JOIN p q ON q.fruit = p.fruit AND q.date BETWEEN p.date AND p.date + 6
      QUALIFY row_number() OVER (PARTITION BY p.fruit, p.date ORDER BY q.price DESC, q.date) = 1)
SELECT substring(CAST(date AS VARCHAR), 1, 7) AS month, fruit,
       CAST(round(sum(CAST(amount AS DECIMAL(18,6)) * price), 2) AS DOUBLE) AS revenue,
       CAST(round(sum(CAST(amount AS DECIMAL(18,6)) * best_price), 2) AS DOUBLE) AS best_revenue, avg(wait) AS average_wait
FROM harvest JOIN b USING (fruit, date) WHERE amount IS NOT NULL GROUP BY ALL
"""
