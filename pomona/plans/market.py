"""What prices say about the harvest beyond the reports.

* :func:`value_of_unpriced`: harvests on days without a market price earn
  nothing in the reports. This values them at the fruit's last earlier price.
* :func:`revenue_change`: each fruit's monthly revenue against the same month a
  year earlier, split into what came from weight and what from price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pomona.functions.exact import rounded_share
from pomona.functions.scalars import bucket_month_text, month_bucket, month_key, round_total, total
from pomona.operators.join import JOIN_KEYS, priced_lines
from pomona.sources.records import same_date_type
from pomona.sources.tables import load_harvest, load_prices


def last_prices(harvest: DataFrame, prices: DataFrame) -> DataFrame:
    """``(date, fruit, listed, last_price)`` for every day with a harvest or a price of the fruit.

    ``listed`` tells whether the day has a price row, ``last_price`` is the
    lowest price of the latest earlier day that has one. There is one row per
    fruit and day, however many harvests a day has, so a fruit's history stays
    short enough to sort in one task.
    """
    days = harvest.select(*JOIN_KEYS, F.lit(None).cast("decimal(18,6)").alias("price"), F.lit(False).alias("listed"))
    series = (
        days.unionByName(prices.select(*JOIN_KEYS, "price", F.lit(True).alias("listed")))
        .where(F.col("date").isNotNull() & F.col("fruit").isNotNull())
        .groupBy(*JOIN_KEYS)
        .agg(F.min("price").alias("price"), F.max("listed").alias("listed"))
    )
    earlier = Window.partitionBy("fruit").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    return series.select(*JOIN_KEYS, "listed", F.last("price", ignorenulls=True).over(earlier).alias("last_price"))


def value_of_unpriced(harvest: DataFrame, prices: DataFrame) -> DataFrame:
    """``(month, fruit, unpriced_weight, valued_weight, estimated_value)`` of harvests without a price that day.

    ``valued_weight`` is the part that has an earlier price. Harvests without
    date or fruit match no price and have no estimate.
    """
    harvest, prices = same_date_type(harvest, prices)
    date_type = harvest.schema["date"].dataType
    unpriced = harvest.join(last_prices(harvest, prices), JOIN_KEYS, "left").where(~F.coalesce("listed", F.lit(False)))
    return (
        unpriced.groupBy(month_bucket("date", date_type).alias("bucket"), "fruit")
        .agg(
            total("amount").alias("unpriced_weight"),
            total(F.when(F.col("last_price").isNotNull(), F.col("amount"))).alias("valued_weight"),
            total(F.col("amount") * F.col("last_price")).alias("estimated_value"),
        )
        .select(bucket_month_text("bucket", date_type).alias("month"), "fruit", "unpriced_weight", "valued_weight", "estimated_value")
    )


def revenue_change(harvest: DataFrame, prices: DataFrame) -> DataFrame:
    """Revenue per (month, fruit), that of a year before, and the change by weight and by price.

    Columns: ``month, fruit, revenue, revenue_year_before, change_from_weight,
    change_from_price``. The change from weight is the difference in weight at
    last year's average price; the rest came from price. A fruit without weight
    a year before counts as a change from weight alone. Months appear when the
    same month a year before has priced harvests too. Dates must be dates or
    ISO text; lines without amount or price do not count.
    """
    lines = priced_lines(harvest, prices).where("revenue IS NOT NULL")
    month = F.trunc(F.col("date").try_cast("date"), "MM")
    monthly = lines.groupBy(month.alias("month"), "fruit").agg(F.sum("amount").alias("w"), F.sum("revenue").alias("r"))
    # Each monthly total serves its own month and, as last year's, the same month of the next year.
    uses = F.array(
        F.struct("month", "w", "r", F.lit(None).alias("w0"), F.lit(None).alias("r0")),
        F.struct(F.add_months("month", 12).alias("month"), F.lit(None).alias("w"), F.lit(None).alias("r"), F.col("w").alias("w0"), F.col("r").alias("r0")),
    )
    compared = monthly.select("fruit", F.inline(uses)).groupBy("month", "fruit").agg(*[F.max(c).alias(c) for c in ("w", "r", "w0", "r0")])
    whole_month = Window.partitionBy("month")
    compared = (
        compared.withColumn("now", F.max("w").over(whole_month))
        .withColumn("before", F.max("w0").over(whole_month))
        .where("now IS NOT NULL AND before IS NOT NULL")
        .fillna(0, ["w", "r", "w0", "r0"])
    )
    # Without weight a year before there is no price to compare with: all of r - r0 comes from weight.
    new = F.col("w0") == 0
    base = F.when(new, 1).otherwise(F.col("w0"))
    from_weight = rounded_share(
        F.when(new, F.col("r")).otherwise(0), F.when(new, -1).otherwise(F.col("w") - F.col("w0")), "r0", base
    )
    return compared.select(
        month_key("month").alias("month"),
        "fruit",
        round_total("r").alias("revenue"),
        round_total("r0").alias("revenue_year_before"),
        from_weight.alias("change_from_weight"),
        F.when(new, 0.0).otherwise(rounded_share("r", -F.col("w"), "r0", base)).alias("change_from_price"),
    )


def unpriced_harvest_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated value of the ``harvest`` table's rows that match no row of ``prices``."""
    return value_of_unpriced(load_harvest(spark, tables_dir), load_prices(spark, tables_dir))


def fruit_revenue_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly revenue change of the ``harvest`` table priced from ``prices``."""
    return revenue_change(load_harvest(spark, tables_dir), load_prices(spark, tables_dir))


# DuckDB SQL stating what the first query returns, over views named ``harvest`` and ``prices``.
# The second needs exact quotients, which SQL decimals do not have.

UNPRICED_HARVEST_VALUE_SQL = """
WITH h AS (SELECT date, fruit, CAST(amount AS DECIMAL(19,6)) AS amount FROM harvest),
p AS (SELECT date, fruit, min(CAST(price AS DECIMAL(18,6))) AS price FROM prices WHERE price IS NOT NULL GROUP BY date, fruit),
u AS (SELECT * FROM h WHERE NOT EXISTS (SELECT 1 FROM prices q WHERE q.date = h.date AND q.fruit = h.fruit)),
v AS (SELECT u.*, p.price FROM u ASOF LEFT JOIN p ON u.fruit = p.fruit AND u.date > p.date)
SELECT substring(CAST(date AS VARCHAR), 1, 7) AS month, fruit,
       CAST(round(sum(amount), 2) AS DOUBLE) AS unpriced_weight,
       CAST(round(sum(amount) FILTER (WHERE price IS NOT NULL), 2) AS DOUBLE) AS valued_weight,
       CAST(round(sum(amount * price), 2) AS DOUBLE) AS estimated_value
FROM v GROUP BY ALL
"""
