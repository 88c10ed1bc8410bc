"""What each fruit will earn: monthly revenue forecasts, and how well they would have done.

A forecast for a year is the fruit's yearly revenue, lately, times the month's
usual share of it, moved on by half of the growth of all fruits together. It
uses nothing dated in that year or later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.functions.scalars import round_total
from pomona.operators.join import priced_lines
from pomona.sources.folders import stored
from pomona.sources.tables import load_harvest, load_prices

_SCHEMA = "month string, fruit string, forecast_revenue double, actual_revenue double"


def forecast_revenue(harvest: DataFrame, prices: DataFrame, test_years: int = 3) -> DataFrame:
    """``(month, fruit, forecast_revenue, actual_revenue)`` for the coming twelve months and ``test_years`` years before.

    Years end with the latest month that has revenue. Actual revenue is NULL
    for the coming year and 0 for a month without sales. History counts in
    whole years back from the forecast year; where there is less than one, months
    it lacks are forecast at 0.
    """
    lines = priced_lines(harvest, prices).where("revenue IS NOT NULL")
    number = (12 * F.year("date") + F.month("date") - 1).alias("month")  # months are counted through
    monthly = stored(lines.withColumn("date", F.to_date("date")).groupBy("fruit", number).agg(F.sum("revenue").alias("revenue")), "monthly-revenue")
    first, last = monthly.agg(F.min("month"), F.max("month")).first()
    if last is None:
        return harvest.sparkSession.createDataFrame([], _SCHEMA)
    starts = F.array([F.lit(last + 1 - 12 * back) for back in range(test_years, -1, -1)])
    history = monthly.withColumn("start", F.explode(starts)).where("month < start")
    years = F.greatest(F.lit(1), F.floor((F.col("start") - first) / 12))
    history = history.withColumn("years", years).withColumn("back", F.ceil((F.col("start") - F.col("month")) / 12)).where("back <= years")
    amount = F.col("revenue").cast("double")

    def in_year(chosen: Column) -> Column:
        return F.sum(F.when(chosen, amount).otherwise(0))

    of_month = history.groupBy("start", "fruit", F.pmod(F.col("month") - F.col("start"), F.lit(12)).alias("nth")).agg(F.sum(amount).alias("in_month"))
    of_fruit = history.groupBy("start", "fruit").agg(F.sum(amount).alias("in_all"), (in_year(F.col("back") <= 2) / F.least(F.lit(2), F.first("years"))).alias("lately"))
    of_all = history.groupBy("start").agg(in_year(F.col("back") == 1).alias("newest"), in_year(F.col("back") == F.col("years")).alias("oldest"), F.first("years").alias("years"))
    yearly = F.when((F.col("years") > 1) & (F.col("oldest") > 0) & (F.col("newest") > 0), F.pow(F.col("newest") / F.col("oldest"), 1 / (F.col("years") - 1))).otherwise(1.0)
    # The latest two years lie one and a half years before the forecast one.
    of_all = of_all.select("start", F.pow((1 + yearly) / 2, F.lit(1.5)).alias("growth"))
    grid = monthly.select("fruit").distinct().select("fruit", F.explode(starts).alias("start")).select("fruit", "start", F.explode(F.sequence(F.lit(0), F.lit(11))).alias("nth"))
    grid = grid.join(of_fruit, ["start", "fruit"], "left").join(of_month, ["start", "fruit", "nth"], "left").join(of_all, "start", "left")
    forecast = F.when(F.col("in_all") != 0, F.col("in_month") / F.col("in_all") * F.col("lately") * F.col("growth"))
    month = (F.col("start") + F.col("nth")).alias("month")
    grid = grid.select("fruit", month, F.coalesce(forecast, F.lit(0.0)).alias("forecast_revenue")).join(monthly, ["fruit", "month"], "left")
    return grid.select(
        F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1).alias("month"),
        "fruit",
        "forecast_revenue",
        F.when(F.col("month") <= last, F.coalesce(round_total("revenue"), F.lit(0.0))).alias("actual_revenue"),
    )


def revenue_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts from the ``harvest`` and ``prices`` tables."""
    return forecast_revenue(load_harvest(spark, tables_dir), load_prices(spark, tables_dir))
