"""What people usually pick, and weights that are far from it.

* :func:`unusual_weights`: harvests to check for weighing and typing errors.
* :func:`store_day_summaries` and :func:`usual_day_weight`: quantiles of day
  weights for any span of months, from a small summary of each month.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pomona.session import new_work_folder
from pomona.sources.folders import stored
from pomona.sources.tables import load_harvest

#: Millionths of a kilogram, the unit of exact weights.
UNITS = 1_000_000
#: Size of a month's summary. Its quantiles are off by about 0.4% of the ranks.
SUMMARY_SIZE = 800


def _middle_two(values: DataFrame, coarse: int) -> DataFrame:
    """``(fruit, low, high)``: the middle values of each fruit; the same one twice if their number is odd.

    ``values`` has each ``value`` of a fruit once and ``n``, how often it
    occurs. Counts per ``coarse`` step tell where the middle lies; only the
    values of that step are put in order.
    """
    step = F.floor(F.col("value") / coarse).alias("step")
    so_far = lambda *order: F.sum("n").over(Window.partitionBy("fruit").orderBy(*order)) - F.col("n")
    middle = (F.col("before") <= F.floor(F.col("total") / 2)) & (F.col("before") + F.col("n") > F.floor((F.col("total") - 1) / 2))
    steps = values.groupBy("fruit", step).agg(F.sum("n").alias("n"))
    steps = steps.withColumn("before", so_far("step")).withColumn("total", F.sum("n").over(Window.partitionBy("fruit"))).where(middle)
    first = steps.groupBy("fruit").agg(F.min("before").alias("below"), F.min("step").alias("from"), F.max("step").alias("to"), F.first("total").alias("total"))
    inner = values.withColumn("step", step).join(first, "fruit").where("step BETWEEN from AND to")
    inner = inner.withColumn("before", F.col("below") + so_far("value")).where(middle)
    return inner.groupBy("fruit").agg(F.min("value").alias("low"), F.max("value").alias("high"))


def unusual_weights(harvest: DataFrame, factor: float = 20) -> DataFrame:
    """Harvest rows whose amount is over ``factor`` usual deviations from the usual amount of their fruit.

    Adds ``usual_amount``, the exact median of the fruit's amounts, and
    ``usual_deviation``, the exact median of their distance from it. Rows
    without fruit or amount do not count.
    """
    counted = harvest.where("fruit IS NOT NULL AND amount IS NOT NULL")
    # Amounts repeat, so each distinct one is counted first, before the shuffle.
    amounts = counted.groupBy("fruit", "amount").agg(F.count(F.lit(1)).alias("n"))
    values = amounts.select("fruit", (F.col("amount") * UNITS).cast("long").alias("value"), "n")
    usual = _middle_two(values, UNITS)
    # Twice the distance from the median, which may lie half a unit between two values.
    apart = values.join(usual, "fruit").select("fruit", F.abs(2 * F.col("value") - F.col("low") - F.col("high")).alias("value"), "n")
    apart = apart.groupBy("fruit", "value").agg(F.sum("n").alias("n"))
    deviation = _middle_two(apart, 2 * UNITS).select("fruit", F.col("low").alias("near"), F.col("high").alias("far"))
    exact = lambda a, b, unit: (F.col(a).cast("decimal(20,0)") + F.col(b)) * F.lit(Decimal(unit))
    known = usual.join(deviation, "fruit").select("fruit", exact("low", "high", "0.0000005").alias("usual"), exact("near", "far", "0.00000025").alias("deviation"))
    limit = F.col("deviation") * F.lit(Decimal(str(factor)))
    limits = stored(known.select("*", (F.col("usual") - limit).alias("least"), (F.col("usual") + limit).alias("most")), "limits")
    return counted.join(limits, "fruit").where("amount < least OR amount > most").select(
        "gatherer", "date", "fruit", "amount", F.col("usual").cast("double").alias("usual_amount"), F.col("deviation").cast("double").alias("usual_deviation")
    )


def store_day_summaries(harvest: DataFrame, path: str) -> None:
    """Write ``(month, fruit, day_weights, summary)``: what gatherers pick of a fruit in a day, month by month.

    A day weight is the total of one gatherer, fruit and date. The summary is
    a quantile sketch whose size does not grow with the number of day weights.
    Summarise a month once it is over, and append later ones: months can be
    merged, parts of a day cannot. Rows with a NULL do not count.
    """
    days = harvest.dropna(subset=["gatherer", "date", "fruit", "amount"]).groupBy("gatherer", "fruit", "date").agg(F.sum("amount").cast("double").alias("weight"))
    summaries = days.groupBy(F.trunc("date", "MM").alias("month"), "fruit").agg(
        F.count(F.lit(1)).alias("day_weights"), F.kll_sketch_agg_double("weight", SUMMARY_SIZE).alias("summary")
    )
    summaries.write.mode("append").parquet(path)


def usual_day_weight(summaries: DataFrame, *keys: str) -> DataFrame:
    """``(keys..., day_weights, low, usual, high)``: number and 0.1, 0.5 and 0.9 quantiles of the summaries of each group."""
    merged = summaries.groupBy(*keys).agg(F.sum("day_weights").alias("day_weights"), F.kll_merge_agg_double("summary").alias("summary"))
    quantile = lambda rank, name: F.kll_sketch_get_quantile_double("summary", F.lit(rank)).alias(name)
    return merged.select(*keys, "day_weights", quantile(0.1, "low"), quantile(0.5, "usual"), quantile(0.9, "high"))


def trailing_day_weights(summaries: DataFrame, months: int = 12) -> DataFrame:
    """:func:`usual_day_weight` of each stored month and fruit over the ``months`` months that end with it."""
    later = F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("later")
    spans = summaries.select("month", "fruit", "day_weights", "summary", later).withColumn("month", F.add_months("month", F.col("later")))
    spans = spans.join(summaries.select("month", "fruit").distinct(), ["month", "fruit"], "left_semi")
    return usual_day_weight(spans, "month", "fruit").withColumn("month", F.date_format("month", "yyyy-MM"))


def suspicious_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusual weights in the ``harvest`` table."""
    return unusual_weights(load_harvest(spark, tables_dir))


def usual_day_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day weights of the ``harvest`` table for each span of twelve months, from stored summaries."""
    path = new_work_folder(spark, "day-summaries")
    store_day_summaries(load_harvest(spark, tables_dir), path)
    return trailing_day_weights(spark.read.parquet(path))


# DuckDB SQL stating what the first query returns, over a view named ``harvest``. The second is approximate.

SUSPICIOUS_WEIGHTS_SQL = """
WITH h AS (SELECT gatherer, date, fruit, CAST(amount AS DECIMAL(18,6)) AS amount FROM harvest WHERE fruit IS NOT NULL AND amount IS NOT NULL),
v AS (SELECT fruit, CAST(amount * 4000000 AS HUGEINT) AS v FROM h),
m AS (SELECT fruit, (quantile_disc(v, 0.5 ORDER BY v) - quantile_disc(-v, 0.5 ORDER BY -v)) // 2 AS usual FROM v GROUP BY fruit),
d AS (SELECT fruit, usual, abs(v - usual) AS d FROM v JOIN m USING (fruit)),
k AS (SELECT fruit, any_value(usual) AS usual, (quantile_disc(d, 0.5 ORDER BY d) - quantile_disc(-d, 0.5 ORDER BY -d)) // 2 AS deviation FROM d GROUP BY fruit)
SELECT gatherer, date, fruit, amount, usual / 4000000 AS usual_amount, deviation / 4000000 AS usual_deviation
FROM h JOIN k USING (fruit) WHERE abs(CAST(amount * 4000000 AS HUGEINT) - usual) > 20 * deviation
"""
