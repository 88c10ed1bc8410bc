"""Checks on the inputs that explain surprising report figures.

* :func:`price_conflicts`: market days where a fruit has more than one price
  row. Every such row prices the day's harvests again, so revenue on these
  keys is counted once per price row; the check shows how much.
* :func:`unpriced_harvest`: weight per month and fruit that matches no price
  (a day without a market price, an off-spelt fruit, a NULL key). This weight
  counts toward the weight reports but earns no revenue.
* :func:`fruit_spelling_variants`: fruit names that are one name spelt more
  than one way (case, surrounding spaces, Unicode form). Such harvests never
  meet the prices of the usual spelling.

Each aggregates its inputs before combining them (map-side partial sums, so
hot keys shuffle one partial row per task). Spark broadcasts the price side
while it is below its threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pomona.functions.names import composed
from pomona.functions.scalars import bucket_month_text, month_bucket, round_total
from pomona.operators.join import JOIN_KEYS, harvest_with_prices
from pomona.sources.records import same_date_type
from pomona.sources.tables import load_harvest, load_prices


def conflicting_prices(harvest: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per (fruit, date) with two or more price rows.

    Columns: ``fruit, date, price_rows, distinct_prices, lowest_price,
    highest_price, harvest_weight, counted_revenue``. ``harvest_weight`` is the
    day's harvested weight of that fruit and ``counted_revenue`` the revenue
    the reports count for it (each harvest paired with every price row); both
    are rounded totals, NULL when nothing was harvested.
    """
    harvest, prices = same_date_type(harvest, prices)
    keyed = prices.where(F.col("date").isNotNull() & F.col("fruit").isNotNull())
    conflicts = (
        keyed.groupBy("date", "fruit")
        .agg(
            F.count(F.lit(1)).alias("price_rows"),
            F.countDistinct("price").alias("distinct_prices"),
            F.min("price").alias("lowest_price"),
            F.max("price").alias("highest_price"),
        )
        .where(F.col("price_rows") > 1)
    )
    lines = harvest_with_prices(harvest, keyed.join(conflicts, JOIN_KEYS, "left_semi")).where("priced")
    weights = lines.groupBy("date", "fruit").agg(F.sum("amount").alias("weight"), F.sum("revenue").alias("revenue"))
    return conflicts.join(weights, JOIN_KEYS, "left").select(
        "fruit",
        "date",
        "price_rows",
        "distinct_prices",
        F.col("lowest_price").cast("double").alias("lowest_price"),
        F.col("highest_price").cast("double").alias("highest_price"),
        round_total("weight").alias("harvest_weight"),
        round_total("revenue").alias("counted_revenue"),
    )


def unpriced_weight(harvest: DataFrame, prices: DataFrame) -> DataFrame:
    """Weight per (month, fruit) of harvests matching no price; NULL keys form groups.

    Columns: ``month, fruit, unpriced_rows, unpriced_weight``.
    """
    harvest, prices = same_date_type(harvest, prices)
    priced_keys = prices.where(F.col("date").isNotNull() & F.col("fruit").isNotNull()).select(*JOIN_KEYS).distinct()
    unpriced = harvest.join(priced_keys, JOIN_KEYS, "left_anti")
    date_type = unpriced.schema["date"].dataType
    return (
        unpriced.groupBy(month_bucket("date", date_type).alias("__month_bucket"), "fruit")
        .agg(F.count(F.lit(1)).alias("unpriced_rows"), F.sum("amount").alias("weight"))
        .select(
            bucket_month_text("__month_bucket", date_type).alias("month"),
            "fruit",
            "unpriced_rows",
            round_total("weight").alias("unpriced_weight"),
        )
    )


# Characters dropped from either end of a name when comparing spellings:
# ASCII white space and the no-break and ideographic spaces.
NAME_SPACES = " \t\n\x0b\f\r\u00a0\u2007\u202f\u3000"


def spelling_key(name: str | F.Column) -> F.Column:
    """The name in composed Unicode form, without surrounding spaces, in lower case."""
    column = F.col(name) if isinstance(name, str) else name
    return F.lower(F.btrim(composed(column), F.lit(NAME_SPACES)))


def spelling_variants(harvest: DataFrame, prices: DataFrame) -> DataFrame:
    """Every spelling of a fruit whose name is spelt more than one way.

    Columns: ``fruit_key`` (the shared name, see :func:`spelling_key`),
    ``fruit`` (one spelling as stored), ``harvest_rows``, ``harvest_weight``
    (rounded total, NULL without harvests or with only NULL amounts) and
    ``price_rows``. Rows are counted per spelling in each table before the
    names are compared, so the Unicode step runs once per distinct name,
    never per record.
    """
    harvested = (
        harvest.where(F.col("fruit").isNotNull())
        .groupBy("fruit")
        .agg(F.count(F.lit(1)).alias("harvest_rows"), F.sum("amount").alias("weight"))
    )
    priced = prices.where(F.col("fruit").isNotNull()).groupBy("fruit").agg(F.count(F.lit(1)).alias("price_rows"))
    names = harvested.join(priced, "fruit", "full_outer").withColumn("fruit_key", spelling_key("fruit"))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("fruit_key"))
    return (
        names.withColumn("spellings", spellings)
        .where(F.col("spellings") > 1)
        .select(
            "fruit_key",
            "fruit",
            F.coalesce(F.col("harvest_rows"), F.lit(0)).alias("harvest_rows"),
            round_total("weight").alias("harvest_weight"),
            F.coalesce(F.col("price_rows"), F.lit(0)).alias("price_rows"),
        )
    )


def fruit_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants of fruit names across the ``harvest`` and ``prices`` tables."""
    return spelling_variants(load_harvest(spark, tables_dir), load_prices(spark, tables_dir))


def price_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price conflicts of the ``harvest`` and ``prices`` tables of a tables folder."""
    return conflicting_prices(load_harvest(spark, tables_dir), load_prices(spark, tables_dir))


def unpriced_harvest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpriced weight of the ``harvest`` table against ``prices``."""
    return unpriced_weight(load_harvest(spark, tables_dir), load_prices(spark, tables_dir))


# DuckDB SQL stating what each query returns, over views named ``harvest`` and ``prices``.

PRICE_CONFLICTS_SQL = """
WITH p AS (SELECT fruit, date, CAST(price AS DECIMAL(18,6)) AS price FROM prices
           WHERE fruit IS NOT NULL AND date IS NOT NULL),
c AS (SELECT fruit, date, count(*) AS price_rows, count(DISTINCT price) AS distinct_prices,
             min(price) AS lowest_price, max(price) AS highest_price, sum(price) AS price_sum
      FROM p GROUP BY fruit, date HAVING count(*) > 1),
w AS (SELECT h.fruit, h.date, sum(CAST(h.amount AS DECIMAL(18,6))) AS weight,
             sum(CAST(h.amount AS DECIMAL(18,6)) * CAST(c.price_sum AS DECIMAL(19,6))) AS revenue
      FROM harvest h JOIN c ON h.fruit = c.fruit AND h.date = c.date GROUP BY h.fruit, h.date)
SELECT c.fruit, c.date, c.price_rows, c.distinct_prices,
       CAST(c.lowest_price AS DOUBLE) AS lowest_price, CAST(c.highest_price AS DOUBLE) AS highest_price,
       CAST(round(w.weight, 2) AS DOUBLE) AS harvest_weight,
       CAST(round(w.revenue, 2) AS DOUBLE) AS counted_revenue
FROM c LEFT JOIN w ON c.fruit = w.fruit AND c.date = w.date
"""

UNPRICED_HARVEST_SQL = """
WITH h AS (SELECT fruit, date, CAST(amount AS DECIMAL(18,6)) AS amount,
                  substring(CAST(date AS VARCHAR), 1, 7) AS month FROM harvest),
k AS (SELECT DISTINCT fruit, date FROM prices WHERE fruit IS NOT NULL AND date IS NOT NULL)
SELECT month, fruit, count(*) AS unpriced_rows, CAST(round(sum(amount), 2) AS DOUBLE) AS unpriced_weight
FROM h WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.fruit = h.fruit AND k.date = h.date)
GROUP BY month, fruit
"""

_KEY_SQL = (
    "lower(regexp_replace(nfc_normalize(fruit), "
    "'^[ \\t\\n\\x{000B}\\f\\r\\x{00A0}\\x{2007}\\x{202F}\\x{3000}]+|"
    "[ \\t\\n\\x{000B}\\f\\r\\x{00A0}\\x{2007}\\x{202F}\\x{3000}]+$', '', 'g'))"
)

FRUIT_SPELLING_VARIANTS_SQL = f"""
WITH h AS (SELECT fruit, count(*) AS harvest_rows, sum(CAST(amount AS DECIMAL(18,6))) AS weight
           FROM harvest WHERE fruit IS NOT NULL GROUP BY fruit),
p AS (SELECT fruit, count(*) AS price_rows FROM prices WHERE fruit IS NOT NULL GROUP BY fruit),
n AS (SELECT coalesce(h.fruit, p.fruit) AS fruit, h.harvest_rows, h.weight, p.price_rows
      FROM h FULL OUTER JOIN p ON h.fruit = p.fruit),
k AS (SELECT *, {_KEY_SQL} AS fruit_key FROM n)
SELECT fruit_key, fruit, coalesce(harvest_rows, 0) AS harvest_rows,
       CAST(round(weight, 2) AS DOUBLE) AS harvest_weight, coalesce(price_rows, 0) AS price_rows
FROM k WHERE fruit_key IN (SELECT fruit_key FROM k GROUP BY fruit_key HAVING count(*) > 1)
"""
