"""Row-level views of the harvest: projection, the price join and derived columns.

Each function reads the ``harvest`` (and where needed ``prices``) table of a
tables folder and returns one row per harvest row or per harvest-price pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pomona.functions.scalars import month_key as month_of
from pomona.functions.scalars import round_total as rounded
from pomona.operators import join
from pomona.sources.records import HARVEST_COLUMNS
from pomona.sources.records import project_columns as keep_columns
from pomona.sources.tables import load_harvest, load_prices, read_table


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four harvest columns by name, in fixed order, every row as stored."""
    return keep_columns(read_table(spark, tables_dir, "harvest"), HARVEST_COLUMNS)


def harvest_price_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each harvest paired with every price of its fruit on its day."""
    return join.harvest_price_join(load_harvest(spark, tables_dir), load_prices(spark, tables_dir))


def line_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced harvest lines with their exact revenue."""
    return join.priced_lines(load_harvest(spark, tables_dir), load_prices(spark, tables_dir))


def revenue_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced harvest lines with revenue and month."""
    return join.revenue_facts(load_harvest(spark, tables_dir), load_prices(spark, tables_dir))


def month_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harvest rows tagged with their month text."""
    return load_harvest(spark, tables_dir).withColumn("month", month_of("date"))


def round_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harvest rows with the weight rounded to two places, halves away from zero."""
    return load_harvest(spark, tables_dir).withColumn("amount_rounded", rounded("amount"))


# DuckDB SQL stating what each query returns, over views named ``harvest`` and ``prices``.

PROJECT_COLUMNS_SQL = "SELECT gatherer, date, fruit, amount FROM harvest"

_TYPED_HARVEST = "SELECT gatherer, date, fruit, CAST(amount AS DECIMAL(18,6)) AS amount FROM harvest"
_TYPED_PRICES = "SELECT fruit, date, CAST(price AS DECIMAL(18,6)) AS price FROM prices"

HARVEST_PRICE_JOIN_SQL = f"""
SELECT h.gatherer, h.date, h.fruit, h.amount, p.price
FROM ({_TYPED_HARVEST}) h JOIN ({_TYPED_PRICES}) p ON h.date = p.date AND h.fruit = p.fruit
"""

LINE_REVENUE_SQL = f"""
SELECT h.gatherer, h.date, h.fruit, h.amount, p.price, CAST(h.amount AS DECIMAL(19,6)) * p.price AS revenue
FROM ({_TYPED_HARVEST}) h JOIN ({_TYPED_PRICES}) p ON h.date = p.date AND h.fruit = p.fruit
"""

REVENUE_FACTS_SQL = f"""
SELECT h.gatherer, h.date, h.fruit, h.amount, p.price, CAST(h.amount AS DECIMAL(19,6)) * p.price AS revenue,
       substring(CAST(h.date AS VARCHAR), 1, 7) AS month
FROM ({_TYPED_HARVEST}) h JOIN ({_TYPED_PRICES}) p ON h.date = p.date AND h.fruit = p.fruit
"""

MONTH_KEY_SQL = f"SELECT *, substring(CAST(date AS VARCHAR), 1, 7) AS month FROM ({_TYPED_HARVEST}) h"

ROUND_TOTAL_SQL = f"SELECT *, CAST(round(amount, 2) AS DOUBLE) AS amount_rounded FROM ({_TYPED_HARVEST}) h"
