"""The two inputs every report starts from, in a fixed shape.

* harvest: one picking record per row, ``(gatherer, date, fruit, amount)``.
  There is no key; a repeated row is a second record and adds up.
* prices: the daily market price per fruit, ``(fruit, date, price)``. Meant to
  hold one row per ``(fruit, date)`` but nothing enforces it; a repeated key
  prices a harvest twice.

Columns are picked by name, so column order in the input is free and extra
columns are dropped; a missing column is an error that names it. Measures
become exact ``decimal(18,6)`` (see :mod:`pomona.functions.measures`). Text
columns are kept exactly as delivered: case, white space and Unicode form all
count when rows are grouped or joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pomona.functions.measures import measure_of

HARVEST_COLUMNS = ("gatherer", "date", "fruit", "amount")
PRICE_COLUMNS = ("fruit", "date", "price")


class MissingColumnError(ValueError):
    """An input lacks a column the job needs."""

    def __init__(self, missing: Sequence[str], available: Sequence[str]):
        self.missing = list(missing)
        super().__init__(
            f"missing column(s) {', '.join(repr(m) for m in missing)}; "
            f"the input has {', '.join(repr(a) for a in available) or 'no columns'}"
        )


def _case_sensitive(df: DataFrame) -> bool:
    return str(df.sparkSession.conf.get("spark.sql.caseSensitive", "false")).lower() == "true"


def require_columns(df: DataFrame, names: Sequence[str]) -> None:
    """Raise :class:`MissingColumnError` unless ``df`` has every named column.

    Names match the way Spark resolves them: ignoring case unless
    ``spark.sql.caseSensitive`` is set.
    """
    if _case_sensitive(df):
        present = set(df.columns)
        missing = [n for n in names if n not in present]
    else:
        present = {c.lower() for c in df.columns}
        missing = [n for n in names if n.lower() not in present]
    if missing:
        raise MissingColumnError(missing, df.columns)


def project_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep the named columns in the given order, under those names; every row stays."""
    require_columns(df, names)
    return df.select(*[F.col(n).alias(n) for n in names])


def harvest_records(df: DataFrame) -> DataFrame:
    """Any harvest-shaped DataFrame as ``(gatherer, date, fruit, amount)``.

    ``amount`` becomes ``decimal(18,6)``; text amounts are parsed, unreadable
    ones become NULL.
    """
    df = project_columns(df, HARVEST_COLUMNS)
    return df.select("gatherer", "date", "fruit", measure_of(df, "amount").alias("amount"))


def price_records(df: DataFrame) -> DataFrame:
    """Any price-shaped DataFrame as ``(fruit, date, price)`` with a decimal price."""
    df = project_columns(df, PRICE_COLUMNS)
    return df.select("fruit", "date", measure_of(df, "price").alias("price"))


_TIME_TYPES = (T.TimestampType, T.TimestampNTZType)


def same_date_type(harvest: DataFrame, prices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Make the two ``date`` columns comparable.

    Typed dates compare as dates and text dates as exact text. A date meets a
    timestamp as midnight of that day, as in Spark's own comparison. When one
    side is text and the other typed, both are compared as text, so a typed
    date matches only its ISO spelling.
    """
    h_type = harvest.schema["date"].dataType
    p_type = prices.schema["date"].dataType
    if h_type == p_type:
        return harvest, prices
    if isinstance(h_type, T.DateType) and isinstance(p_type, _TIME_TYPES):
        return harvest.withColumn("date", F.col("date").cast(p_type)), prices
    if isinstance(p_type, T.DateType) and isinstance(h_type, _TIME_TYPES):
        return harvest, prices.withColumn("date", F.col("date").cast(h_type))
    return (
        harvest.withColumn("date", F.col("date").cast("string")),
        prices.withColumn("date", F.col("date").cast("string")),
    )
