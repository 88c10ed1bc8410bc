"""Products and quotients of totals, exact until their one rounding.

A total has up to 38 digits, so a product of two does not fit Spark's
decimals. These functions run on totals after aggregation, never per record.
"""

from __future__ import annotations

from fractions import Fraction

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def to_hundredths(value: Fraction) -> float:
    """``value`` rounded to two places, halves away from zero."""
    cents = int(abs(value) * 100 + Fraction(1, 2))
    return (cents if value > 0 else -cents) / 100


@F.pandas_udf(T.DoubleType())
def rounded_product(a: pd.Series, b: pd.Series) -> pd.Series:
    """``a * b`` to two places; NULL when either is NULL."""
    rows = [None if x is None or y is None else to_hundredths(Fraction(x) * Fraction(y)) for x, y in zip(a, b, strict=True)]
    return pd.Series(rows, dtype="float64")


@F.pandas_udf(T.DoubleType())
def rounded_share(whole: pd.Series, a: pd.Series, b: pd.Series, c: pd.Series) -> pd.Series:
    """``whole + a * b / c`` to two places, for values without NULL and ``c`` other than zero."""
    rows = [to_hundredths(Fraction(w) + Fraction(x) * Fraction(y) / Fraction(z)) for w, x, y, z in zip(whole, a, b, c, strict=True)]
    return pd.Series(rows, dtype="float64")
