"""Row-level expressions shared by every report.

* ``month``: the first seven characters of the date as text, ``yyyy-MM`` for
  ISO dates. A date delivered as other text keeps its own prefix
  (``17/06/2`` for ``17/06/2019``); a NULL date gives a NULL month.
* ``revenue``: weight times that day's price, exact and unrounded.
* totals: summed exactly, then rounded once to two places, halves away from
  zero, and given as double.

Grouping by month is done on a cheap month bucket (the first day of the month
for typed dates) and turned into text only after aggregation, so the per-row
cost of formatting dates as text is paid once per group instead of once per
row. Both give the same text, since the first seven characters of a date
depend only on its year and month.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_key(date: str | Column) -> Column:
    """The date's first seven characters as text (``yyyy-MM`` for ISO dates)."""
    return F.substring(_col(date).cast("string"), 1, 7)


def month_bucket(date: str | Column, date_type: T.DataType) -> Column:
    """A grouping key with one value per month, cheaper than :func:`month_key`.

    Use :func:`bucket_month_text` on the aggregated bucket to get the month.
    """
    c = _col(date)
    if isinstance(date_type, T.DateType):
        return F.trunc(c, "MM")
    if isinstance(date_type, (T.TimestampType, T.TimestampNTZType)):
        return F.trunc(F.to_date(c), "MM")
    return month_key(c)


def bucket_month_text(bucket: str | Column, date_type: T.DataType) -> Column:
    """Month text of a bucket made by :func:`month_bucket`."""
    c = _col(bucket)
    if isinstance(date_type, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return month_key(c)
    return c


def line_revenue(amount: str | Column = "amount", price: str | Column = "price") -> Column:
    """Weight times price, unrounded; NULL when either is NULL.

    For two ``decimal(18,6)`` inputs the result is an exact ``decimal(37,12)``.
    """
    return _col(amount) * _col(price)


def round_total(value: str | Column) -> Column:
    """Round to two places, halves away from zero, and give it as double."""
    return F.round(_col(value), 2).cast("double")


def total(value: str | Column) -> Column:
    """Exact sum of the non-NULL values, rounded once by :func:`round_total`.

    An empty or all-NULL group totals NULL.
    """
    return round_total(F.sum(_col(value)))
