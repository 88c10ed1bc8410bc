"""Grouped totals: exact sums rounded once.

A total is the exact sum of the group's non-NULL values, rounded half away
from zero to two places after summing and given as double; a group whose
values are all NULL totals NULL. NULL keys form groups of their own.

Spark aggregates in two steps: each task first sums its own rows per key
(map-side combine) and only those partial sums are shuffled. A key holding a
large share of the rows therefore costs one partial row per task, not one
row per record, so skewed gatherers or fruits do not pile up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomona.functions.scalars import bucket_month_text, month_bucket, total

_BUCKET = "__month_bucket"


def grouped_total(df: DataFrame, keys: Sequence[str], measure: str, alias: str) -> DataFrame:
    """``(keys..., alias)`` with ``alias`` the rounded total of ``measure`` per key.

    The key ``month`` may be named even when ``df`` has only ``date``: it is
    then derived from the date through a month bucket, grouped on the bucket
    and turned into ``yyyy-MM`` text after aggregation.
    """
    keys = list(keys)
    if "month" in keys and "month" not in df.columns:
        date_type = df.schema["date"].dataType
        group = [month_bucket("date", date_type).alias(_BUCKET) if k == "month" else F.col(k) for k in keys]
        out = [bucket_month_text(_BUCKET, date_type).alias("month") if k == "month" else F.col(k) for k in keys]
        return df.groupBy(*group).agg(total(measure).alias(alias)).select(*out, alias)
    return df.groupBy(*keys).agg(total(measure).alias(alias)).select(*keys, alias)
