"""Picking winners: the top or bottom row per group or overall.

Ties never leave the winner to chance: after the measure, rows are ordered by
tie-break columns ascending in code-point order, NULLs last. For the highest
measure NULL totals rank last; for the lowest they rank first, so a group
whose total is NULL wins "lowest".

Per-group picks use ``row_number`` over a window partitioned by the group and
keep rank 1. Spark plans this with a window group limit that keeps only each
task's leading row per group before the shuffle, so a group with many rows
sends one row per task, not all of them. Overall picks are a sort with limit
1, which each task answers locally before a single merge of one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANK = "__rank"


def ordering(measure: str, ties: Sequence[str], highest: bool) -> list[Column]:
    """Sort order putting the winner first."""
    first = F.desc_nulls_last(measure) if highest else F.asc_nulls_first(measure)
    return [first] + [F.asc_nulls_last(t) for t in ties]


def with_rank(
    df: DataFrame, groups: Sequence[str], measure: str, ties: Sequence[str], highest: bool = True, name: str = RANK
) -> DataFrame:
    """``df`` with a 1-based rank column within each group."""
    window = Window.partitionBy(*groups).orderBy(*ordering(measure, ties, highest))
    return df.withColumn(name, F.row_number().over(window))


def rank_filter(df: DataFrame, rank: str = RANK) -> DataFrame:
    """Keep only the rows ranked first; the rank column is dropped."""
    return df.where(F.col(rank) == 1).drop(rank)


def top_per_group(df: DataFrame, groups: Sequence[str], measure: str, ties: Sequence[str]) -> DataFrame:
    """Per group, the row with the highest measure (NULL last)."""
    return rank_filter(with_rank(df, groups, measure, ties, highest=True))


def bottom_per_group(df: DataFrame, groups: Sequence[str], measure: str, ties: Sequence[str]) -> DataFrame:
    """Per group, the row with the lowest measure (NULL first)."""
    return rank_filter(with_rank(df, groups, measure, ties, highest=False))


def top_overall(df: DataFrame, measure: str, ties: Sequence[str]) -> DataFrame:
    """The single row with the highest measure; no rows for empty input."""
    return df.orderBy(*ordering(measure, ties, highest=True)).limit(1)


def bottom_overall(df: DataFrame, measure: str, ties: Sequence[str]) -> DataFrame:
    """The single row with the lowest measure, NULL first; no rows for empty input."""
    return df.orderBy(*ordering(measure, ties, highest=False)).limit(1)


def sort_by_month(df: DataFrame, then: Sequence[str] = ()) -> DataFrame:
    """Ascending month order, NULL month first.

    Extra ``then`` columns refine the order inside a month, which also lets
    the range partitioner split a month holding many rows across tasks.
    """
    return df.orderBy(F.asc_nulls_first("month"), *[F.asc_nulls_last(c) for c in then])
