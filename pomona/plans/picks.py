"""The ranking operators shown on monthly totals.

Weight totals per (month, gatherer) contain NULL months, NULL gatherers and
tied totals, which is what the tie and NULL rules of the ranking operators
are about; revenue totals per (month, gatherer) show the rank filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pomona.operators import ranking
from pomona.plans.reports import (
    GATHERER_BY_MONTH,
    GATHERER_REVENUE_BY_MONTH_SQL,
    GATHERER_VOLUME_BY_MONTH_SQL,
    VOLUME_BY_MONTH,
    HarvestReports,
)
from pomona.sources.tables import load_harvest, load_prices


def _monthly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    harvest = load_harvest(spark, tables_dir)
    return HarvestReports(harvest, "amount").gatherer_volume_by_month()


def top_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, the gatherer with the most weight."""
    return ranking.top_per_group(_monthly_volume(spark, tables_dir), ["month"], VOLUME_BY_MONTH, ["gatherer"])


def bottom_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, the gatherer with the least weight (a NULL total counts as least)."""
    return ranking.bottom_per_group(_monthly_volume(spark, tables_dir), ["month"], VOLUME_BY_MONTH, ["gatherer"])


def sort_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every monthly gatherer total, in ascending month order."""
    return ranking.sort_by_month(_monthly_volume(spark, tables_dir), then=["gatherer"])


def top_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The (month, gatherer) with the most weight of all."""
    return ranking.top_overall(_monthly_volume(spark, tables_dir), VOLUME_BY_MONTH, ["month", "gatherer"])


def bottom_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The (month, gatherer) with the least weight of all, NULL first."""
    return ranking.bottom_overall(_monthly_volume(spark, tables_dir), VOLUME_BY_MONTH, ["month", "gatherer"])


def rank_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue totals ranked within each month, keeping rank 1."""
    reports = HarvestReports.from_inputs(load_harvest(spark, tables_dir), load_prices(spark, tables_dir))
    ranked = ranking.with_rank(
        reports.gatherer_revenue_by_month(), ["month"], GATHERER_BY_MONTH, ["gatherer"], name="rank"
    )
    return ranking.rank_filter(ranked, "rank")


# DuckDB SQL stating what each query returns, over views named ``harvest`` and ``prices``.

_VOLUME = f"({GATHERER_VOLUME_BY_MONTH_SQL}) totals"
_PICK = "SELECT month, gatherer, total_volume_collected_by_gatherer FROM (SELECT *, row_number() OVER ({w}) AS pos FROM {src}) r WHERE pos = 1"

TOP_PER_GROUP_SQL = _PICK.format(
    w="PARTITION BY month ORDER BY total_volume_collected_by_gatherer DESC NULLS LAST, gatherer ASC NULLS LAST",
    src=_VOLUME,
)
BOTTOM_PER_GROUP_SQL = _PICK.format(
    w="PARTITION BY month ORDER BY total_volume_collected_by_gatherer ASC NULLS FIRST, gatherer ASC NULLS LAST",
    src=_VOLUME,
)
SORT_BY_MONTH_SQL = f"SELECT * FROM {_VOLUME} ORDER BY month ASC NULLS FIRST, gatherer ASC NULLS LAST"
TOP_OVERALL_SQL = (
    f"SELECT * FROM {_VOLUME} ORDER BY total_volume_collected_by_gatherer DESC NULLS LAST, "
    "month ASC NULLS LAST, gatherer ASC NULLS LAST LIMIT 1"
)
BOTTOM_OVERALL_SQL = (
    f"SELECT * FROM {_VOLUME} ORDER BY total_volume_collected_by_gatherer ASC NULLS FIRST, "
    "month ASC NULLS LAST, gatherer ASC NULLS LAST LIMIT 1"
)
RANK_FILTER_SQL = (
    "SELECT month, gatherer, revenue_by_gatherer_for_month FROM (SELECT *, row_number() OVER ("
    "PARTITION BY month ORDER BY revenue_by_gatherer_for_month DESC NULLS LAST, gatherer ASC NULLS LAST) AS pos "
    f"FROM ({GATHERER_REVENUE_BY_MONTH_SQL}) totals) r WHERE pos = 1"
)
