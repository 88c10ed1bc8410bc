"""Plan shape: pruned scans, broadcast only when small, no Python rows, partial top-1."""

from __future__ import annotations

import contextlib
import io

import pytest

from pomona.operators.join import harvest_price_join
from pomona.plans import picks, reports
from pomona.sources.tables import load_harvest, load_prices
from tests.conftest import tables


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


QUERIES = [
    reports.best_gatherer_per_month,
    reports.gatherer_speciality,
    reports.best_earning_fruit_by_month,
    reports.best_earning_fruit_overall,
    reports.least_earning_fruit_by_month,
    reports.least_earning_fruit_overall,
    reports.best_revenue_gatherer_per_month,
    reports.best_revenue_gatherer_overall,
    picks.sort_by_month,
    picks.rank_filter,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_rows_and_no_cartesian_product(spark, query):
    plan = _formatted(query(spark, tables("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_revenue_report_broadcasts_prices_and_limits_before_the_shuffle(spark):
    plan = _formatted(reports.best_revenue_gatherer_per_month(spark, tables("sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "PushedFilters: [IsNotNull(date), IsNotNull(fruit)]" in plan


def test_weight_report_reads_only_needed_columns(spark):
    plan = _formatted(reports.gatherer_speciality(spark, tables("sf0.001")))
    assert "ReadSchema: struct<gatherer:string,fruit:string,amount:double>" in plan
    assert "prices.parquet" not in plan


def test_per_group_windows_are_partitioned(spark):
    plan = _formatted(reports.best_gatherer_per_month(spark, tables("sf0.001")))
    assert "hashpartitioning(month" in plan


def test_building_a_query_starts_no_job(spark):
    folder = tables("sf0.001")
    harvest, prices = load_harvest(spark, folder), load_prices(spark, folder)
    spark.sparkContext.setJobGroup("building", "no job expected")
    try:
        harvest_price_join(harvest, prices)
        assert spark.sparkContext.statusTracker().getJobIdsForGroup("building") == []
    finally:
        spark.sparkContext.setJobGroup("", "")


@pytest.mark.parametrize("threshold", ["1k", "-1"])
def test_large_price_side_is_shuffled_not_broadcast(spark, threshold):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    folder = tables("sf0.001")
    assert "BroadcastHashJoin" in _formatted(harvest_price_join(load_harvest(spark, folder), load_prices(spark, folder)))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        plan = _formatted(harvest_price_join(load_harvest(spark, folder), load_prices(spark, folder)))
        assert "BroadcastHashJoin" not in plan
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_batch_summary_scans_each_input_once(spark, scratch):
    from pomona.plans.reports import harvest_summary
    from pomona.sources.csv import harvest_source, prices_source
    from tests.fixtures import write_delivery

    harvest_path, prices_path, _ = write_delivery(scratch, "basic")
    plan = _formatted(harvest_summary(harvest_source(spark, harvest_path), prices_source(spark, prices_path)))
    scans = [line for line in plan.splitlines() if line.startswith("(") and ") Scan csv" in line]
    assert len(scans) == 2
    assert plan.count("harvest.csv]") == 1 and plan.count("prices.csv]") == 1
    assert "BroadcastHashJoin LeftOuter" in plan
    assert "SortMergeJoin" not in plan
