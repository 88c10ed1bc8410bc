"""The reporting run: one run id, replace on rerun, nothing left cached."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from pomona.plans.batch import main, read_reports, report_changes, run_report_batch
from pomona.plans.reports import REPORT_NAMES, HarvestReports, harvest_summary, summary_pair
from pomona.sources.csv import harvest_source, prices_source
from pomona.sources.records import harvest_records, price_records
from tests.fixtures import write_delivery


def _persisted(spark) -> int:
    return spark.sparkContext._jsc.getPersistentRDDs().size()


def _contents(folder, suffix):
    return {str(f): f.read_bytes() for f in Path(folder).glob(f"*{suffix}/*")}


def _standalone(spark, harvest_path, prices_path):
    built = HarvestReports.from_inputs(harvest_source(spark, harvest_path), prices_source(spark, prices_path))
    rows = []
    for name in REPORT_NAMES:
        df = built.report(name)
        cols = df.columns
        for r in df.collect():
            d = r.asDict()
            rows.append((name, d.get("month"), d.get("gatherer"), d.get("fruit"), d[cols[-1]]))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("fixture", ["basic", "edge"])
@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_batch_equals_standalone_reports(spark, scratch, fixture, fmt):
    harvest_path, prices_path, _ = write_delivery(scratch, fixture)
    written = run_report_batch(spark, harvest_path, prices_path, f"{scratch}/out", "42", fmt=fmt)
    assert list(written) == list(REPORT_NAMES)
    assert all(p.endswith(f"_42.{fmt}") for p in written.values())
    got = sorted(map(tuple, read_reports(spark, f"{scratch}/out", "42", fmt=fmt).collect()), key=repr)
    assert got == _standalone(spark, harvest_path, prices_path)
    assert _persisted(spark) == 0


def test_batch_to_tables(spark, scratch):
    harvest_path, prices_path, _ = write_delivery(scratch, "basic")
    run_report_batch(spark, harvest_path, prices_path, None, fmt="table", table_prefix="basic_run_")
    got = sorted(map(tuple, read_reports(spark, None, "", fmt="table", table_prefix="basic_run_").collect()), key=repr)
    assert got == _standalone(spark, harvest_path, prices_path)


def test_rerun_with_same_run_id_replaces_and_leaves_other_runs(spark, scratch):
    harvest_path, prices_path, _ = write_delivery(scratch, "edge")
    out = f"{scratch}/out"
    run_report_batch(spark, harvest_path, prices_path, out, "1", reports=REPORT_NAMES[:2])
    before = _contents(f"{out}/csv", "_1.csv")
    # A run stopped after three reports, then restarted with the same run id.
    run_report_batch(spark, harvest_path, prices_path, out, "2", reports=REPORT_NAMES[:3])
    run_report_batch(spark, harvest_path, prices_path, out, "2")
    got = sorted(map(tuple, read_reports(spark, out, "2").collect()), key=repr)
    assert got == _standalone(spark, harvest_path, prices_path)
    assert before and _contents(f"{out}/csv", "_1.csv") == before


def test_unknown_report_is_refused_before_any_write(spark, scratch):
    harvest_path, prices_path, _ = write_delivery(scratch, "basic")
    with pytest.raises(ValueError, match="unknown report"):
        run_report_batch(spark, harvest_path, prices_path, f"{scratch}/out", "9", reports=[REPORT_NAMES[0], "nope"])
    assert not os.path.exists(f"{scratch}/out")
    assert _persisted(spark) == 0


def test_nothing_stays_cached_when_a_write_fails(spark, scratch):
    harvest_path, prices_path, _ = write_delivery(scratch, "basic")
    # The third report's table already exists with other columns, so its append fails.
    spark.createDataFrame([(1,)], "unrelated int").write.saveAsTable(f"failing_run_{REPORT_NAMES[2]}")
    with pytest.raises(AnalysisException):
        run_report_batch(spark, harvest_path, prices_path, None, fmt="table", table_prefix="failing_run_")
    assert spark.table(f"failing_run_{REPORT_NAMES[0]}").count() == 2
    assert _persisted(spark) == 0


def test_nothing_stays_cached_when_the_input_fails(spark, scratch):
    harvest_path, prices_path, _ = write_delivery(scratch, "basic")
    with open(harvest_path, "a") as fh:
        fh.write("Ada,2024-01-05,apple,5e12\n")
    with pytest.raises(Exception, match="1e12"):
        run_report_batch(spark, harvest_path, prices_path, f"{scratch}/out", "9")
    assert _persisted(spark) == 0


def test_default_run_id_is_shared_by_all_reports(spark, scratch):
    harvest_path, prices_path, _ = write_delivery(scratch, "basic")
    written = run_report_batch(spark, harvest_path, prices_path, f"{scratch}/out")
    ids = {p.rsplit("_", 1)[1] for p in written.values()}
    assert len(ids) == 1 and ids.pop().removesuffix(".csv").isdigit()


def test_command_line_entry(spark, scratch, capsys):
    harvest_path, prices_path, _ = write_delivery(scratch, "basic")
    main(["--harvest", harvest_path, "--prices", prices_path, "--output", f"{scratch}/cli", "--run-id", "7"])
    printed = capsys.readouterr().out.strip().splitlines()
    assert [line.split("\t")[0] for line in printed] == list(REPORT_NAMES)
    assert read_reports(spark, f"{scratch}/cli", "7").count() == 14


def test_batch_can_quarantine_unreadable_rows_first(spark, scratch):
    harvest_path, prices_path, expected = write_delivery(scratch, "basic")
    # A made-up unreadable weight on an extra row.
    with open(harvest_path, "a") as fh:
        fh.write("Dee,2024-01-05,apple,12kg\n")
    run_report_batch(spark, harvest_path, prices_path, f"{scratch}/out", "5", quarantine_path=f"{scratch}/quarantine")
    flagged = [tuple(r) for r in spark.read.parquet(f"{scratch}/quarantine").collect()]
    assert flagged == [("harvest_text", "Dee", "2024-01-05", "apple", "12kg")]
    back = [tuple(r) for r in read_reports(spark, f"{scratch}/out", "5").collect()]
    # The row stays in the reports with a NULL weight: one more speciality row.
    assert len(back) == 15
    assert ("gatherer_speciality", None, "Dee", "apple", None) in back


def test_report_changes_between_two_runs(spark, scratch):
    harvest_path, prices_path, _ = write_delivery(scratch, "basic")
    run_report_batch(spark, harvest_path, prices_path, f"{scratch}/out", "1")
    # A made-up correction: pear on 2024-02-02 cost 1.00, not 3.00.
    corrected = f"{scratch}/corrected.csv"
    with open(prices_path) as src, open(corrected, "w") as dst:
        dst.write(src.read().replace("pear,2024-02-02,3.00", "pear,2024-02-02,1.00"))
    run_report_batch(spark, harvest_path, corrected, f"{scratch}/out", "2")
    changes = report_changes(read_reports(spark, f"{scratch}/out", "1"), read_reports(spark, f"{scratch}/out", "2"))
    got = sorted(map(tuple, changes.collect()), key=repr)
    assert got == sorted(
        [
            ("only_old", "best_earning_fruit_by_month", "2024-02", None, "pear", 24.0),
            ("only_new", "best_earning_fruit_by_month", "2024-02", None, "cherry", 21.0),
            ("only_old", "least_earning_fruit_by_month", "2024-02", None, "apple", 12.0),
            ("only_new", "least_earning_fruit_by_month", "2024-02", None, "pear", 8.0),
            ("only_old", "best_revenue_gatherer_per_month", "2024-02", "Cy", None, 39.0),
            ("only_new", "best_revenue_gatherer_per_month", "2024-02", "Cy", None, 23.0),
            ("only_old", "least_earning_fruit_overall", None, None, "apple", 31.48),
            ("only_new", "least_earning_fruit_overall", None, None, "pear", 16.0),
        ],
        key=repr,
    )


def test_batch_survives_a_failed_task(scratch):
    harvest_path, prices_path, _ = write_delivery(scratch, "edge")
    root = Path(__file__).resolve().parents[1]
    env = {**os.environ, "PYTHONPATH": os.pathsep.join(filter(None, [str(root), os.environ.get("PYTHONPATH")]))}
    done = subprocess.run(
        [sys.executable, str(root / "tests" / "retry_run.py"), harvest_path, prices_path, f"{scratch}/out"],
        capture_output=True,
        text=True,
        timeout=600,
        env=env,
    )
    assert done.stdout.strip().splitlines()[-1] == "same", done.stderr[-2000:]


def test_summary_has_only_what_the_reports_need(spark):
    harvest = spark.createDataFrame([("Ada", "2023-01-05", "apple", "2"), ("Bo", "2023-01-05", "pear", "3")], "gatherer string, date string, fruit string, amount string")
    prices = spark.createDataFrame([("apple", "2023-01-05", "1.5")], "fruit string, date string, price string")
    harvest, prices = harvest_records(harvest), price_records(prices)
    summary = harvest_summary(harvest, prices, [summary_pair(["month", "gatherer"])])
    assert sorted((r["month"], r["gatherer"], r["fruit"], float(r["volume"])) for r in summary.collect()) == [("2023-01", "Ada", None, 2.0), ("2023-01", "Bo", None, 3.0)]
    by_fruit = harvest_summary(harvest, prices, [summary_pair(["fruit"])])
    assert sorted((r["month"], r["fruit"], r["priced"]) for r in by_fruit.collect()) == [("2023-01", "apple", True), ("2023-01", "pear", False)]


def test_summary_brings_a_gatherers_rows_together_first(spark):
    """Otherwise each task holds sums for nearly every row, as it sees most gatherers only once."""
    harvest = spark.range(4000).selectExpr("concat('Picker ', id % 1000) AS gatherer", "DATE'2023-01-05' AS date", "'apple' AS fruit", "CAST(1 AS decimal(18,6)) AS amount").repartition(4)
    prices = price_records(spark.createDataFrame([("apple", dt.date(2023, 1, 5), 2.0)], "fruit string, date date, price double"))
    summary = harvest_summary(harvest, prices)
    plan = summary._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Join") < plan.index("RebalancePartitions [gatherer")
    assert summary.where("gatherer IS NOT NULL AND month IS NOT NULL AND volume = 4 AND revenue = 8").count() == 1000


def test_summary_by_one_pair_sends_sums_and_not_rows(spark):
    harvest = spark.range(4000).selectExpr("concat('Picker ', id % 10) AS gatherer", "DATE'2023-01-05' AS date", "'apple' AS fruit", "CAST(1 AS decimal(18,6)) AS amount").repartition(4)
    prices = price_records(spark.createDataFrame([("apple", dt.date(2023, 1, 5), 2.0)], "fruit string, date date, price double"))
    summary = harvest_summary(harvest, prices, [("month", "gatherer")])
    assert "RebalancePartitions" not in summary._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r["gatherer"], float(r["volume"]), float(r["revenue"])) for r in summary.collect()) == [(f"Picker {n}", 400.0, 800.0) for n in range(10)]
