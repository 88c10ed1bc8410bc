"""The reporting run: eight reports from one harvest and one price delivery.

Reads the harvest and price CSV files (every cell as text, columns by header
name, measures parsed exactly), computes the eight reports and writes each one
under a single run id:

* ``csv`` (default): ``<root>/csv/<report>_<run_id>.csv``, replacing a folder
  of the same name, so rerunning a stopped run with its run id leaves exactly
  one complete copy of every report and other run ids untouched;
* ``parquet``: appended to ``<root>/parquet/<report>_<run_id>.parquet``, at
  most ``num_files`` files per write;
* ``table``: appended to the catalog table ``<prefix><report>``.

The harvest is scanned and joined to the prices once: the run first builds the
weight and revenue summary by each pair of month, gatherer and fruit (see
:func:`pomona.plans.reports.harvest_summary`), keeps it for the eight writes
and releases it afterwards, also when a write fails. Lost cached blocks are
recomputed from the inputs, so losing an executor mid-run costs time, not
results. The eight reports are small jobs over that summary; they are
submitted together from separate driver threads so that they share the
cluster instead of queueing one after another.

Run it with ``spark-submit --py-files pomona.zip pomona/plans/batch.py
--harvest H --prices P --output ROOT`` or ``python -m pomona.plans.batch ...``.
"""

from __future__ import annotations

import argparse
import logging
import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.plans.audit import quarantine_unreadable
from pomona.plans.reports import ORDERED_REPORTS, REPORT_NAMES, HarvestReports, harvest_summary, summary_pair
from pomona.session import RECOMMENDED_CONF
from pomona.sinks.files import csv_sink, parquet_sink, report_path, table_sink
from pomona.sources.csv import harvest_source, prices_source, read_text_csv

log = logging.getLogger(__name__)

FORMATS = ("csv", "parquet", "table")

# Columns of each report, in written order; the last one is the report's total.
REPORT_COLUMNS = {
    "best_gatherer_per_month": ("month", "gatherer", "total_volume_collected_by_gatherer"),
    "gatherer_speciality": ("gatherer", "fruit", "total_volume_collected"),
    "best_earning_fruit_by_month": ("month", "fruit", "revenue_of_fruit_for_month"),
    "best_earning_fruit_overall": ("fruit", "overall_revenue_of_fruit"),
    "least_earning_fruit_by_month": ("month", "fruit", "revenue_of_fruit_for_month"),
    "least_earning_fruit_overall": ("fruit", "overall_revenue_of_fruit"),
    "best_revenue_gatherer_per_month": ("month", "gatherer", "revenue_by_gatherer_for_month"),
    "best_revenue_gatherer_overall": ("gatherer", "overall_revenue_by_gatherer"),
}


def new_run_id() -> str:
    """The epoch second now, as text."""
    return str(int(time.time()))


def write_reports(
    harvest: DataFrame,
    prices: DataFrame,
    output_root: str | None,
    run_id: str | int | None = None,
    fmt: str = "csv",
    num_files: int | None = None,
    table_prefix: str = "",
    reports: Sequence[str] = REPORT_NAMES,
) -> dict[str, str]:
    """Compute and write the named reports under one run id.

    Returns where each report went (a folder, or a table name). Nothing stays
    cached afterwards, whether the writes succeed or not.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; expected one of {', '.join(FORMATS)}")
    if fmt != "table" and not output_root:
        raise ValueError("an output root is needed for folder output")
    run_id = str(run_id) if run_id is not None else new_run_id()
    unknown = [name for name in reports if name not in REPORT_NAMES]
    if unknown:
        raise ValueError(f"unknown report(s) {', '.join(unknown)}; expected some of {', '.join(REPORT_NAMES)}")
    pairs = dict.fromkeys(summary_pair(REPORT_COLUMNS[name][:-1]) for name in reports)
    summary = harvest_summary(harvest, prices, list(pairs)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        built = HarvestReports.from_summary(summary)
        frames = {name: built.report(name) for name in reports}
        # Fill the cache once, so that the concurrent writes all read it.
        summary.count()

        def write(name: str) -> str:
            df, ordered = frames[name], name in ORDERED_REPORTS
            df.sparkSession.sparkContext.setJobDescription(f"report {name} run {run_id}")
            if fmt == "csv":
                return csv_sink(df, output_root, name, run_id, num_files, ordered)
            if fmt == "parquet":
                return parquet_sink(df, output_root, name, run_id, num_files or 1, ordered)
            return table_sink(df, f"{table_prefix}{name}", num_files, ordered)

        with ThreadPoolExecutor(max_workers=max(1, len(frames))) as pool:
            futures = {name: pool.submit(write, name) for name in frames}
        written = {name: future.result() for name, future in futures.items()}
        log.info("report run %s wrote %d report(s) as %s", run_id, len(written), fmt)
        return written
    finally:
        summary.unpersist()


def run_report_batch(
    spark: SparkSession,
    harvest_path: str,
    prices_path: str,
    output_root: str | None,
    run_id: str | int | None = None,
    fmt: str = "csv",
    num_files: int | None = None,
    table_prefix: str = "",
    reports: Sequence[str] = REPORT_NAMES,
    quarantine_path: str | None = None,
) -> dict[str, str]:
    """Read the two CSV deliveries and write the reports; see :func:`write_reports`.

    With ``quarantine_path``, rows whose measure cell cannot be read are first
    written there (see :mod:`pomona.plans.audit`); the reports still count
    them, with a NULL measure.
    """
    run_id = str(run_id) if run_id is not None else new_run_id()
    if quarantine_path:
        quarantine_unreadable(read_text_csv(spark, harvest_path), read_text_csv(spark, prices_path), quarantine_path)
    return write_reports(
        harvest_source(spark, harvest_path),
        prices_source(spark, prices_path),
        output_root,
        run_id,
        fmt,
        num_files,
        table_prefix,
        reports,
    )


def _as_rows(name: str, df: DataFrame) -> DataFrame:
    cols = REPORT_COLUMNS[name]
    value = cols[-1]
    pick = [F.col(k).cast("string") if k in cols[:-1] else F.lit(None).cast("string") for k in ("month", "gatherer", "fruit")]
    return df.select(
        F.lit(name).alias("report"),
        pick[0].alias("month"),
        pick[1].alias("gatherer"),
        pick[2].alias("fruit"),
        F.col(value).cast("double").alias("value"),
    )


def read_reports(
    spark: SparkSession,
    output_root: str | None,
    run_id: str | int,
    fmt: str = "csv",
    table_prefix: str = "",
    reports: Sequence[str] = REPORT_NAMES,
) -> DataFrame:
    """The reports of one run read back as ``(report, month, gatherer, fruit, value)``.

    ``month``, ``gatherer`` and ``fruit`` are NULL where a report lacks them;
    ``value`` is the report's total.
    """
    parts = []
    for name in reports:
        if fmt == "csv":
            df = read_text_csv(spark, report_path(output_root, "csv", name, run_id))
        elif fmt == "parquet":
            df = spark.read.parquet(report_path(output_root, "parquet", name, run_id))
        else:
            df = spark.table(f"{table_prefix}{name}")
        parts.append(_as_rows(name, df))
    return reduce(DataFrame.unionByName, parts)


def report_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Report rows that differ between two runs, as read by :func:`read_reports`.

    Columns: ``change`` (``only_old`` or ``only_new``) followed by ``report,
    month, gatherer, fruit, value``. A winner or total that changed shows as
    one row of each kind; a group that appeared or disappeared as one row.
    The comparison is an exact multiset difference, so a row present twice
    in one run and once in the other is listed once.
    """
    columns = ["report", "month", "gatherer", "fruit", "value"]
    old, new = old.select(*columns), new.select(*columns)
    gone = old.exceptAll(new).select(F.lit("only_old").alias("change"), *columns)
    came = new.exceptAll(old).select(F.lit("only_new").alias("change"), *columns)
    return gone.unionByName(came)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Write the eight harvest reports under one run id.")
    parser.add_argument("--harvest", required=True, help="harvest CSV file or folder")
    parser.add_argument("--prices", required=True, help="price CSV file or folder")
    parser.add_argument("--output", help="output root folder (csv and parquet)")
    parser.add_argument("--run-id", help="run id; the epoch second at the start by default")
    parser.add_argument("--format", default="csv", choices=FORMATS)
    parser.add_argument("--num-files", type=int, help="files per report write")
    parser.add_argument("--table-prefix", default="", help="table name prefix (table output)")
    parser.add_argument("--quarantine", help="folder for raw rows with unreadable measures")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    run_id = args.run_id or new_run_id()
    builder = SparkSession.builder.appName("harvest-reports")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    written = run_report_batch(
        spark,
        args.harvest,
        args.prices,
        args.output,
        run_id,
        args.format,
        args.num_files,
        args.table_prefix,
        quarantine_path=args.quarantine,
    )
    for name, where in written.items():
        print(f"{name}\t{where}")


if __name__ == "__main__":
    main()
