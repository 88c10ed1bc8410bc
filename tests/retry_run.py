"""Run the report batch twice in a local Spark that retries failed tasks.

The second run's harvest fails the first attempt of one of its partitions,
the way work is lost when an executor goes away; Spark reruns that task and
the reports must come out the same. Prints ``same`` or ``different``.

Usage: python tests/retry_run.py <harvest.csv> <prices.csv> <scratch folder>
"""

from __future__ import annotations

import sys

from pyspark import TaskContext
from pyspark.sql import SparkSession

from pomona.plans.batch import read_reports, write_reports
from pomona.sources.csv import harvest_source, prices_source


def fail_first_attempt(batches):
    context = TaskContext.get()
    if context.partitionId() == 0 and context.attemptNumber() == 0:
        raise RuntimeError("task lost on purpose")
    yield from batches


def main() -> None:
    harvest_path, prices_path, scratch = sys.argv[1:4]
    spark = (
        SparkSession.builder.master("local[4,3]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    harvest = harvest_source(spark, harvest_path)
    prices = prices_source(spark, prices_path)
    write_reports(harvest, prices, scratch, "steady")
    flaky = harvest.repartition(3).mapInPandas(fail_first_attempt, harvest.schema)
    write_reports(flaky, prices, scratch, "retried")
    steady = sorted(map(tuple, read_reports(spark, scratch, "steady").collect()), key=repr)
    retried = sorted(map(tuple, read_reports(spark, scratch, "retried").collect()), key=repr)
    print("same" if steady == retried and steady else "different")
    spark.stop()


if __name__ == "__main__":
    main()
