"""CSV deliveries.

:func:`csv_scan` is the general reader: header names, column types taken from
the cells. It reads the data twice (once to infer types) and is meant for
small or exploratory files.

Quoting follows the usual CSV convention (RFC 4180): quoted cells, with a
quote inside a cell written twice.

:func:`harvest_source` and :func:`prices_source` are the production loaders.
They read every cell as text, so no inference pass is needed however large the
file, pick columns by header name and parse the measure exactly. Dates stay as
their text: a delivery mixing ``yyyy-MM-dd`` and ``dd/MM/yyyy`` keeps both
spellings, and rows join only on identical date text.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from pomona.sources.records import harvest_records, price_records

log = logging.getLogger(__name__)

# Standard CSV quoting: a cell holding a comma or a quote is quoted, and a
# quote inside it is doubled. Cells must not hold line breaks, which keeps
# every file splittable across tasks.
CSV_QUOTING = {"quote": '"', "escape": '"'}

# Spark binds the columns of all files by the header of one. With this check a
# file that orders its columns differently is an error that names the file,
# and not a silent swap of columns.
SAME_HEADER = {"header": "true", "enforceSchema": "false"}


def csv_scan(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read CSV with a header, taking column types from the cells.

    A missing path raises Spark's ``AnalysisException``, after logging which
    path failed. Short rows are padded with NULL and surplus fields dropped.
    """
    try:
        df = spark.read.options(inferSchema="true", **SAME_HEADER, **CSV_QUOTING).options(**options).csv(path)
    except Exception:
        log.error("could not load CSV from %s", path)
        raise
    log.info("loaded CSV from %s", path)
    return df


def read_text_csv(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read CSV with a header, every column as text exactly as stored.

    An empty cell is NULL. White space inside a cell is kept. A path that
    cannot be read is logged and the error raised.
    """
    try:
        return spark.read.options(**SAME_HEADER, **CSV_QUOTING).options(**options).csv(path)
    except Exception:
        log.error("could not load CSV from %s", path)
        raise


def harvest_source(spark: SparkSession, path: str) -> DataFrame:
    """Harvest CSV as ``(gatherer, date, fruit, amount decimal(18,6))``."""
    return harvest_records(read_text_csv(spark, path))


def prices_source(spark: SparkSession, path: str) -> DataFrame:
    """Price CSV as ``(fruit, date, price decimal(18,6))``."""
    return price_records(read_text_csv(spark, path))
