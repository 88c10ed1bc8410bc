"""Harvest and price tables stored as Parquet.

A tables folder holds one ``<name>.parquet`` per table. Reading Parquet gives
column pruning and filter push-down at the scan, so only the columns a report
needs are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pomona.sources.records import harvest_records, price_records


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a tables folder, as stored."""
    return spark.read.parquet(table_path(tables_dir, name))


def load_harvest(spark: SparkSession, tables_dir: str, name: str = "harvest") -> DataFrame:
    """Harvest table as ``(gatherer, date, fruit, amount decimal(18,6))``."""
    return harvest_records(read_table(spark, tables_dir, name))


def load_prices(spark: SparkSession, tables_dir: str, name: str = "prices") -> DataFrame:
    """Price table as ``(fruit, date, price decimal(18,6))``."""
    return price_records(read_table(spark, tables_dir, name))
