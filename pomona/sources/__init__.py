"""Readers for harvest and price deliveries (CSV text or Parquet tables)."""

from pomona.sources.csv import csv_scan, harvest_source, prices_source, read_text_csv
from pomona.sources.records import (
    HARVEST_COLUMNS,
    PRICE_COLUMNS,
    MissingColumnError,
    harvest_records,
    price_records,
    project_columns,
    require_columns,
)
from pomona.sources.tables import load_harvest, load_prices, read_table, table_path

__all__ = [
    "HARVEST_COLUMNS",
    "PRICE_COLUMNS",
    "MissingColumnError",
    "csv_scan",
    "harvest_records",
    "harvest_source",
    "load_harvest",
    "load_prices",
    "price_records",
    "prices_source",
    "project_columns",
    "read_table",
    "read_text_csv",
    "require_columns",
    "table_path",
]
