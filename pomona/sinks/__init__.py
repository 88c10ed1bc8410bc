"""Writers for report output: CSV and Parquet folders, catalog tables."""

__all__ = []
