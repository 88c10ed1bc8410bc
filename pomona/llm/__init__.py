"""Preparing text corpora for language-model training.

Each module holds one operator: a general function on DataFrames, and a
``(spark, tables_dir)`` form that applies it to a folder of Parquet tables.
"""
