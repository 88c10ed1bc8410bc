"""Row-level expressions: measure parsing, month keys, revenue and rounding.

The cells below, unreadable ones included, are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pomona.functions import (
    is_unreadable_measure,
    line_revenue,
    month_key,
    parse_measure,
    round_total,
    typed_measure,
)


def _one_column(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_parse_measure_reads_plain_numbers_and_rounds_half_away_from_zero(spark):
    cells = {
        "12.34": Decimal("12.340000"),
        "  12.5 ": Decimal("12.500000"),
        "1.234e+01": Decimal("12.340000"),
        "+5": Decimal("5.000000"),
        ".5": Decimal("0.500000"),
        "5.": Decimal("5.000000"),
        "-0.0000005": Decimal("-0.000001"),
        "0.0000005": Decimal("0.000001"),
        "12.123456789": Decimal("12.123457"),
        "9999999999.5": Decimal("9999999999.500000"),
    }
    df = _one_column(spark, list(cells), "cell string")
    got = dict(df.select("cell", parse_measure("cell", "amount").alias("m")).collect())
    assert got == cells


@pytest.mark.parametrize("cell", ["12,5", "n/a", "-", "NaN", "Infinity", "12kg", "12.34kg", "", "1e", "--1", None])
def test_parse_measure_turns_unreadable_cells_into_null(spark, cell):
    df = _one_column(spark, [cell], "cell string")
    assert df.select(parse_measure("cell").alias("m")).first()["m"] is None


@pytest.mark.parametrize("cell", ["1e12", "-1000000000000", "1e100", "999999999999999999999"])
def test_parse_measure_raises_on_magnitudes_from_1e12(spark, cell):
    df = _one_column(spark, [cell], "cell string")
    with pytest.raises(Exception, match="1e12"):
        df.select(parse_measure("cell", "amount")).collect()


def test_typed_measure_from_double(spark):
    df = _one_column(spark, [2.345, -2.345, float("nan"), float("inf"), None, 0.1], "x double")
    got = [r[0] for r in df.select(typed_measure("x", T.DoubleType())).collect()]
    assert got == [Decimal("2.345000"), Decimal("-2.345000"), None, None, None, Decimal("0.100000")]
    big = _one_column(spark, [1e12], "x double")
    with pytest.raises(Exception, match="1e12"):
        big.select(typed_measure("x", T.DoubleType(), "amount")).collect()


def test_unreadable_measure_flags_present_non_numbers_only(spark):
    df = _one_column(spark, ["1.5", " 2 ", "n/a", "NaN", None, "3,5"], "cell string")
    got = [r[0] for r in df.select(is_unreadable_measure("cell")).collect()]
    assert got == [False, False, True, True, False, True]


def test_month_key_is_the_first_seven_characters(spark):
    df = spark.createDataFrame(
        [("2023-01-05",), ("2024-01-31",), ("17/06/2019",), (None,)], "d string"
    ).withColumn("day", F.try_to_date("d", "yyyy-MM-dd"))
    got = [tuple(r) for r in df.select(month_key("d"), month_key("day")).collect()]
    assert got == [("2023-01", "2023-01"), ("2024-01", "2024-01"), ("17/06/2", None), (None, None)]


def test_round_total_halves_away_from_zero_as_double(spark):
    df = spark.createDataFrame(
        [(Decimal("2.345"),), (Decimal("-2.345"),), (Decimal("0.225"),), (None,)], "x decimal(18,6)"
    )
    out = df.select(round_total("x").alias("r"))
    assert out.schema["r"].dataType == T.DoubleType()
    assert [r[0] for r in out.collect()] == [2.35, -2.35, 0.23, None]


def test_line_revenue_is_exact_decimal(spark):
    df = spark.createDataFrame([(Decimal("0.15"), Decimal("1.5")), (None, Decimal("1"))], "a decimal(18,6), p decimal(18,6)")
    out = df.select(line_revenue("a", "p").alias("r"))
    assert out.schema["r"].dataType == T.DecimalType(37, 12)
    assert [r[0] for r in out.collect()] == [Decimal("0.225000000000"), None]


def test_zeros_with_large_exponents_and_trailing_line_ends(spark):
    cells = ["0e40", "-0.00e50", "0", "12.5\x85", "12.5 ", "12.5"]
    rows = spark.createDataFrame([(c,) for c in cells], "cell string").select(parse_measure("cell")).collect()
    assert [None if r[0] is None else float(r[0]) for r in rows] == [0.0, 0.0, 0.0, None, None, 12.5]
