"""CSV and table sources: names, types, odd rows and errors.

The CSV files written here are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import types as T

from pomona.plans.reports import REPORT_NAMES, HarvestReports
from pomona.sources import (
    MissingColumnError,
    csv_scan,
    harvest_source,
    load_harvest,
    load_prices,
    prices_source,
    project_columns,
)
from tests.conftest import tables


def _write(folder: str, name: str, text: str) -> str:
    path = Path(folder) / name
    path.write_text(text)
    return str(path)


def test_csv_scan_infers_types_from_cells(spark, scratch):
    path = _write(scratch, "p.csv", "fruit,date,price\napple,2024-01-05,1.2\n,2024-01-06,\npear,,3\n")
    df = csv_scan(spark, path)
    assert [(f.name, f.dataType) for f in df.schema.fields] == [
        ("fruit", T.StringType()),
        ("date", T.DateType()),
        ("price", T.DoubleType()),
    ]
    assert df.count() == 3


def test_csv_scan_missing_path_is_an_error(spark, scratch):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        csv_scan(spark, f"{scratch}/nothing-here.csv")


def test_csv_scan_pads_short_rows_and_drops_surplus_fields(spark, scratch):
    path = _write(scratch, "r.csv", "a,b,c\n1,2\n1,2,3,4\n")
    assert [tuple(r) for r in csv_scan(spark, path).collect()] == [(1, 2, None), (1, 2, 3)]


def test_sources_pick_columns_by_name(spark, scratch):
    # Made-up delivery with reordered and extra columns.
    path = _write(scratch, "h.csv", "note,amount,fruit,date,gatherer\nx,2.5,apple,2024-01-05,Ada\n")
    df = harvest_source(spark, path)
    assert df.columns == ["gatherer", "date", "fruit", "amount"]
    assert [tuple(r) for r in df.collect()] == [("Ada", "2024-01-05", "apple", Decimal("2.500000"))]
    prices = prices_source(spark, _write(scratch, "p.csv", "price,date,fruit,x\n1.5,2024-01-05,apple,y\n"))
    assert prices.columns == ["fruit", "date", "price"]


def test_header_names_match_ignoring_case(spark, scratch):
    path = _write(scratch, "h.csv", "Gatherer,DATE,fruit,Amount\nAda,2024-01-05,apple,2\n")
    df = harvest_source(spark, path)
    assert df.columns == ["gatherer", "date", "fruit", "amount"]
    assert df.count() == 1


def test_sources_name_a_missing_column(spark, scratch):
    path = _write(scratch, "h.csv", "gatherer,date,fruit\nAda,2024-01-05,apple\n")
    with pytest.raises(MissingColumnError, match="'amount'"):
        harvest_source(spark, path)
    empty = _write(scratch, "empty.csv", "")
    with pytest.raises(MissingColumnError, match="'fruit'"):
        prices_source(spark, empty)


def test_header_only_inputs_give_empty_reports(spark, scratch):
    harvest = harvest_source(spark, _write(scratch, "h.csv", "gatherer,date,fruit,amount\n"))
    prices = prices_source(spark, _write(scratch, "p.csv", "fruit,date,price\n"))
    built = HarvestReports.from_inputs(harvest, prices)
    for name in REPORT_NAMES:
        assert built.report(name).count() == 0, name


def test_unreadable_measures_become_null_and_rows_stay(spark, scratch):
    path = _write(scratch, "h.csv", "gatherer,date,fruit,amount\nAda,2024-01-05,apple,n/a\nBo,2024-01-05,apple, 7 \n")
    got = [tuple(r) for r in harvest_source(spark, path).collect()]
    assert got == [("Ada", "2024-01-05", "apple", None), ("Bo", "2024-01-05", "apple", Decimal("7.000000"))]


def test_measures_of_1e12_or_more_are_errors(spark, scratch):
    path = _write(scratch, "p.csv", "fruit,date,price\napple,2024-01-05,1000000000000\n")
    with pytest.raises(Exception, match="1e12"):
        prices_source(spark, path).collect()


def test_text_keeps_white_space_and_unicode_form(spark, scratch):
    # Made-up names: a leading space, a decomposed accent, an embedded quote.
    path = _write(
        scratch,
        "h.csv",
        'gatherer,date,fruit,amount\n Ada,2024-01-05,apple ,1\n"Déa ""D""",17/06/2019,plum,2\n',
    )
    got = [tuple(r)[:3] for r in harvest_source(spark, path).collect()]
    assert got == [(" Ada", "2024-01-05", "apple "), ('Déa "D"', "17/06/2019", "plum")]


def test_project_columns_keeps_every_row_in_fixed_order(spark):
    df = spark.createDataFrame(
        [(1.0, "apple", "Ada", None), (1.0, "apple", "Ada", None)], "amount double, fruit string, gatherer string, date date"
    )
    out = project_columns(df, ["gatherer", "date", "fruit", "amount"])
    assert out.columns == ["gatherer", "date", "fruit", "amount"]
    assert out.count() == 2
    with pytest.raises(MissingColumnError):
        project_columns(df.drop("fruit"), ["gatherer", "date", "fruit", "amount"])


def test_table_loaders_cast_measures_to_decimal(spark):
    folder = tables("sf0.001")
    assert load_harvest(spark, folder).schema["amount"].dataType == T.DecimalType(18, 6)
    assert load_prices(spark, folder).schema["price"].dataType == T.DecimalType(18, 6)


def test_csv_scan_logs_a_failed_load(spark, scratch, caplog):
    with caplog.at_level("ERROR", logger="pomona.sources.csv"):
        with pytest.raises(AnalysisException):
            csv_scan(spark, f"{scratch}/missing.csv")
    assert "could not load CSV" in caplog.text


def test_files_with_other_column_order_are_an_error(spark, scratch):
    folder = Path(scratch) / "mixed"
    folder.mkdir()
    (folder / "a.csv").write_text("gatherer,date,fruit,amount\nAda,2023-01-05,pear,1\n")
    (folder / "b.csv").write_text("fruit,date,gatherer,amount\npear,2023-01-05,Bo,1\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        harvest_source(spark, str(folder)).collect()
