"""Test sales file loads and exports. All CSV data, including the corrupt files, is synthetic."""

import os
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from shelfcast.jobs.transfer import export_sales, load_sales_files
from shelfcast.operators.sales_files import summarize_files, validate_lines
from tests.builders import (
    date_at,
    make_df,
    timestamp_at,
    make_sale,
    collect_sorted_tuples,
)

CSV_HEADER = "sale_date,units_sold\n"
MALFORMED_LINES = "2024-01-01\n2024-01-01,1,x\n2023-02-29,1\n2024-01-01,1.234\n2024-01-01,12345678901\n"
FILES = [
    (1, 1, timestamp_at(1), CSV_HEADER + "2024-01-09,9"),
    (
        2,
        1,
        timestamp_at(1),
        '\ufeff\r\n "Units_Sold" , SALE_DATE\r\n"-1.5", 2024-01-01 \r\n\r\n"",\r\n',
    ),
    (
        3,
        2,
        timestamp_at(0),
        CSV_HEADER + "2024-01-02,2\n2024-01-02,2\n" + MALFORMED_LINES,
    ),
    (4, 3, timestamp_at(5), "sale_date;units_sold\n2024-01-01;1"),
    (5, 3, timestamp_at(4), CSV_HEADER + "2024-01-01,1"),
    (6, 4, timestamp_at(0), None),
    (7, 5, timestamp_at(0), CSV_HEADER),
    (8, 6, timestamp_at(0), " \n"),
]


@pytest.fixture(scope="module")
def files(spark):
    return make_df(spark, "sales_files", FILES)


def test_load_uses_latest_file_per_series_and_is_idempotent(workspace, files):
    expected = [
        (2, 1, None, None),
        (2, 1, date_at(0), Decimal("-1.5")),
        *[(3, 2, date_at(1), 2)] * 2,
    ]
    assert collect_sorted_tuples(load_sales_files(workspace, files).read()) == expected
    assert collect_sorted_tuples(load_sales_files(workspace, files).read()) == expected
    assert collect_sorted_tuples(
        workspace.table("quarantine").read(), "file_id", "line_number", "reason"
    ) == [
        (3, 4, "field_count"),
        (3, 5, "field_count"),
        (3, 6, "bad_date"),
        (3, 7, "bad_units"),
        (3, 8, "bad_units"),
        (4, 1, "bad_header"),
        (4, 2, "bad_header"),
        (6, None, "empty_file"),
        (8, None, "empty_file"),
    ]


def test_summary_includes_every_file(files):
    assert [
        row[2:] for row in collect_sorted_tuples(summarize_files(validate_lines(files)))
    ] == [
        (True, 1, 0, 9, date_at(8)),
        (True, 2, 0, -1.5, date_at(0)),
        (True, 2, 5, 4, date_at(1)),
        (False, 0, 2, None, None),
        (True, 1, 0, 1, date_at(0)),
        (False, 0, 0, None, None),
        (True, 0, 0, None, None),
        (False, 0, 0, None, None),
    ]


def test_csv_export_writes_headers_iso_dates_and_nulls_as_empty_fields(
    spark, workspace
):
    raw_df = make_df(
        spark,
        "raw_sales",
        [make_sale(1, -1, 2), make_sale(1, 0, None), make_sale(1, None, 3)],
    )
    sales_df = raw_df.select("series_id", "sale_date", "units_sold").coalesce(1)
    export_sales(workspace, sales_df.limit(1), None)
    exported_tables = export_sales(
        workspace, sales_df, col("sale_date") < date_at(0), ("csv", "parquet")
    )
    lines_by_table = {
        name: "".join(
            part.read_text() for part in Path(*table.folders()).glob("*.csv")
        ).split()
        for name, table in exported_tables.items()
    }
    header = "series_id,sale_date,units_sold"
    assert lines_by_table == {
        "sales": [header, "1,2023-12-31,2.00", "1,2024-01-01,", "1,,3.00"],
        "sales_base": [header, "1,2023-12-31,2.00"],
        "sales_drift": [header, "1,2024-01-01,"],
    }
    assert collect_sorted_tuples(
        workspace.table("parquet/sales").read()
    ) == collect_sorted_tuples(exported_tables["sales"].read())


@pytest.mark.parametrize("formats", [("csv",), ("csv", "parquet")])
def test_all_exports_use_same_source_snapshot(spark, workspace, formats):
    nondeterministic_df = spark.range(6).selectExpr(
        "id", "reflect('java.util.UUID', 'randomUUID') AS reading"
    )
    export_sales(workspace, nondeterministic_df, col("id") < 2, formats)
    all_rows = collect_sorted_tuples(workspace.table("csv/sales").read())
    assert len(all_rows) == 6
    for file_format in formats:
        base_df, drift_df = (
            workspace.table(f"{file_format}/sales_{regime}").read()
            for regime in ("base", "drift")
        )
        assert (collect_sorted_tuples(base_df), collect_sorted_tuples(drift_df)) == (
            all_rows[:2],
            all_rows[2:],
        )
