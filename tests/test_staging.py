import math

import pytest

from shelfcast.operators import quality, staging
from tests.builders import (
    collect_by_key,
    date_at,
    make_df,
    timestamp_at,
    make_sale,
    collect_sorted_tuples,
)

SALES = [
    make_sale(1, 0, 0.1),
    make_sale(1, 0, 0.1),
    make_sale(1, 0, 0.1),
    make_sale(1, 0, None),
    make_sale(1, 1, None),
    make_sale(1, 4, -2),
    make_sale(1, None, 5),
    make_sale(2, None, None),
]


@pytest.fixture(scope="module")
def sales(spark):
    return make_df(spark, "raw_sales", SALES)


def test_staging_keeps_duplicates_and_null_dates(sales):
    assert collect_sorted_tuples(staging.stage_sales(sales), "ds", "demand") == [
        (None, 5.0),
        *[(date_at(0), 0.1)] * 3,
        (date_at(4), -2.0),
    ]


def test_daily_demand_sums_exactly_and_keeps_days_with_null_units(sales):
    expected = [(date_at(0), 0.3), (date_at(1), None), (date_at(4), -2.0)]
    assert (
        collect_sorted_tuples(staging.daily_demand(sales), "ds", "demand") == expected
    )
    assert collect_sorted_tuples(staging.observed_demand(sales, keys=())) == [
        expected[0],
        expected[2],
    ]


def test_daily_demand_aggregates_timestamps_by_date_and_ignores_non_finite_values(
    spark,
):
    facts = [
        (timestamp_at(0.01), 1.0),
        (timestamp_at(0.99), 2.0),
        (timestamp_at(0.5), math.nan),
        (timestamp_at(1), math.inf),
    ]
    facts_df = make_df(spark, "at TIMESTAMP_NTZ, quantity DOUBLE", facts)
    assert collect_sorted_tuples(
        staging.daily_demand(facts_df, (), "at", "quantity")
    ) == [(date_at(0), 3), (date_at(1), None)]


def test_deduplication_keeps_latest_daily_reading_even_if_incomplete(spark):
    readings = [
        (1, 1, "2024-01-01", "1", "0", "5", "1"),
        (2, 1, "2024-01-01T08:00:00", "n/a", "0", "5", "1"),
        (3, 1, "2024-01-02", "0", "0", "0", "0"),
        (4, 1, "soon", "1", "1", "1", "1"),
    ]
    daily_df = staging.get_latest_daily_readings(
        make_df(spark, "daily_drivers", readings)
    )
    assert collect_sorted_tuples(daily_df, "reading_id", "unit_price") == [
        (2, None),
        (3, 0.0),
    ]
    assert collect_sorted_tuples(
        staging.drop_incomplete(daily_df, ["unit_price"]), "reading_id"
    ) == [(3,)]


def test_strict_mode_error_lists_every_failed_check(sales):
    report_df = quality.not_null_report(
        sales, "sales", ["series_id", "sale_date", "units_sold"]
    )
    assert [
        check["failures"] for check in quality.enforce_checks(report_df, strict=False)
    ] == [0, 2, 3]
    with pytest.raises(
        quality.DataQualityError, match=r"sales.sale_date \(2 of 8.*units_sold"
    ):
        quality.enforce_checks(report_df, strict=True)


def test_empty_table_passes_not_null_checks(sales):
    report_df = quality.not_null_report(sales.limit(0), "sales", ["sale_date"])
    assert collect_sorted_tuples(report_df) == [("sales", "sale_date", 0, 0, True)]


def test_readiness_includes_series_from_sales_or_catalog(spark, sales):
    catalog_df = make_df(spark, "series_catalog", [(1,), (3,)])
    readiness = collect_by_key(
        quality.profile_series_readiness(sales, catalog_df), "series_id"
    )
    assert readiness[1] == (
        1,
        True,
        7,
        1,
        2,
        3,
        date_at(0),
        date_at(4),
        1,
        2,
        0,
        False,
        False,
        False,
    )
    assert readiness[2] == (
        2,
        False,
        1,
        1,
        1,
        0,
        None,
        None,
        0,
        0,
        0,
        False,
        False,
        False,
    )
    assert readiness[3] == (
        3,
        True,
        0,
        0,
        0,
        0,
        None,
        None,
        0,
        0,
        0,
        True,
        False,
        False,
    )
