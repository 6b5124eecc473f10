import math
from datetime import date

import pytest
from pyspark.sql.functions import col

from shelfcast.functions import errors, noise, numeric, parsing
from tests.builders import make_df


def evaluate_column_function(spark, data_type, inputs, column_fn) -> list:
    df = make_df(spark, f"x {data_type}", [(value,) for value in inputs])
    return [row[0] for row in df.select(column_fn(col("x"))).collect()]


def test_iso_day_parses_date_without_timezone_conversion(spark):
    texts = [
        "2024-02-29",
        " 2024-02-29 ",
        "2024-02-29T23:59:59.999Z",
        "2024-02-29 00:00:00",
    ]
    assert set(evaluate_column_function(spark, "STRING", texts, parsing.iso_day)) == {
        date(2024, 2, 29)
    }


def test_iso_day_returns_null_for_malformed_dates(spark):
    # Synthetic examples of malformed dates.
    texts = [
        None,
        "",
        "2024-02",
        "2023-02-29",
        "29/02/2024",
        "2024-2-9",
        "2024-02-29 late",
    ]
    texts += [
        "2024-02-29T24:00:00",
        "2024-02-29T10:00",
        "2024-02-29\n",
        "0000-01-01",
        "２０２４-02-29",
    ]
    assert set(evaluate_column_function(spark, "STRING", texts, parsing.iso_day)) == {
        None
    }


def test_number_parses_only_finite_decimals(spark):
    valid_cases = {
        " 1.5 ": 1.5,
        "+2": 2.0,
        "-.5": -0.5,
        "3.": 3.0,
        "1E-2": 0.01,
        "0": 0.0,
    }
    invalid_cases = dict.fromkeys(
        [None, "", "NaN", "Infinity", "1e999", "3f", "1,5", "0x10", ".", "\t1"]
    )
    assert evaluate_column_function(
        spark, "STRING", valid_cases | invalid_cases, parsing.number
    ) == list((valid_cases | invalid_cases).values())


def test_finite_replaces_nan_and_infinities_with_null(spark):
    values = [1.0, math.nan, math.inf, -math.inf, None]
    assert evaluate_column_function(spark, "DOUBLE", values, numeric.finite) == [
        1.0,
        None,
        None,
        None,
        None,
    ]


def test_round_millionths_removes_float_noise_and_preserves_large_values(spark):
    values = [0.1 + 0.2, -1.2345675, -1e-9, 1e300, None]
    rounded = evaluate_column_function(
        spark, "DOUBLE", values, numeric.round_millionths
    )
    assert rounded == [0.3, -1.234568, 0.0, 1e300, None]
    assert math.copysign(1, rounded[2]) == 1


def test_round_hundredths_rounds_half_to_even(spark):
    values = [0.125, 0.135, 1.015, 1.025, 2.6750000001, 2.665001]
    rounded = evaluate_column_function(
        spark, "DOUBLE", values, numeric.round_hundredths
    )
    assert rounded == [0.12, 0.14, 1.02, 1.02, 2.68, 2.67]


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(4, 4), (7, 7)], (0, 0, 0)),
        ([(50, 55), (50, 45)], (5, 5, 10)),
        ([(2, 2), (2, 2), (2, 2), (2, 10)], (2, 4, 100)),
        ([(0, 1)], (1, 1, 1e11)),
        ([(-10, -5), (None, 3), (3, None)], (5, 5, 50)),
    ],
)
def test_error_metrics(spark, pairs, expected):
    df = make_df(spark, "actual DOUBLE, predicted DOUBLE", pairs)
    assert df.agg(
        *errors.error_metrics("actual", "predicted")
    ).first() == pytest.approx(expected)


def test_noise_is_standard_normal_and_streams_are_independent(spark):
    samples_df = spark.range(50_000).select(
        noise.standard_normal("a", "id").alias("a"),
        noise.standard_normal("b", "id").alias("b"),
    )
    summary_df = samples_df.selectExpr(
        "avg(a)", "stddev(a)", "corr(a, b)", "avg(int(abs(a) > 1.96))"
    )
    assert summary_df.first() == pytest.approx((0, 1, 0, 0.05), abs=0.015)
