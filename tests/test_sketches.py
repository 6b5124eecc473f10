"""Test that approximate queries stay within their error bounds relative to exact results."""

import numpy as np
import pytest

from shelfcast.operators import sketches
from shelfcast.plans import accuracy, drift
from shelfcast.plans.accuracy_sql import MATCHED_PAIRS
from shelfcast.plans.common_sql import FULL_ROWS, with_category
from tests import by_hand
from tests.builders import BASE_DATE, date_at, make_df, collect_sorted_tuples
from tests.compare import run_sql


@pytest.fixture(scope="module")
def data_dir(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def exact(data_dir):
    features_pdf = run_sql(with_category(FULL_ROWS), data_dir).to_pandas().round(6)
    return features_pdf.assign(
        period=np.where(features_pdf.ds < BASE_DATE, "reference", "current")
    )


def assert_is_quantile(row, values):
    probability, n = row.percent / 100, len(values)
    assert row.n == n
    assert values.min() <= row.value <= values.max()
    assert (values < row.value).sum() <= (probability + 0.005) * n + 1
    assert (values <= row.value).sum() >= (probability - 0.005) * n - 1


def test_feature_quantiles(spark, data_dir, exact):
    groups = dict(iter(exact.groupby(["category", "period"])))
    rows = drift.approx_feature_quantiles(spark, str(data_dir)).collect()
    assert len(rows) == len(groups) * 11 * 5
    for row in rows:
        assert_is_quantile(row, groups[row.category, row.period][row.feature])


def test_error_quantiles(spark, data_dir):
    pairs_pdf = run_sql(with_category(MATCHED_PAIRS), data_dir).to_pandas()
    errors = (pairs_pdf.actual - pairs_pdf.prediction).round(6)
    groups = dict(iter(errors.groupby([pairs_pdf.model_name, pairs_pdf.category])))
    rows = accuracy.approx_error_quantiles(spark, str(data_dir)).collect()
    assert len(rows) == len(groups) * 5
    for row in rows:
        assert_is_quantile(row, groups[row.model_name, row.category])


def test_pooled_drift(spark, data_dir, exact):
    reference_pdf, current_pdf = (
        exact[exact.period == period] for period in ("reference", "current")
    )
    pdf_by_month = dict(
        iter(current_pdf.groupby(current_pdf.ds.map(lambda ds: ds.replace(day=1))))
    )
    rows = drift.approx_pooled_drift(spark, str(data_dir)).collect()
    assert len(rows) == len(pdf_by_month) * 11
    for row in rows:
        month_pdf = pdf_by_month[row.month_start]
        assert (row.n_reference, row.n_current) == (len(reference_pdf), len(month_pdf))
        exact_ks = by_hand.ks(reference_pdf[row.feature], month_pdf[row.feature])
        assert row.ks_statistic == pytest.approx(exact_ks, abs=0.006)


def test_distinct_values(spark, data_dir, exact):
    distinct_counts = exact.groupby("category").nunique()
    row_counts = exact.groupby("category").size()
    rows = drift.approx_distinct_values(spark, str(data_dir)).collect()
    assert len(rows) == len(distinct_counts) * 11
    for row in rows:
        assert row.n == row_counts[row.category]
        assert row.n_distinct == pytest.approx(
            distinct_counts.loc[row.category, row.feature], rel=0.05
        )


def test_feature_kind_is_exact_at_cardinality_thresholds(spark):
    df = make_df(
        spark,
        "size INT, x DOUBLE",
        [(n, v % n) for n in (1, 2, 3, 5, 6) for v in range(30)],
    )
    actual = collect_sorted_tuples(
        sketches.estimate_distinct_counts(df, ["x"], ["size"]), "n_distinct", "kind"
    )
    assert actual == [
        (1, "binary"),
        (2, "binary"),
        (3, "few"),
        (5, "few"),
        (6, "continuous"),
    ]


def test_pooled_drift_handles_small_samples_and_empty_reference(spark):
    df = make_df(
        spark,
        "ds DATE, x DOUBLE",
        [(date_at(-3), 1), (date_at(-2), 2), (date_at(-1), 3), (date_at(0), 3)],
    )
    ((*_, ks_statistic),) = collect_sorted_tuples(sketches.monthly_drift(df, ["x"]))
    assert ks_statistic == pytest.approx(2 / 3, abs=0.006)
    assert sketches.monthly_drift(df, ["x"], split_date=date_at(-9)).isEmpty()
