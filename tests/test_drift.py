import math

import numpy as np
import pytest

from shelfcast.operators import drift_tests
from tests import by_hand
from tests.builders import collect_by_key, date_at, make_df, collect_sorted_tuples
from tests.compare import assert_tables_equal

RNG = np.random.default_rng(3)
SAMPLES = {
    "constant": ([4] * 9, [4] * 5),
    "binary": ([0] * 30 + [1] * 10, [0] * 10 + [1] * 10),
    "few": ([1] * 10 + [2] * 20 + [3] * 10, [1] * 10 + [2] * 10),
    "new value": ([1, 2, 3], [1, 4]),
    "continuous": (
        RNG.normal(0, 3, 1000).round(1).tolist(),
        RNG.normal(1, 3, 99).round(1).tolist(),
    ),
    "moved": (list(range(1001)), [v + 2.5 for v in range(1001)]),
    "disjoint": ([0] * 1001, [1] * 3),
    "one period": ([1, 2, 3], []),
    "unreadable": ([1, None, math.nan, math.inf, 2], [0.1 + 0.2, 0.3]),
}


def make_period_samples_df(spark, samples, columns="x DOUBLE"):
    rows = [
        (
            name,
            date_at(start + i),
            period,
            *(value if isinstance(value, tuple) else (value,)),
        )
        for name, sample_pair in samples.items()
        for period, start, sample in zip(
            ("reference", "current"), (-2000, 0), sample_pair
        )
        for i, value in enumerate(sample)
    ]
    return make_df(spark, f"series_id STRING, ds DATE, period STRING, {columns}", rows)


@pytest.fixture(scope="module")
def outcomes(spark):
    return collect_by_key(
        drift_tests.run_column_tests(make_period_samples_df(spark, SAMPLES), ["x"]),
        "series_id",
    )


def test_drift_test_is_selected_by_sample_size_and_cardinality(outcomes):
    assert {name: (row.test, row.drifted) for name, row in outcomes.items()} == {
        "constant": ("proportion_z", False),
        "binary": ("proportion_z", False),
        "few": ("chi_square", True),
        "new value": ("chi_square", True),
        "continuous": ("ks", True),
        "moved": ("wasserstein", False),
        "disjoint": ("jensen_shannon", True),
        "one period": (None, None),
        "unreadable": ("chi_square", True),
    }


def test_drift_scores_match_known_values(outcomes):
    z = 0.25 / math.sqrt(1 / 3 * 2 / 3 * (1 / 40 + 1 / 20))
    assert (outcomes["constant"].proportion_z, outcomes["constant"].score) == (0, 1)
    assert outcomes["binary"].score == pytest.approx(math.erfc(z / math.sqrt(2)))
    assert (outcomes["few"].chi_square, outcomes["few"].score) == pytest.approx(
        (10, math.exp(-5))
    )
    assert (outcomes["new value"].chi_square, outcomes["new value"].score) == (None, 0)
    assert outcomes["moved"].score == pytest.approx(2.5 / np.std(range(1001)))
    assert outcomes["disjoint"].score == pytest.approx(math.sqrt(math.log(2)))
    assert outcomes["disjoint"].wasserstein_score == pytest.approx(1000)


def test_ks_and_wasserstein_match_reference_with_ties(outcomes):
    result = outcomes["continuous"]
    samples = SAMPLES["continuous"]
    assert result.ks_statistic == pytest.approx(by_hand.ks(*samples))
    assert result.wasserstein_distance == pytest.approx(by_hand.wasserstein(*samples))


def test_counts_ignore_nulls_non_finite_values_and_float_noise(outcomes):
    result = outcomes["unreadable"]
    assert (result.n_reference, result.n_current, result.n_distinct) == (2, 2, 3)


@pytest.mark.parametrize("n_slices", [1, 7, 256])
def test_partitioning_by_value_range_preserves_statistics(spark, n_slices):
    counts_df = drift_tests.value_counts(make_period_samples_df(spark, SAMPLES), ["x"])
    sliced_df = drift_tests.compare_pooled_periods(counts_df, ["series_id"], n_slices)
    assert_tables_equal(sliced_df, drift_tests.compare_periods(counts_df))


def test_dataset_drift_is_flagged_when_half_of_columns_drift(spark):
    baseline = [(v, v) for v in range(30)]
    shifted = [(v, v + 100) for v in range(30)]
    samples = {
        "none": (baseline, baseline),
        "half": (baseline, shifted),
        "untested": (baseline, []),
    }
    results_df = drift_tests.run_column_tests(
        make_period_samples_df(spark, samples, "x DOUBLE, y DOUBLE"), ["x", "y"]
    )
    assert collect_sorted_tuples(
        drift_tests.summarize_dataset_drift(results_df).drop("columns")
    ) == [
        ("half", 30, 30, 2, ["y"], 1, 0.5, True),
        ("none", 30, 30, 2, [], 0, 0.0, False),
        ("untested", 30, 0, 0, [], 0, None, False),
    ]
