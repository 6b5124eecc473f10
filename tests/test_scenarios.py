from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, std

from shelfcast.operators.scenarios import (
    override_settings,
    expected_sales,
    build_regimes,
    simulated_sales,
)
from shelfcast.plans import scenarios
from shelfcast.sources.inputs import read_input
from tests.builders import make_df, collect_sorted_tuples

FLAT_SCENARIO = {
    "trend_per_day": 0,
    "weekly_amplitude": 0,
    "yearly_amplitude": 0,
    "weekend_uplift": 1,
}


def make_regimes_df(spark, *rows):
    rows_with_ids = [{"scenario_id": i, **row} for i, row in enumerate(rows)]
    return build_regimes(make_df(spark, "demand_scenarios", rows_with_ids))


def test_drift_regime_follows_base_regime_without_gap(spark):
    sales_df = expected_sales(
        make_regimes_df(spark, {}, {"n_days": 0}, {"n_days": -3}, {"n_days": 1025})
    )
    date_ranges_df = sales_df.groupBy("scenario_id", "regime").agg(
        count("*"), count_distinct("sale_date"), F.min("sale_date"), F.max("sale_date")
    )
    assert collect_sorted_tuples(date_ranges_df) == [
        (0, "base", 365, 365, date(2023, 1, 1), date(2023, 12, 31)),
        (0, "drift", 365, 365, date(2024, 1, 1), date(2024, 12, 30)),
        (3, "base", 1025, 1025, date(2023, 1, 1), date(2025, 10, 21)),
        (3, "drift", 1025, 1025, date(2025, 10, 22), date(2028, 8, 11)),
    ]


def test_trend_resets_per_regime_and_sales_are_non_negative(spark):
    declining_scenario = FLAT_SCENARIO | {
        "n_days": 3,
        "base_level": 10,
        "trend_per_day": -6,
        "level_scale": 2,
    }
    units_sold = [
        row[-1]
        for row in collect_sorted_tuples(
            expected_sales(make_regimes_df(spark, declining_scenario))
        )
    ]
    assert units_sold == [10, 4, 0, 20, 14.15, 8.3]


def test_simulated_sales_match_configured_noise_and_promotions(spark):
    noise_scenario = FLAT_SCENARIO | {
        "n_days": 20_000,
        "promo_prob": 0,
        "drift_promo_prob": 0,
        "extra_trend_per_day": 0,
    }
    promo_scenario = noise_scenario | {
        "noise_std": 0,
        "promo_prob": 0.25,
        "promo_multiplier": 2,
    }
    sales_df = simulated_sales(make_regimes_df(spark, noise_scenario, promo_scenario))
    actual = collect_sorted_tuples(
        sales_df.groupBy("scenario_id", "regime").agg(
            avg("units_sold"), std("units_sold")
        )
    )
    expected = [(80, 4), (108, 8), (100, 80 * (0.25 * 0.75) ** 0.5), (108, 0)]
    assert [row[2:] for row in actual] == [
        pytest.approx(pair, rel=0.02) for pair in expected
    ]


def test_simulation_depends_on_seed_but_not_on_other_scenarios(spark):
    def simulate(n_scenarios, **overrides):
        scenarios_df = override_settings(
            spark.range(n_scenarios).toDF("scenario_id"), {"n_days": "30", **overrides}
        )
        return collect_sorted_tuples(simulated_sales(build_regimes(scenarios_df)))[:60]

    assert simulate(1) == simulate(5)
    assert simulate(1) != simulate(1, seed="1")
    with pytest.raises(ValueError, match="Unknown setting"):
        simulate(1, days="3")


def test_simulated_regimes_cover_expected_dates(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    columns = ("scenario_id", "sale_date", "units_sold")
    regimes_df = build_regimes(read_input(spark, data_dir, "demand_scenarios"))
    combined_df = simulated_sales(regimes_df)
    per_regime_df = simulated_sales(regimes_df.filter(scenarios.IS_BASE_REGIME)).union(
        simulated_sales(regimes_df.filter(scenarios.IS_DRIFT_REGIME))
    )
    actual = collect_sorted_tuples(combined_df, *columns)
    assert actual == collect_sorted_tuples(per_regime_df, *columns)
    expected_keys = collect_sorted_tuples(
        scenarios.seasonal_terms(spark, data_dir), "scenario_id", "ds"
    )
    assert [row[:2] for row in actual] == expected_keys
    assert all(units >= 0 and units == round(units, 2) for *_, units in actual)
