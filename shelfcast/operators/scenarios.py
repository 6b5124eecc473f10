"""Generate expected or simulated daily sales from a table of planning scenarios.

Each scenario has a base regime, immediately followed by a drift regime of the same length.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    expr,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from shelfcast.functions.dates import is_weekend, seasonal_term
from shelfcast.functions.noise import standard_normal, uniform
from shelfcast.functions.numeric import round_hundredths
from shelfcast.operators.keyed import spread

SCENARIO_KEYS = ("scenario_id",)

# Default settings for the base regime.
BASE_DEFAULTS = {
    "start_date": date(2023, 1, 1),
    "n_days": 365,
    "base_level": 80.0,
    "trend_per_day": 0.05,
    "weekly_amplitude": 12.0,
    "yearly_amplitude": 20.0,
    "noise_std": 4.0,
    "weekend_uplift": 1.15,
    "promo_prob": 0.03,
    "promo_multiplier": 1.6,
    "seed": 42,
}

# Default adjustments that derive the drift regime from the base regime.
DRIFT_DEFAULTS = {
    "level_scale": 1.35,
    "extra_trend_per_day": 0.15,
    "weekly_amplitude_scale": 0.5,
    "noise_scale": 2.0,
    "drift_promo_prob": 0.10,
    "drift_seed": 7,
}

# Long regimes are split into chunks of this many days so that tasks can explode them in parallel.
DAYS_PER_CHUNK = 512


def override_settings(scenarios: DataFrame, overrides: Mapping[str, str]) -> DataFrame:
    """Parse setting overrides from strings and apply them to every scenario."""
    defaults = BASE_DEFAULTS | DRIFT_DEFAULTS
    for name, raw_value in overrides.items():
        if name not in defaults:
            raise ValueError(f"Unknown setting {name!r}; choose from {list(defaults)}")
        parse = date.fromisoformat if name == "start_date" else type(defaults[name])
        scenarios = scenarios.withColumn(name, lit(parse(raw_value)))
    return scenarios


def build_regimes(
    scenarios: DataFrame, keys: Sequence[str] = SCENARIO_KEYS
) -> DataFrame:
    """Return two rows of settings per scenario, with `regime` set to `base` and `drift`.

    Null or missing settings use their defaults. Scenarios with `n_days` below 1 are dropped.
    """
    filled_df = scenarios.withColumns(
        {
            name: (
                coalesce(name, lit(value)) if name in scenarios.columns else lit(value)
            )
            for name, value in (BASE_DEFAULTS | DRIFT_DEFAULTS).items()
        }
    )
    drift_exprs = {
        "start_date": "date_add(start_date, n_days)",
        "base_level": "base_level * level_scale",
        "trend_per_day": "trend_per_day + extra_trend_per_day",
        "weekly_amplitude": "weekly_amplitude * weekly_amplitude_scale",
        "noise_std": "noise_std * noise_scale",
        "promo_prob": "drift_promo_prob",
        "seed": "drift_seed",
    }

    def build_regime_struct(name: str, overrides: dict[str, str]) -> Column:
        settings = (
            expr(overrides.get(setting, setting)).alias(setting)
            for setting in BASE_DEFAULTS
        )
        return struct(lit(name).alias("regime"), *settings)

    regimes = array(
        build_regime_struct("base", {}), build_regime_struct("drift", drift_exprs)
    )
    return filled_df.filter("n_days >= 1").select(*keys, inline(regimes))


def explode_regime_days(
    regimes: DataFrame, keys: Sequence[str] = SCENARIO_KEYS
) -> DataFrame:
    """Return one row per regime and day `ds`, with its `seasonal` term and pre-uplift `level`.

    The trend restarts from each regime's base level, while seasonality follows the calendar.
    """
    chunk_starts = f"explode(sequence(0, n_days - 1, {DAYS_PER_CHUNK})) AS _first"
    chunk_end = f"_first + least({DAYS_PER_CHUNK}, n_days - _first) - 1"
    return (
        spread(regimes.selectExpr("*", chunk_starts), *keys, "regime", "_first")
        .selectExpr("*", f"explode(sequence(_first, {chunk_end})) AS t")
        .withColumn("ds", date_add("start_date", "t"))
        .withColumn(
            "seasonal", seasonal_term("ds", "weekly_amplitude", "yearly_amplitude")
        )
        .withColumn("level", expr("base_level + trend_per_day * t + seasonal"))
        .drop("_first")
    )


def units(level: Column, on_promotion: Column) -> Column:
    """Apply the weekend and promotion uplifts to a day's level, floor it at 0 and round it."""
    weekend_adjusted = level * when(is_weekend("ds"), col("weekend_uplift")).otherwise(
        1.0
    )
    promo_adjusted = weekend_adjusted * when(
        on_promotion, col("promo_multiplier")
    ).otherwise(1.0)
    return round_hundredths(greatest(promo_adjusted, lit(0.0)))


def expected_sales(
    regimes: DataFrame, keys: Sequence[str] = SCENARIO_KEYS
) -> DataFrame:
    """Generate daily raw sales for each regime, without noise or promotions."""
    return _to_raw_sales(
        explode_regime_days(regimes, keys), units(col("level"), lit(False)), keys
    )


def simulated_sales(
    regimes: DataFrame, keys: Sequence[str] = SCENARIO_KEYS
) -> DataFrame:
    """Generate daily raw sales for each regime, with Gaussian noise and random promotions.

    Draws are deterministic: they depend only on the seed, the scenario and the date.
    """
    seed_cols = ("seed", *keys, "ds")
    noisy_level = col("level") + col("noise_std") * standard_normal("noise", *seed_cols)
    on_promotion = uniform("promotion", *seed_cols) < col("promo_prob")
    return _to_raw_sales(
        explode_regime_days(regimes, keys), units(noisy_level, on_promotion), keys
    )


def _to_raw_sales(
    daily_df: DataFrame, units_sold: Column, keys: Sequence[str]
) -> DataFrame:
    return daily_df.select(
        *keys, col("ds").alias("sale_date"), "regime", units_sold.alias("units_sold")
    )
