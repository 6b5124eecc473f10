"""DuckDB SQL for the deterministic scenario queries (no random sampling)."""

_BASE_REGIME = """
    SELECT scenario_id, coalesce(start_date, DATE '2023-01-01') AS start_date,
           coalesce(n_days, 365) AS n_days, coalesce(base_level, 80) AS base_level,
           coalesce(trend_per_day, 0.05) AS trend_per_day,
           coalesce(weekly_amplitude, 12) AS weekly_amplitude,
           coalesce(yearly_amplitude, 20) AS yearly_amplitude, coalesce(noise_std, 4) AS noise_std,
           coalesce(weekend_uplift, 1.15) AS weekend_uplift,
           coalesce(promo_prob, 0.03) AS promo_prob,
           coalesce(promo_multiplier, 1.6) AS promo_multiplier
    FROM demand_scenarios WHERE coalesce(n_days, 365) >= 1
"""

SCENARIO_DRIFT_REGIME = f"""
    SELECT base.* REPLACE (
        base.start_date + base.n_days AS start_date,
        base.base_level * coalesce(level_scale, 1.35) AS base_level,
        base.trend_per_day + coalesce(extra_trend_per_day, 0.15) AS trend_per_day,
        base.weekly_amplitude * coalesce(weekly_amplitude_scale, 0.5) AS weekly_amplitude,
        base.noise_std * coalesce(noise_scale, 2) AS noise_std,
        coalesce(drift_promo_prob, 0.10) AS promo_prob)
    FROM ({_BASE_REGIME}) base JOIN demand_scenarios USING (scenario_id)
"""

_REGIME_DAYS = f"""
    SELECT *, start_date + t AS ds,
           weekly_amplitude * sin(2 * pi() * (isodow(ds) - 1) / 7)
               + yearly_amplitude * sin(2 * pi() * dayofyear(ds) / 365) AS seasonal,
           base_level + trend_per_day * t + seasonal AS level,
           level * if(isodow(ds) > 5, weekend_uplift, 1) AS uplifted
    FROM (SELECT *, unnest(range(n_days))::INT AS t
          FROM (SELECT 'base' AS regime, * FROM ({_BASE_REGIME})
                UNION ALL SELECT 'drift', * FROM ({SCENARIO_DRIFT_REGIME})))
"""


def _units(value: str) -> str:
    hundredths = f"(100 * greatest({value}, 0))"
    return f"""
        if(abs({hundredths} - floor({hundredths}) - 0.5) <= 1e-7,
           floor({hundredths}) + floor({hundredths}) % 2, round({hundredths})) / 100
    """


_UNITS = _units("uplifted")
_PROMO_UNITS = _units("uplifted * promo_multiplier")

SCENARIO_BASELINE = f"""
    SELECT scenario_id, ds, seasonal, {_UNITS} AS units, {_PROMO_UNITS} AS promo_units
    FROM ({_REGIME_DAYS}) WHERE regime = 'base'
"""

SCENARIO_UNION_REGIMES = f"""
    SELECT scenario_id, ds AS sale_date, regime, {_UNITS} AS units_sold FROM ({_REGIME_DAYS})
"""

SEASONAL_TERMS = f"SELECT scenario_id, regime, ds, seasonal FROM ({_REGIME_DAYS})"

UPLIFT_CLIP_ROUND = f"""
    SELECT scenario_id, regime, ds, level, {_PROMO_UNITS} AS promo_units FROM ({_REGIME_DAYS})
"""
