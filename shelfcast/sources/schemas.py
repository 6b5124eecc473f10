"""Declared schemas of the input tables."""

TREE_NODE_TYPE = "STRUCT<feature: INT, threshold: DOUBLE, left_child: INT, right_child: INT, leaf_value: DOUBLE>"
TREES_TYPE = f"ARRAY<ARRAY<{TREE_NODE_TYPE}>>"
MEMBER_TYPE = (
    "STRUCT<model_name: STRING, weight: DOUBLE, intercept: DOUBLE, coef: ARRAY<DOUBLE>,"
    f" trees: {TREES_TYPE}>"
)

SCHEMAS = {
    "raw_sales": (
        "series_id BIGINT, sale_date DATE, units_sold DECIMAL(12, 2), channel STRING,"
        " loaded_at TIMESTAMP_NTZ"
    ),
    "series_catalog": "series_id BIGINT, store_id BIGINT, category STRING, product_name STRING",
    "sales_corrections": (
        "correction_id BIGINT, series_id BIGINT, sale_date DATE, units_sold DECIMAL(12, 2),"
        " is_void BOOLEAN, issued_at TIMESTAMP_NTZ"
    ),
    "sales_files": "file_id BIGINT, series_id BIGINT, landed_at TIMESTAMP_NTZ, content STRING",
    "daily_drivers": (
        "reading_id BIGINT, series_id BIGINT, ds STRING, unit_price STRING, promo_level STRING,"
        " temperature STRING, in_stock STRING"
    ),
    "forecast_requests": (
        "request_id BIGINT, series_id BIGINT, received_at TIMESTAMP_NTZ, body STRING"
    ),
    "pasted_histories": "paste_id BIGINT, series_id BIGINT, horizon INT, pasted_text STRING",
    "model_bundles": (
        "bundle_id BIGINT, series_id BIGINT, published_at TIMESTAMP_NTZ, bundle_type STRING,"
        " feature_cols ARRAY<STRING>, metrics STRUCT<rmse: DOUBLE, mae: DOUBLE, mape: DOUBLE>,"
        f" members ARRAY<{MEMBER_TYPE}>, profile STRING"
    ),
    "prediction_log": (
        "prediction_id BIGINT, series_id BIGINT, ds DATE, model_name STRING, prediction DOUBLE,"
        " scored_at TIMESTAMP_NTZ"
    ),
    "demand_scenarios": (
        "scenario_id BIGINT, start_date DATE, n_days INT, base_level DOUBLE, trend_per_day DOUBLE,"
        " weekly_amplitude DOUBLE, yearly_amplitude DOUBLE, noise_std DOUBLE,"
        " weekend_uplift DOUBLE, promo_multiplier DOUBLE, promo_prob DOUBLE, level_scale DOUBLE,"
        " weekly_amplitude_scale DOUBLE, noise_scale DOUBLE, extra_trend_per_day DOUBLE,"
        " drift_promo_prob DOUBLE"
    ),
    "job_runs": (
        "run_id BIGINT, job_name STRING, started_at TIMESTAMP_NTZ, split_date DATE,"
        " val_fraction DOUBLE"
    ),
    "lineitem": "l_returnflag STRING, l_shipdate TIMESTAMP_NTZ, l_quantity DOUBLE",
}
