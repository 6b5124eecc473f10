"""Map each query to its equivalent SQL statement, where one exists."""

from shelfcast.plans import (
    accuracy,
    accuracy_sql,
    drift,
    drift_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    scenarios,
    scenarios_sql,
    serving,
    serving_sql,
    training,
    training_sql,
)

SQL_BY_QUERY = {
    ingest.scan_sales: ingest_sql.SCAN_SALES,
    ingest.rename_series: ingest_sql.RENAME_SERIES,
    ingest.stage_sales: ingest_sql.STAGE_SALES,
    ingest.daily_series: ingest_sql.DAILY_SERIES,
    ingest.sales_csv_load: ingest_sql.SALES_CSV_LOAD,
    ingest.sales_quarantine: ingest_sql.SALES_QUARANTINE,
    ingest.csv_ingest: ingest_sql.CSV_INGEST,
    ingest.csv_export: ingest_sql.CSV_EXPORT,
    ingest.normalize_dates: ingest_sql.NORMALIZE_DATES,
    ingest.coerce_numeric: ingest_sql.COERCE_NUMERIC,
    ingest.drop_incomplete: ingest_sql.DROP_INCOMPLETE,
    ingest.not_null_checks: ingest_sql.NOT_NULL_CHECKS,
    ingest.series_readiness: ingest_sql.SERIES_READINESS,
    ingest.daily_sales_upsert: ingest_sql.DAILY_SALES_UPSERT,
    features.features_full: features_sql.FEATURES_FULL,
    features.features_mart: features_sql.FEATURES_MART,
    features.materialize_models: features_sql.FEATURES_MART,
    features.mart_incremental_refresh: features_sql.MART_INCREMENTAL_REFRESH,
    features.corrections_to_mart: features_sql.CORRECTIONS_TO_MART,
    features.parquet_roundtrip: features_sql.FEATURES_FULL,
    features.features_total_series: features_sql.FEATURES_TOTAL_SERIES,
    features.features_by_category_channel: features_sql.FEATURES_BY_CATEGORY_CHANNEL,
    features.features_with_drivers: features_sql.FEATURES_WITH_DRIVERS,
    features.features_from_shipments: features_sql.FEATURES_FROM_SHIPMENTS,
    features.lag_features: features_sql.LAG_FEATURES,
    features.rolling_mean: features_sql.ROLLING_MEAN,
    features.rolling_std: features_sql.ROLLING_STD,
    features.rolling_mean_partial: features_sql.ROLLING_MEAN_PARTIAL,
    features.calendar_features: features_sql.CALENDAR_FEATURES,
    features.calendar_features_mart: features_sql.CALENDAR_FEATURES_MART,
    features.feature_matrix: features_sql.FEATURE_MATRIX,
    features.fill_last_known: features_sql.FILL_LAST_KNOWN,
    features.next_step_features: features_sql.NEXT_STEP_FEATURES,
    features.series_tail: features_sql.SERIES_TAIL,
    features.future_dates: features_sql.FUTURE_DATES,
    features.ordered_extract: features_sql.ORDERED_EXTRACT,
    features.split_by_date: features_sql.SPLIT_BY_DATE,
    features.split_holdout: features_sql.SPLIT_HOLDOUT,
    drift.data_job: drift_sql.DATA_JOB,
    drift.data_job_zscore: drift_sql.DRIFT_ZSCORE_SUMMARY,
    drift.drift_zscore: drift_sql.DRIFT_ZSCORE,
    drift.drift_zscore_summary: drift_sql.DRIFT_ZSCORE_SUMMARY,
    drift.drift_ks: drift_sql.DRIFT_KS,
    drift.drift_chi_square: drift_sql.DRIFT_CHI_SQUARE,
    drift.drift_proportion_z: drift_sql.DRIFT_PROPORTION_Z,
    drift.drift_wasserstein: drift_sql.DRIFT_WASSERSTEIN,
    drift.drift_jensen_shannon: drift_sql.DRIFT_JENSEN_SHANNON,
    drift.drift_by_column: drift_sql.DRIFT_BY_COLUMN,
    drift.drift_dataset_summary: drift_sql.DRIFT_DATASET_SUMMARY,
    drift.json_report_roundtrip: drift_sql.DRIFT_BY_COLUMN,
    drift.drift_distributions: drift_sql.DRIFT_DISTRIBUTIONS,
    drift.drift_correlations: drift_sql.DRIFT_CORRELATIONS,
    drift.drift_run_history: drift_sql.DRIFT_RUN_HISTORY,
    drift.drift_by_category: drift_sql.DRIFT_BY_CATEGORY,
    drift.drift_drivers: drift_sql.DRIFT_DRIVERS,
    drift.request_input_drift: drift_sql.REQUEST_INPUT_DRIFT,
    training.ridge_fit: training_sql.RIDGE_FIT,
    training.ridge_fit_pooled: training_sql.RIDGE_FIT_POOLED,
    training.ridge_evaluate: training_sql.RIDGE_EVALUATE,
    training.train_evaluate: training_sql.TRAIN_EVALUATE,
    training.ridge_alpha_search: training_sql.RIDGE_ALPHA_SEARCH,
    training.ridge_with_drivers: training_sql.RIDGE_WITH_DRIVERS,
    training.train_serve_skew: training_sql.TRAIN_SERVE_SKEW,
    training.rolling_origin_backtest: training_sql.ROLLING_ORIGIN_BACKTEST,
    training.weekly_refresh: training_sql.WEEKLY_REFRESH,
    training.drift_triggered_refit: training_sql.DRIFT_TRIGGERED_REFIT,
    training.run_metrics: training_sql.RUN_METRICS,
    accuracy.align_predictions: accuracy_sql.ALIGN_PREDICTIONS,
    accuracy.error_metrics: accuracy_sql.ERROR_METRICS,
    accuracy.metric_mae: accuracy_sql.METRIC_MAE,
    accuracy.metric_rmse: accuracy_sql.METRIC_RMSE,
    accuracy.metric_mape: accuracy_sql.METRIC_MAPE,
    accuracy.inverse_error_weights: accuracy_sql.INVERSE_ERROR_WEIGHTS,
    accuracy.ensemble_predict: accuracy_sql.ENSEMBLE_PREDICT,
    accuracy.build_ensemble: accuracy_sql.BUILD_ENSEMBLE,
    accuracy.weekly_reweighted_ensemble: accuracy_sql.WEEKLY_REWEIGHTED_ENSEMBLE,
    serving.bundle_metadata: serving_sql.BUNDLE_METADATA,
    serving.bundle_roundtrip: serving_sql.BUNDLE_ROUNDTRIP,
    serving.batch_score: serving_sql.BATCH_SCORE,
    serving.bundle_comparison: serving_sql.BUNDLE_COMPARISON,
    serving.recursive_forecast: serving_sql.RECURSIVE_FORECAST,
    serving.forecast_gaps: serving_sql.FORECAST_GAPS,
    serving.history_with_forecast: serving_sql.HISTORY_WITH_FORECAST,
    serving.forecast_rollup: serving_sql.FORECAST_ROLLUP,
    serving.forecast_table_upsert: serving_sql.FORECAST_TABLE_UPSERT,
    serving.series_tail_requests: serving_sql.SERIES_TAIL_REQUESTS,
    serving.validate_requests: serving_sql.VALIDATE_REQUESTS,
    serving.score_requests: serving_sql.SCORE_REQUESTS,
    serving.score_pasted_histories: serving_sql.SCORE_PASTED_HISTORIES,
    serving.forecast_error_by_step: serving_sql.FORECAST_ERROR_BY_STEP,
    serving.replay_requests: serving_sql.REPLAY_REQUESTS,
    scenarios.scenario_baseline: scenarios_sql.SCENARIO_BASELINE,
    scenarios.scenario_drift_regime: scenarios_sql.SCENARIO_DRIFT_REGIME,
    scenarios.scenario_union_regimes: scenarios_sql.SCENARIO_UNION_REGIMES,
    scenarios.seasonal_terms: scenarios_sql.SEASONAL_TERMS,
    scenarios.uplift_clip_round: scenarios_sql.UPLIFT_CLIP_ROUND,
}
