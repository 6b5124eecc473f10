"""Data quality checks."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from shelfcast.defaults import MIN_HISTORY, SERIES_KEYS
from shelfcast.operators.keyed import date_window

SOURCE_CHECK = "raw_sales", ("sale_date", "units_sold")
MART_CHECK = "features_mart", ("ds", "demand", "lag_14")

log = logging.getLogger(__name__)


class DataQualityError(ValueError):
    """Raised when a data quality check fails in strict mode."""


def not_null_report(
    df: DataFrame, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per column with its null count, using a single table scan."""
    return _build_null_report(df.agg(*_null_counts(columns)), table_name, columns)


class NullCountObserver:
    """Build a `not_null_report` from metrics observed during the first action on `self.rows`.

    Retried tasks may count their rows twice, which cannot change whether a check passes.
    The action must produce a row: Spark drops the metrics of a plan that turns out to be empty.
    """

    def __init__(self, df: DataFrame, table_name: str, columns: Sequence[str]):
        self._counts = Observation()
        self._check = (table_name, columns)
        self.rows = df.observe(self._counts, *_null_counts(columns))

    def report(self) -> DataFrame:
        counts = (
            lit(n).cast("long").alias(name) for name, n in self._counts.get.items()
        )
        single_row_df = self.rows.sparkSession.range(1, numPartitions=1)
        return _build_null_report(single_row_df.select(*counts), *self._check)


def _null_counts(columns: Sequence[str]) -> list[Column]:
    null_counts = (
        count_if(isnull(name)).alias(f"nulls_{i}") for i, name in enumerate(columns)
    )
    return [count("*").alias("n_rows"), *null_counts]


def _build_null_report(
    counts_df: DataFrame, table_name: str, columns: Sequence[str]
) -> DataFrame:
    checks = [
        struct(lit(name).alias("column_name"), col(f"nulls_{i}").alias("failures"))
        for i, name in enumerate(columns)
    ]
    return counts_df.select("n_rows", inline(array(*checks))).select(
        lit(table_name).alias("table_name"),
        "column_name",
        "n_rows",
        "failures",
        (col("failures") == 0).alias("passed"),
    )


def check_source(sales: DataFrame) -> DataFrame:
    """Return the not-null report for the required raw sales columns."""
    return not_null_report(sales, *SOURCE_CHECK)


def check_mart(mart: DataFrame) -> DataFrame:
    """Return the not-null report for the required feature mart columns."""
    return not_null_report(mart, *MART_CHECK)


def enforce_checks(report: DataFrame, strict: bool) -> list[dict]:
    """Collect a report and return all checks. Log any failures, or raise if `strict`."""
    checks = [row.asDict() for row in report.collect()]
    failure_summary = ", ".join(
        "{table_name}.{column_name} ({failures} of {n_rows} rows)".format(**check)
        for check in checks
        if not check["passed"]
    )
    if failure_summary and strict:
        raise DataQualityError(f"Not-null checks failed: {failure_summary}")
    if failure_summary:
        log.warning("Not-null checks failed: %s", failure_summary)
    return checks


def profile_series_readiness(
    sales: DataFrame, catalog: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Profile each sales or catalog series for nulls, grain, gaps and train/forecast readiness."""
    daily_df = sales.groupBy(*keys, col("sale_date").alias("ds")).agg(
        count("*").alias("rows"), count("units_sold").alias("rows_with_units")
    )
    has_demand = F.expr("ds IS NOT NULL AND rows_with_units > 0")
    history_window = date_window(keys).rowsBetween(-MIN_HISTORY, 0)
    daily_df = daily_df.withColumn(
        "complete", count_if(has_demand).over(history_window) > MIN_HISTORY
    )
    count_exprs = {
        "n_rows": "sum(rows)",
        "n_null_dates": "sum(rows) FILTER (WHERE ds IS NULL)",
        "n_null_units": "sum(rows - rows_with_units)",
        "n_days": "count(ds)",
        "n_multi_row_days": "count_if(ds IS NOT NULL AND rows > 1)",
        "n_missing_days": "datediff(max(ds), min(ds)) + 1 - count(ds)",
        "n_feature_rows": "count_if(complete)",
    }
    profile_df = daily_df.groupBy(*keys).agg(
        *(F.expr(expr).alias(name) for name, expr in count_exprs.items()),
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
        bool_or(has_demand).alias("has_demand"),
    )
    catalog_keys_df = catalog.select(*keys, lit(True).alias("in_catalog"))
    fill_values = {
        "in_catalog": False,
        "has_demand": False,
        **dict.fromkeys(count_exprs, 0),
    }
    return (
        profile_df.join(catalog_keys_df, list(keys), "full")
        .fillna(fill_values)
        .select(
            *keys,
            "in_catalog",
            "n_rows",
            "n_null_dates",
            "n_null_units",
            "n_days",
            "first_ds",
            "last_ds",
            "n_multi_row_days",
            "n_missing_days",
            "n_feature_rows",
            F.expr("n_null_dates = 0 AND n_null_units = 0").alias("checks_passed"),
            F.expr("n_feature_rows >= 2").alias("can_train"),
            F.expr(f"n_days >= {MIN_HISTORY} AND has_demand").alias("can_forecast"),
        )
    )
