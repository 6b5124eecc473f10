"""Test helpers for building small DataFrames and model bundles."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.defaults import FULL_FEATURES
from shelfcast.sources.schemas import SCHEMAS

BASE_DATE = date(2024, 1, 1)
SERIES_SCHEMA = "series_id BIGINT, ds DATE, demand DOUBLE"


def date_at(offset: int) -> date:
    return BASE_DATE + timedelta(days=offset)


def timestamp_at(offset: float) -> datetime:
    return datetime(2024, 1, 1) + timedelta(days=offset)


def make_arrow_table(ddl: str, rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples. Tuples may omit trailing nulls."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(ddl, ddl)))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, ddl: str, rows) -> DataFrame:
    """Build a DataFrame. `ddl` is a DDL schema string or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(ddl, rows), SCHEMAS.get(ddl, ddl))


def series(spark, demands: dict[int, list], start: int = 0) -> DataFrame:
    """Build a DataFrame of demand on consecutive days from values keyed by series ID."""
    rows = [
        (key, date_at(start + i), v)
        for key, values in demands.items()
        for i, v in enumerate(values)
    ]
    return make_df(spark, SERIES_SCHEMA, rows)


def make_sale(
    series_id: int, offset: int | None, units, load_offset: float | None = None
) -> tuple:
    """Build a raw sales row. `loaded_at` defaults to the day after the sale."""
    load_offset = (offset or 0) + 1 if load_offset is None else load_offset
    units_sold = None if units is None else Decimal(f"{units:.2f}")
    return (
        series_id,
        None if offset is None else date_at(offset),
        units_sold,
        "store",
        timestamp_at(load_offset),
    )


def make_sales_rows(demands: dict[int, list], start: int = 0) -> list[tuple]:
    return [
        make_sale(key, start + i, v)
        for key, values in demands.items()
        for i, v in enumerate(values)
    ]


def seasonal(n_days: int, seed: int = 0, level: float = 50.0) -> list[float]:
    """Generate demand with a linear trend, weekly seasonality and Gaussian noise."""
    t = np.arange(n_days)
    noise = np.random.default_rng(seed).normal(0, 2, n_days)
    return (level + 0.1 * t + 10 * np.sin(2 * np.pi * t / 7) + noise).round(2).tolist()


def make_linear_member(
    coef: list[float], intercept: float = 0.0, weight: float = 1.0
) -> dict:
    return {
        "model_name": "ridge",
        "weight": weight,
        "intercept": intercept,
        "coef": coef,
    }


def forest(*trees: list[dict], weight: float = 1.0) -> dict:
    return {"model_name": "random_forest", "weight": weight, "trees": list(trees)}


def make_stump(feature: int, threshold: float, left: float, right: float) -> list[dict]:
    split = {
        "feature": feature,
        "threshold": threshold,
        "left_child": 2,
        "right_child": 1,
    }
    return [split, {"leaf_value": right}, {"leaf_value": left}]


def make_bundle(
    bundle_id: int,
    series_id: int,
    members,
    cols=FULL_FEATURES,
    at: float = 0,
    **overrides,
):
    return {
        "bundle_id": bundle_id,
        "series_id": series_id,
        "published_at": timestamp_at(at),
        "feature_cols": None if cols is None else list(cols),
        "members": members,
        **overrides,
    }


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict indexed by `keys`, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[k] for k in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
