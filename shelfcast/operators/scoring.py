"""Batch scoring and forecasting with model bundles.

There is one model per series, so models are joined to the rows and never broadcast. A forest is
far larger than a row, so rows that share a bundle are first grouped into blocks of bounded size.
The bundle is then shuffled and deserialized once per block instead of once per row.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    date_add,
    dayofweek,
    expr,
    floor,
    isnull,
    lit,
    posexplode,
    struct,
    transform,
    unix_date,
    weekday,
    when,
)
from pyspark.sql.types import StructType

from shelfcast.defaults import COLUMN_PREFIX, FULL_FEATURES, HORIZON, SERIES_KEYS
from shelfcast.functions.sql import quoted
from shelfcast.kernels.ragged import lengths, unnest_indices
from shelfcast.kernels.recursion import forecast_block, score_block
from shelfcast.operators.bundles import input_indices, get_member_value, serving_error
from shelfcast.operators.features import feature_columns
from shelfcast.operators.history import check_horizon, forecast_states
from shelfcast.operators.keyed import SALT_COLUMN, also_keyless, salt_hot_keys
from shelfcast.operators.packing import with_plain_forests

STATE_COLUMNS = ("recent", "last_known")
MODEL_COLUMNS = ("members", "inputs")
SCORES_SCHEMA = "prediction DOUBLE, member_predictions ARRAY<DOUBLE>"

# Maximum block size, in days of one series or in forecast requests.
DAYS_PER_BLOCK = 4096
REQUESTS_PER_BLOCK = 1024

# Maximum number of blocks whose forests a task holds deserialized at once.
BLOCKS_PER_BATCH = 128

BlockFunction = Callable[[pa.RecordBatch, pa.StructArray, np.ndarray], list[pa.Array]]


@also_keyless
def score_rows(
    rows: DataFrame,
    bundles: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    carry: Sequence[str] = (),
    features: Sequence[str] | None = None,
    by_member: bool = False,
) -> DataFrame:
    """Score daily rows with their series' bundle, replacing the `features` with a `prediction`.

    Rows without a valid bundle are dropped, and a series with several bundles is scored by each.
    The prediction is null if a row lacks one of the bundle's inputs. `carry` lists bundle columns
    to pass through, and `by_member` adds `member_predictions`.
    """
    features = features or feature_columns(rows, keys)
    passthrough_cols = [name for name in rows.columns if name not in features]
    feature_values = (col(quoted(name)).try_cast("double") for name in features)
    feature_vector = array(*feature_values, weekday("ds"), dayofweek("ds")).cast(
        "array<double>"
    )
    vectors_df = rows.select(*passthrough_cols, feature_vector.alias("features"))
    models_df = _prepare_models(bundles, keys, carry, features)
    valid_models_df = models_df.filter("_model_error IS NULL").drop("_model_error")
    date_bucket = floor(unix_date("ds") / DAYS_PER_BLOCK)
    blocks_df = _pack_blocks(vectors_df, keys, date_bucket).join(
        valid_models_df, list(keys)
    )
    scored_df = _map_blocks(blocks_df, score_block, SCORES_SCHEMA, spent=["features"])
    return scored_df if by_member else scored_df.drop("member_predictions")


def score_input_vector(bundles: DataFrame, features: Column) -> DataFrame:
    """Replace each bundle's members with the `prediction` for a vector in `feature_cols` order."""
    blocks_df = bundles.withColumns(
        {
            "_rows": array(struct(features.alias("features"))),
            "inputs": transform("feature_cols", lambda _, i: i),
        }
    )
    return _map_blocks(blocks_df, score_block, SCORES_SCHEMA, spent=["features"]).drop(
        "member_predictions"
    )


def forecast_from_states(
    states: DataFrame,
    bundles: DataFrame,
    on: Sequence[str] = SERIES_KEYS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Forecast `horizon` days per state, using the one bundle that matches the join keys `on`.

    Adds `forecast` (the blended demand) and `member_forecasts`. All states are kept: forecasts are
    null for a state that already has an `error`, or gets one because it has no valid bundle. The
    number of states per bundle must be bounded; otherwise use `forecast_requests`.
    """
    return _forecast(states, bundles, on, carry, part=lit(0))


def forecast_requests(
    states: DataFrame,
    bundles: DataFrame,
    request_id_col: str,
    on: Sequence[str] = SERIES_KEYS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Like `forecast_from_states`, but salts hot keys to allow any number of states per bundle."""
    states, bundles = salt_hot_keys(states, bundles, on, request_id_col)
    row_number = F.row_number().over(
        Window.partitionBy(*on, SALT_COLUMN).orderBy(request_id_col)
    )
    block_id = ceil(row_number / REQUESTS_PER_BLOCK)
    return _forecast(states, bundles, [*on, SALT_COLUMN], carry, block_id).drop(
        SALT_COLUMN
    )


@also_keyless
def forecast_series(
    series: DataFrame,
    bundles: DataFrame,
    horizon: int = HORIZON,
    keys: Sequence[str] = SERIES_KEYS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return one row per daily series, with its `forecast` for `horizon` days or an `error`."""
    check_horizon(horizon)
    states = forecast_states(series, keys).withColumn("horizon", lit(horizon))
    return forecast_from_states(states, bundles, keys, carry)


def explode_forecast_days(forecasts: DataFrame) -> DataFrame:
    """Explode each `forecast` into rows with a 1-based `step`, `ds` and `demand`."""
    exploded_df = forecasts.select(
        "*", posexplode("forecast").alias("_place", "demand")
    )
    return exploded_df.select(
        *(name for name in forecasts.columns if name != "forecast"),
        expr("_place + 1 AS step"),
        expr("date_add(last_ds, _place + 1) AS ds"),
        "demand",
    )


def forecast_points(
    date_type: str = "date", member_names: Column | None = None
) -> Column:
    """Convert `forecast` to an array of structs: `ds`, optional member predictions and `demand`."""

    def build_point(demand: Column, i: Column) -> Column:
        ds = date_add("last_ds", i + 1).cast(date_type).alias("ds")
        member_predictions = transform("member_forecasts", lambda forecast: forecast[i])
        member_fields = (
            []
            if member_names is None
            else member_columns(member_names, member_predictions)
        )
        return struct(ds, *member_fields, demand.alias("demand"))

    return transform("forecast", build_point)


def member_columns(member_names: Column, predictions: Column) -> list[Column]:
    """Extract `ridge_prediction` and `forest_prediction` from an array in member order."""
    return [
        get_member_value(name, member_names, predictions).alias(f"{prefix}_prediction")
        for name, prefix in COLUMN_PREFIX.items()
    ]


def _forecast(
    states: DataFrame,
    bundles: DataFrame,
    on: Sequence[str],
    carry: Sequence[str],
    part: Column,
) -> DataFrame:
    masked_states_df = states.withColumn(
        "horizon", when(isnull("error"), col("horizon"))
    )
    models_df = _prepare_models(bundles, on, carry, FULL_FEATURES)
    result_df = _map_blocks(
        _pack_blocks(masked_states_df, on, part).join(
            models_df.withColumn("_found", lit(True)), list(on), "left"
        ),
        forecast_block,
        "forecast ARRAY<DOUBLE>, member_forecasts ARRAY<ARRAY<DOUBLE>>",
        spent=STATE_COLUMNS,
    )
    error = coalesce("error", when(isnull("_found"), "no_model"), "_model_error")
    return result_df.withColumn("error", error).drop("_found", "_model_error")


def _input_indices(bundles: DataFrame, features: Sequence[str]) -> Column:
    """Return the indices of a bundle's inputs in the features plus two appended weekday encodings.

    A bundle with a `profile` uses the encoding it was trained on, ignoring the row's `dayofweek`.
    """
    indices = input_indices(features)
    if "profile" not in bundles.columns or "dayofweek" not in features:
        return indices
    dayofweek_idx = list(features).index("dayofweek")
    profile = col("profile")
    encoding_idx = when(profile == "full", len(features)).when(
        profile == "mart", len(features) + 1
    )
    return transform(
        indices, lambda idx: coalesce(when(idx == dayofweek_idx, encoding_idx), idx)
    )


def _prepare_models(
    bundles: DataFrame, on: Sequence[str], carry: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Validate bundles. Invalid ones get a `_model_error` and null `members` and `inputs`.

    The merge hint prevents a broadcast join, as forests are far larger in memory than on disk.
    """
    is_valid = isnull("_model_error")
    validated_df = bundles.hint("merge").withColumn(
        "_model_error", serving_error(features)
    )
    return validated_df.select(
        *on,
        *carry,
        "_model_error",
        when(is_valid, col("members")).alias("members"),
        when(is_valid, _input_indices(bundles, features)).alias("inputs"),
    )


def _pack_blocks(rows: DataFrame, on: Sequence[str], part: Column) -> DataFrame:
    """Collect rows into one array per join key and value of `part`."""
    collected_rows = collect_list(
        struct(*(name for name in rows.columns if name not in on))
    )
    grouped = rows.withColumn("_part", part).groupBy(*on, "_part")
    return grouped.agg(collected_rows.alias("_rows")).drop("_part")


def _map_blocks(
    blocks_df: DataFrame, block_fn: BlockFunction, result_ddl: str, spent: Sequence[str]
) -> DataFrame:
    """Flatten blocks into rows, adding the output of `block_fn` and dropping `spent` columns."""
    block_fields = [
        f for f in blocks_df.schema if f.name not in ("_rows", *MODEL_COLUMNS)
    ]
    row_fields = [
        f for f in blocks_df.schema["_rows"].dataType.elementType if f.name not in spent
    ]
    schema = StructType(
        [*block_fields, *row_fields, *StructType.fromDDL(result_ddl)]
    ).toNullable()
    block_cols = [f.name for f in block_fields]
    row_cols = [f.name for f in row_fields]
    output_cols = schema.names

    def process_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, (block_indices, _) = batch["_rows"].flatten(), unnest_indices(
            lengths(batch["_rows"])
        )
        columns = [batch[name].take(block_indices) for name in block_cols]
        columns += [rows.field(name) for name in row_cols]
        with np.errstate(over="ignore", invalid="ignore"):
            return pa.RecordBatch.from_arrays(
                columns + block_fn(batch, rows, block_indices), output_cols
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), BLOCKS_PER_BATCH):
                yield process_batch(
                    with_plain_forests(batch.slice(offset, BLOCKS_PER_BATCH))
                )

    return blocks_df.mapInArrow(process_partition, schema)
