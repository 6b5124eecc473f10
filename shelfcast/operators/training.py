"""Train ensemble members per series and blend them into bundles.

A fitted member has one row per series, holding the model, its feature order, and its holdout
predictions and error metrics. Blending needs only these columns, so inference is never repeated.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StructType

from shelfcast.defaults import EPSILON, MODEL_NAMES, SERIES_KEYS, VAL_FRACTION
from shelfcast.functions.errors import inverse_error
from shelfcast.kernels.members import deserialize_trees
from shelfcast.kernels.ragged import lengths, to_list_array
from shelfcast.operators.bundles import DEFAULT_TYPE
from shelfcast.operators.features import feature_columns
from shelfcast.operators.forest import DEFAULT_FOREST, ForestSettings, fit_forests
from shelfcast.operators.keyed import also_keyless
from shelfcast.operators.ridge import predict_holdout
from shelfcast.operators.sizing import repartition_by_keys
from shelfcast.operators.splits import with_holdout
from shelfcast.operators.staging import coerce_numeric, drop_incomplete
from shelfcast.sources.schemas import MEMBER_TYPE, TREES_TYPE

# A fitted member's forest stays serialized, so joins move it as a single binary value.
MODEL_FIELDS = {
    "intercept": "DOUBLE",
    "coef": "ARRAY<DOUBLE>",
    "packed_trees": "BINARY",
}

# Maximum number of bundles whose forests a task deserializes at once.
BUNDLES_PER_BATCH = 16


def check_model_names(model_names: Sequence[str]) -> None:
    unknown = [name for name in model_names if name not in MODEL_NAMES]
    if unknown:
        raise ValueError(f"Unknown model {unknown[0]!r}; choose from {MODEL_NAMES}")
    if not model_names or len(set(model_names)) < len(model_names):
        raise ValueError("Name at least one model, and none twice")


def prepare_training_rows(
    feature_df: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    val_fraction: float = VAL_FRACTION,
) -> DataFrame:
    """Cast a feature table to numeric and drop incomplete rows before assigning the holdout split."""
    required_cols = ["demand", *feature_columns(feature_df, keys)]
    typed_df = coerce_numeric(
        feature_df.select(*keys, col("ds").cast("date"), *required_cols), required_cols
    )
    return with_holdout(
        drop_incomplete(typed_df, ["ds", *required_cols]), keys, val_fraction
    )


@also_keyless
def fit_member(
    model_name: str,
    split_rows: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = SERIES_KEYS,
    forest: ForestSettings = DEFAULT_FOREST,
    known_as: Sequence[str] | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Fit the named model to each series' training rows and evaluate it on the validation rows.

    `known_as` gives the feature names to use at inference time, if they differ from `features`.
    If `n_tasks` is set, fitting runs in that many tasks and the output is partitioned by key.
    """
    check_model_names([model_name])
    if model_name == "ridge":
        fitted = _fit_ridges(
            repartition_by_keys(split_rows, n_tasks, keys), features, keys
        )
    else:
        fitted = fit_forests(split_rows, features, keys, forest, n_tasks=n_tasks)
    model_cols = [
        col(name) if name in fitted.columns else lit(None).cast(data_type).alias(name)
        for name, data_type in MODEL_FIELDS.items()
    ]
    member_df = fitted.select(
        *keys,
        lit(model_name).alias("model_name"),
        lit(list(known_as or features)).alias("feature_cols"),
        *model_cols,
        "n_train",
        size("predictions").cast("long").alias("n_val"),
        col("predictions.demand").alias("actuals"),
        col("predictions.prediction").alias("predictions"),
    )
    return member_df.withColumns(_holdout_errors())


@also_keyless
def blend_members(
    members: Sequence[DataFrame], profile: str, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Weight each series' fitted members by inverse RMSE and combine them into a bundle.

    The blend is evaluated on the same holdout that set its weights, so its metrics are optimistic.
    """
    aliases = [f"_member_{i}" for i in range(len(members))]
    joined = reduce(
        lambda left, right: left.join(right, list(keys)),
        (
            member.select(*keys, struct("*").alias(alias))
            for member, alias in zip(members, aliases)
        ),
    )
    total_inverse_error = sum(inverse_error(f"{alias}.rmse") for alias in aliases)
    weighted = joined.withColumns(
        {
            f"{alias}_weight": inverse_error(f"{alias}.rmse") / total_inverse_error
            for alias in aliases
        }
    )
    blend_expr = " + ".join(
        f"{alias}_weight * {alias}.predictions[day]" for alias in aliases
    )
    scored = weighted.withColumns(
        {
            "actuals": col(f"{aliases[0]}.actuals"),
            "predictions": expr(
                f"transform({aliases[0]}.actuals, (actual, day) -> {blend_expr})"
            ),
        }
    ).withColumns(_holdout_errors())

    def build_member_struct(alias: str) -> Column:
        weight = col(f"{alias}_weight").alias("weight")
        return struct(
            f"{alias}.model_name", weight, *(f"{alias}.{name}" for name in MODEL_FIELDS)
        )

    packed_bundles = scored.select(
        *keys,
        lit(DEFAULT_TYPE).alias("bundle_type"),
        lit(profile).alias("profile"),
        f"{aliases[0]}.feature_cols",
        struct("rmse", "mae", "mape").alias("metrics"),
        array(*map(build_member_struct, aliases)).alias("members"),
    )
    return _unpack_member_trees(packed_bundles)


def to_linear_bundles(models: DataFrame, features: Sequence[str]) -> DataFrame:
    """Wrap each ridge model as a single-member bundle by adding `feature_cols` and `members`."""
    member_expr = f"struct('ridge' AS model_name, 1D AS weight, intercept, coef, NULL::{TREES_TYPE} AS trees)"
    return models.withColumns(
        {"feature_cols": lit(list(features)), "members": array(expr(member_expr))}
    )


def _unpack_member_trees(bundles: DataFrame) -> DataFrame:
    """Deserialize `packed_trees` into portable node structs. `members` must be the last column."""
    member_type = DataType.fromDDL(MEMBER_TYPE)
    *model_fields, trees_field = to_arrow_type(member_type)
    schema = StructType(bundles.schema.fields[:-1]).add(
        "members", ArrayType(member_type)
    )

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), BUNDLES_PER_BATCH):
                chunk = batch.slice(offset, BUNDLES_PER_BATCH)
                *field_arrays, packed_trees = chunk["members"].flatten().flatten()
                field_arrays.append(deserialize_trees(packed_trees, trees_field.type))
                member_structs = pa.StructArray.from_arrays(
                    field_arrays, fields=[*model_fields, trees_field]
                )
                members = to_list_array(member_structs, lengths(chunk["members"]))
                yield chunk.set_column(chunk.num_columns - 1, "members", members)

    return bundles.mapInArrow(unpack, schema.toNullable())


def _fit_ridges(
    split_rows: DataFrame, features: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    sorted_predictions = sort_array(collect_list(struct("ds", "demand", "prediction")))
    return (
        predict_holdout(split_rows, features, keys)
        .groupBy(*keys, "n_train", "intercept", "coef")
        .agg(sorted_predictions.alias("predictions"))
    )


def _holdout_errors() -> dict[str, Column]:
    """Return MAE, RMSE and MAPE expressions over a row's `actuals` and `predictions` arrays."""

    def build_mean_expr(error_expr: str) -> str:
        errors = f"zip_with(actuals, predictions, (actual, predicted) -> {error_expr})"
        return f"try_divide(aggregate({errors}, 0D, (total, term) -> total + term), size(actuals))"

    return {
        "mae": expr(build_mean_expr("abs(actual - predicted)")),
        "rmse": sqrt(
            expr(build_mean_expr("(actual - predicted) * (actual - predicted)"))
        ),
        "mape": expr(
            build_mean_expr(
                f"100 * abs(actual - predicted) / (abs(actual) + {EPSILON})"
            )
        ),
    }
