"""Published ensembles. A bundle is a single row of plain data, with no executable code.

Its columns are `bundle_type`, `feature_cols` (the inputs, in order), `metrics` and `members`. A
member has a name, a weight, and either `intercept` and `coef` or `trees`. Bundles trained by this
library also record the feature `profile` they were trained on, so that serving uses the same
day-of-week encoding.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    coalesce,
    col,
    expr,
    get,
    isnull,
    lit,
    size,
    transform,
    when,
)

from shelfcast.defaults import FULL_FEATURES, SERIES_KEYS
from shelfcast.operators.keyed import get_latest_records

DEFAULT_TYPE = "weighted_ensemble"
PUBLICATION_ORDER = ("published_at", "bundle_id")


def get_latest_bundles(
    bundles: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return the latest published bundle for each series, even if it is invalid."""
    return get_latest_records(bundles, keys, PUBLICATION_ORDER)


def load_error() -> Column:
    """Return the error code for a malformed bundle, or null for a valid one."""
    has_empty_member = (
        "exists(members, m -> m.coef IS NULL AND zeroifnull(array_size(m.trees)) = 0)"
    )
    return _structure_error().when(expr(has_empty_member), "empty_member")


def missing_features(available_features: Sequence[str] = FULL_FEATURES) -> Column:
    """Return the bundle's input features that are not available, in the bundle's order."""
    return F.filter("feature_cols", lambda name: ~name.isin(*available_features))


def serving_error(available_features: Sequence[str] = FULL_FEATURES) -> Column:
    """Return an error code if a bundle cannot be served from the available features, else null."""
    has_missing_features = size(missing_features(available_features)) > 0
    return when(load_error().isNotNull(), "bad_bundle").when(
        has_missing_features, "missing_feature"
    )


def get_member_value(model_name: str, names: Column, values: Column) -> Column:
    """Look up a model in the parallel arrays `names` and `values`. Null if it is not a member."""
    return get(values, array_position(names, model_name).cast("int") - 1)


def input_indices(available_features: Sequence[str] = FULL_FEATURES) -> Column:
    """Return each bundle input's zero-based index in the available features, or -1 if missing."""
    names = lit(list(available_features))
    return transform(
        "feature_cols", lambda name: array_position(names, name).cast("int") - 1
    )


def reorder_features(
    available_features: Sequence[str], indices: Column | str
) -> Column:
    """Return a row's features as an array of doubles, in the order given by `input_indices`."""
    values = array(*available_features).cast("array<double>")
    return transform(indices, lambda index: get(values, index))


def metrics_map() -> Column:
    """Return the bundle's non-null metrics as a map keyed by name."""
    map_sql = "map('rmse', metrics.rmse, 'mae', metrics.mae, 'mape', metrics.mape)"
    return expr(f"map_filter({map_sql}, (name, value) -> value IS NOT NULL)")


def drop_model_params(bundles: DataFrame) -> DataFrame:
    """Keep only member names and weights, so that column pruning avoids reading the trees."""
    names = col("members.model_name")
    weights = col("members.weight")
    return bundles.withColumn(
        "members", arrays_zip(names.alias("model_name"), weights.alias("weight"))
    )


def describe_bundles(bundles: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Return each bundle's type, features, metrics and member weights, or its `error`."""
    details = {
        "bundle_type": coalesce("bundle_type", lit(DEFAULT_TYPE)),
        "feature_cols": col("feature_cols"),
        "metrics": metrics_map(),
        "members": col("members"),
    }
    validated_df = drop_model_params(bundles).withColumn("error", _structure_error())
    is_valid = isnull("error")
    return validated_df.select(
        *id_cols,
        "error",
        *(when(is_valid, value).alias(name) for name, value in details.items()),
    )


def build_feature_matrix(
    df: DataFrame,
    bundles: DataFrame,
    available_features: Sequence[str] = FULL_FEATURES,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Add a `features` array in the order the series' bundle expects, or list what is `missing`."""
    layouts_df = bundles.filter("feature_cols IS NOT NULL").select(
        *keys,
        "bundle_id",
        input_indices(available_features).alias("_places"),
        missing_features(available_features).alias("missing"),
    )
    features = when(
        size("missing") == 0, reorder_features(available_features, "_places")
    )
    return (
        df.join(layouts_df, list(keys)).withColumn("features", features).drop("_places")
    )


def with_bundle_error(
    series: DataFrame,
    bundles: DataFrame,
    error: Column,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Add `bundle_error`: `no_model`, or the `error` of the series' latest bundle.

    Bundles are validated before the aggregation and join, so model parameters are never shuffled.
    """
    validated_df = bundles.select(
        *keys, *PUBLICATION_ORDER, error.alias("bundle_error")
    )
    joined_df = series.join(get_latest_bundles(validated_df, keys), list(keys), "left")
    error_code = when(isnull("bundle_id"), "no_model").otherwise(col("bundle_error"))
    return joined_df.select(*series.columns, error_code.alias("bundle_error"))


def _structure_error() -> Column:
    return (
        when(isnull("members"), "missing_members")
        .when(isnull("feature_cols"), "missing_feature_cols")
        .when(size("members") == 0, "no_members")
    )
