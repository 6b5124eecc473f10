"""Smoke tests and performance comparisons across all published model versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    count,
    explode_outer,
    expr,
)

from shelfcast.defaults import SERIES_KEYS
from shelfcast.functions.errors import mae, rmse
from shelfcast.operators.bundles import (
    PUBLICATION_ORDER,
    load_error,
    get_latest_bundles,
)
from shelfcast.operators.keyed import (
    SALT_COLUMN,
    salted_left_join,
    salt_hot_keys,
    as_of_join,
)
from shelfcast.operators.scoring import (
    forecast_requests,
    score_input_vector,
    score_rows,
)


def smoke_test_bundles(
    bundles: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Validate each bundle, count its members, trees and nodes, and score the input [10, 20, 30, ...]."""
    trees_expr = "flatten(filter(members.trees, forest -> forest IS NOT NULL))"
    validated = bundles.withColumn("error", load_error()).selectExpr(
        "bundle_id",
        *keys,
        "error",
        "if(error IS NULL, feature_cols, NULL) AS feature_cols",
        "if(error IS NULL, members, NULL) AS members",
    )
    with_counts = validated.selectExpr(
        "*",
        "array_size(members) AS n_members",
        f"array_size({trees_expr}) AS n_trees",
        f"aggregate({trees_expr}, 0L, (total, nodes) -> total + size(nodes)) AS n_nodes",
    )
    test_input = expr("transform(feature_cols, (name, place) -> 10D * (place + 1))")
    return score_input_vector(with_counts, test_input).withColumnRenamed(
        "prediction", "probe_prediction"
    )


def bundle_errors(
    feature_df: DataFrame, bundles: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Compute each valid bundle's errors on its series' feature rows, salting series with many bundles."""
    bundles, feature_df = salt_hot_keys(bundles, feature_df, keys, "bundle_id")
    return (
        score_rows(feature_df, bundles, [*keys, SALT_COLUMN], carry=["bundle_id"])
        .groupBy("bundle_id", *keys)
        .agg(
            count("*").alias("n"),
            mae("demand", "prediction").alias("mae"),
            rmse("demand", "prediction").alias("rmse"),
        )
    )


def rank_bundles(
    errors: DataFrame, bundles: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Extend `bundle_errors` with `is_newest` and `excess_rmse`, the gap to the series' lowest RMSE."""
    best_rmse = errors.groupBy(*keys).agg(F.min("rmse").alias("best_rmse"))
    series_summary = best_rmse.join(_get_latest_bundle_ids(bundles, keys), list(keys))
    return salted_left_join(errors, series_summary, keys, "bundle_id").selectExpr(
        "bundle_id",
        *keys,
        "bundle_id = now_bundle_id AS is_newest",
        "n",
        "mae",
        "rmse",
        "rmse - best_rmse AS excess_rmse",
    )


def compare_original_and_latest_forecasts(
    states: DataFrame, bundles: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return each request's total forecast under the bundle active at request time and the latest one.

    A total is null if its bundle is missing or invalid. If the two bundles are the same, the
    request is forecast only once.
    """
    with_latest = salted_left_join(
        states, _get_latest_bundle_ids(bundles, keys), keys, "request_id"
    )
    with_original = as_of_join(
        with_latest, bundles, keys, "received_at", *PUBLICATION_ORDER
    )
    requests = with_original.withColumnRenamed("bundle_id", "then_bundle_id")
    bundle_ids = array_distinct(array_compact(array("then_bundle_id", "now_bundle_id")))
    request_bundle_pairs = requests.withColumn("bundle_id", explode_outer(bundle_ids))
    return (
        forecast_requests(request_bundle_pairs, bundles, "request_id", on=["bundle_id"])
        .withColumn(
            "total", expr("aggregate(forecast, 0D, (total, demand) -> total + demand)")
        )
        .groupBy("request_id", *keys, "then_bundle_id", "now_bundle_id")
        .agg(
            expr("max(if(bundle_id = then_bundle_id, total, NULL)) AS then_total"),
            expr("max(if(bundle_id = now_bundle_id, total, NULL)) AS now_total"),
        )
    )


def _get_latest_bundle_ids(bundles: DataFrame, keys: Sequence[str]) -> DataFrame:
    latest_bundles = get_latest_bundles(bundles.select(*keys, *PUBLICATION_ORDER), keys)
    return latest_bundles.selectExpr(*keys, "bundle_id AS now_bundle_id")
