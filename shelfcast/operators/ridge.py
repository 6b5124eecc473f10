"""Ridge regression for any number of series at once, in Spark SQL.

A model minimises the sum of squared errors plus alpha times the sum of squared coefficients, with
unscaled features and an unpenalised intercept. Fitting takes one aggregation, followed by a small
linear solve per series. Each model is a row with `n_train`, `intercept` and `coef`.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    first,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from shelfcast.defaults import RIDGE_ALPHA, SERIES_KEYS
from shelfcast.functions.errors import rmse
from shelfcast.functions.sql import quoted
from shelfcast.operators.moments import (
    MOMENT_COLUMNS,
    mean_sql,
    merge_moments,
    compute_moments,
    scatter_sql,
)
from shelfcast.operators.pooled_ridge import fit_pooled_ridge
from shelfcast.operators.splits import IS_VALIDATION

# Errors within this tolerance are treated as ties when comparing models.
ERROR_TOLERANCE = 1e-6


def fit_ridge(
    df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = SERIES_KEYS,
    alphas: Sequence[float] = (RIDGE_ALPHA,),
) -> DataFrame:
    """Fit one model per series and `alpha`. If `keys` is empty, pool all rows together."""
    if not keys:
        return fit_pooled_ridge(df, features, _normalize_alphas(alphas, len(features)))
    return _solve_normal_equations(
        compute_moments(df, keys, [*features, "demand"]), len(features), alphas
    )


def fit_ridge_at(
    df: DataFrame,
    features: Sequence[str],
    origins: Sequence[date],
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Fit one model per series and `origin`, on the rows dated before that origin.

    Moments are computed once per interval between consecutive origins, then merged for each model.
    """
    origins = sorted(set(origins))
    next_origin = coalesce(*(when(col("ds") < origin, origin) for origin in origins))
    intervals_df = df.filter(col("ds") < origins[-1]).withColumn(
        "_next_origin", next_origin
    )
    prior_moments_df = (
        compute_moments(
            intervals_df, keys, [*features, "demand"], parts=["_next_origin"]
        )
        .withColumn("origin", explode(lit(origins)))
        .filter("_next_origin <= origin")
    )
    merged_df = merge_moments(prior_moments_df, [*keys, "origin"], len(features) + 1)
    return _solve_normal_equations(merged_df, len(features), [RIDGE_ALPHA])


def linear_prediction(features: Sequence[str], prefix: str = "") -> Column:
    """Return the prediction expression for rows joined to their model's `intercept` and `coef`."""
    terms = (f"{prefix}coef[{i}] * {quoted(name)}" for i, name in enumerate(features))
    return expr(f"{prefix}intercept + {' + '.join(terms)}")


def prefix_model_columns(
    models: DataFrame, prefix: str, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Prefix the non-key columns so that several models can be joined without name collisions."""
    return models.toDF(
        *(name if name in keys else prefix + name for name in models.columns)
    )


def predict_ridge(
    df: DataFrame,
    models: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Join rows to their series' models and add `prediction`. Rows without a model are dropped."""
    return df.join(models, list(keys)).withColumn(
        "prediction", linear_prediction(features)
    )


def predict_holdout(
    split_df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = SERIES_KEYS,
    alphas: Sequence[float] = (RIDGE_ALPHA,),
) -> DataFrame:
    """Fit on each series' training rows and return validation rows with model and `prediction`.

    The input is scanned once. Each validation row forms its own group in the aggregation, and a
    window then copies the model to it from the group that holds the training rows.
    """
    holdout_row = when(expr(IS_VALIDATION), struct("ds", "demand", *features))
    moments_df = compute_moments(
        split_df.withColumn("_held", holdout_row),
        keys,
        [*features, "demand"],
        ["_held"],
    )
    model = when(isnull("_held"), struct("n_train", "intercept", "coef"))
    series_model = first(model, ignorenulls=True).over(
        Window.partitionBy(*keys, "alpha")
    )
    return (
        _solve_normal_equations(moments_df, len(features), alphas, only=isnull("_held"))
        .withColumn("_model", series_model)
        .filter("_held IS NOT NULL AND _model IS NOT NULL")
        .select(*keys, "alpha", "_model.*", "_held.*")
        .withColumn("prediction", linear_prediction(features))
    )


def search_alpha(
    split_df: DataFrame,
    features: Sequence[str],
    alphas: Sequence[float],
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Compute holdout RMSE per series and alpha. Ties for `is_best` go to the largest alpha."""
    errors_df = (
        predict_holdout(split_df, features, keys, alphas)
        .groupBy(*keys, "alpha")
        .agg(rmse("demand", "prediction").alias("rmse"))
    )
    series_window = Window.partitionBy(*keys)
    within_tolerance = (
        col("rmse") <= F.min("rmse").over(series_window) + ERROR_TOLERANCE
    )
    candidates_df = errors_df.withColumn(
        "_good_alpha", when(within_tolerance, col("alpha"))
    )
    is_best = col("alpha") == F.max("_good_alpha").over(series_window)
    return candidates_df.select(*keys, "alpha", "rmse", is_best.alias("is_best"))


def _normalize_alphas(alphas: Sequence[float], n_features: int) -> list[float]:
    if n_features < 1 or min(alphas) <= 0:
        raise ValueError(
            "Ridge regression needs at least one feature and positive penalties"
        )
    return sorted({float(alpha) for alpha in alphas})


def _solve_normal_equations(
    moments_df: DataFrame,
    n_features: int,
    alphas: Sequence[float],
    only: Column | None = None,
) -> DataFrame:
    """Solve the normal equations for each row of moments by Gauss-Jordan elimination.

    If `only` is given, rows that do not match it get a null `coef` and `intercept`.
    Each step eliminates the first remaining column and drops it, until only the solution is left.
    The matrix is positive definite and no pivot is smaller than alpha, so rows are never swapped.
    """
    target_idx = n_features
    feature_indices = f"sequence(0, {n_features - 1})"
    augmented_matrix = f"""
        transform({feature_indices}, i ->
            transform(sequence(0, {target_idx}), j -> {scatter_sql("i", "j")} + if(i = j, alpha, 0)))
    """
    pivot_row = f"transform(slice(rest[k], 2, {target_idx}), v -> v / greatest(rest[k][0], alpha))"
    reduced_row = "transform(pivot_row, (v, j) -> equation[j + 1] - equation[0] * v)"
    coef = f"""
        flatten(aggregate({feature_indices}, {augmented_matrix}, (rest, k) ->
            transform(array({pivot_row}), pivot_row ->
                transform(rest, (equation, i) -> if(i = k, pivot_row, {reduced_row})))[0]))
    """
    intercept = f"""
        aggregate({feature_indices}, {mean_sql(target_idx)}, (rest, i) -> rest - coef[i] * {mean_sql("i")})
    """
    keys = [name for name in moments_df.columns if name not in MOMENT_COLUMNS]
    return (
        moments_df.filter("n > 0")
        .withColumn("alpha", explode(lit(_normalize_alphas(alphas, n_features))))
        .withColumn("coef", expr(coef) if only is None else when(only, expr(coef)))
        .withColumn("intercept", when(isnotnull("coef"), expr(intercept)))
        .select(*keys, "alpha", col("n").alias("n_train"), "intercept", "coef")
    )
