"""Column sums and cross-products: sufficient statistics for ridge regression and correlations."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from shelfcast.functions.sql import sql_array, date_window_sql, quoted

MOMENT_COLUMNS = ("n", "anchor", "sums", "products")


def compute_moments(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    parts: Sequence[str] = (),
) -> DataFrame:
    """Compute `n`, `anchor`, `sums` and `products` per series, optionally grouped by `parts` too.

    `products[i][j]`, for j <= i, is the sum of column i times column j. Values are shifted by the
    series' first row, its `anchor`, so that a constant column has exactly zero variance and a large
    mean causes no loss of precision.
    """
    indices = range(len(columns))
    value_exprs = [f"double({quoted(name)})" for name in columns]
    anchor_exprs = [f"first({value}) {date_window_sql(keys)}" for value in value_exprs]
    anchored_df = df.selectExpr(
        "*", *(f"{anchor_exprs[i]} AS _anchor_{i}" for i in indices)
    )
    shifted_df = anchored_df.selectExpr(
        "*", *(f"{value_exprs[i]} - _anchor_{i} AS _x_{i}" for i in indices)
    )
    return shifted_df.groupBy(*keys, *parts).agg(
        count("*").alias("n"),
        expr(sql_array(f"max(_anchor_{i})" for i in indices)).alias("anchor"),
        expr(sql_array(f"sum(_x_{i})" for i in indices)).alias("sums"),
        _lower_triangular_array(
            len(columns), lambda i, j: f"sum(_x_{i} * _x_{j})"
        ).alias("products"),
    )


def merge_moments(parts: DataFrame, keys: Sequence[str], n_columns: int) -> DataFrame:
    """Merge partial moments into one row per series."""
    indices = range(n_columns)
    return parts.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        expr(sql_array(f"max(anchor[{i}])" for i in indices)).alias("anchor"),
        expr(sql_array(f"sum(sums[{i}])" for i in indices)).alias("sums"),
        _lower_triangular_array(
            n_columns, lambda i, j: f"sum(products[{i}][{j}])"
        ).alias("products"),
    )


def mean_sql(i: str | int) -> str:
    """Return SQL that computes the mean of column `i` from a row of moments."""
    return f"(anchor[{i}] + sums[{i}] / n)"


def scatter_sql(i: str | int, j: str | int) -> str:
    """Return SQL for the mean-centered sum of products of columns `i` and `j`."""
    product = f"if({i} >= {j}, products[{i}][{j}], products[{j}][{i}])"
    return f"({product} - sums[{i}] * sums[{j}] / n)"


def _lower_triangular_array(
    size: int, element_sql: Callable[[int, int], str]
) -> Column:
    return expr(
        sql_array(
            sql_array(element_sql(i, j) for j in range(i + 1)) for i in range(size)
        )
    )
