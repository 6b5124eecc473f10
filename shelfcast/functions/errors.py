"""Forecast error aggregates. Rows with a null actual or prediction are ignored."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, sqrt

from shelfcast.defaults import EPSILON
from shelfcast.functions.sql import as_column


def mae(actual: Column | str, predicted: Column | str) -> Column:
    """Mean absolute error."""
    return avg(F.abs(as_column(actual) - as_column(predicted)))


def mse(actual: Column | str, predicted: Column | str) -> Column:
    """Mean squared error."""
    error = as_column(actual) - as_column(predicted)
    return avg(error * error)


def rmse(actual: Column | str, predicted: Column | str) -> Column:
    """Root mean squared error."""
    return sqrt(mse(actual, predicted))


def mape(actual: Column | str, predicted: Column | str) -> Column:
    """Mean absolute percentage error. Zero actuals are included, so a single one can dominate."""
    actual = as_column(actual)
    return 100 * avg(F.abs(actual - as_column(predicted)) / (F.abs(actual) + EPSILON))


def error_metrics(actual: Column | str, predicted: Column | str) -> list[Column]:
    """Return the `mae`, `rmse` and `mape` aggregate columns."""
    return [
        mae(actual, predicted).alias("mae"),
        rmse(actual, predicted).alias("rmse"),
        mape(actual, predicted).alias("mape"),
    ]


def inverse_error(error: Column | str) -> Column:
    """Return an ensemble member's inverse-error weight, before normalization."""
    return 1 / (as_column(error) + EPSILON)
