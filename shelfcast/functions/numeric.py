"""Cleaning and rounding of doubles."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, rint, signum, when

from shelfcast.functions.sql import as_column, quoted

MILLION = 1e6


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    value = as_column(value)
    return when(F.abs(value) < math.inf, value)


def finite_sql(name: str) -> str:
    """Return the SQL equivalent of `finite` for a numeric column, cast to double."""
    value = f"double({quoted(name)})"
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def to_millionths(value: Column | str) -> Column:
    """Scale by one million and round half away from zero, returning a double.

    Avoids Spark's built-in `round`, which converts every double to a BigDecimal and costs more
    than the downstream drift tests.
    """
    scaled = as_column(value) * MILLION
    magnitude = F.abs(scaled)
    rounded = signum(scaled).cast("long") * floor(magnitude + 0.5)
    return when(magnitude < 2.0**52, rounded).otherwise(scaled)


def round_millionths(value: Column | str) -> Column:
    """Round to six decimals so that floating-point error does not make equal values distinct."""
    return to_millionths(value) / MILLION


def round_hundredths(value: Column | str) -> Column:
    """Round half to even at two decimals, treating values within 1e-9 of halfway as ties."""
    hundredths = as_column(value) * 100
    nearest_half = rint(hundredths * 2) / 2
    snapped = when(F.abs(hundredths - nearest_half) <= 1e-7, nearest_half).otherwise(
        hundredths
    )
    return rint(snapped) / 100
