"""Date expressions that are independent of the session time zone."""

import math
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, dayofyear, lit, sin, trunc, weekday

from shelfcast.functions.sql import as_column

SATURDAY = 5


def is_weekend(date_col: Column | str) -> Column:
    """Return true for Saturdays and Sundays."""
    return weekday(date_col) >= SATURDAY


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return date_sub(date_col, weekday(date_col))


def month_start(date_col: Column | str) -> Column:
    """Truncate the date to the first day of its month."""
    return trunc(date_col, "month")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal for comparison with load and publication timestamps."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def seasonal_term(
    date_col: Column | str, weekly: Column | str, yearly: Column | str
) -> Column:
    """Sum weekly and yearly sine waves with the given amplitudes. Leap years also use 365 days."""
    weekly_wave = sin(math.tau * weekday(date_col) / 7)
    yearly_wave = sin(math.tau * dayofyear(date_col) / 365)
    return as_column(weekly) * weekly_wave + as_column(yearly) * yearly_wave
