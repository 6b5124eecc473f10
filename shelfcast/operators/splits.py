"""Time-based ordering and splitting of series. Splits are label columns, so both sides take one pass."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, floor, row_number, when

from shelfcast.defaults import SERIES_KEYS, SPLIT_DATE, VAL_FRACTION
from shelfcast.operators.keyed import date_window, whole

# Filter predicates for the `period` and `split` columns.
IS_REFERENCE = "period = 'reference'"
IS_CURRENT = "period = 'current'"
IS_TRAIN = "split = 'train'"
IS_VALIDATION = "split = 'validation'"


def with_period(df: DataFrame, split_date: date | Column = SPLIT_DATE) -> DataFrame:
    """Add a `period` column: `reference` before the split date, `current` on or after it."""
    ds = col("ds")
    period = when(ds < split_date, "reference").when(ds >= split_date, "current")
    return df.withColumn("period", period)


def period_count_columns() -> list[Column]:
    """Return aggregates that count the rows in each period as `n_reference` and `n_current`."""
    return [
        count_if(expr(IS_REFERENCE)).alias("n_reference"),
        count_if(expr(IS_CURRENT)).alias("n_current"),
    ]


def with_position(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Add `position`, the zero-based row number within each series, ordered by date."""
    return df.withColumn(
        "position", row_number().over(date_window(keys)).cast("long") - 1
    )


def with_holdout(
    df: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    val_fraction: float | Column = VAL_FRACTION,
) -> DataFrame:
    """Label each series' earliest floor(n * (1 - val_fraction)) rows `train`, the rest `validation`.

    Also adds `position`. The product is computed in double precision, so 90 rows and a fraction of
    0.3 give 62 training rows.
    """
    if not isinstance(val_fraction, Column) and not 0 < val_fraction < 1:
        raise ValueError(
            f"The validation fraction must lie between 0 and 1, not {val_fraction}"
        )
    window = date_window(keys)
    position = row_number().over(window).cast("long") - 1
    n_train = floor(count("*").over(whole(window)) * (1.0 - val_fraction))
    split = when(position < n_train, "train").otherwise("validation")
    return df.withColumns({"position": position, "split": split})


def sort_by_series_and_date(
    df: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Sort each partition by series and date for writing. Expects the output of a window over `keys`."""
    return df.sortWithinPartitions(*keys, "ds")
