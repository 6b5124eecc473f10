"""Point-in-time replay of past job runs, using only the data loaded before each run started."""

from collections.abc import Iterator, Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    get,
    lit,
    posexplode,
    struct,
    when,
)

from shelfcast.defaults import SERIES_KEYS, SPLIT_DATE, VAL_FRACTION
from shelfcast.functions.dates import timestamp_ntz_literal
from shelfcast.operators.sizing import repartition_by_keys, estimate_num_partitions
from shelfcast.operators.staging import scale_for_sum

# Number of runs that share one scan of the sales table. Each run adds an aggregate expression.
RUNS_PER_SCAN = 24


def get_job_runs(job_runs: DataFrame, job_name: str) -> DataFrame:
    """Return the runs of one job, filling null parameters with their defaults."""
    return job_runs.filter(col("job_name") == job_name).select(
        "run_id",
        "started_at",
        coalesce("split_date", lit(SPLIT_DATE)).alias("split_date"),
        coalesce("val_fraction", lit(VAL_FRACTION)).alias("val_fraction"),
    )


def batch_runs(runs: DataFrame, size: int = RUNS_PER_SCAN) -> Iterator[list[Row]]:
    """Yield batches of up to `size` runs in start order. Empty input yields one empty batch."""
    rows = runs.orderBy("started_at", "run_id").toLocalIterator()
    yield list(islice(rows, size))
    while batch := list(islice(rows, size)):
        yield batch


def runs_to_array_literal(runs: Sequence[Row]) -> Column:
    """Convert a batch of runs to a literal array of structs."""
    structs = (
        struct(
            lit(run.run_id).cast("long"),
            timestamp_ntz_literal(run.started_at),
            lit(run.split_date),
            lit(run.val_fraction),
        )
        for run in runs
    )
    return array(*structs).cast(
        "ARRAY<STRUCT<run_id: BIGINT, started_at: TIMESTAMP_NTZ, split_date: DATE,"
        " val_fraction: DOUBLE>>"
    )


def daily_demand_as_of_runs(
    sales: DataFrame, runs: Sequence[Row], keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return daily demand per series as of each run's start time, with the run's columns.

    Sales are scanned once and pre-aggregated by series, day and the number of runs that missed
    them. Days are exploded per run only after the shuffle, in partitions that are sized for the
    exploded rows and need no further shuffle for windows over run and series.
    """
    missed_flags = (
        (col("loaded_at") >= timestamp_ntz_literal(run.started_at)).cast("int")
        for run in runs
    )
    earlier_run_counts = [
        sum(other.started_at < run.started_at for other in runs) for run in runs
    ]
    units, scale = scale_for_sum(sales, "units_sold")
    partial_sums_df = (
        sales.filter("sale_date IS NOT NULL")
        .withColumn("_missed", sum(missed_flags, lit(0)))
        .groupBy(*keys, col("sale_date").alias("ds"), "_missed")
        .agg(F.sum(units).alias("_units"))
    )
    num_partitions = estimate_num_partitions(sales, copies=len(runs))
    partitioned_df = (
        repartition_by_keys(partial_sums_df, num_partitions, keys)
        if num_partitions
        else partial_sums_df.repartition(*keys)
    )
    as_of_sums = (
        F.sum(when(col("_missed") <= n, col("_units"))) for n in earlier_run_counts
    )
    totals = array(*(total.cast("double") / scale for total in as_of_sums)).cast(
        "array<double>"
    )
    return (
        partitioned_df.groupBy(*keys, "ds")
        .agg(F.min("_missed").alias("_missed"), totals.alias("_totals"))
        .select("*", posexplode(runs_to_array_literal(runs)).alias("_place", "_run"))
        .filter(
            col("_missed") <= get(lit(earlier_run_counts).cast("array<int>"), "_place")
        )
        .select("_run.*", *keys, "ds", expr("_totals[_place] AS demand"))
    )
