"""Repartition series by input size so that tasks stay small as the input grows.

Spark sizes partitions by shuffle bytes. A daily row takes about ten bytes in a shuffle, but a
hundred times as much during feature aggregation or fitting, so those tasks would spill to disk.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.defaults import SERIES_KEYS

# Target size of the input files per task: roughly 200,000 daily rows.
BYTES_PER_TASK = 2 * 2**20

# Cap on the task count, unless `spark.sql.shuffle.partitions` is higher. Past it, tasks get larger.
MAX_TASKS = 50_000

# The size Spark reports for a source with no statistics.
UNKNOWN_SIZE = 2**63 - 1


def estimate_num_partitions(df: DataFrame, copies: int = 1) -> int | None:
    """Estimate the partitions needed for `copies` of each row, rounded up to full task waves.

    Return None to defer to Spark when one wave is enough or the source size is unknown.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    max_partitions = max(MAX_TASKS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    waves = math.ceil(
        min(copies * _estimate_source_bytes(df) / BYTES_PER_TASK, max_partitions)
        / cores
    )
    return waves * cores if waves > 1 else None


def repartition_by_keys(
    df: DataFrame, n_tasks: int | None, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Hash partition by key if `n_tasks` is set. Spark skips the shuffle if it is redundant."""
    return df.repartition(n_tasks, *keys) if n_tasks else df


def repartition_by_size(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Repartition by key based on input size. A later window over the keys reuses this shuffle."""
    return repartition_by_keys(df, estimate_num_partitions(df), keys)


def _estimate_source_bytes(df: DataFrame) -> int:
    """Sum the known source sizes, as shown by `explain("cost")`, without running a job."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size()))
    return sum(size for size in sizes if size < UNKNOWN_SIZE)
