"""A job's output directory: one stored table per output, plus a metrics log."""

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfcast.defaults import SERIES_KEYS
from shelfcast.functions.sql import as_column
from shelfcast.sources.scratch import new_scratch_path
from shelfcast.sources.stored import AuditFunction, StoredTable

Metrics = Mapping[str, Column | str]

log = logging.getLogger(__name__)


class Workspace:
    """The output location of one run. With `resume`, up-to-date outputs are reused."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        run_id: str | None = None,
        resume: bool = False,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.run_id = (
            run_id or f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )
        self.resume = resume
        self.reused: dict[str, bool] = {}
        self.metrics = MetricLog(self.table("metrics"))

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "Workspace":
        """Create a workspace in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, purpose))

    def within(self, name: str) -> "Workspace":
        """Return a workspace in a subdirectory, to isolate a job's tables from other jobs."""
        return Workspace(self.spark, f"{self.folder}/{name}", self.run_id, self.resume)

    def table(
        self, name: str, file_format: str = "parquet", **layout_options
    ) -> StoredTable:
        """Return the named output table. Only `name` is required for reading."""
        return StoredTable(
            self.spark, f"{self.folder}/{name}", file_format, **layout_options
        )

    def step(
        self,
        name: str,
        dependencies: Mapping[str, Any],
        build: Callable[[], DataFrame],
        file_format: str = "parquet",
        audit: AuditFunction | None = None,
        **layout_options,
    ) -> StoredTable:
        """Build and write an output, or reuse it when resuming with unchanged `dependencies`.

        Dependencies are parameters and stored tables. None marks an input whose version is unknown
        and always forces a rebuild.
        """
        table = self.table(name, file_format, **layout_options)
        lineage = {
            key: value.folders()[-1] if isinstance(value, StoredTable) else str(value)
            for key, value in dependencies.items()
        }
        is_current = (
            None not in dependencies.values()
            and table.notes().get("made_from") == lineage
        )
        self.reused[name] = self.resume and is_current
        if not self.reused[name]:
            table.replace(build(), {"made_from": lineage, "run_id": self.run_id}, audit)
        log.info("%s %s", "Kept" if self.reused[name] else "Stored", table.path)
        return table

    def log_metrics(self, output: StoredTable, step: str, metrics: Metrics) -> None:
        """Log metrics for a step's output idempotently, under the run that built the output."""
        run_id = output.notes()["run_id"]
        output_df = output.read().withColumn("run_id", lit(run_id))
        self.metrics.record(output_df, [run_id], step, metrics)


class MetricLog:
    """An append-only table of `run_id` (as a string), series keys, `step`, `metric` and `value`."""

    def __init__(self, table: StoredTable):
        self.table = table

    def read(self) -> DataFrame:
        return self.table.read()

    def logged_runs(self, step: str) -> list[str]:
        return self.table.notes().get(step, [])

    def record(
        self, df: DataFrame, run_ids: Sequence, step: str, metrics: Metrics
    ) -> None:
        """Append metrics from `df` (one row per run and series), skipping runs already logged."""
        logged_ids = self.logged_runs(step)
        new_ids = [run_id for run_id in map(str, run_ids) if run_id not in logged_ids]
        if not new_ids and self.table.exists():
            return
        key_cols = ["run_id", *SERIES_KEYS, "step"]
        metric_cols = (
            as_column(value).cast("double").alias(name)
            for name, value in metrics.items()
        )
        metrics_df = (
            df.withColumns({"run_id": col("run_id").cast("string"), "step": lit(step)})
            .filter(col("run_id").isin(new_ids))
            .select(*key_cols, *metric_cols)
            .unpivot(key_cols, list(metrics), "metric", "value")
        )
        self.table.append(metrics_df, {step: [*logged_ids, *new_ids]})
