"""Streaming jobs that maintain daily totals, features and next-day forecasts from raw sales."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.defaults import DAY_KEYS, FULL_FEATURES, SERIES_KEYS
from shelfcast.jobs.ledger import DailyTotalsTable
from shelfcast.jobs.workspace import Workspace
from shelfcast.operators.features import (
    is_complete,
    with_full_features,
    with_stale_flag,
)
from shelfcast.operators.scoring import explode_forecast_days, forecast_series
from shelfcast.streaming.runner import StreamingJob, start


def keep_daily_series(
    workspace: Workspace, sales: DataFrame, every: str | None = None
) -> StreamingJob:
    """Maintain the demand, row count and maximum load delay for each series and day."""
    workspace = workspace.within("daily_stream")
    daily_totals = DailyTotalsTable(workspace)
    return start(
        workspace,
        sales,
        daily_totals.add,
        lambda: daily_totals.days().drop("revision"),
        every,
    )


def keep_full_features(
    workspace: Workspace, sales: DataFrame, every: str | None = None
) -> StreamingJob:
    """Incrementally maintain the full feature table.

    When a day changes, its row and the next 28 are recomputed. Rows that become incomplete are
    deleted, and are reinserted if units for that day arrive later.
    """
    workspace = workspace.within("features_stream")
    daily_totals = DailyTotalsTable(workspace)
    features = workspace.table("features", keys=DAY_KEYS)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        daily_totals.add(batch, batch_id)
        histories = with_stale_flag(
            daily_totals.revised_histories(batch_id), col("revised")
        )
        updates = (
            with_full_features(histories)
            .filter("stale")
            .select(*DAY_KEYS, "demand", *FULL_FEATURES)
        )
        features.upsert(updates, delete_when=~is_complete())

    return start(workspace, sales, process_batch, features.read, every)


def keep_next_day_forecasts(
    workspace: Workspace, sales: DataFrame, bundles: DataFrame, every: str | None = None
) -> StreamingJob:
    """Maintain one row per series with the forecast for the day after its last sale."""
    workspace = workspace.within("next_day_stream")
    daily_totals = DailyTotalsTable(workspace)
    forecasts = workspace.table("next_day", keys=SERIES_KEYS)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        daily_totals.add(batch, batch_id)
        histories = daily_totals.revised_histories(batch_id)
        updates = explode_forecast_days(
            forecast_series(histories, bundles, horizon=1, carry=["bundle_id"])
        )
        forecasts.upsert(updates.select(*DAY_KEYS, "bundle_id", "demand"))

    return start(workspace, sales, process_batch, forecasts.read, every)
