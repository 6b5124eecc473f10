"""Streaming monitors for monthly drift and weekly accuracy, updated as late data arrives."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, isnotnull, lit

from shelfcast.defaults import DAY_KEYS, SERIES_KEYS, SPLIT_DATE
from shelfcast.functions.dates import month_start, week_start
from shelfcast.functions.errors import error_metrics
from shelfcast.jobs.ledger import DailyTotalsTable
from shelfcast.jobs.workspace import Workspace
from shelfcast.operators.accuracy import SCORING_ORDER, get_latest_predictions
from shelfcast.operators.keyed import (
    semi_join_on_keys,
    build_key_filter,
    get_new_or_updated_records,
)
from shelfcast.operators.mean_shift import demand_baseline, mean_sql, with_zscore
from shelfcast.operators.staging import observed_demand
from shelfcast.streaming.runner import StreamingJob, start

SERIES_MONTH_KEYS = [*SERIES_KEYS, "month_start"]
MODEL_DAY_KEYS = [*SERIES_KEYS, "model_name", "ds"]
MODEL_WEEK_KEYS = [*SERIES_KEYS, "model_name", "week_start"]


def monitor_drift(
    workspace: Workspace,
    sales: DataFrame,
    past_sales: DataFrame,
    split_date: date = SPLIT_DATE,
    every: str | None = None,
) -> StreamingJob:
    """Maintain the z-score of each series' monthly mean demand, from `split_date` onward.

    The baseline is computed once, on the first run, from `past_sales` before that date.
    """
    workspace = workspace.within("drift_stream")
    daily_totals = DailyTotalsTable(workspace)
    baseline = workspace.table("baseline")
    monitor = workspace.table("drift_monitor", keys=SERIES_MONTH_KEYS)
    if not baseline.exists():
        baseline.replace(
            demand_baseline(observed_demand(past_sales), split_date=split_date)
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        daily_totals.add(batch, batch_id)
        affected_months = batch.select(
            *SERIES_KEYS, month_start("sale_date").alias("month_start")
        )
        daily_demand = daily_totals.days(
            build_key_filter(
                affected_months, "month_start", month_start=month_start("ds")
            )
        )
        monthly_stats = (
            semi_join_on_keys(
                daily_demand.withColumn("month_start", month_start("ds")),
                affected_months,
            )
            .groupBy(*SERIES_MONTH_KEYS)
            .agg(count("*").alias("n_days"), expr(mean_sql("demand")).alias("cur_mean"))
            .join(
                baseline.read(build_key_filter(batch.select(*SERIES_KEYS))),
                list(SERIES_KEYS),
                "left",
            )
        )
        monitor.upsert(with_zscore(monthly_stats).drop("ref_mean", "ref_std"))

    current_sales = sales.filter(
        (col("sale_date") >= split_date) & isnotnull("units_sold")
    )
    return start(workspace, current_sales, process_batch, monitor.read, every)


def monitor_accuracy(
    workspace: Workspace, log: DataFrame, sales: DataFrame, every: str | None = None
) -> StreamingJob:
    """Maintain each model's weekly error metrics from streams of predictions and sales.

    Either stream can update or retract a match long after it was made, which a stream-stream join
    cannot express. Instead, both are stored and the weeks affected by each batch are rejoined.
    """
    workspace = workspace.within("accuracy_stream")
    daily_totals = DailyTotalsTable(workspace)
    predictions = workspace.table("predictions", keys=MODEL_DAY_KEYS, sort_by=["ds"])
    monitor = workspace.table("accuracy_monitor", keys=MODEL_WEEK_KEYS)

    def upsert_predictions(log_batch: DataFrame) -> None:
        updates = get_latest_predictions(log_batch)
        if predictions.exists():
            existing = predictions.read(
                build_key_filter(log_batch.select(*DAY_KEYS), not_before="ds")
            )
            updates = get_new_or_updated_records(
                updates, existing, MODEL_DAY_KEYS, SCORING_ORDER
            )
        predictions.upsert(updates)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        daily_totals.add(batch.filter("is_sale"), batch_id)
        upsert_predictions(batch.filter("NOT is_sale"))
        event_date = coalesce("sale_date", "ds")
        affected_weeks = batch.select(
            *SERIES_KEYS, week_start(event_date).alias("week_start")
        )
        week_filter = build_key_filter(
            affected_weeks, "week_start", week_start=week_start("ds")
        )
        actuals = daily_totals.days(week_filter)
        predicted = predictions.read(week_filter)
        weekly_metrics = (
            semi_join_on_keys(
                predicted.withColumn("week_start", week_start("ds")), affected_weeks
            )
            .join(actuals.select(*DAY_KEYS, "demand"), list(DAY_KEYS), "left")
            .groupBy(*MODEL_WEEK_KEYS)
            .agg(
                expr("count(demand, prediction) AS n"),
                *error_metrics("demand", "prediction")
            )
        )
        monitor.upsert(weekly_metrics, delete_when=col("n") == 0)

    events = sales.withColumn("is_sale", lit(True)).unionByName(
        log.withColumn("is_sale", lit(False)), allowMissingColumns=True
    )
    return start(workspace, events, process_batch, monitor.read, every)
