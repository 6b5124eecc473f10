"""Incrementally maintained daily totals that support arbitrarily late-arriving sales."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    col,
    count,
    date_from_unix_date,
    datediff,
    expr,
    greatest,
    lit,
    struct,
    unix_date,
    when,
)

from shelfcast.defaults import DAY_KEYS, MIN_HISTORY, SERIES_KEYS
from shelfcast.functions.dates import month_start
from shelfcast.jobs.workspace import Workspace
from shelfcast.operators.keyed import (
    MAX_BROADCAST_KEYS,
    RowFilter,
    broadcast_if_small,
    build_key_filter,
)
from shelfcast.operators.staging import exact_daily_totals
from shelfcast.sources.scratch import materialize
from shelfcast.sources.stored import CommitMetadata, StoredTable

# The initial history scan goes back LOOKBACK from a series' first revised day, unless that day is
# among the earliest OUTLIER_FRACTION. Both values only affect how much is read, never the result.
LOOKBACK = timedelta(days=2 * MIN_HISTORY)
OUTLIER_FRACTION = 0.05


class SeriesStarts:
    """Per-series start dates in days since the epoch. A null start means the full history."""

    def __init__(self, starts_df: DataFrame):
        self.rows = materialize(starts_df, "starts")
        min_start = when(count("start") == count("*"), F.min("start"))
        percentile_start = approx_percentile("start", OUTLIER_FRACTION)
        self.count, self.earliest, self.usual = self.rows.agg(
            count("*"), min_start, percentile_start
        ).first()

    @classmethod
    def of(cls, df: DataFrame) -> "SeriesStarts":
        """Build from the earliest date of each series in `df`."""
        return cls(df.groupBy(*SERIES_KEYS).agg(unix_date(F.min("ds")).alias("start")))

    def onward(self, df: DataFrame) -> DataFrame:
        """Filter to rows of these series dated on or after their start."""
        if self.earliest is not None:
            df = df.filter(is_on_or_after(self.earliest))
        return self.having(df, expr("start IS NULL OR unix_date(ds) >= start"))

    def having(self, df: DataFrame, condition: Column) -> DataFrame:
        """Filter to rows of these series that match `condition`, which may reference `start`."""
        if self.count == 0:
            return df.limit(0)
        if self.count > MAX_BROADCAST_KEYS:
            df = build_key_filter(self.rows.select(*SERIES_KEYS))(df)
        bounds_df = self.rows.withColumnsRenamed(
            {key: f"_{key}" for key in SERIES_KEYS}
        )
        join_condition = condition & expr(
            " AND ".join(f"{key} = _{key}" for key in SERIES_KEYS)
        )
        # Use a semi join: Spark would run an inner join after the shuffle that merges upserts.
        return df.join(
            broadcast_if_small(bounds_df, self.count), join_condition, "left_semi"
        )


class RevisionedDailyTable:
    """Daily table in which each row records the `revision` number that last changed it.

    Downstream tables use the revision to decide what to recompute. Files are sorted by date to
    enable data skipping.
    """

    def __init__(self, workspace: Workspace, name: str):
        self.table: StoredTable = workspace.table(name, keys=DAY_KEYS, sort_by=["ds"])

    def revision(self) -> int | None:
        return self.table.notes().get("revision")

    def first_revised(self, since: int) -> SeriesStarts:
        """Return the first changed day of each series changed in revision `since` or later."""
        return SeriesStarts.of(
            self.table.read_with_superseded().filter(col("revision") >= since)
        )

    def revised_histories(
        self, since: int, changed_starts: SeriesStarts | None = None
    ) -> DataFrame:
        """Return days `revised` in revision `since` or later, plus the history their features need.

        Each changed series includes every day from its first change onward, and at least 28 earlier
        days with non-null demand (or its full history if it has fewer). The lookback window covers
        this for nearly every series; older dates are read only for series that are new, sparse or
        changed far in the past. Pass `first_revised(since)` as `changed_starts` if already computed.
        """
        is_revised = col("revision") >= since
        columns = [*DAY_KEYS, col("demand").cast("double"), is_revised.alias("revised")]
        if since <= self.table.notes()["first_revision"]:
            return self.table.read_in_one_pass().select(columns)
        changed_starts = changed_starts or self.first_revised(since)
        history_starts = (
            self._with_look_back(changed_starts)
            if changed_starts.count
            else changed_starts
        )
        return self.table.read_in_one_pass(history_starts.onward).select(columns)

    def _with_look_back(self, changed_starts: SeriesStarts) -> SeriesStarts:
        """Move each start back by the lookback window, or to null if that holds too little history.

        Upserts are not merged for this check. Dates are tracked in a bitmask, and a date counts only
        if all its stored versions have non-null demand. This can undercount, which only causes more
        days to be read.
        """
        scan_start = changed_starts.usual - LOOKBACK.days
        window_start = greatest(col("start") - LOOKBACK.days, lit(scan_start))
        versions_df = self.table.read_with_superseded().filter(
            is_on_or_after(scan_start)
        )
        lookback_df = changed_starts.having(
            versions_df, unix_date("ds").between(window_start, col("start") - 1)
        )
        non_null_mask, null_mask = (
            f"bit_or(if(demand IS {null_check}, shiftleft(1L, pmod(unix_date(ds), 64)), 0L))"
            for null_check in ("NOT NULL", "NULL")
        )
        counts_df = lookback_df.groupBy(*SERIES_KEYS).agg(
            expr(f"bit_count({non_null_mask} & ~{null_mask}) AS n_known")
        )
        start = when(col("n_known") >= MIN_HISTORY, window_start).alias("start")
        return SeriesStarts(
            changed_starts.rows.join(counts_df, list(SERIES_KEYS), "left").select(
                *SERIES_KEYS, start
            )
        )

    def _write(
        self,
        updates_df: DataFrame,
        revision: int,
        metadata: CommitMetadata | None = None,
    ) -> None:
        first_revision = self.table.notes().get("first_revision", revision)
        revisioned_df = updates_df.withColumn("revision", lit(revision).cast("long"))
        self.table.upsert(
            revisioned_df,
            {
                **(metadata or {}),
                "revision": revision,
                "first_revision": first_revision,
            },
        )


class DailyTotalsTable(RevisionedDailyTable):
    """Exact `demand`, `n_rows` and `max_delay_days` per series and day."""

    def __init__(self, workspace: Workspace):
        super().__init__(workspace, "daily")

    def add(
        self, sales: DataFrame, revision: int, metadata: CommitMetadata | None = None
    ) -> None:
        """Add raw sales to the daily totals. No-op if this or a later revision is already applied."""
        applied_revision = self.revision()
        if applied_revision is not None and applied_revision >= revision:
            return
        totals_df = _totals(sales)
        if applied_revision is not None:
            totals_df = self._on_top_of_stored(totals_df, select_day_keys(sales))
        self._write(totals_df, revision, metadata)

    def restate(
        self, sales: DataFrame, revision: int, metadata: CommitMetadata | None = None
    ) -> None:
        """Given a full snapshot of sales, recompute the days whose stored row count differs."""
        counts_df = select_day_keys(sales).withColumn("n_rows", lit(1))
        filter_changed_months = build_changed_months_filter(
            counts_df, self.table.read(), ["n_rows"]
        )
        stored_df = self.table.read(filter_changed_months).select(*DAY_KEYS, "n_rows")
        totals_df = _totals(
            filter_changed_months(sales.withColumn("ds", col("sale_date").cast("date")))
        )
        self._write(
            totals_df.join(stored_df, stored_df.columns, "left_anti"),
            revision,
            metadata,
        )

    def days(self, row_filter: RowFilter | None = None) -> DataFrame:
        """Return the daily totals with `demand` cast to double."""
        return self.table.read(row_filter).withColumn(
            "demand", col("demand").cast("double")
        )

    def _on_top_of_stored(
        self, totals_df: DataFrame, affected_keys_df: DataFrame
    ) -> DataFrame:
        stored_df = self.table.read(build_key_filter(affected_keys_df, not_before="ds"))
        previous_df = stored_df.select(
            *DAY_KEYS, struct("demand", "n_rows", "max_delay_days").alias("old")
        )
        demand = expr("coalesce(demand + old.demand, demand, old.demand)")
        return totals_df.join(previous_df, list(DAY_KEYS), "left").select(
            *DAY_KEYS,
            demand.cast(totals_df.schema["demand"].dataType).alias("demand"),
            expr("n_rows + coalesce(old.n_rows, 0) AS n_rows"),
            expr("greatest(max_delay_days, old.max_delay_days) AS max_delay_days"),
        )


def select_day_keys(sales: DataFrame) -> DataFrame:
    """Select the series and date keys, dropping rows with a null date."""
    return sales.select(*SERIES_KEYS, col("sale_date").cast("date").alias("ds")).dropna(
        subset="ds"
    )


def build_changed_months_filter(
    source_df: DataFrame, stored_df: DataFrame, checksum_cols: Sequence[str]
) -> RowFilter:
    """Build a filter for the series and months where the two tables' `checksum_cols` sums differ.

    Map-side partial aggregation means this shuffles one row per month rather than per day.
    """
    signed_df = source_df.select(*DAY_KEYS, *checksum_cols).unionByName(
        stored_df.select(
            *DAY_KEYS, *((-col(name)).alias(name) for name in checksum_cols)
        )
    )
    has_changed = expr(
        " OR ".join(f"sum({name}) != 0" for name in checksum_cols)
    ).alias("differs")
    monthly_df = signed_df.groupBy(*SERIES_KEYS, month_start("ds").alias("month")).agg(
        has_changed
    )
    changed_months_df = materialize(
        monthly_df.filter("differs").drop("differs"), "months"
    )
    return build_key_filter(
        changed_months_df, not_before="month", month=month_start("ds")
    )


def is_on_or_after(epoch_day: int | None) -> Column:
    """Return a lower bound on `ds` that supports predicate pushdown. None matches no rows."""
    return col("ds") >= date_from_unix_date(lit(epoch_day))


def _totals(sales: DataFrame) -> DataFrame:
    max_delay = F.max(datediff(col("loaded_at").cast("date"), "sale_date"))
    return exact_daily_totals(sales, extra=[max_delay.alias("max_delay_days")])
