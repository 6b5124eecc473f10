"""Merge corrections (restated and voided daily totals) into the stored daily series."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    shiftright,
    struct,
    unix_date,
    when,
)

from shelfcast.defaults import DAY_KEYS, SERIES_KEYS
from shelfcast.functions.dates import timestamp_ntz_literal
from shelfcast.jobs.ledger import (
    RevisionedDailyTable,
    SeriesStarts,
    build_changed_months_filter,
    is_on_or_after,
)
from shelfcast.jobs.workspace import Workspace
from shelfcast.operators.keyed import (
    get_latest_records,
    build_key_filter,
    get_new_or_updated_records,
)
from shelfcast.operators.staging import scale_for_sum, exact_daily_totals, rename_sales
from shelfcast.sources.stored import CommitMetadata

ISSUE_ORDER = ("issued_at", "correction_id")

# Each day stores the count and hash sum of its raw rows for change detection. The hashes are
# truncated so that a long can hold the sum of a trillion rows without overflow.
CHECKSUM_COLUMNS = ("n_rows", "checksum")
ROW_HASH = "shiftright(hash(ds, double(demand)), 8)"


class CorrectedSeries(RevisionedDailyTable):
    """Daily series in which a day's latest correction overrides its raw sales total.

    Each row records the correction applied to it, and a voided day is kept as a tombstone with null
    demand. Applying sales and corrections is therefore idempotent and order-independent.
    """

    def __init__(self, workspace: Workspace):
        super().__init__(workspace, "corrected_daily")

    def take_sales(
        self, sales: DataFrame, loaded_before: datetime | None = None
    ) -> "CorrectedSeries":
        """Reconcile the table with a full snapshot of raw sales, preserving corrections.

        Months whose raw rows have changed are re-aggregated, and only changed days are written.
        With `loaded_before`, later loads are excluded, and if the rows before the previous
        watermark are unchanged, only the rows loaded since are aggregated.
        """
        sales_df = rename_sales(sales).withColumn("ds", col("ds").cast("date"))
        checksum_exprs = {"n_rows": lit(1), "checksum": expr(ROW_HASH)}
        sales_df = sales_df.dropna(subset="ds").withColumns(checksum_exprs)
        new_df, metadata = None, {"loaded_at": None}
        if loaded_before is not None:
            sales_df = sales_df.filter(
                col("loaded_at") < timestamp_ntz_literal(loaded_before)
            )
            new_df, metadata = self._since_mark(
                sales_df, "loaded_at", loaded_before, [*DAY_KEYS, "demand"]
            )
        if not self.table.exists():
            return self._revise(_aggregate_uncorrected_days(sales_df), metadata)
        return self._revise(
            self._recounted(sales_df) if new_df is None else self._topped_up(new_df),
            metadata,
        )

    def merge(
        self, corrections: DataFrame, issued_before: datetime | None = None
    ) -> "CorrectedSeries":
        """Upsert each day's latest correction if it is newer than the stored one.

        Corrections with a null date are ignored. With `issued_before`, later corrections are
        excluded, and those before the previous watermark are skipped if they are unchanged.
        """
        dated_df = rename_sales(corrections).filter("ds IS NOT NULL")
        demand = when(~col("is_void"), col("demand").cast("double")).alias("demand")
        updates_df = dated_df.select(*DAY_KEYS, demand, "is_void", *ISSUE_ORDER)
        metadata = {}
        if issued_before is not None:
            updates_df = updates_df.filter(
                col("issued_at") < timestamp_ntz_literal(issued_before)
            )
            new_df, metadata = self._since_mark(
                updates_df, "issued_at", issued_before, updates_df.columns
            )
            updates_df = updates_df if new_df is None else new_df
        stored_df = self.table.read_in_one_pass(
            build_key_filter(updates_df.select(*DAY_KEYS), not_before="ds")
        )
        latest_df = get_latest_records(updates_df, DAY_KEYS, ISSUE_ORDER)
        return self._revise(
            get_new_or_updated_records(
                latest_df, stored_df, DAY_KEYS, ISSUE_ORDER, carry=CHECKSUM_COLUMNS
            ),
            metadata,
        )

    def days(self) -> DataFrame:
        """Return the non-voided days with their `origin` and the `correction_id` applied, if any."""
        origin = when(isnull("correction_id"), "raw").when(col("n_rows") > 0, "updated")
        active_df = self.table.read().filter("NOT is_void")
        return active_df.select(
            *DAY_KEYS,
            "demand",
            origin.otherwise("inserted").alias("origin"),
            "correction_id",
        )

    def _since_mark(
        self, df: DataFrame, time_col: str, end: datetime, hash_cols: Sequence[str]
    ) -> tuple[DataFrame | None, CommitMetadata]:
        """Return the rows at or after the watermark, and commit metadata advancing it to `end`.

        The watermark stores the count of the rows before it and a checksum of their `hash_cols`.
        If it is missing or no longer matches, `time_col` cannot identify the new rows, so None is
        returned in their place.
        """
        watermark = self.table.notes().get(time_col)
        schema = df.select(*hash_cols).schema.simpleString()
        is_old = col(time_col) < timestamp_ntz_literal(
            datetime.fromisoformat(watermark["before"]) if watermark else end
        )
        row_hash = shiftright(F.hash(*hash_cols), 8)
        old_count, old_checksum, first_new_day, *count_and_checksum = df.agg(
            count_if(is_old),
            F.sum(when(is_old, row_hash)),
            F.min(when(~is_old, unix_date("ds"))),
            count("*"),
            F.sum(row_hash),
        ).first()
        metadata = {
            time_col: {
                "before": end.isoformat(),
                "tally": [schema, *count_and_checksum],
            }
        }
        if not watermark or watermark["tally"] != [schema, old_count, old_checksum]:
            return None, metadata
        return df.filter(~is_old & is_on_or_after(first_new_day)), metadata

    def _topped_up(self, new_df: DataFrame) -> DataFrame:
        """Add new sales to the stored totals and return the affected days."""
        stored_df = self.table.read_in_one_pass(SeriesStarts.of(new_df).onward)
        old_struct = struct("demand", *CHECKSUM_COLUMNS, "is_void", *ISSUE_ORDER).alias(
            "old"
        )
        totals_df, scale = _totals(new_df)
        # Sum decimals as scaled integers so that the result exactly matches a full rebuild.
        old_units_sql = f"rint(old.demand * {scale}D)" if scale > 1 else "old.demand"
        total_sql = (
            f"coalesce(units + {old_units_sql}, units, {old_units_sql}) / {scale}D"
        )
        return totals_df.join(
            stored_df.select(*DAY_KEYS, old_struct), list(DAY_KEYS), "left"
        ).selectExpr(
            *DAY_KEYS,
            f"if(old.correction_id IS NULL, {total_sql}, old.demand) AS demand",
            *(
                f"{name} + zeroifnull(old.{name}) AS {name}"
                for name in CHECKSUM_COLUMNS
            ),
            "if(old.correction_id IS NULL, false, old.is_void) AS is_void",
            *(f"old.{name}" for name in ISSUE_ORDER),
        )

    def _recounted(self, sales_df: DataFrame) -> DataFrame:
        """Recompute the days whose raw row count or checksum differs from the stored one."""
        filter_changed_months = build_changed_months_filter(
            sales_df, self.table.read(), CHECKSUM_COLUMNS
        )
        totals_df = _aggregate_uncorrected_days(filter_changed_months(sales_df)).select(
            *DAY_KEYS, struct("demand", *CHECKSUM_COLUMNS).alias("sold")
        )
        joined_df = self.table.read(filter_changed_months).join(
            totals_df, list(DAY_KEYS), "full"
        )
        has_changed = " OR ".join(
            f"{name} IS DISTINCT FROM zeroifnull(sold.{name})"
            for name in CHECKSUM_COLUMNS
        )
        return joined_df.filter(has_changed).selectExpr(
            *DAY_KEYS,
            "if(correction_id IS NULL, sold.demand, demand) AS demand",
            *(f"zeroifnull(sold.{name}) AS {name}" for name in CHECKSUM_COLUMNS),
            "if(correction_id IS NULL, sold IS NULL, is_void) AS is_void",
            *ISSUE_ORDER,
        )

    def _revise(
        self, updates_df: DataFrame, metadata: CommitMetadata
    ) -> "CorrectedSeries":
        self._write(updates_df, (self.revision() or 0) + 1, metadata)
        return self


def _totals(sales_df: DataFrame) -> tuple[DataFrame, float]:
    """Return daily `units` and checksum columns, plus the scale (demand = units / scale)."""
    scaled_demand, scale = scale_for_sum(sales_df, "demand")
    checksum = F.sum("checksum").alias("checksum")
    daily_df = exact_daily_totals(
        sales_df.withColumn("units", scaled_demand),
        SERIES_KEYS,
        "ds",
        "units",
        [checksum],
    )
    return (
        daily_df.selectExpr(*DAY_KEYS, "double(demand) AS units", *CHECKSUM_COLUMNS),
        scale,
    )


def _aggregate_uncorrected_days(sales_df: DataFrame) -> DataFrame:
    totals_df, scale = _totals(sales_df)
    return totals_df.selectExpr(
        *DAY_KEYS,
        f"units / {scale}D AS demand",
        *CHECKSUM_COLUMNS,
        "false AS is_void",
        "CAST(NULL AS TIMESTAMP_NTZ) AS issued_at",
        "CAST(NULL AS BIGINT) AS correction_id",
    )
