"""CSV import and export of sales data."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from shelfcast.jobs.overlap import side_by_side
from shelfcast.jobs.workspace import Workspace
from shelfcast.operators.sales_files import (
    accepted_lines,
    validate_lines,
    get_latest_files,
    rejected_lines,
)
from shelfcast.sources.scratch import materialize
from shelfcast.sources.stored import StoredTable


def load_sales_files(workspace: Workspace, files: DataFrame) -> StoredTable:
    """Overwrite `raw_sales` with the valid lines of each series' latest export.

    Rejected files and lines go to `quarantine` with the rejection reason. That table is written
    first, so a load is never visible without its rejected records.
    """
    validated_df = materialize(validate_lines(get_latest_files(files)), "judged-lines")
    workspace.table("quarantine").replace(rejected_lines(validated_df))
    return workspace.table("raw_sales").replace(accepted_lines(validated_df))


def export_sales(
    workspace: Workspace,
    sales: DataFrame,
    is_base: Column | None,
    formats: Sequence[str] = ("csv",),
) -> dict[str, StoredTable]:
    """Export `sales` and, if `is_base` is given, its `sales_base` and `sales_drift` splits.

    Rows where `is_base` is null are in neither split. Each dataset is written in every format, and
    the tables in the first format are returned by name. The source is read once and all outputs
    derive from that snapshot, so they stay consistent even if new sales arrive during the export.
    """

    def get_table(file_format: str, name: str) -> StoredTable:
        return workspace.table(f"{file_format}/{name}", file_format)

    dataset_filters = {"sales": lit(True)}
    if is_base is not None:
        dataset_filters |= {"sales_base": is_base, "sales_drift": ~is_base}
    targets = list(product(formats, dataset_filters))
    if "parquet" in formats:
        targets.remove(("parquet", "sales"))
        sales = get_table("parquet", "sales").replace(sales).read()
    elif len(targets) > 1:
        sales = materialize(sales, "export")
    side_by_side(
        workspace.spark,
        lambda target: get_table(*target).replace(
            sales.filter(dataset_filters[target[1]])
        ),
        targets,
    )
    return {name: get_table(formats[0], name) for name in dataset_filters}
