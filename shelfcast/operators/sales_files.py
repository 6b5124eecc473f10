"""Parse and validate CSV sales exports so that each record is loaded or rejected with a reason.

An export holds one series under the header `sale_date,units_sold`, in either order and any case.
Spark's CSV reader cannot handle a column order that varies between files, and it parses dates
and decimals too leniently for ingestion.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    lit,
    lower,
    regexp_replace,
    split,
    struct,
    transform,
    trim,
    when,
)

from shelfcast.functions.parsing import parse_iso_date, full_match
from shelfcast.operators.keyed import get_latest_records

HEADER = ["sale_date", "units_sold"]
UNITS_PATTERN = r"-?\d{1,10}(?:\.\d{1,2})?"

IS_ACCEPTED = "line IS NOT NULL AND reason IS NULL"


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the most recently landed export for each series, which supersedes earlier ones."""
    return get_latest_records(files, ["series_id"], ["landed_at", "file_id"])


def validate_lines(files: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its parsed values or its rejection `reason`.

    A valid header produces no row. If the header is invalid, every line is rejected. An empty or
    header-only file still produces one row, with a null `line`.
    """
    text = regexp_replace("content", "\\A\ufeff", "")
    numbered_lines = transform(
        split(text, "\r?\n"),
        lambda line, i: struct((i + 1).alias("line_number"), line.alias("line")),
    )
    lines = F.filter(numbered_lines, lambda entry: trim(entry["line"]) != "")
    header = transform(split(lower(get("_lines", 0)["line"]), ","), _trim_and_unquote)
    is_swapped = col("_header") == lit(HEADER[::-1])
    header_ok = ((col("_header") == lit(HEADER)) | is_swapped).eqNullSafe(True)
    records_df = (
        files.select("file_id", "series_id", lines.alias("_lines"))
        .withColumn("_header", header)
        .withColumns({"header_ok": header_ok, "_date_place": is_swapped.cast("int")})
        .selectExpr(
            "*", "inline_outer(slice(_lines, if(header_ok, 2, 1), size(_lines)))"
        )
        .withColumn("_fields", split("line", ","))
        .withColumns(
            {
                "_date": _trim_and_unquote(expr("get(_fields, _date_place)")),
                "_units": _trim_and_unquote(expr("get(_fields, 1 - _date_place)")),
            }
        )
    )
    units = when(
        full_match(col("_units"), UNITS_PATTERN),
        col("_units").try_cast("decimal(12, 2)"),
    )
    reason = expr("""
        CASE WHEN NOT header_ok THEN if(line IS NULL, 'empty_file', 'bad_header')
             WHEN line IS NULL THEN NULL
             WHEN size(_fields) != 2 THEN 'field_count'
             WHEN _date != '' AND sale_date IS NULL THEN 'bad_date'
             WHEN _units != '' AND units_sold IS NULL THEN 'bad_units'
        END
    """)
    return records_df.withColumns(
        {"sale_date": parse_iso_date("_date"), "units_sold": units}
    ).select(
        "file_id",
        "series_id",
        "header_ok",
        "line_number",
        "line",
        "sale_date",
        "units_sold",
        reason.alias("reason"),
    )


def accepted_lines(validated_df: DataFrame) -> DataFrame:
    """Return the sales rows that passed validation."""
    return validated_df.filter(IS_ACCEPTED).select(
        "file_id", "series_id", "sale_date", "units_sold"
    )


def rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return rejected lines and empty files, with the raw text and the rejection reason."""
    return validated_df.filter("reason IS NOT NULL").select(
        "file_id", "series_id", "line_number", "line", "reason"
    )


def summarize_files(validated_df: DataFrame) -> DataFrame:
    """Count accepted and rejected lines per file, with the accepted total units and last date."""
    return validated_df.groupBy("file_id", "series_id", "header_ok").agg(
        expr(f"count_if({IS_ACCEPTED}) AS n_accepted"),
        expr("count_if(line IS NOT NULL AND reason IS NOT NULL) AS n_rejected"),
        expr(f"sum(units_sold) FILTER (WHERE {IS_ACCEPTED}) AS total_units"),
        expr(f"max(sale_date) FILTER (WHERE {IS_ACCEPTED}) AS last_date"),
    )


def _trim_and_unquote(field: Column) -> Column:
    """Strip surrounding spaces and one pair of enclosing double quotes from a field."""
    return regexp_replace(trim(field), r'(?s)\A"(.*)"\z', "$1")
