"""SQL string helpers for expressions that are generated per lag or per feature."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, passing Column objects through unchanged."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Escape and quote a Python string as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_array(expressions: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(expressions)})"


def date_window_sql(keys: Sequence[str]) -> str:
    """Build an OVER clause partitioned by `keys` and ordered by date."""
    partition_clause = f"PARTITION BY {', '.join(map(quoted, keys))} " if keys else ""
    return f"OVER ({partition_clause}ORDER BY ds)"
