"""Input normalisation rules shared by all document operators.

Null text is treated as an empty string. Rows with a null id are dropped. Rows that share an id are
deduplicated, keeping the greatest text. Other columns are dropped first, so their names cannot
collide with an operator's own columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    octet_length,
    regexp_count,
    struct,
    to_json,
    xxhash64,
)

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def documents(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Return one row per document with `doc_id`, a non-null `text` and the `extra_cols`."""
    normalised_df = docs.select(
        col("doc_id").cast("long"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
        *(column.alias(name) for name, column in extra_cols.items()),
    )
    return deduplicate_by_id(normalised_df, "doc_id")


def deduplicate_by_id(df: DataFrame, id_col: str) -> DataFrame:
    """Keep one row per non-null id: the one with the greatest value in the first non-id column.

    Ties are broken by the JSON encoding of the remaining columns. If there are no duplicates, only
    the ids are shuffled.
    """
    df = df.filter(col(id_col).isNotNull())
    n_rows, n_ids = df.agg(count("*"), count_distinct(id_col)).first()
    if n_rows == n_ids:
        return df
    order_col, *other_cols = (name for name in df.columns if name != id_col)
    sort_key = struct(order_col, to_json(struct(id_col, *other_cols)))
    max_row = max_by(struct(order_col, *other_cols), sort_key).alias("row")
    return df.groupBy(id_col).agg(max_row).select(id_col, "row.*")


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace. Null text counts as 0."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total UTF-8 size of all texts, which operators use to size their partitions."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def sample_by_hash(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample up to `max_rows` rows deterministically, regardless of input order or partitioning."""
    return df.orderBy(xxhash64(*keys), *keys).limit(max_rows)
