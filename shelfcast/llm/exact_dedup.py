"""Exact document deduplication using only DataFrame operations."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    replace,
    sha2,
    struct,
    substring,
    unhex,
)

from shelfcast.llm.corpus import ASCII_WHITESPACE, documents
from shelfcast.llm.skew import bloom_join, with_group_totals
from shelfcast.sources.scratch import materialize

Expression = Callable[[Column], Column]


def without_spaces(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return reduce(lambda acc, char: replace(acc, lit(char)), ASCII_WHITESPACE, text)


def first_128_bits(sha256: Column) -> Column:
    return unhex(substring(sha256, 1, 32))


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Expression = lambda text: text,
    prefer: Expression = lambda text: lit(0),
    group_hash: Expression = first_128_bits,
) -> DataFrame:
    """Map each document to the one to keep among all documents with the same normalised text.

    The document with the greatest integer `prefer(text)` is kept, with ties broken by smallest id.
    Returns `doc_id`, `keep_id`, `group_size`, `kept` and the `text_sha256` of the normalised text.

    Documents are first grouped by a 128-bit hash. Text is shuffled only for documents that share a
    hash, and these are regrouped by content, so a hash collision never merges different texts.
    Groups of any size are pre-aggregated and salted.

    Empty and null texts are duplicates of each other. Duplicate ids and extra columns are handled
    as described in `shelfcast.llm.corpus`. Empty input returns no rows.
    """
    text = col("text")
    contents = documents(docs).select(
        "doc_id",
        normalise(text).alias("content"),
        prefer(text).cast("long").alias("preference"),
    )
    digests = materialize(
        contents.select("doc_id", sha2("content", 256).alias("text_sha256")), "digests"
    )
    hashed = digests.withColumn("hash", group_hash(col("text_sha256")))
    hash_counts = materialize(
        with_group_totals(hashed, ["hash"], "doc_id", n=count("*")), "hashes"
    )

    unique_docs = hash_counts.filter("n = 1").withColumns(
        {"keep_id": col("doc_id"), "group_size": col("n")}
    )
    verified_docs = with_group_totals(
        bloom_join(contents, hash_counts.filter("n > 1")),
        ["hash", "content"],
        "doc_id",
        keep_id=F.min(struct(-col("preference"), "doc_id"))["doc_id"],
        group_size=count("*"),
    )
    is_kept = (col("doc_id") == col("keep_id")).alias("kept")
    columns = ["doc_id", "keep_id", "group_size", is_kept, "text_sha256"]
    return unique_docs.select(columns).unionByName(verified_docs.select(columns))
