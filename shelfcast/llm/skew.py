"""Joins and running totals that stay balanced under key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, explode, expr, struct, zeroifnull

from shelfcast.operators.keyed import build_bloom_filter

# Each salt is one bit of a long, so an aggregate can record a group's salts as a bitmask.
N_SALTS = 64


def with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    """Add `salt`, a long with one bit set. Its `bit_or` is the bitmask of a group's salts."""
    return df.withColumn(
        "salt", expr(f"shiftleft(1L, pmod(hash({salt_by}), {N_SALTS}))")
    )


def join_salted(
    salted_df: DataFrame, groups_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join salted rows to one row per group, replicated only for the salts in its `salt` mask."""
    bits = f"transform(sequence(0, {N_SALTS - 1}), i -> shiftleft(1L, i))"
    replicated_df = groups_df.withColumn(
        "salt", explode(expr(f"filter({bits}, b -> (b & salt) != 0)"))
    )
    return salted_df.join(replicated_df, [*keys, "salt"]).drop("salt")


def with_group_totals(
    df: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: Column
) -> DataFrame:
    """Add aggregates over non-null `keys` to each row. Unlike a window, groups can span tasks."""
    salted_df = with_salt(df, salt_by)
    agg_columns = (agg.alias(name) for name, agg in aggregates.items())
    groups_df = salted_df.groupBy(*keys).agg(bit_or("salt").alias("salt"), *agg_columns)
    return join_salted(salted_df, groups_df, keys)


def with_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    slice_by: str,
    order_by: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `value_col` within each group of non-null `keys`.

    Rows are ordered by `slice_by`, then `order_by`. Slices are sorted independently, and only
    their totals are shuffled to a single task per group.
    """
    slice_keys = [*keys, slice_by]
    preceding = Window.unboundedPreceding, -1
    slice_window = Window.partitionBy(*keys).orderBy(slice_by).rowsBetween(*preceding)
    row_window = (
        Window.partitionBy(*slice_keys).orderBy(*order_by).rowsBetween(*preceding)
    )
    totals_df = df.groupBy(*slice_keys).agg(F.sum(value_col).alias(value_col))
    offsets_df = totals_df.select(
        *slice_keys, zeroifnull(F.sum(value_col).over(slice_window)).alias("before")
    )
    prefix_sum = col("before") + zeroifnull(F.sum(value_col).over(row_window))
    return df.join(offsets_df, slice_keys).withColumn("before", prefix_sum)


def bloom_join(
    docs: DataFrame, lookup_df: DataFrame, keep_others: bool = False
) -> DataFrame:
    """Join on `doc_id`, shuffling only the documents likely to be in `lookup_df`.

    A size-bounded Bloom filter of the lookup ids separates out the other documents before the
    shuffle. With `keep_others` this is a left join. `lookup_df` is read twice.
    """
    candidates_df, unmatched_df = _split_by_bloom_filter(docs, lookup_df)
    if not keep_others:
        return candidates_df.join(lookup_df, "doc_id")
    return candidates_df.join(lookup_df, "doc_id", "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def bloom_anti_join(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the documents not in `excluded_df`. As in `bloom_join`, most are never shuffled."""
    candidates_df, unmatched_df = _split_by_bloom_filter(docs, excluded_df)
    return unmatched_df.unionByName(
        candidates_df.join(excluded_df.select("doc_id"), "doc_id", "left_anti")
    )


def _split_by_bloom_filter(
    docs: DataFrame, lookup_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `docs` into those that may be in `lookup_df` and those that definitely are not."""
    nested_df = docs.select("doc_id", struct("*").alias("whole"))
    bitmap, might_contain = build_bloom_filter(lookup_df.select("doc_id"))
    candidates_df, unmatched_df = (
        nested_df.join(bitmap, might_contain, how) for how in ("left_semi", "left_anti")
    )
    return candidates_df.select("whole.*"), unmatched_df.select("whole.*")
