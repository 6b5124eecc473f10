"""Join, window and deduplication helpers that tolerate key skew."""

import functools
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    hour,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftright,
    struct,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from shelfcast.functions.sql import quoted

SALT_COLUMN = "_lane"
ROWS_PER_SALT = 512

# Maximum salt buckets per key. Each one replicates the lookup row, which may be a large model.
MAX_LANES = 2048

# Maximum number of salted keys, which bounds their broadcast size. Any other key has less than
# 1 / MAX_HOT_KEYS of the rows, and is joined unsalted.
MAX_HOT_KEYS = 10_000

# Maximum number of keys to broadcast as a filter (tens of megabytes).
MAX_BROADCAST_KEYS = 1_000_000

# Maximum size of the `build_key_filter` Bloom filter in 64-bit words, regardless of key count. The
# false positive rate is 1 in 700 at a million keys, and 1 in 14 at ten million.
BITMAP_WORDS = 2**20

SINGLE_SERIES_KEY = "_only_series"

RowFilter = Callable[[DataFrame], DataFrame]


def date_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by date."""
    return Window.partitionBy(*keys).orderBy("ds")


def whole(window: WindowSpec) -> WindowSpec:
    """Frame the entire partition. Keeping the ordering lets Spark compute both in one pass."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def cumulative_window(
    window: WindowSpec, last_row: int = Window.currentRow
) -> WindowSpec:
    """Frame the rows from the start of the partition to `last_row` (default: the current row)."""
    return window.rowsBetween(Window.unboundedPreceding, last_row)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, as ranked by the `order` columns.

    This uses an aggregation, so each task reduces a hot key to one row map-side, before the
    shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_record = max_by(struct(*value_cols), struct(*order)).alias("_winner")
    return (
        df.groupBy(*keys)
        .agg(latest_record)
        .select(*keys, "_winner.*")
        .select(*df.columns)
    )


def get_new_or_updated_records(
    df: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return rows that are missing from or newer than `stored_df`, with its `carry` columns.

    Both inputs must have one row per key.
    """
    stored_versions = stored_df.select(*keys, *carry, struct(*order).alias("_stored"))
    is_newer = isnull("_stored") | (struct(*order) > col("_stored"))
    return (
        df.join(stored_versions, list(keys), "left")
        .filter(is_newer)
        .select(*df.columns, *carry)
    )


def semi_join_on_keys(stored_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `stored_df` that match a row of `keys_df` on all of its columns.

    An outer join from a small batch to a large table shuffles the whole table. Semi-joining the
    table first lets Spark broadcast the batch's keys instead, whenever they are small enough.
    """
    return stored_df.join(keys_df.distinct(), keys_df.columns, "left_semi").select(
        *stored_df.columns
    )


def broadcast_if_small(keys: DataFrame, n_keys: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame unless its row count, `n_keys`, is too large."""
    return broadcast(keys) if n_keys <= MAX_BROADCAST_KEYS else keys


def build_key_filter(
    keys_df: DataFrame, not_before: str | None = None, **key_exprs: Column
) -> RowFilter:
    """Build a filter that keeps all rows whose keys are in `keys_df`, plus a few false positives.

    It broadcasts a Bloom filter of the keys, so a large table is filtered at the scan and only the
    remaining rows are shuffled into an exact join. `key_exprs` gives an expression for each key
    column that the filtered rows lack. Rows whose `ds` is before the earliest `not_before` date in
    `keys_df` are also dropped, which enables data skipping.
    """
    bitmap, might_contain = build_bloom_filter(keys_df, **key_exprs)

    def apply_filter(df: DataFrame) -> DataFrame:
        if not_before:
            df = df.filter(col("ds") >= keys_df.agg(F.min(not_before)).scalar())
        return df.join(bitmap, might_contain, "left_semi")

    return apply_filter


def build_bloom_filter(
    keys_df: DataFrame, **key_exprs: Column
) -> tuple[DataFrame, Column]:
    """Return a Bloom filter of `keys_df` as a broadcast table, along with its join condition."""

    def hash_to_word_and_mask(keys: Sequence[Column]) -> tuple[Column, Column]:
        data_types = (field.dataType for field in keys_df.schema)
        typed_keys = (
            k.cast("long" if isinstance(t, IntegralType) else t)
            for k, t in zip(keys, data_types)
        )
        key_hash = xxhash64(*typed_keys)
        one = lit(1).cast("long")
        bit_offsets = (
            pmod(shiftright(key_hash, shift), 64).cast("int") for shift in (48, 56)
        )
        first_bit, second_bit = (
            call_function("shiftleft", one, offset) for offset in bit_offsets
        )
        return pmod(key_hash, BITMAP_WORDS), first_bit.bitwiseOR(second_bit)

    word_index, mask = hash_to_word_and_mask([col(name) for name in keys_df.columns])
    bitmap = broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    word_index, mask = hash_to_word_and_mask(
        [key_exprs.get(name, col(name)) for name in keys_df.columns]
    )
    return bitmap, (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )


def constant_key(df: DataFrame) -> Column:
    """Return a join key of 0. Spark would constant-fold a literal and plan a nested loop join."""
    return xxhash64(isnull(quoted(df.columns[0]))) * 0


def also_keyless(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let an operator that joins on `keys` accept none, treating each input as a single series."""
    signature = inspect.signature(operator)

    def add_constant_key(value):
        if isinstance(value, list):
            return [add_constant_key(item) for item in value]
        if isinstance(value, DataFrame):
            return value.withColumn(SINGLE_SERIES_KEY, constant_key(value))
        return value

    @functools.wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        bound_args = signature.bind(*args, **kwargs).arguments
        if "keys" not in bound_args or bound_args["keys"]:
            return operator(*args, **kwargs)
        keyed_args = {
            name: add_constant_key(value) for name, value in bound_args.items()
        }
        return operator(**keyed_args | {"keys": [SINGLE_SERIES_KEY]}).drop(
            SINGLE_SERIES_KEY
        )

    return wrapper


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Rebalance rows by key before expensive work, letting AQE size the partitions at run time."""
    return df.hint("rebalance", *keys)


def salt_hot_keys(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: str,
    rows_per_salt: int = ROWS_PER_SALT,
    sized_by: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides of a many-to-one join, which can then run on `keys` and `SALT_COLUMN`.

    A key gets one salt bucket per `rows_per_salt` rows, so only the lookup rows of hot keys are
    replicated. The salt is a hash of `row_id`, so it is deterministic across task retries. If `df`
    is expensive to compute, pass a cheaper DataFrame as `sized_by` to count keys in instead.
    """
    required_salts = least(ceil(count("*") / rows_per_salt), lit(MAX_LANES))
    sizing_df = df if sized_by is None else sized_by
    hot_keys_df = (
        sizing_df.groupBy(*keys)
        .agg(count("*").alias("_n_rows"), required_salts.alias("_lanes"))
        .filter("_lanes > 1")
        .orderBy(desc("_n_rows"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(struct(*keys).alias("_hot_key"), "_lanes")
    )
    n_salts = coalesce("_lanes", lit(1))

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = side_df.join(
            broadcast(hot_keys_df), struct(*keys) == col("_hot_key"), "left"
        )
        return joined_df.select(*side_df.columns, salt.alias(SALT_COLUMN))

    return (
        with_salt(df, pmod(xxhash64(row_id), n_salts)),
        with_salt(lookup, explode(sequence(lit(0), n_salts - 1))),
    )


def salted_left_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], row_id: str
) -> DataFrame:
    """Left-join to a lookup table with one row per key, salting hot keys to reduce skew."""
    df, lookup = salt_hot_keys(df, lookup, keys, row_id)
    return df.join(lookup, [*keys, SALT_COLUMN], "left").drop(SALT_COLUMN)


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    event_time: str,
    version_time: str,
    version_id: str,
) -> DataFrame:
    """Add to each event the `version_id` of its key's latest version as of the event time.

    Timestamp ties go to the highest id, and the id is null for events before the first version.
    Events are never joined to every version. Each key's timeline is partitioned by hour, and the
    hours are scanned independently, each starting from the version carried forward into it.
    """
    version_struct = struct(version_time, version_id).alias("_version")
    timeline_df = (
        versions.select(*keys, col(version_time).alias(event_time), version_struct)
        .unionByName(events.select(*keys, event_time), allowMissingColumns=True)
        .groupBy(*keys, event_time)
        .agg(F.max("_version").alias("_version"))
        .withColumn(
            "_hour", 24 * unix_date(col(event_time).cast("date")) + hour(event_time)
        )
    )
    prior_hours_window = cumulative_window(
        Window.partitionBy(*keys).orderBy("_hour"), -1
    )
    opening_versions_df = (
        timeline_df.groupBy(*keys, "_hour")
        .agg(F.max("_version").alias("_closing"))
        .select(
            *keys, "_hour", F.max("_closing").over(prior_hours_window).alias("_opening")
        )
    )
    hour_window = cumulative_window(
        Window.partitionBy(*keys, "_hour").orderBy(event_time)
    )
    effective_version_id = coalesce(F.max("_version").over(hour_window), "_opening")[
        version_id
    ]
    resolved_df = timeline_df.join(opening_versions_df, [*keys, "_hour"]).select(
        *keys, event_time, effective_version_id.alias(version_id)
    )
    return events.join(resolved_df, [*keys, event_time], "left").select(
        *events.columns, version_id
    )
