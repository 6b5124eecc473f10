import random

from shelfcast.operators import keyed
from shelfcast.operators.keyed import (
    SALT_COLUMN,
    get_latest_records,
    get_new_or_updated_records,
    salt_hot_keys,
    as_of_join,
)
from tests.builders import make_df, timestamp_at, collect_sorted_tuples

ENTRY_SCHEMA = "key INT, at INT, id INT, value STRING"


def test_get_latest_records_breaks_ties_and_preserves_null_values(spark):
    df = make_df(
        spark,
        ENTRY_SCHEMA,
        [(1, 5, 1, "a"), (1, 5, 2, None), (1, 4, 9, "b"), (None, 1, 1, "c")],
    )
    assert collect_sorted_tuples(get_latest_records(df, ["key"], ["at", "id"])) == [
        (None, 1, 1, "c"),
        (1, 5, 2, None),
    ]


def test_get_new_or_updated_records_returns_only_new_keys_and_newer_versions(spark):
    stored_df = make_df(
        spark, ENTRY_SCHEMA, [(1, 5, 1), (2, 5, 1), (3, 5, 1), (4, None, None)]
    )
    incoming_df = make_df(
        spark, ENTRY_SCHEMA, [(1, 4, 9), (2, 5, 1), (3, 5, 2), (4, 0, 0), (5, 0, 0)]
    )
    assert collect_sorted_tuples(
        get_new_or_updated_records(incoming_df, stored_df, ["key"], ["at", "id"]), "key"
    ) == [(3,), (4,), (5,)]


def test_salting_splits_only_hot_keys_and_preserves_rows(spark):
    df = spark.range(3000).selectExpr("id", "if(id < 1000, -1, id) AS key")
    salted_df, lookup_df = salt_hot_keys(
        df, df.select("key").distinct(), ["key"], "id", 50
    )
    assert lookup_df.count() == 2000 + 20
    assert salted_df.join(lookup_df, ["key", SALT_COLUMN]).count() == 3000
    assert (
        salted_df.groupBy("key", SALT_COLUMN).count().agg({"count": "max"}).first()[0]
        < 80
    )


def test_salted_left_join_preserves_null_keys_and_hot_keys_over_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_HOT_KEYS", 2)
    monkeypatch.setattr(keyed, "MAX_LANES", 3)
    df = spark.range(15_000).selectExpr("id", "nullif(id % 5, 0) AS key")
    lookup_df = spark.range(4).selectExpr("id AS key", "10 * id AS found")
    assert collect_sorted_tuples(
        keyed.salted_left_join(df, lookup_df, ["key"], "id")
        .groupBy("key", "found")
        .count()
    ) == [
        (None, None, 3000),
        *[(key, 10 * key, 3000) for key in (1, 2, 3)],
        (4, None, 3000),
    ]


def test_as_of_join_matches_brute_force_lookup(spark):
    rng = random.Random(1)

    def make_random_rows(n):
        return [
            (i, rng.randrange(4), timestamp_at(rng.randrange(40) / 4)) for i in range(n)
        ]

    events = [*make_random_rows(200), (200, 9, timestamp_at(1))]
    versions = make_random_rows(30)
    joined_df = as_of_join(
        make_df(spark, "event INT, key INT, seen TIMESTAMP_NTZ", events),
        make_df(spark, "version INT, key INT, since TIMESTAMP_NTZ", versions),
        ["key"],
        "seen",
        "since",
        "version",
    )

    def get_version_as_of(key, event_time):
        candidates = [
            (valid_from, version)
            for version, k, valid_from in versions
            if k == key and valid_from <= event_time
        ]
        return max(candidates)[1] if candidates else None

    assert collect_sorted_tuples(joined_df, "event", "version") == [
        (event, get_version_as_of(*rest)) for event, *rest in events
    ]
