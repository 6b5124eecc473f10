"""Tests for bucketing by series, which jobs on large inputs preserve across tables."""

import numpy as np
import pytest
from tests.builders import series, collect_sorted_tuples


def test_append_invalidates_bucketing_and_leaves_catalog_unchanged(spark, workspace):
    tables_before = collect_sorted_tuples(spark.sql("SHOW TABLES"))
    table = workspace.table("days", n_buckets=3)
    table.replace(series(spark, {1: [1], 2: [2]}).repartition(3, "series_id"))
    assert table.n_buckets() == 3
    table.append(series(spark, {1: [3]}, start=1))
    assert table.n_buckets() is None
    assert collect_sorted_tuples(
        table.read_by_series().groupBy("series_id").count()
    ) == [(1, 2), (2, 1)]
    assert collect_sorted_tuples(spark.sql("SHOW TABLES")) == tables_before
