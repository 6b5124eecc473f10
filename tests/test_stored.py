import os
import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit
from shelfcast.sources import scratch, stored
from tests.builders import make_df, collect_sorted_tuples


def make_entries_df(spark, *rows):
    return make_df(spark, "key INT, value STRING", rows)


def make_failing_df(spark):
    return spark.range(9).selectExpr(
        "int(id) AS key", "if(id < 8, 'x', raise_error('stop')) AS value"
    )


def test_failed_write_leaves_previous_version_readable(spark, workspace):
    table = workspace.table("t", keys=["key"]).replace(make_entries_df(spark, (1, "a")))
    for write in (table.replace, table.upsert):
        with pytest.raises(PySparkException, match="stop"):
            write(make_failing_df(spark))
        assert collect_sorted_tuples(table.read()) == [(1, "a")]
    assert collect_sorted_tuples(
        table.replace(make_entries_df(spark, (2, "b"))).read()
    ) == [(2, "b")]


def test_files_without_manifest_are_ignored(spark, workspace):
    table = workspace.table("t")
    make_entries_df(spark, (9, "half written")).write.parquet(f"{table.path}/v00000001")
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    assert collect_sorted_tuples(
        table.append(make_entries_df(spark, (1, "a"))).read()
    ) == [(1, "a")]
    assert table.unused_folders() == [f"{table.path}/v00000001"]


@pytest.mark.parametrize(("rewrite_share", "n_folders"), [(0, 2), (1000, 3)])
def test_upsert_inserts_updates_deletes_and_reinserts(
    spark, workspace, monkeypatch, rewrite_share, n_folders
):
    monkeypatch.setattr(stored, "REWRITE_SHARE", rewrite_share)
    monkeypatch.setattr(stored, "MAX_CHANGE_SETS", 2)
    table = workspace.table("t", keys=["key"])
    is_deleted = col("value") == "gone"
    table.upsert(
        make_entries_df(spark, (1, "a"), (2, "b"), (None, "n"), (9, "gone")),
        {"first": 1},
        is_deleted,
    )
    snapshot_df = table.read()
    table.upsert(
        make_entries_df(spark, (1, "gone"), (None, "m"), (3, None)),
        delete_when=is_deleted,
    )
    table.upsert(make_entries_df(spark, (3, "c"), (2, "gone")), delete_when=is_deleted)
    assert collect_sorted_tuples(table.read()) == [(None, "m"), (3, "c")]
    table.upsert(make_entries_df(spark, (1, "back")), {"last": 4})
    assert collect_sorted_tuples(workspace.table("t").read()) == [
        (None, "m"),
        (1, "back"),
        (3, "c"),
    ]
    assert (len(table.folders()), table.notes()) == (n_folders, {"first": 1, "last": 4})
    assert collect_sorted_tuples(snapshot_df) == [(None, "n"), (1, "a"), (2, "b")]


def test_compaction_preserves_format_and_metadata(spark, workspace):
    table = workspace.table("t", "json")
    table.append(make_entries_df(spark, (1, "a")), {"batch": 0}).append(
        make_entries_df(spark, (1, None)), {"batch": 1}
    )
    (folder,) = workspace.table("t").compact().folders()
    assert list(Path(folder).glob("part-*.json"))
    assert (collect_sorted_tuples(table.read()), table.notes()) == (
        [(1, None), (1, "a")],
        {"batch": 1},
    )


def test_appends_keep_folder_count_bounded_without_directory_listing(
    spark, workspace, monkeypatch
):
    table = workspace.table("t").append(spark.range(1))
    monkeypatch.delattr(stored.Folder, "names_descending")
    for batch_id in range(1, 200):
        table.append(spark.range(batch_id, batch_id + 1, 1, 1), {"batch": batch_id})
        assert len(table.folders()) <= 2 * stored.MERGE_WIDTH + 1
    assert (collect_sorted_tuples(table.read()), table.notes()) == (
        [(n,) for n in range(200)],
        {"batch": 199},
    )


@pytest.mark.parametrize("pointer", ["", '"v00000001"', '"v00000099"'])
def test_corrupt_or_stale_version_pointer_does_not_lose_writes(
    spark, workspace, pointer
):
    table = workspace.table("t").append(spark.range(1)).append(spark.range(1, 2))
    # Simulate a corrupt or stale pointer file.
    stored.Folder(spark, table.path).write(stored.LATEST_POINTER_FILE, pointer.encode())
    assert collect_sorted_tuples(table.append(spark.range(2, 3)).read()) == [
        (0,),
        (1,),
        (2,),
    ]


def test_rejects_schema_mismatch_and_upsert_without_keys(spark, workspace):
    table = workspace.table("t").replace(make_entries_df(spark, (1, "a")))
    with pytest.raises(ValueError, match="columns"):
        table.append(make_entries_df(spark, (2, "b")).withColumn("key", lit("two")))
    with pytest.raises(ValueError, match="no keys"):
        table.upsert(make_entries_df(spark, (2, "b")))


def test_materialize_writes_to_session_checkpoint_dir(spark):
    (path,) = scratch.materialize(make_entries_df(spark, (1, "a")), "test").inputFiles()
    assert spark.conf.get(scratch.CHECKPOINT_DIR_KEY) in path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
