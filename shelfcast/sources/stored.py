"""Versioned output tables with atomic commits, which stay readable if a write is interrupted.

Spark's overwrite mode deletes the old files before it writes the new ones. Here every write goes
to a new version directory instead, and is committed only once its manifest is published:

    mart/v00000001/part-*.parquet, _manifest.json     base snapshot
    mart/v00000002/part-*.parquet, _manifest.json     change set from a later upsert
    mart/v00000003/part-*.parquet                     uncommitted write, ignored by readers
    mart/_latest.json                                 hint for finding the latest manifest

Files are never deleted. A table supports a single writer and any number of concurrent readers.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lead, lit
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from shelfcast.defaults import DAY_KEYS, SERIES_KEYS
from shelfcast.functions.sql import sql_string_literal
from shelfcast.operators.keyed import RowFilter, get_latest_records
from shelfcast.sources.folder import Folder

MANIFEST_FILE = "_manifest.json"
LATEST_POINTER_FILE = "_latest.json"
VERSION_PATTERN = "v" + "[0-9]" * 8
FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": False},
    "csv": {"header": True},
}

# Once MAX_CHANGE_SETS change sets accumulate, they are compacted into one. If their total size
# exceeds REWRITE_SHARE of the base snapshot, the whole table is rewritten instead.
MAX_CHANGE_SETS = 16
REWRITE_SHARE = 0.25

# Tiered compaction for appends: this many versions at one level merge into one at the next level.
MERGE_WIDTH = 8

# Spark reads Parquet row groups in batches of thousands of rows, so large rows need small groups.
SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 4,
}

# Used for the tables that dominate a job's disk usage: bucketed tables and those with large rows.
COMPRESSION_OPTIONS = {"compression": "zstd"}

CHANGE_METADATA_FIELDS = (
    StructField("_order", IntegerType()),
    StructField("_deleted", BooleanType()),
)

CommitMetadata = Mapping[str, Any]
AuditFunction = Callable[[DataFrame], CommitMetadata]


class StoredTable:
    """A versioned table that supports overwrite, append and, if it has `keys`, upsert.

    Each write may include commit metadata (`notes`), such as input offsets. It is committed
    atomically with the data, so a restarted job can tell exactly what has been applied. Files are
    sorted by the `sort_by` columns to enable data skipping. Set `huge_rows` if a row can be
    megabytes in size. Set `n_buckets` for data already hash-partitioned by series into that many
    partitions: it is stored in as many buckets, so `read_by_series` preserves the partitioning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        keys: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        huge_rows: bool = False,
        n_buckets: int | None = None,
    ):
        if file_format not in FORMAT_OPTIONS:
            raise ValueError(
                f"Unknown format {file_format!r}; choose from {list(FORMAT_OPTIONS)}"
            )
        self.spark = spark
        self.file_format = file_format
        self.keys = list(keys)
        self.sort_by = list(sort_by)
        self._write_options = (
            SMALL_ROW_GROUP_OPTIONS | COMPRESSION_OPTIONS if huge_rows else {}
        )
        self._n_buckets = n_buckets
        self._folder = Folder(spark, path)

    @property
    def path(self) -> str:
        return self._folder.path

    def exists(self) -> bool:
        return self._find_manifest() is not None

    def notes(self) -> dict[str, Any]:
        """Return the merged commit metadata of the last `replace` and all later writes."""
        manifest = self._find_manifest()
        return manifest["notes"] if manifest else {}

    def folders(self) -> list[str]:
        """Return the immutable version directories of the current snapshot, oldest first."""
        return [f"{self.path}/{version}" for version in self._manifest()["versions"]]

    def unused_folders(self) -> list[str]:
        """Return superseded and orphaned version directories, for external retention cleanup."""
        active = self._manifest()["versions"]
        older = (
            v for v in self._folder.names_descending(VERSION_PATTERN) if v < active[-1]
        )
        return [
            f"{self.path}/{version}" for version in sorted(set(older) - set(active))
        ]

    def read(self, key_filter: RowFilter | None = None) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame.

        `key_filter` filters on the key columns and is applied at the scan, before any shuffle.
        """
        manifest = self._manifest()
        key_filter = key_filter or _identity
        keys, (base_version, *later_versions) = manifest["keys"], manifest["versions"]
        if not (keys and later_versions):
            return key_filter(self._scan(manifest, [base_version, *later_versions]))
        base = key_filter(self._scan(manifest, [base_version]))
        changes = self._net_changes(manifest, key_filter)
        unchanged = base.join(
            changes, [base[k].eqNullSafe(changes[k]) for k in keys], "left_anti"
        )
        return unchanged.unionByName(
            changes.filter("NOT _deleted").select(*base.columns)
        )

    def read_in_one_pass(self, key_filter: RowFilter | None = None) -> DataFrame:
        """Return the same rows as `read`, optimized for daily tables with a large share of upserts.

        Each file is scanned once, and a single sort by series and date finds the latest record per
        day. A downstream window partitioned by series needs no additional shuffle or sort.
        """
        manifest = self._manifest()
        base_version, *later_versions = manifest["versions"]
        if manifest["keys"] != list(DAY_KEYS) or not later_versions:
            return self.read(key_filter)
        base_metadata = {"_order": lit(0), "_deleted": lit(False)}
        base = self._scan(manifest, [base_version]).withColumns(base_metadata)
        records = (key_filter or _identity)(
            base.unionByName(
                self._scan(manifest, later_versions, CHANGE_METADATA_FIELDS)
            )
        )
        window = Window.partitionBy(*SERIES_KEYS).orderBy("ds", "_order")
        is_superseded = lead("ds").over(window).eqNullSafe(col("ds"))
        is_superseded &= lead("_order").over(window).isNotNull()
        current = records.withColumn("_gone", is_superseded | col("_deleted")).filter(
            "NOT _gone"
        )
        return current.drop("_gone", *base_metadata)

    def n_buckets(self) -> int | None:
        """Return the current snapshot's bucket count, or None if it is not bucketed by series."""
        return (self._find_manifest() or {}).get("n_buckets")

    def read_by_series(self) -> DataFrame:
        """Read the current snapshot. If it is bucketed, per-series operations need no shuffle."""
        manifest = self._manifest()
        if not manifest.get("n_buckets"):
            return self.read()
        location = Folder(self.spark, f"{self.path}/{manifest['versions'][0]}").uri()
        with _temporary_table_name(self.spark) as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({_manifest_schema(manifest).toNullable().toDDL()})"
                f" USING {manifest['format']} LOCATION {sql_string_literal(location)}"
                f" CLUSTERED BY ({', '.join(SERIES_KEYS)}) INTO {manifest['n_buckets']} BUCKETS"
            )
            return self.spark.table(name)

    def read_with_superseded(self) -> DataFrame:
        """Scan the active versions without deduplicating. The result may include superseded rows."""
        manifest = self._manifest()
        return self._scan(manifest, manifest["versions"])

    def replace(
        self,
        rows: DataFrame,
        notes: CommitMetadata | None = None,
        audit: AuditFunction | None = None,
    ) -> "StoredTable":
        """Overwrite the table with `rows`.

        `audit` runs on the written data before it is published (write-audit-publish). It returns
        additional commit metadata, or raises to abort the commit and leave the table unchanged.
        """
        new_manifest = {
            "format": self.file_format,
            "schema": rows.schema.json(),
            "keys": self.keys,
            "versions": [],
            "notes": {},
        }
        return self._commit(rows, new_manifest, notes, audit)

    def append(
        self, rows: DataFrame, notes: CommitMetadata | None = None
    ) -> "StoredTable":
        """Append rows to a table without keys."""
        manifest = self._find_manifest()
        if manifest is None:
            return self.replace(rows, notes)
        if manifest["keys"]:
            raise ValueError(f"{self.path} has keys; use upsert")
        manifest = self._merge_appends(manifest)
        new_manifest = manifest | {"levels": [*_compaction_levels(manifest), 0]}
        return self._commit(_select_stored_columns(rows, manifest), new_manifest, notes)

    def upsert(
        self,
        rows: DataFrame,
        notes: CommitMetadata | None = None,
        delete_when: Column | None = None,
    ) -> "StoredTable":
        """Insert or update rows by key, and delete the keys of rows that match `delete_when`.

        `rows` must be unique by key. Only these rows are written, not the whole table.
        """
        if not self.keys:
            raise ValueError(f"{self.path} has no keys; use append")
        is_deleted = lit(False) if delete_when is None else delete_when.eqNullSafe(True)
        manifest = self._find_manifest()
        if manifest is None:
            return self.replace(rows.filter(~is_deleted), notes)
        if manifest["keys"] != self.keys:
            manifest = self.compact()._manifest()
        elif len(manifest["versions"]) > MAX_CHANGE_SETS:
            manifest = self._merge_changes(manifest)._manifest()
        change_metadata = {
            "_order": lit(len(manifest["versions"])),
            "_deleted": is_deleted,
        }
        return self._commit(
            _select_stored_columns(rows, manifest).withColumns(change_metadata),
            manifest,
            notes,
        )

    def compact(self) -> "StoredTable":
        """Rewrite the current snapshot as one version, preserving its format, keys and metadata."""
        manifest = self._manifest()
        keys = self.keys or manifest["keys"]
        levels = _compaction_levels(manifest)[:1]
        new_manifest = manifest | {"versions": [], "keys": keys, "levels": levels}
        return self._commit(self.read(), new_manifest, None)

    def _merge_appends(self, manifest: dict) -> dict:
        """Compact appends in tiers, keeping version count and write amplification logarithmic."""
        while (levels := _compaction_levels(manifest))[-MERGE_WIDTH:] == levels[
            -1:
        ] * MERGE_WIDTH:
            retained = manifest["versions"][:-MERGE_WIDTH]
            to_merge = manifest["versions"][-MERGE_WIDTH:]
            manifest_updates = {
                "versions": retained,
                "levels": [*levels[:-MERGE_WIDTH], levels[-1] + 1],
            }
            self._commit(
                self._scan(manifest, to_merge), manifest | manifest_updates, None
            )
            manifest = self._manifest()
        return manifest

    def _net_changes(self, manifest: dict, key_filter: RowFilter) -> DataFrame:
        changes = key_filter(
            self._scan(manifest, manifest["versions"][1:], CHANGE_METADATA_FIELDS)
        )
        return get_latest_records(changes, manifest["keys"], ["_order"])

    def _merge_changes(self, manifest: dict) -> "StoredTable":
        base_size, *change_set_sizes = map(self._folder.size, manifest["versions"])
        if sum(change_set_sizes) > REWRITE_SHARE * base_size:
            return self.compact()
        merged = self._net_changes(manifest, _identity).withColumn("_order", lit(1))
        return self._commit(
            merged, manifest | {"versions": manifest["versions"][:1]}, None
        )

    def _scan(
        self, manifest: dict, versions: Sequence[str], extra: Sequence[StructField] = ()
    ) -> DataFrame:
        paths = [f"{self.path}/{version}" for version in versions]
        schema = StructType([*_manifest_schema(manifest), *extra])
        options = FORMAT_OPTIONS[manifest["format"]]
        return self.spark.read.load(
            paths, manifest["format"], schema, mode="FAILFAST", **options
        )

    def _commit(
        self,
        rows: DataFrame,
        manifest: dict,
        notes: CommitMetadata | None,
        audit: AuditFunction | None = None,
    ) -> "StoredTable":
        version = _next_version(next(self._latest_versions(), "v0"))
        options = FORMAT_OPTIONS[manifest["format"]] | self._write_options
        n_buckets = None if manifest["versions"] else self._n_buckets
        if n_buckets:
            writer = rows.write.bucketBy(n_buckets, *SERIES_KEYS).sortBy(
                *(self.sort_by or SERIES_KEYS)
            )
            options |= {
                "path": f"{self._folder.uri()}/{version}",
                **COMPRESSION_OPTIONS,
            }
            with _temporary_table_name(self.spark) as name:
                writer.saveAsTable(name, manifest["format"], **options)
        else:
            sorted_rows = (
                rows.sortWithinPartitions(*self.sort_by) if self.sort_by else rows
            )
            sorted_rows.write.save(
                f"{self.path}/{version}", manifest["format"], **options
            )
        audit_metadata = audit(self._scan(manifest, [version])) if audit else {}
        manifest_updates = {
            "versions": [*manifest["versions"], version],
            "n_buckets": n_buckets,
            "notes": {**manifest["notes"], **(notes or {}), **audit_metadata},
        }
        self._folder.publish_json(
            f"{version}/{MANIFEST_FILE}", manifest | manifest_updates
        )
        self._folder.write(LATEST_POINTER_FILE, json.dumps(version).encode())
        return self

    def _latest_versions(self) -> Iterator[str]:
        """Return version names, newest first, at least back to the latest committed version.

        The pointer file may be stale or partially written. A stale pointer is followed forward;
        a missing or invalid one falls back to a full directory listing.
        """
        try:
            versions = (
                [self._folder.read_json(LATEST_POINTER_FILE)]
                if self._folder.has(LATEST_POINTER_FILE)
                else []
            )
        except (Py4JJavaError, ValueError):
            versions = []
        if not versions or not self._folder.has(f"{versions[0]}/{MANIFEST_FILE}"):
            return self._folder.names_descending(VERSION_PATTERN)
        while self._folder.has(next_version := _next_version(versions[-1])):
            versions.append(next_version)
        return reversed(versions)

    def _find_manifest(self) -> dict | None:
        for version in self._latest_versions():
            if self._folder.has(f"{version}/{MANIFEST_FILE}"):
                return self._folder.read_json(f"{version}/{MANIFEST_FILE}")
        return None

    def _manifest(self) -> dict:
        manifest = self._find_manifest()
        if manifest is None:
            raise FileNotFoundError(f"No finished write in {self.path}")
        return manifest


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a name for an external table, which bucketing requires. Dropping it keeps the files."""
    name = f"shelfcast_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _next_version(version: str) -> str:
    return f"v{int(version[1:]) + 1:08d}"


def _compaction_levels(manifest: dict) -> list[int]:
    """Return the compaction level (number of merges) of each version of an append-only table."""
    return manifest.get("levels") or [0] * len(manifest["versions"])


def _manifest_schema(manifest: dict) -> StructType:
    return StructType.fromJson(json.loads(manifest["schema"]))


def _select_stored_columns(rows: DataFrame, manifest: dict) -> DataFrame:
    table_dtypes = {
        field.name: field.dataType.simpleString()
        for field in _manifest_schema(manifest)
    }
    if dict(rows.dtypes) != table_dtypes:
        raise ValueError(
            f"The table has columns {table_dtypes}, but the rows have {dict(rows.dtypes)}"
        )
    return rows.select(*table_dtypes)
