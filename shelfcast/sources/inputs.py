"""Batch and streaming readers for the input tables."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, xxhash64

from shelfcast.operators.keyed import constant_key
from shelfcast.sources.schemas import SCHEMAS
from shelfcast.sources.stored import StoredTable

CATALOG_PREFIX = "table:"

# Cap the micro-batch size so that a restart reprocesses one batch, not the whole backlog.
BATCH_LIMIT = {"maxBytesPerTrigger": 2**40}

# A DataFrame, `table:<name>` for a catalog table, or a path to a stored table, Parquet data
# or CSV data with a header (a path ending in `.csv`).
Source = DataFrame | str


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else BATCH_LIMIT
    )
    reader = spark.readStream.schema(SCHEMAS[name]).options(**rate_limit)
    # The file source requires a directory or a glob, and only a glob can match a single file.
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(data_dir))
    return reader.parquet(input_path(escaped_dir, "{" + name + "}"))


def read_source(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve any supported source to a DataFrame."""
    if isinstance(source, DataFrame):
        return source
    if source.startswith(CATALOG_PREFIX):
        return spark.table(source.removeprefix(CATALOG_PREFIX))
    if source.endswith(".csv"):
        return spark.read.csv(source, header=True, inferSchema=True)
    table = StoredTable(spark, source)
    return table.read_by_series() if table.exists() else spark.read.parquet(source)


def read_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Read sales as `series_id`, `sale_date` (cast to date) and `units_sold`.

    A source without `series_id` is treated as a single series with ID 0. String units are cast to
    double. Numeric units keep their type, so decimals stay exact.
    """
    sales = ensure_series_id(read_source(spark, source))
    units = col("units_sold")
    if dict(sales.dtypes).get("units_sold") == "string":
        units = units.cast("double")
    return sales.select(
        "series_id", col("sale_date").cast("date"), units.alias("units_sold")
    )


def ensure_series_id(df: DataFrame) -> DataFrame:
    """Add a constant `series_id` of 0 if the column is missing."""
    if "series_id" in df.columns:
        return df
    return df.select(constant_key(df).alias("series_id"), "*")


def get_source_bucket_count(spark: SparkSession, source: Source) -> int | None:
    """Return the bucket count if the source is a stored table bucketed by series, else None."""
    if isinstance(source, DataFrame) or source.startswith(CATALOG_PREFIX):
        return None
    return StoredTable(spark, source).n_buckets()


def get_source_version(spark: SparkSession, source: Source) -> str | None:
    """Return a fingerprint that changes with the source's files, or None if unavailable."""
    if isinstance(source, DataFrame) or source.startswith(CATALOG_PREFIX):
        return None
    table = StoredTable(spark, source)
    if table.exists():
        return table.folders()[-1]
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source)
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    n_files, checksum = files.agg(count("*"), digest).first()
    return f"{source} ({n_files} files, {checksum})"
