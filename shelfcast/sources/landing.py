"""Reader for CSV exports in the landing zone, partitioned into `series_id=<id>` directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, convert_timezone, lit, make_valid_utf8, xxhash64

LANDED_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY, series_id BIGINT"


def read_landed_files(
    spark: SparkSession, landing_dir: str, as_stream: bool = False
) -> DataFrame:
    """Return one row per CSV file, with the schema of the `sales_files` table.

    Invalid UTF-8 bytes become replacement characters, so the affected lines are quarantined.
    """
    reader = spark.readStream if as_stream else spark.read
    files = reader.load(
        landing_dir, "binaryFile", LANDED_FILE_SCHEMA, pathGlobFilter="*.csv"
    )
    return files.select(
        xxhash64("path", "modificationTime").alias("file_id"),
        "series_id",
        convert_timezone(None, lit("UTC"), "modificationTime").alias("landed_at"),
        make_valid_utf8(col("content").cast("string")).alias("content"),
    )
