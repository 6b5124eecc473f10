"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages but the last return rows of their input with the same schema. Rows with a null `doc_id` are
dropped by the first stage that sees them, and both deduplication stages return one row per id.
Null text is treated as empty but stays null in the output. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, explode, struct

from shelfcast.functions.sql import quoted
from shelfcast.llm.corpus import deduplicate_by_id
from shelfcast.llm.jaccard_join import cluster_near_duplicates
from shelfcast.llm.packing import pack_sequences
from shelfcast.llm.queries import (
    TOXICITY_THRESHOLD,
    find_duplicates_ignoring_whitespace,
    read_table,
    toxicity_model,
    build_training_mix,
)
from shelfcast.llm.skew import bloom_anti_join
from shelfcast.llm.toxicity import filter_out_toxic
from shelfcast.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out rows with toxic text, using a classifier trained on the `labels` table."""
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    return filter_out_toxic(
        docs_with_id, toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    docs = _deduplicate_by_id(docs)
    return _drop_rejected(
        docs, find_duplicates_ignoring_whitespace(docs).filter("NOT kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (shingle similarity >= 0.8)."""
    docs = _deduplicate_by_id(docs)
    return _drop_rejected(
        docs, cluster_near_duplicates(docs).filter("doc_id != component_id")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the training mix, giving 0, 1 or 2 rows per document."""
    docs = _deduplicate_by_id(docs)
    sampled_ids = build_training_mix(docs).select(
        explode(array_repeat("doc_id", col("copies").cast("int"))).alias("doc_id")
    )
    return docs.join(sampled_ids, "doc_id").select(*map(quoted, docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents, including repeated ones, into training sequences."""
    return pack_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _drop_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join against the rejected ids, which are materialized because they are read twice."""
    return bloom_anti_join(docs, materialize(rejected_df.select("doc_id"), "rejected"))


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one full row per `doc_id`, choosing the same text as the operators do."""
    nested_df = docs.select("doc_id", "text", struct("*").alias("whole"))
    return deduplicate_by_id(nested_df, "doc_id").select("whole.*")
