"""Queries that apply each operator to a full table in a directory of `NAME.parquet` tables."""

import os
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from shelfcast.llm.exact_dedup import find_exact_duplicates, without_spaces
from shelfcast.llm.jaccard_join import cluster_near_duplicates
from shelfcast.llm.licences import scan_licences, train_licence_model
from shelfcast.llm.mixing import mix_sources
from shelfcast.llm.neighbours import build_index, nearest_neighbours
from shelfcast.llm.packing import pack_sequences
from shelfcast.llm.pii import detect_pii, label_by_patterns, train_tagger
from shelfcast.llm.pii_patterns import PII_KINDS
from shelfcast.llm.substrings import remove_repeated_passages
from shelfcast.llm.token_files import read_token_files, write_token_files
from shelfcast.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from shelfcast.sources.inputs import input_path
from shelfcast.sources.scratch import new_scratch_path

TOXICITY_THRESHOLD = 0.5
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def is_held_out() -> Column:
    """Flag the 20% holdout set, selected by id hash, whose labels must not be used in training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labels outside the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_toxicity(read_table(spark, data_dir), labels)


def find_duplicates_ignoring_whitespace(docs: DataFrame) -> DataFrame:
    """Find exact duplicates, ignoring whitespace. The longest text in each group is kept."""
    return find_exact_duplicates(docs, normalise=without_spaces, prefer=length)


def build_training_mix(docs: DataFrame) -> DataFrame:
    """Mix sources with cyclic weights 5, 2, 1, a budget of 150% of all words and up to two copies.

    Each language's share of the words is preserved as far as these constraints allow.
    """

    def assign_weights(sources: Sequence[str | None]) -> list[float]:
        return [weight for _, weight in zip(sources, cycle(SOURCE_WEIGHTS))]

    language = col("lang") if "lang" in docs.columns else None
    return mix_sources(
        docs, assign_weights, total_share=1.5, max_copies=2, hold_shares_of=language
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(build_index(vectors), vectors.filter("vec_id % 100 = 0"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs whose five-word shingles have Jaccard similarity >= 0.8."""
    return cluster_near_duplicates(read_table(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    mix = build_training_mix(read_table(spark, data_dir))
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document's words in packed sequences of 512 to 8,192 words."""
    return pack_sequences(read_table(spark, data_dir))


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, read them back and return each document's offset and checksum."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(read_table(spark, data_dir), output_dir, tokenizer_path)
    tokens_df = read_token_files(spark, output_dir, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scores = score_toxicity(
        read_table(spark, data_dir), toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the regex matches.

    The tables have no span labels, so the tagger is trained on the regex matches.
    """
    docs = read_table(spark, data_dir)
    pii_df = detect_pii(docs, train_tagger(label_by_patterns(docs)))
    pattern_spans = F.filter("spans", lambda span: ~span.by_model)

    def count_spans(kind: str) -> Column:
        kind_spans = F.filter(pattern_spans, lambda span: span.kind == kind)
        return size(kind_spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
        )

    digest = sha2(format_spans(pattern_spans), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        digest,
        format_spans(col("spans")).alias("spans"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence family declared in each document, if any."""
    docs = read_table(spark, data_dir)
    return scan_licences(docs, train_licence_model(docs))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents and return word counts and a text digest."""
    deduplicated_df = remove_repeated_passages(read_table(spark, data_dir))
    digest = sha2("text", 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its group of duplicates, ignoring whitespace."""
    return find_duplicates_ignoring_whitespace(read_table(spark, data_dir))
