"""Validate the built-in queries on the test datasets against SQL, brute force and held-out labels."""

import os
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from shelfcast.llm import queries, queries_sql
from shelfcast.llm.pii_patterns import find_pattern_spans
from tests.compare import assert_tables_equal
from tests.llm.by_hand import split_words

SQL_BY_QUERY = {
    queries.exact_copies: queries_sql.EXACT_DUPLICATES,
    queries.near_duplicate_classes: queries_sql.NEAR_DUPLICATE_CLUSTERS,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
}
LICENCE_BY_PHRASE = {
    "MIT License": "MIT",
    "Apache License": "Apache",
    "GNU General": "GPL",
    "CC BY-NC": "CC-BY-NC",
    "rights reserved": "proprietary",
}


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(data_dir) -> pd.Series:
    return (
        pd.read_parquet(f"{data_dir}/documents.parquet")
        .set_index("doc_id")
        .sort_index()
        .text
    )


def collect_by_doc_id(result) -> pd.DataFrame:
    return result.toPandas().set_index("doc_id").sort_index()


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_tables_equal(
            query(spark, data_dir), connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
        )


def test_nearest_neighbour_recall_is_at_least_90_percent(spark, data_root):
    data_dir = data_root / "sf0.1"
    embeddings = (
        pd.read_parquet(data_dir / "embeddings.parquet").set_index("vec_id").embedding
    )
    vectors = np.stack(embeddings).astype(float)
    result = queries.nearest_embeddings(spark, str(data_dir))
    neighbours = result.toPandas().groupby("query_id").vec_id.apply(set)
    assert set(neighbours.index) == {
        vec_id for vec_id in embeddings.index if vec_id % 100 == 0
    }
    exact_neighbours = (
        embeddings.index[
            np.linalg.norm(vectors - embeddings[q], axis=1).argsort()[1:11]
        ]
        for q in neighbours.index
    )
    assert (
        np.mean(
            [
                len(actual & set(expected))
                for actual, expected in zip(neighbours, exact_neighbours)
            ]
        )
        >= 9
    )


def test_source_mix_samples_150_percent_of_corpus(spark, data_dir, texts):
    mix = collect_by_doc_id(queries.source_mix(spark, data_dir))
    assert mix["size"].tolist() == [len(split_words(text)) for text in texts]
    assert mix.taken.sum() == pytest.approx(1.5 * mix["size"].sum(), rel=0.01)
    assert (mix.taken <= 2 * mix["size"]).all()


def test_stored_tokens_match_reference_tokenizer(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    ids = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        for text in texts
    ]
    stored = collect_by_doc_id(queries.stored_tokens(spark, data_dir))
    assert stored.ids_crc32.tolist() == list(map(zlib.crc32, ids))
    assert (stored.start + stored.n_tokens).tolist() == np.cumsum(
        list(map(len, ids))
    ).tolist()


def test_toxicity_has_high_recall_and_low_false_positive_rate_on_holdout(
    spark, data_root
):
    data_dir = data_root / "sf0.1"
    labels = pd.read_parquet(data_dir / "labels.parquet").set_index("doc_id")
    scores = collect_by_doc_id(queries.toxicity_scores(spark, str(data_dir)))
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores.index
    ]
    positive_rate = (
        scores[scores.held_out]
        .join(labels, how="inner")
        .groupby("toxic")
        .predicted.mean()
    )
    assert positive_rate[1] > 0.9 and positive_rate[0] < 0.01


def test_pii_includes_all_pattern_spans_and_few_extra_model_spans(
    spark, data_dir, texts
):
    result = collect_by_doc_id(queries.personal_data(spark, data_dir))
    pattern_spans = [
        {":".join(map(str, span)) for span in find_pattern_spans(text)}
        for text in texts
    ]
    detected_spans = [set(filter(None, spans.split(","))) for spans in result.spans]
    assert result.filter(like="n_").sum(axis=1).tolist() == list(
        map(len, pattern_spans)
    )
    assert all(map(set.issubset, pattern_spans, detected_spans))
    assert sum(map(len, detected_spans)) <= 1.05 * sum(map(len, pattern_spans))


def test_detected_licences_match_declared_licences(spark, data_dir, texts):
    actual = collect_by_doc_id(queries.document_licences(spark, data_dir)).licences.map(
        set
    )
    expected = texts.map(
        lambda text: {
            name for phrase, name in LICENCE_BY_PHRASE.items() if phrase in text
        }
    )
    assert expected.any() and actual.tolist() == expected.tolist()
