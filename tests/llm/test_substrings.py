import random

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import parcels, substrings
from shelfcast.llm.substrings import remove_repeated_passages
from tests.llm.by_hand import (
    make_docs_df,
    remove_duplicate_spans,
    random_words,
    split_words,
)


def make_corpus() -> dict:
    rng = random.Random(1)
    passages = [random_words(rng, n) for n in (12, 13, 14, 60, 400)]
    texts = {}
    for doc_id in rng.sample(range(-50, 500), 120):
        words = (
            random_words(rng, rng.randrange(30))
            + rng.choice(passages)
            + random_words(rng, rng.randrange(3), 2)
        )
        texts[doc_id] = "".join(
            word + rng.choice([" ", " ", "\n", " \t"]) for word in words
        )
    unshared_passage = " ".join(random_words(rng, 20))
    return texts | {
        600: None,
        601: "",
        602: f"{unshared_passage} {unshared_passage}",
        603: unshared_passage.upper(),
        604: "é " * 50_000,
        605: f"x {'é ' * 13} y {'z' * 100_000}",
        2**62: " ".join(random_words(rng, 30_000, 2)),
        2**62 + 1: " ".join(random_words(rng, 3_000, 3)),
    }


@pytest.mark.parametrize(
    ("window", "bucket_bytes"), [(13, 2**21), (13, 16_000), (2, 100_000)]
)
def test_matches_brute_force_for_any_bucket_size(
    spark, monkeypatch, window, bucket_bytes
):
    monkeypatch.setattr(parcels, "FAN_OUT", 4)
    texts = make_corpus()
    docs = make_docs_df(spark, [*texts.items(), (602, texts[602]), (None, texts[602])])
    rows = remove_repeated_passages(docs, window, bucket_bytes).collect()
    expected = remove_duplicate_spans(texts, window)
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        words, expected_words = split_words(texts[row.doc_id]), expected[row.doc_id]
        assert row.text == " ".join(expected_words)
        assert (row.n_words, row.n_removed) == (
            len(words),
            len(words) - len(expected_words),
        )
        removed_indices = {
            i for span in row.removed for i in range(span.start, span.end)
        }
        assert [
            word for i, word in enumerate(words) if i not in removed_indices
        ] == expected_words


def test_bucket_exceeding_memory_limit_finds_same_repeats():
    rng = random.Random(2)
    runs = [
        pa.record_batch(
            [[doc_id], [0], [4], [" ".join(random_words(rng, 6, 2)).encode()]],
            substrings.RUN_SCHEMA,
        )
        for doc_id in rng.sample(range(100), 100)
    ]

    def find_repeated_positions(max_buffer_bytes: int) -> set:
        repeats = pa.concat_batches(
            list(substrings._find_repeats_in_bucket(iter(runs), 3, max_buffer_bytes))
        )
        return {
            (r["doc_id"], i)
            for r in repeats.to_pylist()
            for i in range(r["start"], r["end"])
        }

    assert find_repeated_positions(100) == find_repeated_positions(10**9) != set()


def test_duplicates_within_batch_are_shuffled_once():
    text = " ".join(random_words(random.Random(3), 200))
    route = parcels.Route(substrings.RUN_SCHEMA, 8)
    batch = pa.record_batch({"doc_id": range(500), "text": [text] * 500})
    emitted = substrings._emit_runs([batch], 13, np.empty(0, int), route)
    runs = pa.concat_batches(list(route._opened(emitted, []))).to_pylist()
    assert {run["doc_id"] for run in runs if run["words"]} == {0}


@pytest.mark.parametrize("texts", [{}, {1: None}])
def test_corpus_without_ngrams_has_no_removals(spark, texts):
    rows = remove_repeated_passages(make_docs_df(spark, texts)).collect()
    assert [tuple(row) for row in rows] == [(doc_id, "", 0, 0, []) for doc_id in texts]
