import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.parcels import Route
from shelfcast.llm.words import Words, iter_chunks
from tests.llm.by_hand import split_words

INT64_STRATEGY = st.integers(-(2**63), 2**63 - 1)


@settings(deadline=None, database=None)
@given(st.lists(st.text("aaaaabé\0 \n\x0c"), max_size=30), st.integers(1, 60))
def test_chunk_tokenization_matches_reference(texts, chunk_size):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    seen_texts = []
    for chunk in iter_chunks([batch], chunk_size):
        seen_texts += chunk["text"].to_pylist()
        expected = [split_words(text) for text in chunk["text"].to_pylist()]
        words = Words.of(chunk["text"])
        flat_words = sum(expected, [])
        assert words.counts.tolist() == list(map(len, expected))
        for word_keys in (words.hashes().tolist(), words.ids().tolist()):
            assert (
                len(set(zip(word_keys, flat_words)))
                == len(set(word_keys))
                == len(set(flat_words))
            )
    assert seen_texts == texts


def test_tokenization_respects_array_slice_offset():
    texts = pa.array([f"word{i} " * i for i in range(100)])
    assert Words.of(texts.slice(77, 3)).counts.tolist() == [77, 78, 79]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            INT64_STRATEGY, st.integers(0, 2**64 - 1), st.binary(), st.integers(0, 2)
        ),
        min_size=1,
    )
)
def test_route_serialization_round_trips_records(records):
    route = Route(
        pa.schema({"a": pa.int64(), "b": pa.uint64(), "c": pa.large_binary()}), 3
    )
    *columns, buckets = map(list, zip(*records))
    batches = route._opened([route.send(columns, np.array(buckets), sender=-1)], [])
    received = [
        tuple(record.values()) for batch in batches for record in batch.to_pylist()
    ]
    assert sorted(received) == sorted(records)
