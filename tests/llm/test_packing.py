import random

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shelfcast.llm import packing
from shelfcast.llm.packing import SEQUENCE_LENGTHS, pack_best_fit, pack_sequences
from tests.builders import make_df
from tests.llm.by_hand import make_docs_df

COSTS = {4: 6.0, 10: 11.0, 20: 30.0}


def test_best_fit_opens_cheapest_bin_fills_tightest_and_shrinks_final_capacities():
    bins, offsets, capacities = pack_best_fit([12, 9, 7, 7, 4, 3, 1], COSTS)
    assert bins.tolist() == [0, 1, 0, 2, 3, 2, 0]
    assert offsets.tolist() == [0, 0, 12, 0, 0, 7, 19]
    assert capacities.tolist() == [20, 10, 10, 4]


@given(st.lists(st.integers(1, 20), min_size=1))
def test_each_bin_has_smallest_sufficient_capacity(lengths):
    lengths.sort(reverse=True)
    bins, _, capacities = pack_best_fit(lengths, COSTS)
    for bin_id, capacity in enumerate(capacities):
        total_length = sum(
            length
            for length, assigned_bin in zip(lengths, bins)
            if assigned_bin == bin_id
        )
        assert capacity == min(
            candidate for candidate in COSTS if candidate >= total_length
        )


def test_packs_every_token_once_with_low_padding(spark):
    rng = random.Random(8)
    sizes = {doc_id: 1 + int(rng.lognormvariate(5.5, 1.4)) for doc_id in range(6000)}
    docs = make_df(spark, "doc_id long, n long", list(sizes.items()))
    packed, packed_after_repartition = (
        pack_sequences(df, size=col("n"), shard_pieces=2000)
        .toPandas()
        .sort_values(["sequence_id", "offset"], ignore_index=True)
        for df in (docs, docs.repartition(7))
    )
    assert packed.equals(packed_after_repartition)
    assert packed.groupby("doc_id").length.sum().to_dict() == sizes
    assert all(
        sizes[doc_id] > max(SEQUENCE_LENGTHS)
        for doc_id in packed.doc_id[packed.start > 0]
    )
    sequences = packed.groupby("sequence_id")
    assert (packed.offset == sequences.length.cumsum() - packed.length).all()
    assert (packed.offset + packed.length <= packed.capacity).all()
    assert 2 < packed.capacity.nunique() and set(packed.capacity) <= set(
        SEQUENCE_LENGTHS
    )
    assert packed.length.sum() > 0.99 * sequences.capacity.first().sum()


def test_preserves_null_empty_duplicate_and_oversized_rows(spark, monkeypatch):
    monkeypatch.setattr(packing, "COPIES_PER_ROW", 2)
    rows = [
        (1, None),
        (2, ""),
        *[(3, "a b")] * 3,
        (3, "a"),
        (None, "a b c"),
        (4, "w " * 25),
    ]
    packed = pack_sequences(make_docs_df(spark, rows), [4, 10]).collect()
    assert len(packed) == 10
    assert {(row.doc_id, row["copy"], row.start, row.length) for row in packed} == {
        (1, 0, 0, 0),
        (2, 0, 0, 0),
        (3, 0, 0, 1),
        (3, 1, 0, 2),
        (3, 2, 0, 2),
        (3, 3, 0, 2),
        (None, 0, 0, 3),
        (4, 0, 0, 10),
        (4, 0, 10, 10),
        (4, 0, 20, 5),
    }
    assert all((row.sequence_id is None) == (row.length == 0) for row in packed)


def test_empty_input_returns_no_rows(spark):
    assert pack_sequences(make_docs_df(spark, {})).collect() == []
