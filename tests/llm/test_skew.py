import pytest

from shelfcast.llm.skew import bloom_anti_join, bloom_join
from shelfcast.operators import keyed
from tests.builders import collect_sorted_tuples


@pytest.mark.parametrize("bitmap_words", [1, 16, keyed.BITMAP_WORDS])
def test_bloom_join_and_anti_join_are_exact_at_any_filter_saturation(
    spark, monkeypatch, bitmap_words
):
    monkeypatch.setattr(keyed, "BITMAP_WORDS", bitmap_words)
    docs = spark.range(900).selectExpr("id AS _word", "int(id) AS doc_id", "7 AS `a.b`")
    keys_df = spark.range(0, 1200, 3).toDF("doc_id")
    unmatched_df = bloom_anti_join(docs, keys_df.union(keys_df))
    assert unmatched_df.columns == docs.columns
    assert sorted(map(tuple, unmatched_df.collect())) == [
        (i, i, 7) for i in range(900) if i % 3
    ]
    assert collect_sorted_tuples(bloom_join(docs, keys_df), "doc_id") == [
        (i,) for i in range(0, 900, 3)
    ]
    assert bloom_anti_join(docs, keys_df.limit(0)).count() == 900
