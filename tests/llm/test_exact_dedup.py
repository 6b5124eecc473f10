import hashlib

from pyspark.sql.functions import length

from shelfcast.llm.exact_dedup import find_exact_duplicates
from shelfcast.llm.queries import find_duplicates_ignoring_whitespace
from tests.llm.by_hand import make_docs_df


def collect_duplicate_groups(result) -> dict:
    return {
        row.doc_id: (row.keep_id, row.group_size, row.kept) for row in result.collect()
    }


def test_keeps_longest_duplicate_and_groups_edge_case_rows(spark):
    long_text = "word " * 300_000
    rows = [(5, "a b"), (6, "a\t b"), (7, "a\x0b\x0cb"), (8, "A b"), (9, "a b")]
    rows += [
        (1, None),
        (2, ""),
        (3, " \r\n"),
        (-4, long_text),
        (10, long_text),
        (10, long_text),
        (None, "a b"),
    ]
    result = find_duplicates_ignoring_whitespace(make_docs_df(spark, rows)).cache()
    assert collect_duplicate_groups(result) == {
        5: (6, 3, False),
        6: (6, 3, True),
        7: (6, 3, False),
        8: (8, 1, True),
        9: (9, 1, True),
        1: (3, 3, False),
        2: (3, 3, False),
        3: (3, 3, True),
        -4: (-4, 2, True),
        10: (-4, 2, False),
    }
    assert result.count() == 10
    assert (
        result.filter("doc_id = 7").first().text_sha256
        == hashlib.sha256(b"ab").hexdigest()
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    docs = make_docs_df(
        spark, {i: f"text {i % 3}" for i in range(600)} | {600: "alone"}
    )
    result = find_exact_duplicates(docs, group_hash=lambda digest: length(digest))
    assert collect_duplicate_groups(result) == {
        i: (i % 3, 200, i < 3) for i in range(600)
    } | {600: (600, 1, True)}
    assert "Arrow" not in result._jdf.queryExecution().executedPlan().toString()


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_docs_df(spark, {})).collect() == []
