import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import create_map, lit

import corpus_pipeline
from shelfcast.sources.scratch import materialize
from tests.builders import make_arrow_table, make_df
from tests.llm.by_hand import CONFLICTING_COLUMNS, random_words

DOCUMENTS_SCHEMA = "text string, doc_id long, lang string, source string"


def write_input_tables(data_dir, documents: list, labels: list) -> str:
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, documents), data_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table("doc_id long, toxic int", labels), data_dir / "labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory) -> dict[str, list]:
    """Return the input rows and each stage's output rows, keyed by stage name.

    Every fourth of the first 100 texts contains a synthetic insult.
    """
    rng = random.Random(14)
    texts = [
        " ".join(random_words(rng, 60)) + " nitwit" * (i % 4 == 0) for i in range(100)
    ]
    texts += [
        texts[1].replace(" ", "  "),
        texts[2] + " more",
        None,
        "",
        " ".join(random_words(rng, 20_000)),
    ]
    rows = [(text, i, "en", ("a", "b", None)[i % 3]) for i, text in enumerate(texts)]
    labels = [(i, int(i % 4 == 0)) for i in range(80)]
    data_dir = write_input_tables(tmp_path_factory.mktemp("tables"), rows, labels)

    docs = make_df(spark, DOCUMENTS_SCHEMA, [*rows, rows[3], ("no id", None)])
    docs = docs.withColumns(
        {
            name: create_map(lit(1), lit(2))
            for name in [*CONFLICTING_COLUMNS, "whole", "_word", "_bits"]
        }
    )
    results = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
        results[name] = docs.collect()
    return results


def ids(rows: list) -> list[int]:
    return sorted(row.doc_id for row in rows)


def test_each_filter_stage_drops_only_expected_rows(after):
    non_toxic_ids = [i for i in range(105) if i % 4 or i >= 100]
    assert ids(after["toxicity"]) == sorted([*non_toxic_ids, 3])
    assert ids(after["exact_dedup"]) == [i for i in non_toxic_ids if i not in (1, 103)]
    assert ids(after["jaccard_join"]) == [
        i for i in non_toxic_ids if i not in (1, 101, 103)
    ]


def test_all_stages_except_last_preserve_schema_and_row_values(after):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert after[name][0].__fields__ == after["input"][0].__fields__
        assert all(row in after["input"] for row in after[name])


def test_packing_includes_every_sampled_copy(after):
    mixed_ids = ids(after["mixing"])
    assert max(map(mixed_ids.count, mixed_ids)) == 2 and set(mixed_ids) <= set(
        ids(after["jaccard_join"])
    )
    assert ids([chunk for chunk in after["packing"] if chunk.start == 0]) == mixed_ids
    n_words = sum(len((row.text or "").split()) for row in after["mixing"])
    assert sum(chunk.length for chunk in after["packing"]) == n_words


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_tables(tmp_path, [], [])).collect() == []
    )
