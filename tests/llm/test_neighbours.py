import numpy as np
import pytest

from shelfcast.llm.cross_polytope import CrossPolytopeLSH, hadamard_transform
from shelfcast.llm.neighbours import build_index, nearest_neighbours, tune_probe_count
from tests.builders import make_df

SCHEMA = "vec_id long, embedding array<double>, keys string, score string"


def find_exact_neighbours(vectors: np.ndarray, query_id: int, k: int = 10) -> list[int]:
    order = np.argsort(
        np.linalg.norm(vectors - vectors[query_id], axis=1), kind="stable"
    )
    return order[order != query_id][:k].tolist()


def test_fast_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]])
    assert hadamard_transform(np.eye(8)) == pytest.approx(
        np.kron(h2, np.kron(h2, h2)) / np.sqrt(8)
    )


def test_probes_start_at_query_bucket_and_cover_all_buckets_in_stable_order():
    lsh = CrossPolytopeLSH(6, 1, 9)
    vectors = np.random.default_rng(0).normal(size=(20, 6))
    probes = lsh.probes(vectors, 0, 600)
    assert (probes[:, 0] == lsh.buckets(7 * vectors, 0)).all()
    assert (np.sort(probes) == np.arange(512)).all()
    assert (lsh.probes(vectors, 0, 30) == probes[:, :30]).all()


def test_recall_holds_outside_tuning_sample_and_in_hot_bucket(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 24)) * rng.uniform(0.8, 1.25, (3000, 1))
    vectors[1::3] = vectors[10]
    vectors_df = make_df(spark, SCHEMA, list(enumerate(vectors.tolist())))
    index = build_index(vectors_df)
    queries = vectors_df.where("vec_id % 10 = 0")
    result = nearest_neighbours(
        index, queries, tuning_queries=40, tile_rows=400
    ).toPandas()
    assert (
        result.groupby("query_id")["rank"].apply(sorted).tolist()
        == [list(range(1, 11))] * 300
    )
    distances = np.linalg.norm(
        vectors[result.query_id] - vectors[result.vec_id], axis=1
    )
    assert result.score.tolist() == pytest.approx(distances, rel=1e-12)

    neighbours_by_query = (
        result.sort_values("rank").groupby("query_id").vec_id.apply(list)
    )
    assert neighbours_by_query[10] == find_exact_neighbours(vectors, 10)
    recalls = [
        len(set(ids) & set(find_exact_neighbours(vectors, q))) / 10
        for q, ids in neighbours_by_query.items()
        if q % 3 != 1
    ]
    assert np.mean(recalls) >= 0.9
    assert tune_probe_count(index, queries, 10, 0.97, 40) < 2**index.tables.bits / 8


def test_ignores_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [np.nan, 1.0], [-np.inf, 1.0]]
    rows = [
        (0, [1.0, 0.0]),
        (1, [-1.0, 0.0]),
        (2, [1.0]),
        (3, [1.0, 0.0, 2.0]),
        (3, [1.0, 0.0, 2.0]),
    ]
    vectors_df = make_df(
        spark, SCHEMA, [*rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    result = nearest_neighbours(
        build_index(vectors_df), vectors_df.where("vec_id = 0 OR vec_id >= 10")
    )
    assert sorted(map(tuple, result.collect())) == [
        (0, 1, 2, 0.0),
        (0, 2, 1, 2.0),
        (0, 3, 3, 2.0),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = make_df(spark, SCHEMA, [])
    assert nearest_neighbours(build_index(empty_df), empty_df).collect() == []
