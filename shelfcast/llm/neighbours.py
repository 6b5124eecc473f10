"""Approximate nearest neighbour search using cross-polytope LSH and exact distance reranking.

Vectors are rows of `vec_id` and `embedding`. Rows with a null id are dropped, as are vectors that
are null, all zero, or contain a null or non-finite component. Duplicate ids keep the greatest
vector, shorter vectors are zero-padded, and extra columns are ignored.

Buckets are hash-partitioned into cells of similar size. A query is routed to every cell in which
it probes a bucket, and a cell with too many rows or queries is split into a grid of tiles. Neither
side is broadcast.
"""

import math
from collections.abc import Iterable
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from shelfcast.llm.corpus import sample_by_hash, deduplicate_by_id
from shelfcast.llm.cross_polytope import CrossPolytopeLSH
from shelfcast.llm.parcels import Batches
from shelfcast.llm.words import splitmix64, concat_ranges, run_starts
from shelfcast.sources.scratch import materialize

ROWS_PER_BUCKET = 8
VALUES_PER_CHUNK = 2**17
NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"


class LSHIndex(NamedTuple):
    """Materialized `rows` of `vec_id`, `embedding` and `keys` (one bucket key per hash table)."""

    rows: DataFrame
    n_rows: int
    tables: CrossPolytopeLSH


def build_index(vectors: DataFrame, n_tables: int = 10, seed: int = 0) -> LSHIndex:
    """Hash every valid vector into `n_tables` tables, scaling the bucket count with the row count."""
    valid_vectors = _filter_valid_vectors(vectors)
    n_rows, dimension = valid_vectors.agg(count("*"), F.max(size("embedding"))).first()
    bits = max(1, (n_rows // ROWS_PER_BUCKET).bit_length())
    tables = CrossPolytopeLSH(dimension or 1, n_tables, bits, seed)

    def add_bucket_keys(batches: Batches) -> Batches:
        for chunk in _split_batches(batches, tables.width):
            matrix = _to_matrix(chunk["embedding"], tables.dimension)
            keys = np.column_stack(
                [
                    _bucket_keys(tables, t, tables.buckets(matrix, t))
                    for t in range(n_tables)
                ]
            )
            offsets = np.arange(len(chunk) + 1, dtype=np.int32) * n_tables
            yield chunk.append_column(
                "keys", pa.ListArray.from_arrays(offsets, keys.ravel())
            )

    hashed_vectors = valid_vectors.mapInArrow(
        add_bucket_keys, f"{valid_vectors.schema.toDDL()}, keys array<long>"
    )
    return LSHIndex(materialize(hashed_vectors, "index"), n_rows, tables)


def nearest_neighbours(
    index: LSHIndex,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.97,
    tuning_queries: int = 128,
    tile_rows: int = 8192,
) -> DataFrame:
    """Return each query's `k` approximate nearest neighbours, excluding the row with its own id.

    Returns `query_id`, `rank` (from 1), `vec_id` and `score`, the Euclidean distance between the
    original vectors in double precision. Ties are broken by the smaller id.

    The probe count is the smallest that achieves `recall` on a hash-based sample of at most
    `tuning_queries` queries. Queries with fewer than `k` results are retried with more probes until
    they have `k` or every bucket has been probed. Invalid and duplicate vectors are handled as in
    the module docstring. The result is empty if there are no indexed rows or no queries.
    """
    queries = materialize(_filter_valid_vectors(queries), "queries")
    n_probes = tune_probe_count(index, queries, k, recall, tuning_queries)
    results = []
    while True:
        neighbours = materialize(
            _search(index, queries, k, n_probes, tile_rows), "neighbours"
        )
        completed_ids = neighbours.filter(col("rank") == k).select("query_id")
        pending = queries.join(
            completed_ids.withColumnRenamed("query_id", "vec_id"), "vec_id", "left_anti"
        )
        if n_probes >= 2 ** index.tables.bits or pending.count() == 0:
            return reduce(DataFrame.unionByName, results, neighbours)
        results.append(neighbours.join(completed_ids, "query_id", "left_semi"))
        queries = materialize(pending, "queries")
        n_probes = 8 * n_probes


def tune_probe_count(
    index: LSHIndex, queries: DataFrame, k: int, recall: float, sample_size: int
) -> int:
    """Find a sample's exact neighbours in one scan and return the probe count that achieves `recall`."""
    sample = sample_by_hash(queries, sample_size, "vec_id").toArrow()
    tables = index.tables
    query_ids = sample["vec_id"].to_numpy()
    query_vectors = _to_matrix(sample["embedding"], tables.dimension)

    def exact_search(batches: Batches) -> Batches:
        nearest = None
        for chunk in _split_batches(batches, tables.width):
            rows = chunk if nearest is None else pa.concat_batches([nearest, chunk])
            ids = rows["vec_id"].to_numpy()
            vectors = _to_matrix(rows["embedding"], query_vectors.shape[1])
            neighbours = _nearest_candidates(
                query_ids,
                query_vectors,
                ids,
                vectors,
                [np.arange(len(ids))] * len(query_vectors),
                k,
            )
            nearest = rows.filter(pc.is_in(rows["vec_id"], neighbours["vec_id"]))
        if nearest is not None:
            keys = nearest["keys"].take(
                pc.index_in(neighbours["vec_id"], nearest["vec_id"])
            )
            yield neighbours.append_column("keys", keys)

    ground_truth = _top_k_per_query(
        index.rows.mapInArrow(exact_search, f"{NEIGHBOUR_SCHEMA}, keys array<long>"), k
    ).toArrow()
    query_idx = pc.index_in(ground_truth["query_id"], pa.array(query_ids)).to_numpy()
    keys = pc.list_flatten(ground_truth["keys"]).to_numpy().reshape(-1, tables.n_tables)
    n_required = math.ceil(recall * len(ground_truth))
    max_probes = 16
    while n_required:
        probes_needed = np.full(len(ground_truth), np.inf)
        for table in range(tables.n_tables):
            probe_keys = _bucket_keys(
                tables, table, tables.probes(query_vectors, table, max_probes)
            )
            neighbour_idx, probe_idx = np.nonzero(
                probe_keys[query_idx] == keys[:, table, None]
            )
            np.minimum.at(probes_needed, neighbour_idx, probe_idx + 1)
        if (
            n_probes := np.sort(probes_needed)[n_required - 1]
        ) <= max_probes or max_probes >= 2**tables.bits:
            return int(min(n_probes, max_probes))
        max_probes *= 4
    return 1


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(component):
        return (F.abs(component) < math.inf).eqNullSafe(True)

    is_valid = forall("embedding", is_finite) & exists("embedding", lambda x: x != 0)
    return deduplicate_by_id(
        vectors.filter(is_valid).select(col("vec_id").cast("long"), "embedding"),
        "vec_id",
    )


def _search(
    index: LSHIndex, queries: DataFrame, k: int, n_probes: int, tile_rows: int
) -> DataFrame:
    tables = index.tables
    n_cells = max(1, math.ceil(2 * index.n_rows * tables.n_tables / tile_rows))
    index_rows = index.rows.select("vec_id", "embedding", explode("keys").alias("key"))
    index_rows = index_rows.withColumn("cell", pmod("key", n_cells))
    probes = queries.mapInArrow(
        partial(_generate_probes, tables=tables, n_probes=n_probes, n_cells=n_cells),
        f"{queries.schema.toDDL()}, cell long, keys array<long>",
    )
    probes = materialize(probes, "visits")
    n_tiles = ceil(count("*") / tile_rows)
    grids = index_rows.groupBy("cell").agg(n_tiles.alias("n_row_parts"))
    grids = grids.join(
        probes.groupBy("cell").agg(n_tiles.alias("n_visit_parts")), "cell"
    )
    grids = materialize(grids, "grids")

    def group_by_tile(df: DataFrame, salt_col: str, replica_col: str):
        df = df.join(grids, "cell").withColumn(
            salt_col, pmod(xxhash64("vec_id"), f"n_{salt_col}s")
        )
        df = df.withColumn(
            replica_col, explode(sequence(lit(0), col(f"n_{replica_col}s") - 1))
        )
        return df.drop("n_row_parts", "n_visit_parts").groupBy(
            "cell", "row_part", "visit_part"
        )

    def rerank(index_tile: pa.Table, query_tile: pa.Table) -> pa.Table:
        index_tile = index_tile.sort_by("key")
        keys = index_tile["key"].to_numpy()
        query_vectors = _to_matrix(query_tile["embedding"], tables.dimension)
        ranges = (
            np.searchsorted(keys, [probe_keys, probe_keys + 1])
            for probe_keys in query_tile["keys"].to_numpy()
        )
        # Deduplicate, since several tables may have hashed the same vector to this cell.
        ids, first_idx, inverse = np.unique(
            index_tile["vec_id"], return_index=True, return_inverse=True
        )
        candidates = (
            np.unique(inverse[concat_ranges(starts, ends - starts)])
            for starts, ends in ranges
        )
        vectors = _to_matrix(
            index_tile["embedding"].take(first_idx), query_vectors.shape[1]
        )
        neighbours = _nearest_candidates(
            query_tile["vec_id"].to_numpy(), query_vectors, ids, vectors, candidates, k
        )
        return pa.Table.from_batches([neighbours])

    tiles = group_by_tile(index_rows, "row_part", "visit_part").cogroup(
        group_by_tile(probes, "visit_part", "row_part")
    )
    neighbours = tiles.applyInArrow(rerank, NEIGHBOUR_SCHEMA).repartition("query_id")
    return _top_k_per_query(
        neighbours.dropDuplicates(["query_id", "vec_id"]), k
    ).select("query_id", "rank", "vec_id", "score")


def _generate_probes(
    batches: Batches, tables: CrossPolytopeLSH, n_probes: int, n_cells: int
) -> Batches:
    """Yield one row per query and probed cell, with the bucket keys to probe in that cell."""
    for chunk in _split_batches(batches, max(tables.width, n_probes)):
        query_vectors = _to_matrix(chunk["embedding"], tables.dimension)
        keys = np.hstack(
            [
                _bucket_keys(tables, t, tables.probes(query_vectors, t, n_probes))
                for t in range(tables.n_tables)
            ]
        )
        group_ids = (np.arange(len(chunk))[:, None] * n_cells + keys % n_cells).ravel()
        order = np.argsort(group_ids)
        offsets = np.append(run_starts(group_ids[order]), len(order)).astype(np.int32)
        query_idx, cell = np.divmod(group_ids[order[offsets[:-1]]], n_cells)
        probe_keys = pa.ListArray.from_arrays(offsets, keys.ravel()[order])
        probe_plan = pa.record_batch(
            {"query": query_idx, "cell": cell, "keys": probe_keys}
        )
        for plan_chunk in _split_batches([probe_plan], tables.width):
            probes = chunk.take(plan_chunk["query"]).append_column(
                "cell", plan_chunk["cell"]
            )
            yield probes.append_column("keys", plan_chunk["keys"])


def _nearest_candidates(
    query_ids: np.ndarray,
    query_vectors: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    candidates: Iterable[np.ndarray],
    k: int,
) -> pa.RecordBatch:
    """Return the `k` nearest of each query's `candidates`, which are row indices into `vectors`."""
    result_query_ids = []
    neighbour_ids = []
    distances = []
    for query_id, query_vector, indices in zip(
        query_ids.tolist(), query_vectors, candidates
    ):
        indices = indices[ids[indices] != query_id]
        scores = np.sqrt(np.square(vectors[indices] - query_vector).sum(axis=1))
        if len(indices) > k:
            within_cutoff = scores <= np.partition(scores, k - 1)[k - 1]
            indices = indices[within_cutoff]
            scores = scores[within_cutoff]
        top_k = np.lexsort((ids[indices], scores))[:k]
        result_query_ids += [query_id] * len(top_k)
        neighbour_ids += ids[indices[top_k]].tolist()
        distances += scores[top_k].tolist()
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    return pa.record_batch([result_query_ids, neighbour_ids, distances], schema=schema)


def _top_k_per_query(neighbours: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return neighbours.withColumn("rank", rank).filter(col("rank") <= k)


def _bucket_keys(
    tables: CrossPolytopeLSH, table: int, buckets: np.ndarray
) -> np.ndarray:
    """Hash a table's bucket ids to keys that are evenly distributed across cells."""
    return (splitmix64((table << tables.bits) | buckets) >> 2).view(np.int64)


def _split_batches(batches: Iterable[pa.RecordBatch], values_per_row: int) -> Batches:
    chunk_size = max(1, VALUES_PER_CHUNK // values_per_row)
    return (
        batch.slice(start, chunk_size)
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, min_width: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
