"""Packing documents into training sequences of several allowed lengths.

Uses best-fit decreasing bin packing with variable bin sizes and costs (Crainic et al. 2011).
Document pieces are hash-partitioned into shards, so each shard reflects the corpus's length
distribution, and each shard is packed independently.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shelfcast.llm.corpus import word_count
from shelfcast.sources.scratch import materialize

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
COPIES_PER_ROW = 4096
PLACEMENT_SCHEMA = "sequence_id long, capacity long, offset long"


def training_cost(length: int) -> float:
    """Return a sequence's cost in tokens: fixed overhead, length and a quadratic attention term."""
    return 128 + length + length**2 / 32768


def pack_sequences(
    docs: DataFrame,
    lengths: Sequence[int] = SEQUENCE_LENGTHS,
    cost: Callable[[int], float] = training_cost,
    size: Column | None = None,
    shard_pieces: int = 8192,
) -> DataFrame:
    """Pack all documents into sequences of the allowed `lengths`.

    `size` is a document's token count, defaulting to its word count. Only documents longer than the
    maximum length are split. Returns one row per piece: tokens `start` to `start + length` of
    `doc_id` are placed at `offset` in sequence `sequence_id`, whose length is `capacity`.

    Input rows are not deduplicated, since a mix repeats documents on purpose: rows with the same
    id, including null, are distinguished by the zero-based `copy`. Null or empty text produces one
    piece of length 0 with no sequence. Ties are broken by id, so the result is deterministic. Extra
    columns are ignored. Empty input returns no rows.
    """
    if not lengths or min(lengths) < 1:
        raise ValueError("Give at least one length, and only positive ones")
    costs = {length: cost(length) for length in lengths}
    max_length = max(lengths)
    size = word_count("text") if size is None else greatest(size, lit(0)).cast("long")
    sizes = docs.select(col("doc_id").cast("long"), size.alias("size"))
    sizes = materialize(sizes.groupBy("doc_id", "size").count(), "sizes")
    n_pieces = sizes.agg(F.sum(col("count") * ceil(col("size") / max_length))).first()[
        0
    ]
    n_shards = max(1, math.ceil((n_pieces or 0) / shard_pieces))

    starts = sequence(lit(0), greatest(col("size") - 1, lit(0)), lit(max_length))
    pieces = _explode_copies(sizes).withColumn("start", explode(starts))
    length = least(col("size") - col("start"), lit(max_length))
    pieces = pieces.select("doc_id", "copy", "start", length.alias("length"))

    def pack_shard(shard: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            *((c, "ascending") for c in ("doc_id", "copy", "start")),
        ]
        shard = shard.sort_by(sort_keys)
        bin_ids, offsets, capacities = pack_best_fit(shard["length"].to_pylist(), costs)
        placements = {
            "sequence_id": (shard["shard"][0].as_py() << 32) + bin_ids,
            "capacity": capacities[bin_ids],
            "offset": offsets,
        }
        return pa.table(
            {name: shard[name] for name in shard.column_names[:-1]} | placements
        )

    sharded = pieces.filter("length > 0").withColumn(
        "shard", pmod(xxhash64("doc_id", "copy", "start"), n_shards)
    )
    packed = sharded.groupBy("shard").applyInArrow(
        pack_shard, f"{pieces.schema.toNullable().toDDL()}, {PLACEMENT_SCHEMA}"
    )
    return packed.unionByName(pieces.filter("length = 0"), allowMissingColumns=True)


def _explode_copies(sizes: DataFrame) -> DataFrame:
    """Explode to one numbered row per copy, spreading large counts across tasks to avoid skew."""
    cumulative_count = F.sum("count").over(Window.partitionBy("doc_id").orderBy("size"))
    chunk_starts = sequence(
        col("end") - col("count"), col("end") - 1, lit(COPIES_PER_ROW)
    )
    chunks = sizes.withColumn("end", cumulative_count).withColumn(
        "first", explode(chunk_starts)
    )
    copy_indices = sequence(
        "first", least(col("first") + COPIES_PER_ROW, col("end")) - 1
    )
    return chunks.repartition("doc_id", "first").withColumn(
        "copy", explode(copy_indices)
    )


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack pieces by best fit, returning each piece's bin and offset, and each bin's capacity.

    Each piece goes to the open bin with the least remaining space that fits it. If none does, a new
    bin is opened with the lowest cost per token among the capacities that fit. Finally, each bin is
    resized to the cheapest capacity that holds its contents.
    """
    by_unit_cost = sorted(
        costs, key=lambda capacity: (costs[capacity] / capacity, capacity)
    )
    by_cost = sorted(costs, key=lambda capacity: (costs[capacity], capacity))
    open_bins = []
    bin_loads = []
    bin_ids = []
    offsets = []
    for length in lengths:
        best_fit_idx = bisect_left(open_bins, (length, 0))
        if best_fit_idx < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_idx)
        else:
            free_space = next(c for c in by_unit_cost if c >= length)
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += length
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    capacities = [next(c for c in by_cost if c >= load) for load in bin_loads]
    return tuple(
        np.array(values, np.int64) for values in (bin_ids, offsets, capacities)
    )
