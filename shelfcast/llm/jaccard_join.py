"""Exact Jaccard similarity self-join on word shingles, using PartEnum signatures.

1. Count signatures across the corpus. A signature's leader is the smallest id that has it.
2. Apply prefix filtering: each document drops as many of its most frequent signatures as the scheme
   allows and becomes a follower of the leaders of its remaining shared signatures. Similar
   documents always have a leader in common.
3. Verify each leader's followers exactly, in blocks of bounded size. Documents that are already
   connected are not compared again, so a large group of duplicates costs about one comparison per
   document and its pairs are never enumerated.
"""

from collections import defaultdict
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from shelfcast.llm.components import connected_components
from shelfcast.llm.corpus import documents, total_text_bytes
from shelfcast.llm.exact_dedup import find_exact_duplicates
from shelfcast.llm.parcels import PAYLOAD_SCHEMA, Batches, Route
from shelfcast.llm.partenum import (
    Block,
    SignatureScheme,
    Sets,
    select_prefix_signatures,
    signature_slots,
)
from shelfcast.llm.skew import bloom_join, join_salted, with_group_totals, with_salt
from shelfcast.llm.words import iter_chunks, run_starts
from shelfcast.sources.scratch import materialize

BUCKET_BYTES = 6 * 2**20
BLOCK_SHINGLES = 400_000
# Fixed overhead added to each document's shingle count, which bounds the documents per block.
DOCUMENT_WEIGHT = 256
# A tile is one or two blocks of a leader's followers, compared in a single UDF call.
TILE_KEYS = ("leader", "row", "column")

# Each chunk of documents emits a signature once, with its local `count` and the first document in
# the chunk that has it (`holder`).
SIGNATURE_COUNT_SCHEMA = pa.schema(
    {
        "signature": pa.uint64(),
        "count": pa.int32(),
        "holder": pa.int64(),
        "home": pa.int64(),
    }
)
# The chunk's `home` bucket then receives three kinds of messages, keyed by document and slot:
#   ENTRY   the first slot of one of its bands, with the set size (`n`) and spare signatures (`other`)
#   ECHO    the document has the same signature in this slot as the holder (`other`)
#   TOTAL   the document is the holder; the signature has corpus frequency `n` and leader `other`
MESSAGE_SCHEMA = pa.schema(
    {
        "kind": pa.int8(),
        "doc_id": pa.int64(),
        "slot": pa.int32(),
        "n": pa.int64(),
        "other": pa.int64(),
    }
)
ENTRY, ECHO, TOTAL = range(3)


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    bucket_bytes: int = BUCKET_BYTES,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster documents into connected components of pairs with Jaccard similarity >= `threshold`.

    Returns `doc_id`, `n_shingles` and `component_id`, the smallest id in the document's cluster.
    There are no false negatives, and every edge is verified on both sets of 64-bit shingle hashes.

    A-Z are lowercased. A text with fewer than `shingle_words` words is a single shingle; a null
    text or one without words has no shingles and matches nothing. Texts are never truncated.
    Duplicate ids and extra columns are handled as described in `shelfcast.llm.corpus`. Empty input
    returns no rows. Each bucket counts the signatures of about `bucket_bytes` of text, and each
    block holds about `block_shingles` shingles. Neither setting affects the result.
    """
    scheme = _scheme(shingle_words, threshold)
    docs = documents(docs)
    doc_leaders = materialize(_assign_leaders(docs, scheme, bucket_bytes), "followers")
    followers = doc_leaders.filter("main_leader IS NOT NULL").withColumn(
        "weight", _weight(block_shingles)
    )

    initial_edges = materialize(
        _find_edges(docs, _assign_main_blocks(followers), scheme), "links"
    )
    followers = _relabel_components(
        followers.withColumn("label", col("doc_id")), initial_edges
    )
    components = connected_components(
        _find_edges(docs, _unresolved_block_pairs(followers), scheme)
    )

    labelled = _relabel_components(
        doc_leaders.withColumn("label", col("doc_id")), initial_edges
    )
    return _relabel_components(labelled, components).selectExpr(
        "doc_id", "n_shingles", "label AS component_id"
    )


def count_similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    bucket_bytes: int = BUCKET_BYTES,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `n_links`, the exact number of other similar documents.

    Matching rules and parameters are the same as for `cluster_near_duplicates`. Exact duplicates
    are collapsed before comparison. Every pair of distinct candidate texts must be compared, block
    against block, so runtime is quadratic in the size of a near-duplicate cluster. Blocks emit only
    counts, not pairs.
    """
    scheme = _scheme(shingle_words, threshold)
    docs = documents(docs)
    duplicate_groups = materialize(
        find_exact_duplicates(docs).drop("text_sha256"), "copies"
    )
    representatives = duplicate_groups.filter("kept").select("doc_id", "group_size")
    unique_docs = materialize(
        docs.join(representatives, "doc_id", "left_semi"), "originals"
    )
    doc_leaders = _assign_leaders(unique_docs, scheme, bucket_bytes).join(
        representatives, "doc_id"
    )
    doc_leaders = materialize(
        doc_leaders.withColumn("weight", _weight(block_shingles)), "followers"
    )

    followers = doc_leaders.withColumn("leader", explode("leaders"))
    block_pairs = (
        with_group_totals(
            followers, ["leader"], "doc_id", n_blocks=ceil(F.sum("weight"))
        )
        .withColumn("block", _block_id("n_blocks"))
        .withColumn("partner", explode(_index_sequence(col("n_blocks"))))
    )
    tile_docs = unique_docs.join(
        materialize(_to_tiles(block_pairs), "blocks"), "doc_id"
    )
    counts = tile_docs.groupBy(*TILE_KEYS).applyInArrow(
        lambda tile: _count_tile_edges(tile, scheme), "doc_id long, n long"
    )
    totals = doc_leaders.join(
        counts.groupBy("doc_id").agg(F.sum("n").alias("n")), "doc_id", "left"
    )
    n_links_expr = "if(n_shingles > 0, zeroifnull(n) + group_size - 1, 0) AS n_links"
    totals = materialize(
        totals.selectExpr("doc_id AS keep_id", "n_shingles", n_links_expr), "totals"
    )
    return duplicate_groups.join(totals, "keep_id").select(
        "doc_id", "n_shingles", "n_links"
    )


def _weight(block_shingles: int) -> Column:
    """Return the fraction of a block a document occupies, as a multiple of 2**-16 so sums are exact."""
    return ceil((col("n_shingles") + DOCUMENT_WEIGHT) * 2**16 / block_shingles) / 2**16


def _scheme(shingle_words: int, threshold: float) -> SignatureScheme:
    if shingle_words < 1 or not 0.01 <= threshold <= 1:
        raise ValueError(
            "A shingle has at least one word, and the threshold is from 0.01 to 1"
        )
    return SignatureScheme(shingle_words, Fraction(threshold).limit_denominator(10**6))


def _assign_leaders(
    docs: DataFrame, scheme: SignatureScheme, bucket_bytes: int
) -> DataFrame:
    """Return each document's `leaders` and the `main_leader` it shares the most signatures with."""
    n_bytes = total_text_bytes(docs)
    count_route = Route.sized(SIGNATURE_COUNT_SCHEMA, n_bytes, bucket_bytes)
    # Allocate several home buckets per chunk so that chunks rarely collide.
    message_route = Route.sized(MESSAGE_SCHEMA, 4 * n_bytes, bucket_bytes)
    # Sorting keeps chunks deterministic across task retries and puts each chunk's smallest id first.
    counts = docs.sortWithinPartitions("doc_id").mapInArrow(
        partial(_emit_signatures, scheme=scheme, out=count_route, back=message_route),
        PAYLOAD_SCHEMA,
    )
    messages = count_route.deliver(
        counts, partial(_aggregate_signatures, back=message_route), PAYLOAD_SCHEMA
    )
    schema = "doc_id long, n_shingles long, leaders array<long>, main_leader long"
    return message_route.deliver(messages, _choose_leaders, schema)


def _build_messages(
    kind: int, doc_ids: np.ndarray, slots: np.ndarray, n: np.ndarray, other: np.ndarray
):
    return [
        np.full(len(doc_ids), kind, np.int8),
        doc_ids,
        slots.astype(np.int32),
        n,
        other,
    ]


def _emit_signatures(
    batches: Batches, scheme: SignatureScheme, out: Route, back: Route
) -> Batches:
    for chunk in iter_chunks(batches):
        doc_ids = chunk["doc_id"].to_numpy()
        shingle_sets = Sets.of(chunk["text"], scheme.n)
        signed = scheme.sign(shingle_sets)
        sender_id = doc_ids[0]
        home_bucket = back.bucket_of(doc_ids[:1])[0]
        signatures = signed.signatures
        owner_ids = doc_ids[signed.signature_set]
        counts, holder_ids = _totals(
            signatures, np.ones(len(owner_ids), np.int32), owner_ids
        )
        is_holder = owner_ids == holder_ids
        records = [
            signatures[is_holder],
            counts[is_holder],
            owner_ids[is_holder],
            np.full(is_holder.sum(), home_bucket),
        ]
        yield out.send(records, out.bucket_of(signatures[is_holder]), sender_id)

        set_idx = signed.entry_set
        slots = signature_slots(signatures[~is_holder])
        for messages in (
            _build_messages(
                ENTRY,
                doc_ids[set_idx],
                signed.entry_slot,
                shingle_sets.sizes[set_idx],
                signed.spare,
            ),
            _build_messages(
                ECHO,
                owner_ids[~is_holder],
                slots,
                np.zeros_like(slots),
                holder_ids[~is_holder],
            ),
        ):
            yield back.send(
                messages, np.full(len(messages[0]), home_bucket), sender_id, onward=True
            )


def _totals(keys: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each element, return the sum of `counts` and the minimum of `ids` over its key group."""
    order = np.argsort(keys)
    group_starts = run_starts(keys[order])
    group_sizes = np.diff(group_starts, append=len(keys))
    totals = np.empty((2, len(keys)), np.int64)
    totals[0, order] = np.repeat(
        np.add.reduceat(counts[order], group_starts, dtype=np.int64), group_sizes
    )
    totals[1, order] = np.repeat(
        np.minimum.reduceat(ids[order], group_starts), group_sizes
    )
    return totals


def _aggregate_signatures(parcels: Batches, back: Route) -> Batches:
    records = pa.Table.from_batches(
        parcels, SIGNATURE_COUNT_SCHEMA.append(pa.field("bucket", pa.int64()))
    )
    if not len(records):
        return
    sender_id = records["bucket"][0].as_py()
    signatures, counts, holder_ids, home_buckets = (
        records[name].to_numpy() for name in SIGNATURE_COUNT_SCHEMA.names
    )
    del records
    totals, leaders = _totals(signatures, counts, holder_ids)
    shared_idx = np.flatnonzero(totals > 1)
    slots = signature_slots(signatures[shared_idx])
    messages = _build_messages(
        TOTAL, holder_ids[shared_idx], slots, totals[shared_idx], leaders[shared_idx]
    )
    yield back.send(messages, home_buckets[shared_idx], sender_id)


def _choose_leaders(parcels: Batches) -> Batches:
    messages = pa.concat_batches(list(parcels))
    kinds, ids, slots, n, other = (
        messages[name].to_numpy() for name in MESSAGE_SCHEMA.names
    )
    entry_rows, echo_rows, total_rows = (
        np.flatnonzero(kinds == kind) for kind in (ENTRY, ECHO, TOTAL)
    )
    doc_ids, first_entry = np.unique(ids[entry_rows], return_index=True)
    slot_keys = (np.searchsorted(doc_ids, ids) << 32) | slots
    entry_rows, total_rows = (
        rows[np.argsort(slot_keys[rows])] for rows in (entry_rows, total_rows)
    )

    holder_keys = (np.searchsorted(doc_ids, other[echo_rows]) << 32) | slots[echo_rows]
    shared_rows = np.concatenate([total_rows, echo_rows])
    matched_totals = np.concatenate(
        [total_rows, total_rows[np.searchsorted(slot_keys[total_rows], holder_keys)]]
    )
    entry_idx = (
        np.searchsorted(slot_keys[entry_rows], slot_keys[shared_rows], "right") - 1
    )
    in_prefix = select_prefix_signatures(
        entry_idx,
        slots[shared_rows],
        (other[matched_totals], n[matched_totals]),
        other[entry_rows],
    )

    # Sets with too few signatures to guarantee recall are all assigned to fallback leader 0 as well.
    fallback_rows = entry_rows[(other[entry_rows] < 0) & (n[entry_rows] > 0)]
    assignments = pa.table(
        {
            "doc": slot_keys[np.concatenate([shared_rows[in_prefix], fallback_rows])]
            >> 32,
            "leader": np.concatenate(
                [other[matched_totals[in_prefix]], np.zeros_like(fallback_rows)]
            ),
        }
    )
    assignments = assignments.group_by(["doc", "leader"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    doc_idx, leaders, n_shared = (
        assignments[name].to_numpy() for name in ("doc", "leader", "count_all")
    )
    order = np.lexsort((leaders, -n_shared, doc_idx))
    leaders = leaders[order]
    offsets = np.searchsorted(doc_idx[order], np.arange(len(doc_ids) + 1))
    yield pa.record_batch(
        {
            "doc_id": doc_ids,
            "n_shingles": n[kinds == ENTRY][first_entry],
            "leaders": pa.ListArray.from_arrays(offsets.astype(np.int32), leaders),
            "main_leader": pa.array(
                np.append(leaders, 0)[offsets[:-1]], mask=np.diff(offsets) == 0
            ),
        }
    )


def _block_id(n_blocks: Column | str) -> Column:
    return pmod(xxhash64("doc_id"), n_blocks)


def _index_sequence(count: Column) -> Column:
    return sequence(lit(0).cast("long"), count - 1)


def _assign_main_blocks(followers: DataFrame) -> DataFrame:
    """Assign each follower to one block of its main leader, replicating the smallest id to all of them."""
    members = with_group_totals(
        followers.select("doc_id", "weight", "main_leader"),
        ["main_leader"],
        "doc_id",
        first=F.min("doc_id"),
        n_blocks=ceil(F.sum("weight")),
    )
    is_first = col("doc_id") == col("first")
    own_block = array(_block_id("n_blocks"))
    block_ids = when(is_first, _index_sequence(col("n_blocks"))).otherwise(own_block)
    return members.withColumn("row", explode(block_ids)).selectExpr(
        "doc_id", "doc_id AS label", "main_leader AS leader", "row", "row AS column"
    )


def _unresolved_block_pairs(followers: DataFrame) -> DataFrame:
    """Return block pairs that cover every pair of a leader's followers not yet connected.

    Followers with the leader's dominant label go into "inside" blocks, which have negative ids, and
    the rest into "outside" blocks. Each outside block is paired with every other block. Inside
    blocks are already connected, so they are not paired with each other.
    """
    members = followers.select(
        "doc_id", "label", "weight", explode("leaders").alias("leader")
    )
    members = with_salt(materialize(members, "followers"), "doc_id")
    salt = bit_or("salt").alias("salt")
    dominant = F.max(struct("weight", "label"))
    label_weights = members.groupBy("leader", "label").agg(
        F.sum("weight").alias("weight"), salt
    )
    leader_stats = label_weights.groupBy("leader").agg(
        salt,
        F.count("*").alias("n_labels"),
        dominant["label"].alias("inside"),
        ceil(F.max("weight")).alias("n_inside"),
        greatest(ceil(F.sum("weight") - F.max("weight")), lit(1)).alias("n_outside"),
    )
    is_inside = col("label") == col("inside")
    block_id = when(is_inside, -1 - _block_id("n_inside")).otherwise(
        _block_id("n_outside")
    )
    min_partner = when(is_inside, 0).otherwise(-col("n_inside"))
    block_pairs = (
        join_salted(members, leader_stats.filter("n_labels > 1"), ["leader"])
        .withColumn("block", block_id)
        .withColumn("partner", explode(sequence(min_partner, col("n_outside") - 1)))
        .filter("partner != block")
    )
    return _to_tiles(block_pairs).select("doc_id", "label", *TILE_KEYS)


def _to_tiles(block_pairs: DataFrame) -> DataFrame:
    pair_cols = "block", "partner"
    return block_pairs.withColumns(
        {"row": greatest(*pair_cols), "column": least(*pair_cols)}
    )


def _find_edges(
    docs: DataFrame, blocks: DataFrame, scheme: SignatureScheme
) -> DataFrame:
    """Return an edge from each label to the smallest label connected to it within a tile."""

    def merge_labels(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        block = Block(tile["text"].combine_chunks(), scheme)
        original_labels = tile["label"].to_numpy()
        labels = original_labels.copy()
        for i in range(len(labels) - 1):
            candidates = i + np.flatnonzero(labels[i:] != labels[i])
            if len(candidates) and len(matches := block.similar_to(i, candidates)):
                merged_labels = np.append(labels[matches], labels[i])
                labels[np.isin(labels, merged_labels)] = merged_labels.min()
        is_changed = labels != original_labels
        nodes, first_idx = np.unique(original_labels[is_changed], return_index=True)
        return pa.table({"node": nodes, "parent": labels[is_changed][first_idx]})

    tile_docs = bloom_join(docs, materialize(blocks, "blocks"))
    return tile_docs.groupBy(*TILE_KEYS).applyInArrow(
        merge_labels, "node long, parent long"
    )


def _count_tile_edges(tile: pa.Table, scheme: SignatureScheme) -> pa.Table:
    """Count each document's matches in a tile. A pair counts only under its smallest shared leader."""
    block = Block(tile["text"].combine_chunks(), scheme)
    block_ids = tile["block"].to_numpy()
    group_sizes = tile["group_size"].to_numpy()
    counts = np.zeros(len(tile), np.int64)
    leader, row, column = (tile[name][0].as_py() for name in TILE_KEYS)
    smaller_leaders = [
        [other for other in leaders if other < leader]
        for leaders in tile["leaders"].to_pylist()
    ]
    followers_by_leader = defaultdict(list)
    for doc_idx, leaders in enumerate(smaller_leaders):
        for other in leaders:
            followers_by_leader[other].append(doc_idx)
    for i in range(len(tile) - 1):
        is_candidate = (block_ids != block_ids[i]) | (row == column)
        is_candidate[: i + 1] = False
        for other in smaller_leaders[i]:
            is_candidate[followers_by_leader[other]] = False
        matches = block.similar_to(i, np.flatnonzero(is_candidate))
        counts[i] += group_sizes[matches].sum()
        counts[matches] += group_sizes[i]
    return pa.table({"doc_id": tile["doc_id"], "n": counts}).filter(counts > 0)


def _relabel_components(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace each `label` with its parent in `edges`, if it has one.

    Both join sides are plain shuffles, so adaptive query execution can split skewed labels.
    """
    joined = df.join(edges.withColumnRenamed("node", "label"), "label", "left")
    return joined.withColumn("label", coalesce("parent", "label")).drop("parent")
