"""Vectorized prediction for the ensemble members in an Arrow batch of model bundles."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from shelfcast.kernels.ragged import (
    lengths,
    to_list_array,
    to_numpy_filled,
    starts,
    unnest_indices,
)

# Rows are scored in groups of about this many tree traversals to bound task memory.
TRAVERSALS_PER_GROUP = 50_000

NODE_TYPE = pa.struct(
    {
        "feature": pa.int32(),
        "threshold": pa.float64(),
        "left_child": pa.int32(),
        "right_child": pa.int32(),
        "leaf_value": pa.float64(),
    }
)

# Dictionary-encode the low-cardinality columns of a serialized forest. The others hold increasing values.
DICTIONARY_COLUMNS = [
    f"{name}.list.element" for name in ("filled", "feature", "threshold", "leaf_value")
]


def serialize_trees(trees: pa.Array) -> bytes:
    """Serialize a forest as single-row Parquet, so Spark can move it without processing each node.

    The row holds the tree `sizes`, a validity bitmask per node with one bit per field (`filled`),
    and the non-null values of each field.
    """
    nodes = trees.flatten()
    fields = dict(zip(nodes.type.names, nodes.flatten()))
    valid_masks = [
        to_numpy_filled(fields[name].is_valid(), False) for name in NODE_TYPE.names
    ]
    columns = {"sizes": lengths(trees), "filled": np.packbits(valid_masks, axis=0)[0]}
    columns |= {name: fields[name].drop_null() for name in NODE_TYPE.names}
    row = {
        name: pa.ListArray.from_arrays([0, len(v)], v) for name, v in columns.items()
    }
    sink = pa.BufferOutputStream()
    write_options = {"write_statistics": False, "store_schema": False}
    pq.write_table(
        pa.table(row),
        sink,
        compression="zstd",
        use_dictionary=DICTIONARY_COLUMNS,
        **write_options,
    )
    return sink.getvalue().to_pybytes()


def deserialize_trees(serialized: pa.Array, forest_type: pa.ListType) -> pa.ListArray:
    """Deserialize a column of forests, preserving nulls."""
    empty = pa.array([], forest_type.value_type)
    forests = [
        _deserialize_forest(v.as_buffer()).cast(empty.type) if v.is_valid else empty
        for v in serialized
    ]
    return to_list_array(
        pa.concat_arrays([empty, *forests]),
        np.array([len(f) for f in forests], np.intp),
    )


def _deserialize_forest(buffer: pa.Buffer) -> pa.ListArray:
    row = pq.ParquetFile(pa.BufferReader(buffer)).read(use_threads=False)
    columns = {name: row[name][0].values for name in row.column_names}
    valid_masks = np.unpackbits(columns["filled"].to_numpy()[None], axis=0).astype(bool)
    fields = [
        columns[name].take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))
        for name, is_valid in zip(NODE_TYPE.names, valid_masks)
    ]
    return to_list_array(
        pa.StructArray.from_arrays(fields, NODE_TYPE.names), columns["sizes"].to_numpy()
    )


class ForestBatch:
    """A column of forests, with the nodes of all trees flattened into contiguous arrays."""

    def __init__(self, forests: pa.ListArray):
        trees = forests.flatten()
        nodes = trees.flatten()
        tree_sizes = lengths(trees)
        self.n_trees = lengths(forests)
        self.first_tree = starts(self.n_trees)
        self.root = starts(tree_sizes)
        self.longest_walk = tree_sizes.max(initial=0)
        self.feature = to_numpy_filled(nodes.field("feature"), -1)
        self.threshold = to_numpy_filled(nodes.field("threshold"))
        self.leaf_value = to_numpy_filled(nodes.field("leaf_value"))
        children = [
            to_numpy_filled(nodes.field(side), 0)
            for side in ("right_child", "left_child")
        ]
        self.child = (
            np.column_stack(children) + np.repeat(self.root, tree_sizes)[:, None]
        ).ravel()

    def predict(self, forest_idx: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Return the mean tree prediction of forest `forest_idx[i]` for `x[i]`, or 0 if it is empty."""
        n_trees = self.n_trees[forest_idx]
        means = np.zeros(len(forest_idx))
        rows_with_trees = np.flatnonzero(n_trees)
        split_points = 1 + np.flatnonzero(
            np.diff(np.cumsum(n_trees[rows_with_trees]) // TRAVERSALS_PER_GROUP)
        )
        for rows in np.split(rows_with_trees, split_points):
            row_idx, tree_idx = unnest_indices(n_trees[rows])
            roots = self.root[self.first_tree[forest_idx[rows]][row_idx] + tree_idx]
            values = self.leaf_value[self._descend(roots, row_idx, x[rows])]
            # Average the deviations from the first tree so the result is exact when all trees agree.
            first_values = values[starts(n_trees[rows])]
            means[rows] = (
                first_values
                + np.bincount(row_idx, values - first_values[row_idx]) / n_trees[rows]
            )
        return means

    def _descend(
        self, node_idx: np.ndarray, row_idx: np.ndarray, x: np.ndarray
    ) -> np.ndarray:
        active = np.flatnonzero(self.feature[node_idx] >= 0)
        for _ in range(self.longest_walk):
            if not len(active):
                break
            current = node_idx[active]
            goes_left = (
                x[row_idx[active], self.feature[current]] <= self.threshold[current]
            )
            node_idx[active] = current = self.child[2 * current + goes_left]
            active = active[self.feature[current] >= 0]
        return node_idx


class MemberBatch:
    """A column of ensemble member lists. Each member is a linear model or a forest."""

    def __init__(self, bundles: pa.ListArray):
        members = bundles.flatten()
        self.counts = lengths(bundles)
        self.weight = to_numpy_filled(members.field("weight"))
        self.intercept = to_numpy_filled(members.field("intercept"), 0)
        self.n_coef = lengths(members.field("coef"))
        self.coef = to_numpy_filled(members.field("coef").flatten())
        self.forests = ForestBatch(members.field("trees"))

    def of(self, bundle_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return row and member indices that pair each row with every member of its bundle."""
        row_idx, position = unnest_indices(self.counts[bundle_idx])
        return row_idx, starts(self.counts)[bundle_idx][row_idx] + position

    def predict(self, member_idx: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Predict `x[i]` with member `member_idx[i]`. Features must be in the bundle's input order."""
        row_idx, position = unnest_indices(self.n_coef[member_idx])
        terms = (
            self.coef[starts(self.n_coef)[member_idx][row_idx] + position]
            * x[row_idx, position]
        )
        linear = self.intercept[member_idx] + np.bincount(
            row_idx, terms, len(member_idx)
        )
        return linear + self.forests.predict(member_idx, x)

    def blend(
        self, bundle_idx: np.ndarray, x: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's weighted sum, and the member predictions in the order given by `of`."""
        row_idx, member_idx = self.of(bundle_idx)
        predictions = self.predict(member_idx, x[row_idx])
        blended = np.bincount(
            row_idx, self.weight[member_idx] * predictions, len(bundle_idx)
        )
        return blended.astype(float), predictions
