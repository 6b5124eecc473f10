"""Serialize each forest in a model bundle to one binary value to reduce shuffle size.

Stored as nested nodes, a trained forest adds about a megabyte to every sort and shuffle.
A packed member's `trees` is instead a list of one binary value, or null if it has no trees.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, StructField, StructType

from shelfcast.kernels.members import NODE_TYPE, serialize_trees, deserialize_trees
from shelfcast.kernels.ragged import lengths, to_list_array


def with_packed_forests(bundles: DataFrame) -> DataFrame:
    """Serialize each forest without a shuffle. Validation, scoring and forecasts are unaffected."""
    schema = bundles.schema
    member_type = _replace_field_type(
        schema["members"].dataType.elementType, "trees", ArrayType(BinaryType())
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forests = _get_trees(batch)
            has_trees = lengths(forests) > 0
            packed = [
                serialize_trees(forests[i].values) for i in np.flatnonzero(has_trees)
            ]
            yield _replace_trees(
                batch,
                to_list_array(pa.array(packed, pa.binary()), has_trees.astype(np.intp)),
            )

    return bundles.mapInArrow(
        pack_batches,
        _replace_field_type(schema, "members", ArrayType(member_type)).toNullable(),
    )


def with_plain_forests(bundles: pa.RecordBatch) -> pa.RecordBatch:
    """Deserialize forests packed by `with_packed_forests`. Unpacked batches are returned as is."""
    trees = _get_trees(bundles)
    if pa.types.is_list(trees.type.value_type):
        return bundles
    packed = pa.array(
        [forest and forest[0] for forest in trees.to_pylist()], pa.binary()
    )
    return _replace_trees(
        bundles, deserialize_trees(packed, pa.list_(pa.list_(NODE_TYPE)))
    )


def _replace_field_type(
    struct: StructType, name: str, data_type: ArrayType
) -> StructType:
    return StructType(
        [StructField(name, data_type) if f.name == name else f for f in struct]
    )


def _get_trees(bundles: pa.RecordBatch) -> pa.ListArray:
    return bundles["members"].flatten().field("trees")


def _replace_trees(bundles: pa.RecordBatch, trees: pa.ListArray) -> pa.RecordBatch:
    member_lists = bundles["members"]
    members = member_lists.flatten()
    fields = dict(zip(members.type.names, members.flatten())) | {"trees": trees}
    updated_members = pa.StructArray.from_arrays(
        [*fields.values()], [*fields], mask=members.is_null()
    )
    offsets = pa.array(np.append(0, np.cumsum(lengths(member_lists))), pa.int32())
    column = pa.ListArray.from_arrays(
        offsets, updated_members, mask=member_lists.is_null()
    )
    return bundles.set_column(
        bundles.schema.get_field_index("members"), "members", column
    )
