"""Helpers for representing Arrow list arrays as flat NumPy values plus lengths."""

import numpy as np
import pyarrow as pa


def lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for a null list."""
    return to_numpy_filled(lists.value_lengths(), 0).astype(np.intp)


def to_numpy_filled(values: pa.Array, fill_value: float = np.nan) -> np.ndarray:
    """Convert to a NumPy array, replacing nulls with `fill_value`."""
    return values.fill_null(fill_value).to_numpy(zero_copy_only=False)


def starts(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each list in the flattened array."""
    return np.cumsum(counts) - counts


def unnest_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each element's parent list index and its position in that list."""
    parent_idx = np.repeat(np.arange(len(counts)), counts)
    return parent_idx, np.arange(len(parent_idx)) - np.repeat(starts(counts), counts)


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Split `values` into lists of the given lengths. Zero-length lists become null."""
    offsets = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
    return pa.ListArray.from_arrays(offsets, values, mask=pa.array(counts == 0))
