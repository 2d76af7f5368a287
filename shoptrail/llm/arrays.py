"""Helpers for ragged data, stored as flat arrays with `offsets`: group i is `flat[offsets[i]:offsets[i + 1]]`."""

import numpy as np
import pyarrow as pa


def group_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets of groups that have the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `sizes[i]` consecutive integers starting at `starts[i]`."""
    offsets = group_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sum_by_group(
    group_ids: np.ndarray, rows: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum the rows of a matrix by group. `group_ids` range from 0 to `num_groups` - 1 and need not be sorted."""
    return np.stack(
        [np.bincount(group_ids, column, num_groups) for column in rows.T], axis=1
    ).astype(rows.dtype)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Zip equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(
    group_ids: np.ndarray, values: pa.Array, num_groups: int
) -> pa.ListArray:
    """Group `values` into `num_groups` Arrow lists. `group_ids` must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(num_groups + 1)).astype(np.int32), values
    )
