"""Batches of ML vectors as flat NumPy arrays, for vectorised operations in Arrow UDFs."""

import re
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_INDEX_BITS = 32
_SPARSE_VECTOR_TYPE = 0
_SEPARATORS_TO_SPACES = re.sub(rb"\W", b" ", bytes(range(256)))


class SparseRows:
    """A batch of vectors in sparse coordinate (COO) format, sorted by row and feature index."""

    def __init__(
        self, n_rows: int, rows: np.ndarray, indices: np.ndarray, values: np.ndarray
    ):
        self.n_rows = n_rows
        self.rows = rows
        self.indices = indices
        self.values = values

    @classmethod
    def from_vectors(cls, vectors: pa.StructArray) -> "SparseRows":
        """Build a batch from an Arrow column of sparse or dense ML vectors."""
        rows, values = flatten(vectors.field("values"))
        indices = _positions_within_rows(len(vectors), rows)
        is_sparse = vectors.field("type").to_numpy() == _SPARSE_VECTOR_TYPE
        indices[is_sparse[rows]] = vectors.field("indices").flatten().to_numpy()
        return cls(len(vectors), rows, indices, values.to_numpy())

    @classmethod
    def from_entries(
        cls, n_rows: int, parts: Sequence[tuple[np.ndarray, ...]]
    ) -> "SparseRows":
        """Build a batch from unsorted ``(rows, indices, values)``, summing duplicate entries."""
        rows, indices, values = map(np.concatenate, zip(*parts, strict=True))
        keys, sums = sum_by_key(_entry_keys(rows, indices), values)
        return cls(n_rows, keys >> _INDEX_BITS, keys & ((1 << _INDEX_BITS) - 1), sums)

    def scaled(self, factors: np.ndarray) -> "SparseRows":
        """Multiply each feature by its factor, dropping the entries that become zero."""
        values = self.values * factors[self.indices]
        return SparseRows(self.n_rows, self.rows, self.indices, values).where(
            values != 0
        )

    def where(self, mask: np.ndarray) -> "SparseRows":
        """Filter entries by ``mask``, preserving the number of rows."""
        return SparseRows(
            self.n_rows, self.rows[mask], self.indices[mask], self.values[mask]
        )

    def positions(self) -> np.ndarray:
        """Return the zero-based position of each entry within its row."""
        return _positions_within_rows(self.n_rows, self.rows)

    def lookup(self, rows: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Return the value at each (row, feature index) pair, or 0 if none is stored."""
        query_keys = _entry_keys(rows, indices)
        keys, values = self._terminated
        positions = np.searchsorted(keys, query_keys)
        return np.where(keys[positions] == query_keys, values[positions], 0.0)

    def to_vectors(self, size: int) -> pa.StructArray:
        """Convert to an Arrow column of sparse vectors of length ``size``."""
        fields = {
            "type": pa.array(np.full(self.n_rows, _SPARSE_VECTOR_TYPE, np.int8)),
            "size": pa.array(np.full(self.n_rows, size, np.int32)),
            "indices": nest(self.n_rows, self.rows, self.indices.astype(np.int32)),
            "values": nest(self.n_rows, self.rows, self.values),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    @cached_property
    def _terminated(self) -> tuple[np.ndarray, np.ndarray]:
        """Keys and values with a trailing sentinel that keeps binary search results in bounds."""
        keys = np.append(_entry_keys(self.rows, self.indices), np.iinfo(np.int64).max)
        return keys, np.append(self.values, 0.0)


def split_ascii_words(texts: pa.StringArray) -> pa.ListArray:
    """Split each text on runs of characters other than ASCII letters, digits and underscores."""
    validity, offsets, data = texts.buffers()
    translated = pa.py_buffer(data.to_pybytes().translate(_SEPARATORS_TO_SPACES))
    buffers = [validity, offsets, translated]
    return pc.ascii_split_whitespace(
        pa.Array.from_buffers(texts.type, len(texts), buffers, offset=texts.offset)
    )


def flatten(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column into parent row indices and elements."""
    return pc.list_parent_indices(lists).to_numpy(), lists.flatten()


def nest(
    n_rows: int, rows: np.ndarray, elements: np.ndarray | pa.Array
) -> pa.ListArray:
    """Group elements into a list column by sorted row index; the inverse of ``flatten``."""
    offsets = np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, elements)


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values in a sorted, non-negative array."""
    return np.flatnonzero(np.diff(sorted_values, prepend=-1))


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the sum of the values for each key."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = run_starts(keys)
    return keys[starts], np.add.reduceat(values[order], starts)


def _positions_within_rows(n_rows: int, rows: np.ndarray) -> np.ndarray:
    return np.arange(len(rows)) - np.searchsorted(rows, np.arange(n_rows))[rows]


def _entry_keys(rows: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return rows << _INDEX_BITS | indices
