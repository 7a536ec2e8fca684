"""NumPy and Arrow helpers for the work that operators do inside a task."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# 2**64 divided by the golden ratio: an odd multiplier that spreads input over the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
WORD_BYTES = 8
_OUTPUT_BYTES = 1 << 21
_BYTES_PER_ROW = 64


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash, best in its high bits, of every ``width`` bytes along the last axis.

    ``width`` must be at least eight.
    """
    data = np.ascontiguousarray(data)
    shape = (*data.shape[:-1], max(0, data.shape[-1] - width + 1))
    hashes = np.zeros(shape, np.uint64)
    if hashes.size:
        for offset in (*range(0, width - WORD_BYTES, WORD_BYTES), width - WORD_BYTES):
            hashes ^= np.ndarray(shape, "<u8", data, offset, (*data.strides[:-1], 1))
            hashes *= _HASH_MULTIPLIER
    return hashes


def assign_partitions(hashes: np.ndarray, n_parts: int) -> np.ndarray:
    """A part from 0 for each hash, evenly even if the hashes were picked for being small.

    The parts for a multiple of ``n_parts`` subdivide those for ``n_parts``.
    """
    half = np.uint64(32)
    return (((hashes ^ (hashes >> half)) * _HASH_MULTIPLIER) >> half).astype(
        np.int64
    ) % n_parts


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of the ranges ``[start, start + length)``, one range after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any column."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices that weigh less than ``limit`` without their last item."""
    before = np.cumsum(weights, dtype=np.int64) - weights
    cuts = np.flatnonzero(run_starts(before // limit)).tolist()
    return (slice(start, end) for start, end in pairwise([*cuts, len(weights)]))


def batch_by_weight[Item](
    items: Iterable[Item], limit: int, weight: Callable[[Item], int] = len
) -> Iterator[list[Item]]:
    """Gather a stream into lists, each closed as soon as it weighs ``limit``."""
    bundle, total = [], 0
    for item in items:
        bundle.append(item)
        total += weight(item)
        if total >= limit:
            yield bundle
            bundle, total = [], 0
    if bundle:
        yield bundle


def release_memory() -> None:
    """Hand back what Arrow has freed. A worker would otherwise carry it from job to job."""
    pa.default_memory_pool().release_unused()


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as Python values, converted one row at a time."""
    for batch in batches:
        for cells in zip(*batch.columns):
            yield tuple(cell.as_py() for cell in cells)


def to_batches(
    rows: Iterable[tuple], schema: StructType, n_bytes: Callable[[tuple], int]
) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of a few megabytes, going by a rough size for each row."""
    fields = to_arrow_schema(schema)
    for bundle in batch_by_weight(
        rows, _OUTPUT_BYTES, lambda row: _BYTES_PER_ROW + n_bytes(row)
    ):
        yield pa.record_batch(
            list(map(pa.array, zip(*bundle), fields.types)), schema=fields
        )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Recut batches that are sorted by non-null ``keys`` so that no group spans two of them."""
    held = None
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*(held.to_batches() if held else []), batch])
        last = np.flatnonzero(run_starts(*[table[key].to_numpy() for key in keys]))[-1]
        held = table.slice(last)
        if last:
            yield table.slice(0, last)
    if held:
        yield held
