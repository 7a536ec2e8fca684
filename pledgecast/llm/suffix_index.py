"""Sparse suffix arrays and the LSM-style tiered index that each task builds from them.

A *window* is a substring of the minimum duplicate length. Its *anchor* is its minimizer: the
substring of a fixed, shorter length with the smallest hash, so equal windows have equal anchors.
Only suffixes that start at an anchor are indexed. Each entry stores the bytes around its anchor
and a bitmask of the windows it covers, so it can be compared without the source text.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from pledgecast.llm.arrays import (
    WORD_BYTES,
    expand_ranges,
    run_starts,
    slice_by_weight,
    window_hashes,
)

MASK_BITS = 64
_ENTRIES_PER_CHECK = 4096
_PLACE = [("doc_id", "<i8"), ("variant", "<i8"), ("start", "<i8")]

# A mark flags duplicate windows; bit j of each mask is the window at start + j. "lost" flags
# windows that also occur under a smaller doc_id. "echoes" flags repeats within the same text,
# which are kept or removed together with the occurrence that remains in the index.
MARK = np.dtype([*_PLACE, ("lost", "<i8"), ("echoes", "<i8")])


class TextPassage(NamedTuple):
    """A text chunk at byte offset ``start``. ``variant`` distinguishes texts with the same ID."""

    doc_id: int
    variant: int
    start: int
    content: bytes


@dataclass(frozen=True)
class SuffixSampler:
    """Selects suffixes to index. Shorter anchors give fewer entries but more false candidates."""

    window_bytes: int = 50
    anchor_bytes: int = 16

    def __post_init__(self):
        if self.anchor_bytes < WORD_BYTES or not 0 <= self.lead < MASK_BITS - 1:
            raise ValueError(
                "an anchor needs 8 bytes, and may be 0 to 62 shorter than a window"
            )

    @property
    def lead(self) -> int:
        """The maximum byte offset of an anchor within its window."""
        return self.window_bytes - self.anchor_bytes

    @property
    def entry(self) -> np.dtype:
        """The dtype of an index entry. Its suffix starts ``lead`` bytes into ``context``."""
        context = ("context", np.uint8, (self.lead + self.window_bytes,))
        return np.dtype([*_PLACE, ("windows", "<i8"), context])

    def entries(self, passages: Sequence[TextPassage]) -> np.ndarray:
        """Build entries covering each window once. Every passage must be at least a window long."""
        padding = bytes(self.window_bytes)
        doc_ids, variants, starts, contents = zip(*passages)
        data = np.frombuffer(b"".join([padding, *contents, padding]), np.uint8)
        bounds = np.cumsum([len(padding), *map(len, contents)])

        anchor_offsets = self._anchor_of_each_window(data)
        anchor_offsets[: bounds[0]] = anchor_offsets[bounds[-1] :] = -1
        anchor_offsets[(bounds[1:, None] - np.arange(1, self.window_bytes)).ravel()] = (
            -1
        )
        window_starts = np.flatnonzero(run_starts(anchor_offsets))
        n_windows = np.diff(window_starts, append=len(anchor_offsets))
        is_valid = anchor_offsets[window_starts] >= 0
        window_starts = window_starts[is_valid]
        n_windows = n_windows[is_valid]

        origins = anchor_offsets[window_starts] - self.lead
        passage_idx = np.searchsorted(bounds, window_starts, "right") - 1
        entries = np.empty(len(window_starts), self.entry)
        entries["doc_id"] = np.take(doc_ids, passage_idx)
        entries["variant"] = np.take(variants, passage_idx)
        entries["start"] = origins - bounds[passage_idx] + np.take(starts, passage_idx)
        entries["windows"] = ((1 << n_windows) - 1) << (window_starts - origins)
        entries["context"] = self._contexts(
            data, origins, window_starts - origins, n_windows
        )
        return entries

    def prefixes(self, entries: np.ndarray, n_bytes: int) -> np.ndarray:
        """Return the first ``n_bytes`` of each entry's suffix as sortable NumPy byte strings."""
        prefixes = entries["context"][:, self.lead : self.lead + n_bytes]
        return np.ascontiguousarray(prefixes).view(f"S{n_bytes}").ravel()

    def anchor_hashes(self, entries: np.ndarray) -> np.ndarray:
        """Return the hash of each entry's anchor."""
        anchors = entries["context"][:, self.lead : self.window_bytes]
        return window_hashes(anchors, self.anchor_bytes).ravel()

    def windows(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the entry index, bit position and bytes of every window the entries cover."""
        rows, bits = find_set_bits(entries["windows"])
        contexts = np.ascontiguousarray(entries["context"])
        offsets = rows * contexts.shape[1] + bits
        return rows, bits, _substrings(contexts.ravel(), offsets, self.window_bytes)

    def _anchor_of_each_window(self, data: np.ndarray) -> np.ndarray:
        """Return each window's anchor offset, using a sliding minimum computed by doubling.

        Offsets are packed into the low bits of the hashes, so ties go to the leftmost anchor.
        """
        offset_mask = (1 << 32) - 1
        min_keys = window_hashes(data, self.anchor_bytes).view(np.int64)
        min_keys &= ~offset_mask
        min_keys |= np.arange(len(min_keys))
        covered = 1
        while step := min(covered, self.lead + 1 - covered):
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            covered += step
        return min_keys & offset_mask

    def _contexts(self, data, origins, first_bits, n_windows) -> np.ndarray:
        """Extract each anchor's context, zeroing bytes outside its windows to aid compression."""
        width = self.lead + self.window_bytes
        masks = np.tri(width + 1, width, -1, np.uint8) * np.uint8(255)
        used_mask = (
            masks[first_bits + n_windows - 1 + self.window_bytes] ^ masks[first_bits]
        )
        return _substrings(data, origins, width) & used_mask


class SuffixArray:
    """Entries sorted by suffix, excluding those with an empty window mask."""

    def __init__(self, sampler: SuffixSampler, entries: np.ndarray, rank: int = 0):
        order = np.argsort(
            sampler.prefixes(entries, sampler.window_bytes), kind="stable"
        )
        self.entries = entries.take(order[entries["windows"][order] != 0])
        self.anchors = sampler.prefixes(self.entries, sampler.anchor_bytes)
        self.rank = rank

    def merge_scan(self, batch: "SuffixArray") -> tuple[np.ndarray, np.ndarray]:
        """Match on anchor, returning a mask over ``batch`` and this array's matching indices."""
        starts = np.searchsorted(self.anchors, batch.anchors)
        matched = self.anchors.take(starts, mode="clip") == batch.anchors
        starts = np.unique(starts[matched])
        ends = np.searchsorted(self.anchors, self.anchors[starts], "right")
        return matched, expand_ranges(starts, ends - starts)


class TieredSuffixIndex:
    """Suffix arrays over 1, 2, 4, ... batches, storing each window once under its smallest ID.

    Levels of equal rank merge like carries in a binary counter, so after n batches both the number
    of levels and the number of merges per entry are at most log2(n) + 1.
    """

    def __init__(self, sampler: SuffixSampler, levels: Iterable[SuffixArray] = ()):
        self._sampler = sampler
        self.levels = list(levels)

    def __len__(self) -> int:
        return sum(len(level.entries) for level in self.levels)

    def add(self, entries: np.ndarray) -> np.ndarray:
        """Index a batch and return a ``MARK`` for each new or old entry with windows removed."""
        batch = SuffixArray(self._sampler, entries)
        marks = self.scan(batch)
        while self.levels and self.levels[-1].rank == batch.rank:
            merged = concatenate([self.levels.pop().entries, batch.entries])
            batch = SuffixArray(self._sampler, merged, batch.rank + 1)
        if len(batch.entries):
            self.levels.append(batch)
        return marks

    def scan(self, batch: SuffixArray) -> np.ndarray:
        """Deduplicate a batch against itself and all levels like ``add``, without inserting it."""
        same_as_previous = ~run_starts(batch.anchors)
        matched = same_as_previous | np.roll(same_as_previous, -1)
        matches = []
        for level in self.levels:
            batch_mask, rows = level.merge_scan(batch)
            matched |= batch_mask
            matches.append((level, rows))
        return self._settle([*matches, (batch, np.flatnonzero(matched))])

    def drain(self) -> np.ndarray:
        """Remove and return all entries as one sorted run. The index must not be empty."""
        entries, self.levels = concatenate([level.entries for level in self.levels]), []
        return SuffixArray(self._sampler, entries).entries

    def _settle(self, matches: list[tuple[SuffixArray, np.ndarray]]) -> np.ndarray:
        """Clear duplicate windows from the matched entries in place and return their marks."""
        candidates = concatenate([array.entries.take(rows) for array, rows in matches])
        marks = np.zeros(len(candidates), MARK)
        for field, _ in _PLACE:
            marks[field] = candidates[field]
        for rows in self._by_anchor(candidates):
            marks["lost"][rows], marks["echoes"][rows] = self._compare(
                candidates.take(rows)
            )

        remaining = candidates["windows"] & ~(marks["lost"] | marks["echoes"])
        ends = np.cumsum([len(rows) for _, rows in matches])
        for (array, rows), windows in zip(matches, np.split(remaining, ends)):
            array.entries["windows"][rows] = windows
        return marks[remaining != candidates["windows"]]

    def _by_anchor(self, entries: np.ndarray) -> Iterator[np.ndarray]:
        anchors = self._sampler.prefixes(entries, self._sampler.anchor_bytes)
        order = np.argsort(anchors, kind="stable")
        bounds = np.append(np.flatnonzero(run_starts(anchors[order])), len(order))
        for groups in slice_by_weight(np.diff(bounds), _ENTRIES_PER_CHECK):
            yield order[bounds[groups.start] : bounds[groups.stop]]

    def _compare(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows, bits, windows = self._sampler.windows(entries)
        window_type = pa.binary(self._sampler.window_bytes)
        encoded = pa.Array.from_buffers(
            window_type, len(rows), [None, pa.py_buffer(windows)]
        )
        encoded = encoded.dictionary_encode()
        window_ids = encoded.indices.to_numpy()

        doc_order = np.argsort(entries["doc_id"], kind="stable")
        sort_keys = np.argsort(doc_order)[rows] * MASK_BITS + bits
        min_keys = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
        np.minimum.at(min_keys, window_ids, sort_keys)
        duplicates = np.flatnonzero(sort_keys != min_keys[window_ids])
        rows, bits = rows[duplicates], bits[duplicates]
        first_rows = doc_order[min_keys[window_ids[duplicates]] // MASK_BITS]

        is_cross_doc = entries["doc_id"][rows] > entries["doc_id"][first_rows]
        is_same_text = ~is_cross_doc & (
            entries["variant"][rows] == entries["variant"][first_rows]
        )
        masks = np.zeros((2, len(entries)), np.int64)
        for mask, selected in zip(masks, (is_cross_doc, is_same_text)):
            np.add.at(mask, rows[selected], 1 << bits[selected])
        return masks[0], masks[1]


def find_set_bits(masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and bit position of every set bit in an array of 64-bit masks."""
    bits = np.unpackbits(np.ascontiguousarray(masks).view(np.uint8), bitorder="little")
    positions = np.flatnonzero(bits.view(bool))
    return positions // MASK_BITS, positions & (MASK_BITS - 1)


def concatenate(arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Concatenate structured arrays as raw bytes, which is faster than copying field by field."""
    arrays = list(arrays)
    return np.concatenate([array.view(np.uint8) for array in arrays]).view(
        arrays[0].dtype
    )


def pack(records: np.ndarray) -> bytes:
    """Compress entries or marks. Numeric fields come first, byte-shuffled to group zero bytes."""
    table = records.view(np.uint8).reshape(len(records), -1)
    numeric, contexts = np.hsplit(table, [_count_numeric_bytes(records.dtype)])
    stream = zstandard.ZstdCompressor(level=1).compressobj(records.nbytes)
    head = stream.compress(numeric.T.tobytes()) + stream.flush(
        zstandard.COMPRESSOBJ_FLUSH_BLOCK
    )
    return head + stream.compress(contexts.tobytes()) + stream.flush()


def unpack(packed: bytes, dtype: np.dtype) -> np.ndarray:
    """Decompress the output of ``pack`` into a structured array of ``dtype``."""
    data = np.frombuffer(zstandard.decompress(packed), np.uint8)
    n_records = len(data) // dtype.itemsize
    numeric, contexts = np.split(data, [n_records * _count_numeric_bytes(dtype)])
    table = np.empty((n_records, dtype.itemsize), np.uint8)
    table[:, : _count_numeric_bytes(dtype)] = numeric.reshape(-1, n_records).T
    table[:, _count_numeric_bytes(dtype) :] = contexts.reshape(n_records, -1)
    return table.ravel().view(dtype)


def _count_numeric_bytes(dtype: np.dtype) -> int:
    return dtype.fields["context"][1] if "context" in dtype.names else dtype.itemsize


def _substrings(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    sliding_view = np.ndarray(
        max(0, len(data) - width + 1), f"V{width}", data, strides=1
    )
    return sliding_view[starts].view(np.uint8).reshape(-1, width)
