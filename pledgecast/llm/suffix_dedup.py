"""Deduplication of long substrings using a sharded, logarithmic family of suffix arrays.

``suffix_index`` implements the per-task index, and ``suffix_runs`` distributes these indexes
across the cluster. They mark the duplicate windows in each text, and this module removes them.
For incremental ingestion, ``suffix_store`` persists the index levels between jobs.
"""

from collections.abc import Iterator
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pledgecast.execution import materialize, releasing_shuffles
from pledgecast.llm.arrays import batch_by_weight, to_batches
from pledgecast.llm.documents import doc_id, text_bytes, text_hash
from pledgecast.llm.suffix_index import (
    MARK,
    SuffixSampler,
    concatenate,
    find_set_bits,
    unpack,
)
from pledgecast.llm.suffix_runs import (
    IndexSizes,
    plan_shards,
    deduplicate_entries,
    text_source,
)

_MARK_SCHEMA = ", ".join(f"{field} long" for field in MARK.names)
_CUT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
_MARKS_PER_STEP = 1 << 16


def remove_duplicate_substrings(
    documents: DataFrame,
    sampler: SuffixSampler = SuffixSampler(),
    sizes: IndexSizes = IndexSizes(),
) -> DataFrame:
    """Remove every byte covered by a window that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (byte
    offsets, end exclusive) and the ``kept`` bytes, which may contain partial characters. Windows
    are matched on the original input and never cross documents. Null texts are treated as empty,
    and long texts are indexed in full. Rows with the same id are not deduplicated against each
    other, and rows with a null id are excluded from matching. Empty input returns no rows, and
    other columns are ignored.
    """
    texts = documents.select(
        doc_id(), _variant(documents), text_bytes().alias("content")
    )
    source = text_source(texts, sampler)
    with releasing_shuffles(documents.sparkSession):
        packed_marks = materialize(
            deduplicate_entries(
                source, plan_shards(source, sampler, sizes), sampler, sizes
            )
        )
    return remove_marked_spans(texts, packed_marks, sampler)


def remove_marked_spans(
    texts: DataFrame, packed_marks: DataFrame, sampler: SuffixSampler
) -> DataFrame:
    """Remove the spans in ``packed_marks`` from rows of ``doc_id``, ``variant`` and ``content``."""
    marks = (
        packed_marks.mapInArrow(_unpack_marks, _MARK_SCHEMA)
        .groupBy("doc_id", "variant")
        .agg(F.collect_list(F.struct("start", "lost", "echoes")).alias("marks"))
    )
    schema = StructType.fromDDL(_CUT_SCHEMA)
    remove_spans = partial(_cut_text, window_bytes=sampler.window_bytes)

    def apply_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = map(remove_spans, batch["doc_id"], batch["content"], batch["marks"])
            yield from to_batches(rows, schema, itemgetter(1))

    return texts.join(marks, ["doc_id", "variant"], "left").mapInArrow(
        apply_marks, schema
    )


def _variant(documents: DataFrame) -> Column:
    """Return a text hash to disambiguate duplicate ids, or a compressible 0 if ids are unique."""
    has_duplicates = (
        not documents.groupBy(doc_id()).count().where(F.col("count") > 1).isEmpty()
    )
    return (text_hash() if has_duplicates else F.lit(0).cast("long")).alias("variant")


def _unpack_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpacked = (unpack(run.as_py(), MARK) for batch in batches for run in batch["run"])
    for marks in map(concatenate, batch_by_weight(unpacked, _MARKS_PER_STEP)):
        yield pa.record_batch({field: marks[field] for field in MARK.names})


def _cut_text(
    identifier: pa.Scalar, stored: pa.Scalar, marks: pa.ListScalar, window_bytes: int
) -> tuple:
    content = stored.as_py()
    spans = (
        _removed_spans(content, marks.values, window_bytes) if marks.is_valid else []
    )
    bounds = [0, *(offset for span in spans for offset in span), len(content)]
    kept_bytes = b"".join(
        content[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return identifier.as_py(), len(content), spans, kept_bytes


def _removed_spans(
    content: bytes, marks: pa.StructArray, width: int
) -> list[tuple[int, int]]:
    is_removed, is_repeat = (
        _window_flags(marks, field, len(content)) for field in ("lost", "echoes")
    )
    if not is_removed.any():
        return []
    if len(unresolved := np.flatnonzero(is_repeat & ~is_removed)):
        repeats = {content[start : start + width] for start in unresolved.data}
        removed = repeats.intersection(
            content[i : i + width] for i in np.flatnonzero(is_removed).data
        )
        is_removed[unresolved] = [
            content[start : start + width] in removed for start in unresolved.data
        ]
    bounds = np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
    starts = bounds[::2]
    ends = bounds[1::2] + width - 1
    has_gap = starts[1:] > ends[:-1]
    return list(
        zip(
            starts[np.append(True, has_gap)].tolist(),
            ends[np.append(has_gap, True)].tolist(),
        )
    )


def _window_flags(marks: pa.StructArray, mask_field: str, n_bytes: int) -> np.ndarray:
    """Return one boolean per byte, true where a window flagged in ``mask_field`` starts."""
    starts = marks.field("start").to_numpy()
    masks = marks.field(mask_field).to_numpy()
    flags = np.zeros(n_bytes, bool)
    for batch_start in range(0, len(masks), _MARKS_PER_STEP):
        rows, bits = find_set_bits(masks[batch_start : batch_start + _MARKS_PER_STEP])
        flags[starts[batch_start + rows] + bits] = True
    return flags
