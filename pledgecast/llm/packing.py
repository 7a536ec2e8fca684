"""Pack tokenised documents into training sequences, splitting only those that are too long.

Sequence layouts are planned from the histogram of piece lengths, which has at most one row per
possible length. Each piece then gets a row number within its length, from which its position is
computed, so pieces are never collected and a very common length does not become a hot key.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgecast.execution import broadcast_if_small, materialize, cache_per_worker
from pledgecast.llm.arrays import expand_ranges, slice_by_weight
from pledgecast.llm.documents import doc_id, text
from pledgecast.llm.packing_plan import Layout, plan_layouts
from pledgecast.llm.skew import salted_row_number
from pledgecast.llm.text_encoders import TextEncoder, WordwiseEncoder
from pledgecast.llm.vocabularies import read_tokenizer
from pledgecast.sources.records import from_records

_ID = np.dtype("<u4")
_SLICE_BYTES = 1 << 20
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOT_SCHEMA = (
    "length long, first_number long, end_number long, times long, first_sequence long, "
    "first_offset long"
)


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str | Path,
    capacity: int = 2048,
    end_id: int = 0,
    wordwise: bool = False,
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split the result every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian
    unsigned 32-bit integers). Set ``wordwise`` for a tokenizer that drops whitespace and encodes
    each word independently: encoded words are then cached per worker, which is several times
    faster. A null or empty text yields one piece containing only ``end_id``. Duplicate rows and
    rows with a null id are tokenised normally, empty input returns no rows, and other columns are
    ignored.
    """
    tokenizer_json = read_tokenizer(tokenizer_path).to_str()
    encoder_cls = WordwiseEncoder if wordwise else TextEncoder
    get_encoder = cache_per_worker(documents.sparkSession, encoder_cls, tokenizer_json)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slices = list(
                slice_by_weight(
                    pc.binary_length(batch["text"]).to_numpy(), _SLICE_BYTES
                )
            )
            for rows, token_ids in zip(
                slices, get_encoder().encode(batch["text"], slices)
            ):
                yield _build_piece_batch(
                    batch["doc_id"][rows], token_ids, capacity, end_id
                )

    return documents.select(doc_id(), text().alias("text")).mapInArrow(
        tokenize, _PIECE_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    n_groups: int = 192,
    small_fraction: float = 0.2,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset``, using as few sequences as possible.

    Each ``length`` must be from 1 to ``capacity``. Other columns pass through, except that any
    existing assignment is overwritten. Sequences are numbered from 0 and filled from offset 0
    without gaps. Duplicate rows each get their own position, and empty input returns no rows. See
    ``plan_layouts`` for the algorithm and its parameters.
    """
    pieces = pieces.drop("sequence_id", "offset")
    keyed_df = materialize(pieces).select(
        F.coalesce("length", F.lit(0)).cast("long").alias("length"),
        F.struct("*").alias("piece"),
    )
    histogram = dict(
        keyed_df.groupBy(F.least("length", F.lit(capacity + 1))).count().collect()
    )
    layouts = plan_layouts(histogram, capacity, n_groups, small_fraction)
    slots = from_records(pieces.sparkSession, _iter_slots(layouts), _SLOT_SCHEMA)

    slot_index = F.col("number") - F.col("first_number")
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", slot_index, F.col("times")
    )
    offset = F.col("first_offset") + slot_index % F.col("times") * F.col("length")
    return (
        salted_row_number(keyed_df, "length", ["piece"], "number")
        .join(broadcast_if_small(slots), "length")
        .where((slot_index >= 0) & (F.col("number") < F.col("end_number")))
        .select("piece.*", sequence_id.alias("sequence_id"), offset.alias("offset"))
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _iter_slots(layouts: Mapping[Layout, int]) -> Iterator[dict[str, int]]:
    """Yield the range of piece row numbers assigned to each length in each layout."""
    assigned_counts: Counter[int] = Counter()
    first_sequence = 0
    for layout, n_sequences in sorted(layouts.items(), reverse=True):
        offset = 0
        for length, repeats in layout:
            yield {
                "length": length,
                "first_number": assigned_counts[length],
                "end_number": assigned_counts[length] + repeats * n_sequences,
                "times": repeats,
                "first_sequence": first_sequence,
                "first_offset": offset,
            }
            assigned_counts[length] += repeats * n_sequences
            offset += repeats * length
        first_sequence += n_sequences


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: pa.ListArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    offsets = token_ids.offsets.to_numpy().astype(np.int64)
    tokens = np.insert(token_ids.values.to_numpy(), offsets[1:], end_id).astype(_ID)
    n_tokens = np.diff(offsets) + 1
    n_pieces = -(-n_tokens // capacity)
    doc_indices = np.repeat(np.arange(len(token_ids)), n_pieces)
    piece_indices = expand_ranges(np.zeros_like(n_pieces), n_pieces)
    lengths = np.minimum(n_tokens[doc_indices] - piece_indices * capacity, capacity)
    piece_bytes = [
        piece.tobytes() for piece in np.split(tokens, np.cumsum(lengths)[:-1])
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": pa.array(piece_bytes, pa.binary()),
        }
    )
