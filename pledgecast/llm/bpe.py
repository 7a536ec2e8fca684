"""Byte-level BPE encoding and decoding with a two-tier lookup.

Text is split into pre-tokens. A minimal perfect hash resolves those that are whole vocabulary
entries; the others are merged pair by pair, lowest rank first, with a heap over a linked list of
their bytes, which takes O(n log n) for a pre-token of any length. No shuffle is required.
"""

import base64
import re
from array import array
from collections.abc import Iterator, Sequence
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgecast.execution import cache_per_worker
from pledgecast.llm.arrays import slice_by_weight
from pledgecast.llm.documents import doc_id, text
from pledgecast.llm.perfect_hash import PerfectHashTable

# The pre-token pattern that the public 50k byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16. The tiktoken library splits them as unassigned
# characters, and this codec matches it regardless of the ``regex`` library's Unicode version.
_AFTER_UNICODE_16 = (
    "\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    "\ua7f1\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f"
    "\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3"
    "\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20"
    "\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96"
    "\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5"
    "\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f"
    "\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f"
)
# The first character class is a cheap pre-check that lets most characters skip the long second one.
_RECENT_CHARACTER = re.compile(f"[^\0-\u0557](?<=[{_AFTER_UNICODE_16}])")
_NEVER_ASSIGNED = "\uffff"

_CACHE_MAX_ENTRIES = 500_000
_CACHE_MAX_CHARACTERS = 40
_SLICE_BYTES = 1 << 20


class BytePairCodec:
    """BPE encoder and decoder for a rank file, which has a base64 token and its rank on each line.

    Any ``special_tokens`` are assigned the ids that follow the highest rank.
    """

    def __init__(
        self,
        rank_file: bytes,
        pattern: str = SPLIT_PATTERN,
        special_tokens: Sequence[str] = (),
    ):
        entries = [line.split() for line in rank_file.splitlines() if line.strip()]
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        if not all(bytes([byte]) in self._ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        token_by_rank = {rank: token for token, rank in self._ranks.items()}
        vocab = [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)]
        self._token_objects = np.array(
            [*vocab, *map(str.encode, special_tokens)], object
        )
        self._tokens = pa.array(self._token_objects, pa.binary())
        self._token_bytes = pc.binary_length(self._tokens).fill_null(0).to_numpy()
        self._marker_ids = {
            name: np.int32([n]) for n, name in enumerate(special_tokens, len(vocab))
        }
        self._split_markers = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        ).split
        self._pattern = regex.compile(pattern)
        self._memo = _PreTokenCache(self._encode_pre_token)

    def encode(self, content: str) -> np.ndarray:
        """Encode text as token ids, treating special token strings as ordinary text."""
        packed_ids = b"".join(map(self._memo.__getitem__, self._split(content)))
        return np.frombuffer(packed_ids, np.int32)

    def encode_with_offsets(self, content: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and the byte offsets of token boundaries, recognising special tokens."""
        segments = self._split_markers(content)
        segments[::2] = map(self.encode, segments[::2])
        segments[1::2] = map(self._marker_ids.get, segments[1::2])
        ids = np.concatenate(segments)
        return ids, self._offsets(ids)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, or to null if it is null or contains an unknown id."""
        flat_ids = ids.values
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        decoded = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens), b"")
        return pc.if_else(ids.is_valid(), decoded, None)

    def decode_with_offsets(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Return the bytes for a list of known ids and the byte offsets of token boundaries."""
        return b"".join(self._token_objects[ids].tolist()), self._offsets(ids)

    def _offsets(self, ids: np.ndarray) -> np.ndarray:
        return np.append(0, self._token_bytes[ids].cumsum())

    @cached_property
    def _whole_tokens(self) -> PerfectHashTable:
        """The token-to-rank lookup table, built lazily because decoding does not need it."""
        return PerfectHashTable(self._ranks)

    def _split(self, content: str) -> list[str]:
        if content.isascii() or not _RECENT_CHARACTER.search(content):
            return self._pattern.findall(content, concurrent=False)
        masked = _RECENT_CHARACTER.sub(_NEVER_ASSIGNED, content)
        return [
            content[slice(*match.span())] for match in self._pattern.finditer(masked)
        ]

    def _encode_pre_token(self, pre_token: str) -> bytes:
        piece = pre_token.encode()
        rank = self._whole_tokens.get(piece)
        return array("i", self._merge(piece) if rank is None else [rank]).tobytes()

    def _merge(self, piece: bytes) -> list[int]:
        """Merge adjacent symbols, lowest rank first and leftmost first on ties.

        A symbol is identified by its start offset: ``next_start`` holds its end offset, or -1 once
        it has been merged into its predecessor. Stale heap entries are skipped.
        """
        get_rank, size = self._ranks.get, len(piece)
        next_start = [*range(1, size + 1), -1]
        prev_start = list(range(-1, size))
        heap = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(piece[start : start + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = next_start[start]
            if next_start[middle] != end:
                continue
            next_start[start], next_start[middle], prev_start[end] = end, -1, start
            left_start = prev_start[start]
            right_end = next_start[end]
            if start and (rank := get_rank(piece[left_start:end])) is not None:
                heappush(heap, (rank, left_start, end))
            if end < size and (rank := get_rank(piece[start:right_end])) is not None:
                heappush(heap, (rank, start, right_end))
        return [
            get_rank(piece[start:end])
            for start, end in enumerate(next_start)
            if end > 0
        ]


class _PreTokenCache(dict):
    """Bounded cache of encodings for short pre-tokens.

    When full it evicts the newer half, since frequent pre-tokens tend to be seen first.
    """

    def __init__(self, compute):
        super().__init__()
        self._compute = compute

    def __missing__(self, pre_token: str) -> bytes:
        packed_ids = self._compute(pre_token)
        if len(pre_token) <= _CACHE_MAX_CHARACTERS:
            if len(self) >= _CACHE_MAX_ENTRIES:
                for key in list(islice(self, _CACHE_MAX_ENTRIES // 2, None)):
                    del self[key]
            self[pre_token] = packed_ids
        return packed_ids


def encode(
    documents: DataFrame,
    rank_file: str | Path,
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenise documents into ``doc_id`` and ``ids``, adding ``decoded`` bytes if ``round_trip``.

    Null and empty texts produce no ids, and long texts are not truncated. Rows are encoded
    independently, so duplicate rows and null document ids pass through, and empty input returns no
    rows. Other columns are ignored.
    """
    rank_data = Path(rank_file).read_bytes()
    get_codec = cache_per_worker(
        documents.sparkSession, BytePairCodec, rank_data, pattern
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = get_codec()
        for batch in batches:
            for rows in slice_by_weight(
                pc.binary_length(batch["text"]).to_numpy(), _SLICE_BYTES
            ):
                texts = batch["text"][rows].to_pylist()
                ids = pa.array(
                    [codec.encode(content) for content in texts], pa.list_(pa.int32())
                )
                decoded = {"decoded": codec.decode(ids)} if round_trip else {}
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][rows], "ids": ids, **decoded}
                )

    schema = "doc_id long, ids array<int>" + (", decoded binary" if round_trip else "")
    return documents.select(doc_id(), text().alias("text")).mapInArrow(
        encode_batches, schema
    )


def decode(df: DataFrame, rank_file: str | Path) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``decoded`` bytes.

    The result is binary, because an arbitrary sequence of ids may not be valid UTF-8. It is null
    where ``ids`` is null or contains a null or unknown id.
    """
    rank_data = Path(rank_file).read_bytes()
    get_codec = cache_per_worker(df.sparkSession, BytePairCodec, rank_data)

    @F.arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return get_codec().decode(ids)

    return df.select(
        doc_id(), decode_ids(F.col("ids").cast("array<int>")).alias("decoded")
    )
