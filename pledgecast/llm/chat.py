"""Chat formatting with loss masks that are aligned by token offsets.

A conversation is rendered in full and encoded once. The sorted byte spans of the training targets
are then intersected with the token spans by binary search. The template's markers are special
tokens that cannot be injected through message text, so no token crosses a turn boundary.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pledgecast.execution import broadcast_if_small, materialize, cache_per_worker
from pledgecast.llm.arrays import batch_by_weight, iter_rows, to_batches
from pledgecast.llm.bpe import SPLIT_PATTERN, BytePairCodec
from pledgecast.llm.documents import text
from pledgecast.llm.skew import get_shuffle_partitions
from pledgecast.operators.ranking import with_running_totals

_PART_SCHEMA = "conv_id long, part struct<span: long, cut: int>, whole boolean"
_FORMATTED_SCHEMA = (
    f"{_PART_SCHEMA}, formatted string, ids array<int>, loss_mask array<boolean>"
)
_DECODED_SCHEMA = (
    f"{_PART_SCHEMA}, turns array<struct<role: string, text: string>>, loss_text string,"
    " formatted_chars long"
)
_BYTES_PER_TURN = 32

# Rows with the same key share a span. The text prefix breaks ties without shuffling the full text.
_TURN_KEY_COLUMNS = ("conv_id", "turn", "role", "opening")
_PREFIX_CHARACTERS = 32

Turn = tuple[str, str]


@dataclass(frozen=True)
class Template:
    """Chat template rendering each turn as ``turn_start``, role, ``text_start``, text, ``turn_end``.

    Those markers and the ``reserved`` strings of other chat formats are escaped inside roles and
    texts by a backslash after their first character. Already escaped strings get an extra one,
    which makes escaping reversible and leaves all other backslashes unchanged.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")
    learned_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        controls = (*self.markers, *self.reserved)
        start_chars = {control[:1] for control in controls} | {"\\"}
        if any(
            len(c) < 2 or c[0] == "\\" or start_chars.intersection(c[1:])
            for c in controls
        ):
            raise ValueError(
                "control strings must not hold a backslash or each other's start"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        """The strings that delimit a turn."""
        return self.turn_start, self.text_start, self.turn_end

    def escape(self, content: str) -> str:
        """Escape every control string in ``content``."""
        return self._control_starts.sub(lambda match: match[0] + "\\", content)

    def unescape(self, content: str) -> str:
        """Reverse ``escape``."""
        return self._control_starts.sub(
            lambda match: match[0].removesuffix("\\"), content
        )

    def render(self, turns: Iterable[Turn]) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered conversation and the byte spans of text from ``learned_roles``."""
        segments, loss_spans, offset = [], [], 0
        for role, content in turns:
            header = self.turn_start + self.escape(role) + self.text_start
            body = self.escape(content)
            start = offset + len(header.encode())
            end = start + len(body.encode())
            if role in self.learned_roles:
                loss_spans.append((start, end))
            segments += [header, body, self.turn_end]
            offset = end + len(self.turn_end.encode())
        return "".join(segments), loss_spans

    def parse(self, rendered: str) -> list[Turn]:
        """Parse a rendered conversation back into its original turns."""
        turns = (
            turn.removesuffix(self.turn_end)
            for turn in rendered.split(self.turn_start)[1:]
        )
        return [
            tuple(map(self.unescape, turn.split(self.text_start))) for turn in turns
        ]

    @cached_property
    def _control_starts(self) -> re.Pattern:
        controls = (*self.markers, *self.reserved)
        patterns = [rf"{re.escape(c[0])}\\*(?={re.escape(c[1:])})" for c in controls]
        return re.compile("|".join(patterns))


class EncodedConversation(NamedTuple):
    """A rendered conversation with its token ids and loss mask."""

    formatted: str
    ids: np.ndarray
    loss_mask: np.ndarray


class ChatEncoder:
    """Byte-level BPE encoder for conversations, with the template's markers as special tokens."""

    def __init__(
        self, template: Template, rank_file: bytes, pattern: str = SPLIT_PATTERN
    ):
        self._template = template
        self._codec = BytePairCodec(rank_file, pattern, template.markers)

    def encode(self, turns: Iterable[Turn]) -> EncodedConversation:
        """Render and tokenise a conversation, flagging tokens that overlap a training target."""
        formatted, loss_spans = self._template.render(turns)
        ids, offsets = self._codec.encode_with_offsets(formatted)
        span_starts, span_ends = np.array(loss_spans, np.int64).reshape(-1, 2).T
        token_starts = np.searchsorted(offsets[1:], span_starts, "right")
        token_ends = np.searchsorted(offsets[:-1], span_ends, "left")
        mask = np.zeros(len(ids), bool)
        for start, end in zip(token_starts, token_ends):
            mask[start:end] = True
        return EncodedConversation(formatted, ids, mask)

    def decode(
        self, ids: np.ndarray, loss_mask: np.ndarray
    ) -> tuple[list[Turn], str, int]:
        """Decode tokens into turns, the unescaped text the loss covers, and the rendered length."""
        content, offsets = self._codec.decode_with_offsets(ids)
        boundaries = [
            0,
            *offsets[:-1][np.diff(loss_mask, prepend=False)].tolist(),
            len(content),
        ]
        segments = [content[start:end].decode() for start, end in pairwise(boundaries)]
        formatted = "".join(segments)
        loss_texts = map(self._template.unescape, segments[1::2])
        return self._template.parse(formatted), "".join(loss_texts), len(formatted)


def format_conversations(
    turns: DataFrame,
    rank_file: str | Path,
    template: Template = Template(),
    part_bytes: int = 1 << 19,
) -> DataFrame:
    """Build tokenised conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``whole``, ``formatted``, ``ids`` and ``loss_mask``. A
    conversation larger than ``part_bytes`` has ``whole`` set to false: it is split across tasks in
    spans of about that size and returned as several rows. Concatenating them in ``part`` order
    reproduces its full encoding exactly.

    Rows are ordered by turn (nulls last), then role, then text; duplicate rows become repeated
    turns. A null role or text is treated as empty, and rows with a null ``conv_id`` form one
    conversation. Empty input returns no rows, and other columns are ignored.
    """
    get_encoder = _get_worker_encoder(turns, rank_file, template)
    schema = StructType.fromDDL(_FORMATTED_SCHEMA)

    def encode_rows(rows: Iterable[tuple]) -> Iterator[tuple]:
        for (conv_id, span), span_rows in groupby(rows, itemgetter(0, 1)):
            for chunk_id, chunk in enumerate(
                batch_by_weight(span_rows, part_bytes, itemgetter(2))
            ):
                encoded = get_encoder().encode(row[3:] for row in chunk)
                yield conv_id, (span or 0, chunk_id), span is None, *encoded

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_batches(
            encode_rows(iter_rows(batches)), schema, lambda row: len(row[3])
        )

    return (
        _with_spans(turns, part_bytes)
        .repartition(get_shuffle_partitions(turns.sparkSession), "conv_id", "span")
        .sortWithinPartitions(
            "conv_id", "span", F.asc_nulls_last("turn"), "role", "text"
        )
        .select("conv_id", "span", "size", "role", "text")
        .mapInArrow(encode_batches, schema)
    )


def decode_conversations(
    formatted_df: DataFrame, rank_file: str | Path, template: Template = Template()
) -> DataFrame:
    """Decode each row of ``format_conversations``, to audit what a model would be trained on.

    Returns ``conv_id``, ``part``, ``whole``, ``turns``, ``loss_text`` and ``formatted_chars``.
    """
    get_encoder = _get_worker_encoder(formatted_df, rank_file, template)
    schema = StructType.fromDDL(_DECODED_SCHEMA)

    def decode_row(*fields: pa.Scalar) -> tuple:
        *part_fields, ids, mask = fields
        arrays = (field.values.to_numpy(zero_copy_only=False) for field in (ids, mask))
        return *(field.as_py() for field in part_fields), *get_encoder().decode(*arrays)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in map(decode_row, *batch.columns))
        return to_batches(rows, schema, itemgetter(-1))

    tokens = formatted_df.select("conv_id", "part", "whole", "ids", "loss_mask")
    return tokens.mapInArrow(decode_batches, schema)


def _with_spans(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Add each turn's ``size`` and ``span``, which is null unless the conversation is oversized."""
    size = (
        F.octet_length("role") + F.octet_length("text").cast("long") + _BYTES_PER_TURN
    )
    sized_df = turns.select(
        F.col("conv_id").cast("long"),
        "turn",
        text("role").alias("role"),
        text().alias("text"),
    ).withColumns({"size": size, "opening": F.substring("text", 1, _PREFIX_CHARACTERS)})
    oversized_df = materialize(
        sized_df.groupBy(F.col("conv_id").alias("oversized_id"))
        .agg(F.sum("size").alias("n_bytes"))
        .where(F.col("n_bytes") > part_bytes)
    )
    if oversized_df.isEmpty():
        return sized_df.withColumn("span", F.lit(None).cast("long"))
    is_oversized = F.equal_null("conv_id", "oversized_id")
    spans = _compute_spans(
        sized_df.join(broadcast_if_small(oversized_df), is_oversized, "left_semi"),
        part_bytes,
    )
    join_condition = [F.equal_null(key, f"step_{key}") for key in _TURN_KEY_COLUMNS]
    return sized_df.join(broadcast_if_small(materialize(spans)), join_condition, "left")


def _compute_spans(sized_df: DataFrame, part_bytes: int) -> DataFrame:
    """Assign each turn key a ``span`` by byte offset, so uneven turn numbers do not cause skew."""
    turn_sizes = materialize(
        sized_df.groupBy(*_TURN_KEY_COLUMNS).agg(F.sum("size").alias("size"))
    )
    order_by = [F.asc_nulls_last("turn"), "role", "opening"]
    return with_running_totals(
        turn_sizes, ["conv_id"], order_by, {"end": "size"}
    ).select(
        *[F.col(key).alias(f"step_{key}") for key in _TURN_KEY_COLUMNS],
        F.floor((F.col("end") - F.col("size")) / part_bytes).alias("span"),
    )


def _get_worker_encoder(df: DataFrame, rank_file: str | Path, template: Template):
    rank_data = Path(rank_file).read_bytes()
    return cache_per_worker(df.sparkSession, partial(ChatEncoder, template), rank_data)
