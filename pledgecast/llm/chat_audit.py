"""Compute digests of formatted conversations to reconcile them with their source."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pledgecast.llm.arrays import iter_rows, to_batches

_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
    " formatted_chars long"
)


def digest_conversations(df: DataFrame) -> DataFrame:
    """Return counts and SHA-256 digests for each conversation from ``chat.decode_conversations``.

    A turn is hashed as its role, a line feed, its text and a line feed. Unsplit conversations are
    hashed before the shuffle. SHA-256 cannot be parallelised, so the parts of an oversized
    conversation are streamed through a single task in order, one at a time.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    texts = F.array_join(lines, ""), F.col("loss_text")
    payload = F.array(
        *[F.when(F.col("whole"), F.sha2(text, 256)).otherwise(text) for text in texts]
    )
    counts = F.array(F.size("turns"), F.length("loss_text"), "formatted_chars")
    schema = StructType.fromDDL(_DIGEST_SCHEMA)

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(iter_rows(batches), itemgetter(0, 1))
        return to_batches(
            (_digest_parts(*key, parts) for key, parts in conversations), schema, len
        )

    return (
        df.select(
            "conv_id", "whole", "part", counts.alias("counts"), payload.alias("texts")
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(digest_batches, schema)
    )


def _digest_parts(conv_id: int | None, is_whole: bool, parts: Iterable[tuple]) -> tuple:
    totals, hashers = [0, 0, 0], [hashlib.sha256(), hashlib.sha256()]
    for *_, counts, texts in parts:
        totals = [total + count for total, count in zip(totals, counts)]
        for hasher, text in zip(hashers, texts):
            hasher.update(text.encode())
    turns_digest, loss_digest = (
        texts if is_whole else [hasher.hexdigest() for hasher in hashers]
    )
    n_turns, loss_chars, formatted_chars = totals
    return conv_id, n_turns, turns_digest, loss_chars, loss_digest, formatted_chars
