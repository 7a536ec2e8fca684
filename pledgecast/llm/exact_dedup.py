"""Exact deduplication using content-defined chunking.

Texts are split at content-defined boundaries, and each chunk is identified by a short digest.
Chunks whose id occurs more than once are shuffled to check for hash collisions. Everywhere else a
document is represented by its recipe, the ordered list of its chunk ids, which is under 1% of its
size. Aggregations and joins therefore shuffle recipes, never full texts.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgecast.execution import materialize
from pledgecast.llm.arrays import window_hashes
from pledgecast.llm.bloom import might_contain
from pledgecast.llm.documents import (
    doc_id,
    filter_kept_documents,
    make_text_udf,
    text_bytes,
    text_hash,
)
from pledgecast.llm.skew import salted_left_join

_WINDOW_BYTES = 16
_DIGEST_BYTES = 32


@dataclass(frozen=True)
class Chunker:
    """A content-defined chunker with configurable chunk sizes and chunk id length.

    After ``min_bytes``, each byte is a chunk boundary with probability ``1 / spacing``, based on
    the hash of the preceding 16 bytes. Chunks are capped at ``max_bytes``.
    """

    min_bytes: int = 1024
    spacing: int = 1024
    max_bytes: int = 6144
    id_bytes: int = 12

    def __post_init__(self):
        if not _WINDOW_BYTES <= self.min_bytes <= self.max_bytes:
            raise ValueError(
                f"chunk sizes must satisfy {_WINDOW_BYTES} <= min_bytes <= max_bytes"
            )
        if self.spacing < 1 or self.id_bytes < 1:
            raise ValueError("spacing and id_bytes must be positive")

    def chunks(self, content: bytes) -> Iterator[bytes]:
        """Yield the chunks of a text in order. An empty text yields no chunks."""
        data = np.frombuffer(content, np.uint8)
        threshold = np.uint64((2**64 - 1) // self.spacing)
        start = 0
        while start < len(content):
            min_end = start + self.min_bytes
            max_end = start + self.max_bytes
            hashes = window_hashes(
                data[min_end - _WINDOW_BYTES : max_end], _WINDOW_BYTES
            )
            boundaries = np.flatnonzero(hashes <= threshold)
            end = min_end + int(boundaries[0]) if len(boundaries) else max_end
            yield content[start:end]
            start = end

    def identify(self, chunk: bytes) -> bytes:
        """Return the chunk id: its SHA-256 digest truncated to ``id_bytes``."""
        return hashlib.sha256(chunk).digest()[: self.id_bytes]


def build_chunk_store(documents: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return each distinct ``chunk`` and its ``chunk_id``. Tasks deduplicate before the shuffle."""
    chunk_udf = make_text_udf(
        lambda content: [
            (chunker.identify(chunk), chunk) for chunk in chunker.chunks(content)
        ],
        "array<struct<chunk_id: binary, chunk: binary>>",
    )
    chunks = documents.select(F.inline_outer(chunk_udf(text_bytes())))
    return chunks.where(F.col("chunk_id").isNotNull()).distinct()


def resolve_chunk_id_collisions(
    documents: DataFrame,
    chunker: Chunker = Chunker(),
    precomputed_recipes: DataFrame | None = None,
) -> Chunker:
    """Return ``chunker`` with its id length increased until no two distinct chunks collide.

    An id that occurs once cannot collide, so only chunks with repeated ids need to be compared.
    Pass the output of ``build_chunk_recipes`` for the same documents and chunker as
    ``precomputed_recipes`` to save a scan.
    """
    recipes = (
        build_chunk_recipes(documents, chunker)
        if precomputed_recipes is None
        else precomputed_recipes
    )
    id_counts = (
        recipes.select(F.explode("recipe").alias("chunk_id"))
        .groupBy("chunk_id")
        .count()
    )
    duplicate_ids = materialize(id_counts.where(F.col("count") > 1).select("chunk_id"))
    # The short id is a prefix of every longer one, so one Bloom filter works for all id lengths.
    maybe_duplicate = might_contain(
        F.substring("chunk_id", 1, chunker.id_bytes), duplicate_ids
    )
    while True:
        chunks_per_id = (
            build_chunk_store(documents, chunker)
            .where(maybe_duplicate)
            .groupBy("chunk_id")
            .count()
        )
        if chunks_per_id.where(F.col("count") > 1).isEmpty():
            return chunker
        if chunker.id_bytes >= _DIGEST_BYTES:
            raise RuntimeError("two different chunks have the same SHA-256 digest")
        chunker = replace(chunker, id_bytes=2 * chunker.id_bytes)


def build_chunk_recipes(
    documents: DataFrame, chunker: Chunker = Chunker(), carry: Sequence[Column] = ()
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and ``recipe``, its ordered list of chunk ids.

    The passthrough columns in ``carry`` are appended.
    """
    recipe_udf = make_text_udf(
        lambda content: [chunker.identify(chunk) for chunk in chunker.chunks(content)],
        "array<binary>",
    )
    return documents.select(
        doc_id(), text_hash(), recipe_udf(text_bytes()).alias("recipe"), *carry
    )


def find_exact_duplicates(
    documents: DataFrame, chunker: Chunker = Chunker(), carry: Sequence[Column] = ()
) -> DataFrame:
    """Group documents with byte-identical text and mark the largest id in each group as kept.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``n_chunks``
    and ``text_hash``. Null and empty texts form one group, and texts of any length are compared in
    full. Duplicate rows are each counted and get the same result. A row with a null id is kept only
    if every id in its group is null. Empty input returns no rows, and other columns are ignored.
    Columns in ``carry`` are passed through and should be small, with non-conflicting names.
    """
    recipes = materialize(build_chunk_recipes(documents, chunker, carry))
    verified_chunker = resolve_chunk_id_collisions(documents, chunker, recipes)
    if verified_chunker != chunker:
        recipes = materialize(build_chunk_recipes(documents, verified_chunker, carry))
    duplicate_groups = (
        recipes.groupBy("recipe")
        .agg(F.max("doc_id").alias("largest_id"), F.count("*").alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )
    keep_id = F.coalesce("largest_id", "doc_id")
    return salted_left_join(
        recipes, duplicate_groups, ["recipe"], spread_by=["doc_id"]
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("n_rows", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.size("recipe").alias("n_chunks"),
        *recipes.drop("doc_id", "recipe").columns,
    )


def drop_exact_duplicates(
    documents: DataFrame, chunker: Chunker = Chunker()
) -> DataFrame:
    """Return one full input row per distinct text, as selected by ``find_exact_duplicates``."""
    return filter_kept_documents(documents, find_exact_duplicates(documents, chunker))
