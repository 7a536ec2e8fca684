"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Fingerprints within Hamming distance k differ in at most k blocks, so joining on every combination
of all but k blocks finds every similar pair (Manku, Jain and Das Sarma, 2007). Fingerprints are
deduplicated first. Oversized buckets are split in the same way on the bits that vary among their
members, which bounds bucket size without losing edges. Each bucket is self-joined within a task,
which emits a spanning set of verified edges rather than all pairs.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pledgecast.execution import broadcast_if_small, materialize
from pledgecast.llm.arrays import batch_by_weight, run_starts, rebatch_by_group
from pledgecast.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    contract_to_stars,
)
from pledgecast.llm.documents import (
    doc_id,
    filter_kept_documents,
    make_text_udf,
    text_bytes,
    text_hash,
)
from pledgecast.llm.skew import salted_left_join

BITS = 64
HASH_SEED = 42
_SHINGLES_PER_BATCH = 65_535
_PAIRS_PER_CONTRACTION = 500_000
_BUCKET_KEYS = ["mask", "bits"]


def fingerprint(content: bytes, shingle_words: int = 3) -> int:
    """Return the SimHash of a text as a signed 64-bit integer, or zero if it has no words.

    Words are split on ASCII whitespace and A-Z is lower-cased. A text shorter than a shingle is
    treated as one shingle. A bit is set if it is set in more than half of the shingle hashes.
    """
    words = content.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, offset, None) for offset in range(width)])
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    counts = np.zeros(BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * counts > len(words) - width + 1).view("<i8")[0])


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    key_blocks: int = 3,
    max_bucket: int = 2048,
) -> DataFrame:
    """Group documents connected by fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, ``fingerprint``, ``component_id`` (the smallest id
    in its group), ``kept`` and ``text_hash``. Null, empty and blank texts have fingerprint zero
    and are matched normally; long texts are not truncated. Duplicate rows get the same result, and
    ties on the smallest id go to the smaller text hash. A row with a null id is kept only if all
    ids in its group are null. Empty input returns no rows, and other columns are ignored. See
    ``link_similar_fingerprints`` for ``key_blocks`` and ``max_bucket``.
    """
    simhash_udf = make_text_udf(
        partial(fingerprint, shingle_words=shingle_words), "long"
    )
    hashed_df = materialize(
        documents.select(
            doc_id(), text_hash(), simhash_udf(text_bytes()).alias("fingerprint")
        )
    )
    fingerprints = materialize(hashed_df.select("fingerprint").distinct())
    # Materialize, since two Python operators in one task would double each executor's workers.
    edges = materialize(
        link_similar_fingerprints(fingerprints, max_distance, key_blocks, max_bucket)
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    clustered_df = materialize(
        salted_left_join(
            hashed_df, roots, ["fingerprint"], spread_by=["doc_id"]
        ).withColumn("root", F.coalesce("root", "fingerprint"))
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    representatives = clustered_df.groupBy("root").agg(F.min(sort_key).alias("first"))
    return salted_left_join(
        clustered_df, representatives, ["root"], spread_by=["doc_id"]
    ).select(
        "doc_id",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (sort_key == F.col("first")).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one input row, with all its columns, per group from ``find_near_duplicates``."""
    return filter_kept_documents(
        documents, find_near_duplicates(documents, shingle_words, max_distance)
    )


def link_similar_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 3,
    key_blocks: int = 3,
    max_bucket: int = 2048,
) -> DataFrame:
    """Return edges that form the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be distinct and materialized. Each one is split into
    ``max_distance + key_blocks`` blocks, and every combination of ``key_blocks`` blocks forms a
    join key: 20 keys of about 32 bits by default. Buckets with more than ``max_bucket``
    fingerprints are split further. Neither ``key_blocks`` nor ``max_bucket`` affects connectivity.
    """
    if key_blocks < 1 or not 0 <= max_distance <= BITS - key_blocks:
        raise ValueError(
            "there must be a key block, and at least one bit for every block"
        )
    if max_bucket < 2**max_distance:
        raise ValueError("max_bucket must be at least 2 ** max_distance")
    masks = F.array(
        *[F.lit(mask).cast("long") for mask in _key_masks(max_distance, key_blocks)]
    )
    pending = _assign_buckets(fingerprints, masks)
    bounded = []
    while not (
        oversized := materialize(
            _find_oversized_buckets(pending, max_distance, max_bucket)
        )
    ).isEmpty():
        oversized = broadcast_if_small(oversized)
        bounded.append(pending.join(oversized, _BUCKET_KEYS, "left_anti"))
        sub_buckets = _assign_buckets(
            pending.join(oversized, _BUCKET_KEYS), F.col("finer_masks")
        )
        pending = materialize(sub_buckets.distinct())
    return (
        reduce(DataFrame.unionByName, bounded, pending)
        .repartition(*_BUCKET_KEYS)
        .sortWithinPartitions(*_BUCKET_KEYS)
        .mapInArrow(partial(_verify_buckets, max_distance=max_distance), EDGE_SCHEMA)
    )


def _key_masks(max_distance: int, key_blocks: int) -> list[int]:
    n_blocks = max_distance + key_blocks
    blocks = [
        sum(1 << bit for bit in range(start, BITS, n_blocks))
        for start in range(n_blocks)
    ]
    masks = [sum(combination) for combination in combinations(blocks, key_blocks)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_buckets(fingerprints: DataFrame, masks: Column) -> DataFrame:
    masked_bits = F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bits")
    exploded_df = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    return exploded_df.select("mask", masked_bits, "fingerprint")


def _find_oversized_buckets(
    bucketed_df: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Return oversized buckets with finer masks that each add one block of the varying bits."""
    n_blocks = max_distance + 1
    single_bits = F.array(
        *[F.shiftleft(F.lit(1).cast("long"), bit) for bit in range(BITS)]
    )
    varying_bits = F.filter(
        single_bits, lambda bit: bit.bitwiseAND(F.col("varying")) != 0
    )

    def refine_mask(block: int) -> Column:
        key_bits = F.filter(varying_bits, lambda _, index: index % n_blocks == block)
        return F.aggregate(
            key_bits, F.bitwise_not("varying"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return (
        bucketed_df.groupBy(*_BUCKET_KEYS)
        .agg(
            F.count("*").alias("size"),
            F.bit_or("fingerprint")
            .bitwiseXOR(F.bit_and("fingerprint"))
            .alias("varying"),
        )
        .where(F.col("size") > max_bucket)
        .select(
            *_BUCKET_KEYS,
            F.array(*map(refine_mask, range(n_blocks))).alias("finer_masks"),
        )
    )


def _verify_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    tables = rebatch_by_group(batches, _BUCKET_KEYS)
    matches = (
        pairs for table in tables for pairs in _find_close_pairs(table, max_distance)
    )
    for chunk in batch_by_weight(filter(len, matches), _PAIRS_PER_CONTRACTION):
        yield pa.record_batch(
            list(contract_to_stars(*np.concatenate(chunk).T)), ["node", "root"]
        )


def _find_close_pairs(buckets: pa.Table, max_distance: int) -> Iterator[np.ndarray]:
    """Yield similar pairs by comparing fingerprints 1, 2, ... rows apart within each bucket."""
    hashes = buckets["fingerprint"].to_numpy()
    is_boundary = np.append(
        run_starts(*[buckets[key].to_numpy() for key in _BUCKET_KEYS]), True
    )
    indices, offset = np.arange(len(hashes)), 1
    while len(indices := indices[~is_boundary[indices + offset]]):
        distances = np.bitwise_count(
            (hashes[indices] ^ hashes[indices + offset]).view(np.uint64)
        )
        match_indices = indices[distances <= max_distance]
        yield np.column_stack([hashes[match_indices], hashes[match_indices + offset]])
        offset += 1
