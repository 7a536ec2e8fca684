"""Distributed window deduplication by shuffling suffix arrays to shards as sorted runs.

Each task splits its input into batches, builds a sparse suffix array for each, merge-scans it
against the task's existing levels and adds it to the index. The remaining entries are partitioned
by anchor into sorted, compressed runs, which co-locates equal windows, and each shard deduplicates
its runs with its own tiered index. Map-side deduplication runs before the shuffle, so even a
passage shared by a third of the corpus does not become a hot key. Bytes are compared exactly;
hashes are only used for partitioning.
"""

import math
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgecast.execution import staged
from pledgecast.llm.arrays import (
    batch_by_weight,
    assign_partitions,
    iter_rows,
    run_starts,
    window_hashes,
)
from pledgecast.llm.skew import get_shuffle_partitions
from pledgecast.llm.suffix_index import (
    TieredSuffixIndex,
    TextPassage,
    SuffixSampler,
    concatenate,
    pack,
    unpack,
)

# A run holds a shard's packed entries or, if the shard ID is negative, duplicate marks for output.
RUN_SCHEMA = "shard long, run binary"

_PASSAGE_BYTES = 1 << 16
_OUTPUT_BYTES = 1 << 22
_ENTRIES_PER_PROBE = 256
_MAX_TASKS = 200_000
_MAX_HOT_ANCHORS = 1_000_000

Run = tuple[int, bytes]


@dataclass(frozen=True)
class IndexSizes:
    """Batch and shard sizing. These settings do not affect the result.

    An entry takes about 120 bytes. A task writes to at most ``fan_out`` shards so that runs stay
    long enough to compress; a corpus that needs more shards is shuffled in several hops.
    """

    batch_entries: int = 50_000
    shard_entries: int = 350_000
    fan_out: int = 512


class IndexSource(NamedTuple):
    """Rows to index, their sort order within a partition, and a function from rows to entries."""

    rows: DataFrame
    order: list[Column | str]
    entries_of: Callable[[Iterable[pa.RecordBatch]], Iterator[np.ndarray]]


class ShardingPlan(NamedTuple):
    """The shuffle fan-out and hop count, and the hot anchors that would cause skew."""

    fan_out: int
    n_hops: int
    hot_anchors: list[int]

    @property
    def n_shards(self) -> int:
        """The number of shards after the last hop."""
        return self.fan_out**self.n_hops


def text_source(texts: DataFrame, sampler: SuffixSampler) -> IndexSource:
    """Build a source from rows of ``doc_id``, ``variant`` and ``content``, dropping null IDs."""
    valid_df = texts.where(F.isnotnull("doc_id"))
    return IndexSource(
        valid_df, ["doc_id", "variant"], partial(_text_entries, sampler=sampler)
    )


def run_source(runs: DataFrame, sampler: SuffixSampler) -> IndexSource:
    """Build a source from runs of previously indexed entries."""
    return IndexSource(
        runs, ["shard", F.xxhash64("run")], partial(_run_entries, sampler=sampler)
    )


def plan_shards(
    source: IndexSource, sampler: SuffixSampler, sizes: IndexSizes
) -> ShardingPlan:
    """Plan the sharding by sampling entries to estimate their count and detect hot anchors."""
    extract_entries = source.entries_of

    def sample_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(0)
        for chunks in batch_by_weight(extract_entries(batches), sizes.batch_entries):
            entries = concatenate(chunks)
            sampled = entries[rng.random(len(entries)) < 1 / _ENTRIES_PER_PROBE]
            yield pa.record_batch(
                {"anchor": sampler.anchor_hashes(sampled).view(np.int64)}
            )

    with staged(source.rows.mapInArrow(sample_anchors, "anchor long")) as sample:
        is_hot = F.col("count") * _ENTRIES_PER_PROBE > sizes.shard_entries / 8
        hot_df = sample.groupBy("anchor").count().where(is_hot)
        hot_anchors = (
            hot_df.orderBy(F.desc("count")).limit(_MAX_HOT_ANCHORS).toArrow()["anchor"]
        )
        min_shards = math.ceil(
            sample.count() * _ENTRIES_PER_PROBE / sizes.shard_entries
        )
    n_shards = max(2, get_shuffle_partitions(source.rows.sparkSession), min_shards)
    n_hops = math.ceil(math.log(n_shards, sizes.fan_out))
    return ShardingPlan(
        math.ceil(n_shards ** (1 / n_hops)), n_hops, hot_anchors.to_pylist()
    )


def deduplicate_entries(
    source: IndexSource,
    sharding: ShardingPlan,
    sampler: SuffixSampler,
    sizes: IndexSizes,
    keep: bool = False,
) -> DataFrame:
    """Deduplicate over all hops, returning mark runs and, if ``keep``, each shard's suffix array.

    Every hop sorts its input, so a retried task produces identical runs.
    """
    fan_out = sharding.fan_out
    n_tasks = min(sharding.n_shards, _MAX_TASKS)
    deduplicator = _build_sifter(source, sharding, sampler, sizes)
    run_hash = F.xxhash64("run")
    sorted_df = source.rows.sortWithinPartitions(*source.order)
    runs = sorted_df.mapInArrow(
        partial(deduplicator.sift_source, n_shards=fan_out), RUN_SCHEMA
    )
    for hop in range(1, sharding.n_hops + 1):
        is_last = hop == sharding.n_hops
        n_salts = 1 if is_last else math.ceil(n_tasks / fan_out**hop)
        n_shards = None if is_last else fan_out ** (hop + 1)
        salted_key = F.col("shard") * n_salts + F.pmod(run_hash, F.lit(n_salts))
        runs = (
            runs.repartitionById(
                n_tasks, F.pmod(salted_key, F.lit(n_tasks)).cast("int")
            )
            .sortWithinPartitions("shard", run_hash)
            .mapInArrow(
                partial(deduplicator.sift_runs, n_shards=n_shards, keep=keep),
                RUN_SCHEMA,
            )
        )
    return runs


def partition_into_runs(
    source: IndexSource,
    sharding: ShardingPlan,
    sampler: SuffixSampler,
    sizes: IndexSizes,
) -> DataFrame:
    """Split entries into runs for the planned shards, without deduplicating or shuffling."""
    deduplicator = _build_sifter(source, sharding, sampler, sizes)
    partition_fn = partial(deduplicator.deal_source, n_shards=sharding.n_shards)
    return source.rows.mapInArrow(partition_fn, RUN_SCHEMA)


def mark_run(marks: np.ndarray) -> Run:
    """Pack marks into a run whose negative, hash-based shard ID spreads such runs across tasks."""
    packed = pack(marks[np.lexsort((marks["start"], marks["doc_id"]))])
    return ~zlib.crc32(packed), packed


def runs_to_batches(runs: Iterable[Run]) -> Iterator[pa.RecordBatch]:
    """Group runs into Arrow record batches of a few megabytes each."""
    for batch in batch_by_weight(runs, _OUTPUT_BYTES, lambda run: len(run[1])):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*batch)], ["shard", "run"]
        )


def _text_entries(
    batches: Iterable[pa.RecordBatch], sampler: SuffixSampler
) -> Iterator[np.ndarray]:
    """Build entries for all texts, chunking long ones with an overlap of ``window_bytes - 1``."""
    overlap = sampler.window_bytes - 1
    passages = (
        TextPassage(
            doc_id, variant, start, content[start : start + _PASSAGE_BYTES + overlap]
        )
        for doc_id, variant, content in iter_rows(batches)
        for start in range(0, len(content) - overlap, _PASSAGE_BYTES)
    )
    return map(
        sampler.entries,
        batch_by_weight(passages, _PASSAGE_BYTES, lambda passage: len(passage.content)),
    )


def _run_entries(
    batches: Iterable[pa.RecordBatch], sampler: SuffixSampler
) -> Iterator[np.ndarray]:
    return (unpack(run, sampler.entry) for _, run in iter_rows(batches))


def _build_sifter(
    source: IndexSource,
    sharding: ShardingPlan,
    sampler: SuffixSampler,
    sizes: IndexSizes,
) -> "_Sifter":
    hot_anchors = np.array(sharding.hot_anchors, np.int64).view(np.uint64)
    broadcast_anchors = source.rows.sparkSession.sparkContext.broadcast(hot_anchors)
    return _Sifter(source.entries_of, sampler, sizes, broadcast_anchors)


@dataclass(frozen=True)
class _Sifter:
    """Runs one hop: deduplicates a task's entries and partitions the rest into ``n_shards``."""

    entries_of: Callable[[Iterable[pa.RecordBatch]], Iterator[np.ndarray]]
    sampler: SuffixSampler
    sizes: IndexSizes
    hot_anchors: Broadcast

    def sift_source(self, batches, n_shards: int) -> Iterator[pa.RecordBatch]:
        return runs_to_batches(self._pass_on(self.entries_of(batches), n_shards))

    def deal_source(self, batches, n_shards: int) -> Iterator[pa.RecordBatch]:
        for chunks in batch_by_weight(
            self.entries_of(batches), self.sizes.batch_entries
        ):
            yield from runs_to_batches(self._deal(concatenate(chunks), n_shards))

    def sift_runs(
        self, batches, n_shards: int | None, keep: bool
    ) -> Iterator[pa.RecordBatch]:
        for shard, runs in groupby(iter_rows(batches), itemgetter(0)):
            entries = (unpack(run, self.sampler.entry) for _, run in runs)
            if shard < 0:
                yield from runs_to_batches(runs)
            elif n_shards:
                yield from runs_to_batches(self._pass_on(entries, n_shards))
            else:
                yield from runs_to_batches(self._finish(entries, shard, keep))

    def _pass_on(self, entries: Iterable[np.ndarray], n_shards: int) -> Iterator[Run]:
        index = TieredSuffixIndex(self.sampler)
        for batch in batch_by_weight(entries, self.sizes.batch_entries):
            if len(marks := index.add(concatenate(batch))):
                yield mark_run(marks)
            if len(index) >= self.sizes.shard_entries:
                yield from self._deal(index.drain(), n_shards)
        if len(index):
            yield from self._deal(index.drain(), n_shards)

    def _finish(
        self, entries: Iterable[np.ndarray], shard: int, keep: bool
    ) -> Iterator[Run]:
        index = TieredSuffixIndex(self.sampler)
        for batch in batch_by_weight(entries, self.sizes.batch_entries):
            if len(marks := index.add(concatenate(batch))):
                yield mark_run(marks)
        if keep:
            yield shard, pack(index.drain())

    def _deal(self, entries: np.ndarray, n_shards: int) -> Iterator[Run]:
        """Partition entries by anchor hash, or by window hash for hot anchors to avoid skew."""
        hashes = self.sampler.anchor_hashes(entries)
        if (is_hot := np.isin(hashes, self.hot_anchors.value)).any():
            rows, bits, windows = self.sampler.windows(entries[is_hot])
            exploded = entries[is_hot].take(rows)
            exploded["windows"] = 1 << bits
            entries = concatenate([entries[~is_hot], exploded])
            hashes = np.append(
                hashes[~is_hot], window_hashes(windows, self.sampler.window_bytes)
            )
        shards = assign_partitions(hashes, n_shards)
        order = np.argsort(shards, kind="stable")
        for rows in np.split(order, np.flatnonzero(run_starts(shards[order])))[1:]:
            yield int(shards[rows[0]]), pack(entries.take(rows))
