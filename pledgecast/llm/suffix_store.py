"""A persistent, LSM-style suffix index for incremental deduplication of a growing corpus.

A level is a Parquet table with one suffix array per shard. Each new batch is indexed the same way
and merge-scanned against every level, so earlier texts are never reread. It is then stored as a
level. Size-tiered compaction keeps the number of levels and the write amplification logarithmic.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgecast.execution import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    materialize,
    releasing_shuffles,
    staged,
)
from pledgecast.llm.arrays import batch_by_weight, iter_rows
from pledgecast.llm.documents import doc_id, text_bytes, text_hash
from pledgecast.llm.suffix_dedup import remove_marked_spans
from pledgecast.llm.suffix_index import (
    TieredSuffixIndex,
    SuffixSampler,
    SuffixArray,
    concatenate,
    unpack,
)
from pledgecast.llm.suffix_runs import (
    RUN_SCHEMA,
    IndexSizes,
    ShardingPlan,
    IndexSource,
    partition_into_runs,
    mark_run,
    plan_shards,
    runs_to_batches,
    run_source,
    deduplicate_entries,
    text_source,
)
from pledgecast.sources.files import read_parquet, write_parquet
from pledgecast.sources.filesystem import FileSystem
from pledgecast.sources.manifests import ManifestLog, Part

_LAYOUT_FILE = "_layout.json"
_BYTES_PER_VISIT = 1 << 23


class Level(NamedTuple):
    """A stored table of suffix arrays with its sharding plan and compressed size."""

    part: Part
    runs: DataFrame
    sharding: ShardingPlan
    n_bytes: int


class PassageIndex:
    """A persistent index of the passages in all batches added so far. Assumes a single writer.

    A batch whose suffix arrays fit in ``max_broadcast_bytes`` is broadcast, so the levels are
    scanned without a shuffle. Larger batches use a regular join on shard.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sampler: SuffixSampler = SuffixSampler(),
        sizes: IndexSizes = IndexSizes(),
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        self._spark = spark
        self._files = FileSystem(spark, folder)
        self._log = ManifestLog(spark, folder)
        self._sampler = sampler
        self._sizes = sizes
        self._max_broadcast_bytes = max_broadcast_bytes

    def add(self, documents: DataFrame) -> DataFrame:
        """Index a batch and remove substrings found under a smaller ID in this or earlier batches.

        The output schema and the handling of nulls, long texts and duplicate rows match
        ``remove_duplicate_substrings``. Earlier batches are never reprocessed, so the combined
        output equals a single run over the whole corpus if IDs increase from batch to batch. Each
        batch is committed atomically, and retrying it after an interrupted job returns the same
        rows. An empty batch returns no rows and leaves the index unchanged.
        """
        texts = documents.select(
            doc_id(), text_hash().alias("variant"), text_bytes().alias("content")
        )
        levels = self.levels()
        with releasing_shuffles(self._spark):
            deduplicated_df, sharding = self._sift(text_source(texts, self._sampler))
            with staged(deduplicated_df) as staged_df:
                runs = staged_df.where(F.col("shard") >= 0)
                marks = [materialize(staged_df.where(F.col("shard") < 0))]
                if n_bytes := _size(runs):
                    marks += [self._merge_scan(level, runs) for level in levels]
                    self._publish(levels, runs, sharding, n_bytes)
        return remove_marked_spans(texts, reduce(DataFrame.union, marks), self._sampler)

    def levels(self) -> list[Level]:
        """Return the active levels, oldest and largest first."""
        return [
            self._load(part) for part in self._log.parts_before(self._log.next_batch())
        ]

    def superseded(self) -> list[str]:
        """Return the paths of levels replaced by compaction, for the caller to delete."""
        return self._log.superseded()

    def _sift(self, source: IndexSource) -> tuple[DataFrame, ShardingPlan]:
        """Deduplicate entries and return the runs with their sharding plan.

        The fan-out is rounded up to a power of two so each batch shard overlaps few level shards.
        """
        plan = plan_shards(source, self._sampler, self._sizes)
        sharding = plan._replace(fan_out=1 << (plan.fan_out - 1).bit_length())
        return (
            deduplicate_entries(
                source, sharding, self._sampler, self._sizes, keep=True
            ),
            sharding,
        )

    def _merge_scan(self, level: Level, runs: DataFrame) -> DataFrame:
        """Scan a batch against one level and return duplicate marks. Skewed shards are salted."""
        source = run_source(runs, self._sampler)
        n_salts = F.ceil(F.sum(F.octet_length("run")) / _BYTES_PER_VISIT).alias(
            "n_visits"
        )
        scan = partial(_scan_shards, sampler=self._sampler, sizes=self._sizes)
        with staged(
            partition_into_runs(source, level.sharding, self._sampler, self._sizes)
        ) as sharded_df:
            probe_df = (
                sharded_df.join(
                    broadcast_if_small(sharded_df.groupBy("shard").agg(n_salts)),
                    "shard",
                )
                .groupBy("shard", F.pmod(F.xxhash64("run"), "n_visits"))
                .agg(F.collect_list("run").alias("visitors"))
                .select("shard", "visitors")
            )
            if _size(sharded_df) <= self._max_broadcast_bytes:
                probe_df = F.broadcast(probe_df)
            return materialize(
                level.runs.join(probe_df, "shard").mapInArrow(scan, RUN_SCHEMA)
            )

    def _publish(
        self, levels: list[Level], runs: DataFrame, sharding: ShardingPlan, n_bytes: int
    ) -> None:
        """Commit a batch, compacting it with the newest levels of the same or a lower size tier."""
        retained, to_compact = list(levels), []
        while retained and retained[-1].n_bytes.bit_length() <= n_bytes.bit_length():
            n_bytes += retained[-1].n_bytes
            to_compact.append(retained.pop().runs)
        if to_compact:
            merged_source = run_source(
                reduce(DataFrame.union, to_compact, runs), self._sampler
            )
            runs, sharding = self._sift(merged_source)

        def write_level(path: str) -> None:
            written_df = write_parquet(runs.where(F.col("shard") >= 0), path)
            layout = {
                "sampler": asdict(self._sampler),
                "sharding": sharding._asdict(),
                "n_bytes": _size(written_df),
            }
            self._files.write_text(f"{path}/{_LAYOUT_FILE}", json.dumps(layout))

        self._log.commit(
            self._log.next_batch(), [level.part for level in retained], write_level
        )

    def _load(self, part: Part) -> Level:
        path = self._log.path_of(part.name)
        layout = json.loads(self._files.read_text(f"{path}/{_LAYOUT_FILE}"))
        if (stored_sampler := SuffixSampler(**layout["sampler"])) != self._sampler:
            raise ValueError(
                f"the index was built with {stored_sampler}, not {self._sampler}"
            )
        runs = read_parquet(self._spark, path, RUN_SCHEMA)
        return Level(part, runs, ShardingPlan(**layout["sharding"]), layout["n_bytes"])


def _size(runs: DataFrame) -> int:
    return runs.agg(F.sum(F.octet_length("run"))).first()[0] or 0


def _scan_shards(
    batches: Iterator[pa.RecordBatch], sampler: SuffixSampler, sizes: IndexSizes
) -> Iterator[pa.RecordBatch]:
    for _, stored_run, probe_runs in iter_rows(batches):
        index = TieredSuffixIndex(
            sampler, [SuffixArray(sampler, unpack(stored_run, sampler.entry))]
        )
        probe_batches = batch_by_weight(
            (unpack(run, sampler.entry) for run in probe_runs), sizes.batch_entries
        )
        marks = (
            index.scan(SuffixArray(sampler, concatenate(batch)))
            for batch in probe_batches
        )
        yield from runs_to_batches(map(mark_run, filter(len, marks)))
