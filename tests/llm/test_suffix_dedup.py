"""Tests for substring deduplication against a brute-force reference implementation."""

import hashlib
import random
import re

import numpy as np
import pytest

from pledgecast.llm import queries, suffix_runs, suffix_store
from pledgecast.llm.suffix_dedup import remove_duplicate_substrings
from pledgecast.llm.suffix_index import (
    TieredSuffixIndex,
    TextPassage,
    SuffixSampler,
    pack,
    unpack,
)
from pledgecast.llm.suffix_runs import (
    IndexSizes,
    plan_shards,
    deduplicate_entries,
    text_source,
)
from pledgecast.llm.suffix_store import PassageIndex
from tests.llm.support import EDGE_CASE_ROWS, make_documents, generate_text, query_rows
from tests.support import assert_same_rows, rows, table


def reference_suffix_dedup(records: list[tuple], window_bytes: int = 50) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in records]
    min_id_by_window = {}
    for doc_id, content in sorted(row for row in texts if row[0] is not None):
        for start in range(len(content) - window_bytes + 1):
            min_id_by_window.setdefault(content[start : start + window_bytes], doc_id)
    results = []
    for doc_id, content in texts:
        removal_mask = bytearray(len(content))
        for start in range(0 if doc_id is None else len(content) - window_bytes + 1):
            if min_id_by_window[content[start : start + window_bytes]] < doc_id:
                removal_mask[start : start + window_bytes] = b"x" * window_bytes
        deduped = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        results.append((doc_id, len(content), spans, deduped))
    return results


def generate_overlapping_documents(n_documents: int) -> list[tuple]:
    """Generate documents with shared, overlapping and repeated substrings, in random ID order."""
    rng = random.Random(5)
    source = generate_text("source", 300)

    def generate_fragment() -> str:
        start = rng.randrange(len(source))
        n = rng.randrange(30, 130)
        candidates = [
            source[start : start + n],
            generate_text(rng.random(), 9),
            "ab" * n,
            "\0" * n,
        ]
        return rng.choice([*candidates, " a phrase that very many of them use "])

    ids = rng.sample(range(-1000, 1000), n_documents)
    return [
        (doc_id, "".join(generate_fragment() for _ in range(6)) * rng.choice([1, 1, 2]))
        for doc_id in ids
    ]


def test_repeated_passages_query_matches_reference(spark, data_dir):
    records = query_rows(data_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id")
    assert rows(queries.repeated_passages(spark, data_dir)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped in reference_suffix_dedup(records)
    ]


@pytest.mark.parametrize(
    ("sampler", "sizes"),
    [
        (SuffixSampler(), IndexSizes()),
        (SuffixSampler(), IndexSizes(batch_entries=60, shard_entries=900, fan_out=4)),
        (SuffixSampler(window_bytes=20, anchor_bytes=8), IndexSizes()),
    ],
    ids=["one hop", "several hops and hot anchors", "short windows"],
)
def test_dedup_is_independent_of_partitioning(spark, monkeypatch, sampler, sizes):
    monkeypatch.setattr(suffix_runs, "_PASSAGE_BYTES", 300)
    records = generate_overlapping_documents(150)
    result_df = remove_duplicate_substrings(
        make_documents(spark, records).repartition(5), sampler, sizes
    )
    assert_same_rows(
        result_df.collect(), reference_suffix_dedup(records, sampler.window_bytes)
    )


def test_dedup_handles_edge_cases_and_minimum_length_matches(spark):
    window_text = "".join(map(chr, range(65, 115)))
    long_text = EDGE_CASE_ROWS[-1][1]
    records = [
        *EDGE_CASE_ROWS,
        (10, window_text),
        (11, f"<{window_text[:49]}|{window_text[1:]}>"),
        (12, f"é{window_text}{window_text}"),
        (12, f"another text with {window_text}"),
        (13, long_text[60_000:140_000]),
        (14, "=" * 150_000),
        (15, "=" * 70_000),
    ]
    assert_same_rows(
        remove_duplicate_substrings(make_documents(spark, records)).collect(),
        reference_suffix_dedup(records),
    )


def test_task_output_is_independent_of_row_order(spark):
    records = [
        (doc_id, 0, text.encode())
        for doc_id, text in generate_overlapping_documents(400)
    ]

    def collect_runs(input_rows: list[tuple]) -> list[tuple]:
        texts_df = table(
            spark, "doc_id long, variant long, content binary", input_rows
        ).coalesce(1)
        sampler = SuffixSampler()
        sizes = IndexSizes(batch_entries=60)
        source = text_source(texts_df, sampler)
        return rows(
            deduplicate_entries(
                source, plan_shards(source, sampler, sizes), sampler, sizes
            )
        )

    assert collect_runs(records) == collect_runs(records[::-1]) != []


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_documents(spark, [])).collect() == []


def test_tiered_index_merges_equal_rank_levels_and_deduplicates_windows():
    sampler, seen = SuffixSampler(), set()
    index = TieredSuffixIndex(sampler)
    for n_batches in range(1, 14):
        content = (generate_text(n_batches) + generate_text("shared")).encode()
        index.add(sampler.entries([TextPassage(-n_batches, 0, 0, content)]))
        seen |= {content[start : start + 50] for start in range(len(content) - 49)}
        assert sum(2**level.rank for level in index.levels) == n_batches
        assert len(index.levels) == n_batches.bit_count()
    entries = index.drain()
    suffixes = sampler.prefixes(entries, 50)
    assert (suffixes[:-1] <= suffixes[1:]).all()
    assert sorted(map(bytes, sampler.windows(entries)[2])) == sorted(seen)
    np.testing.assert_array_equal(unpack(pack(entries), sampler.entry), entries)


@pytest.mark.parametrize(
    "options",
    [{}, {"sizes": IndexSizes(60, 900, fan_out=2), "max_broadcast_bytes": 0}],
    ids=["broadcast", "joined, with several hops and hot anchors"],
)
def test_incremental_dedup_matches_full_run(spark, tmp_path, monkeypatch, options):
    monkeypatch.setattr(suffix_store, "_BYTES_PER_VISIT", 2000)
    records = sorted(generate_overlapping_documents(150))
    results, n_levels = [], []
    for batch in (records[:90], records[90:94], records[94:106], records[106:]):
        index = PassageIndex(spark, str(tmp_path), **options)
        results += index.add(make_documents(spark, batch)).collect()
        n_levels.append(len(index.levels()))
    assert_same_rows(results, reference_suffix_dedup(records))
    assert n_levels[:3] == [1, 2, 2]
    assert len(index.superseded()) == 1


def test_add_is_idempotent_and_empty_batch_is_noop(spark, tmp_path):
    index = PassageIndex(spark, str(tmp_path))
    for _ in range(2):
        assert_same_rows(
            index.add(make_documents(spark, EDGE_CASE_ROWS)).collect(),
            reference_suffix_dedup(EDGE_CASE_ROWS),
        )
    (initial_level,) = index.levels()
    assert index.add(make_documents(spark, [])).collect() == []
    assert [level.part for level in index.levels()] == [initial_level.part]
    with pytest.raises(ValueError, match="built with"):
        PassageIndex(spark, str(tmp_path), SuffixSampler(window_bytes=40)).add(
            make_documents(spark, [])
        )


def test_late_document_is_not_deduplicated_against_larger_ids(spark, tmp_path):
    index = PassageIndex(spark, str(tmp_path))
    text = generate_text("late")
    deduped = [
        index.add(make_documents(spark, [(doc_id, text)])).first().kept
        for doc_id in (9, 1, 5)
    ]
    assert deduped == [text.encode(), text.encode(), b""]


def test_sampler_rejects_incompatible_anchor_and_window_sizes():
    with pytest.raises(ValueError, match="anchor"):
        SuffixSampler(window_bytes=100, anchor_bytes=16)
