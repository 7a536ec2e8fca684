"""Tests for chunk-based exact deduplication against grouping by full text."""

import hashlib

import pytest

from pledgecast.llm import queries
from pledgecast.llm.bloom import MAX_BITS_SETTING
from pledgecast.llm.exact_dedup import (
    Chunker,
    build_chunk_store,
    drop_exact_duplicates,
    find_exact_duplicates,
    build_chunk_recipes,
    resolve_chunk_id_collisions,
)
from pledgecast.llm.queries_sql import EXACT_COPIES
from tests.llm.support import EDGE_CASE_ROWS, make_documents, generate_text
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    rows,
    rows_moved,
    settings,
)

TINY_CHUNKS = Chunker(min_bytes=16, spacing=16, max_bytes=128)
RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def reference_exact_dedup(records: list[tuple]) -> list[tuple]:
    results = []
    for doc_id, text in records:
        group_ids = [
            other_id
            for other_id, other_text in records
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        results.append((doc_id, keep_id, len(group_ids), doc_id == keep_id))
    return results


def test_exact_copies_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(queries.exact_copies(spark, data_dir), data_dir, EXACT_COPIES)


def test_each_row_gets_digest_without_joining_back_to_documents(spark, tmp_path):
    make_documents(spark, EDGE_CASE_ROWS).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.exact_copies(spark, str(tmp_path))
    digests = [
        hashlib.sha256((text or "").encode()).hexdigest() for _, text in EDGE_CASE_ROWS
    ]
    expected = [
        (*row, digest)
        for row, digest in zip(reference_exact_dedup(EDGE_CASE_ROWS), digests)
    ]
    assert_same_rows(rows(result_df), expected)
    assert not any("documents.parquet" in path for path in result_df.inputFiles())


def test_edge_case_rows_are_grouped_by_text(spark):
    records = [
        *EDGE_CASE_ROWS,
        (8, EDGE_CASE_ROWS[-1][1]),
        (9, EDGE_CASE_ROWS[-1][1] + "."),
    ]
    assert_same_rows(
        rows(find_exact_duplicates(make_documents(spark, records)), *RESULT_COLUMNS),
        reference_exact_dedup(records),
    )


def test_keeps_one_full_row_per_distinct_text(spark):
    input_df = make_documents(spark, EDGE_CASE_ROWS)
    deduped_df = drop_exact_duplicates(input_df)
    assert deduped_df.dtypes == input_df.dtypes
    expected_ids = [None, -7, 2, 3, 4, 5, 6, 2**62]
    assert rows(deduped_df, "doc_id", "kept", "`a.b`") == [
        (doc_id, "kept", "a.b") for doc_id in expected_ids
    ]


def test_colliding_chunk_ids_are_widened_without_false_duplicates(spark):
    records = [(i, f"text {i % 150}") for i in range(200)]
    input_df = make_documents(spark, records)
    short_id_chunker = Chunker(id_bytes=1)
    assert resolve_chunk_id_collisions(input_df, short_id_chunker).id_bytes > 1
    assert_same_rows(
        rows(find_exact_duplicates(input_df, short_id_chunker), *RESULT_COLUMNS),
        reference_exact_dedup(records),
    )


def test_unique_chunks_are_not_shuffled(spark):
    records = [(i, generate_text(i % 95, 3_000)) for i in range(100)]
    with rows_moved(spark) as metrics:
        actual = rows(
            find_exact_duplicates(make_documents(spark, records)), *RESULT_COLUMNS
        )
    assert_same_rows(actual, reference_exact_dedup(records))
    assert metrics["shuffled_bytes"] < sum(len(text) for _, text in records) / 5


@pytest.mark.parametrize("max_bits", ["1", "4", "1024"])
def test_single_collision_is_detected_for_any_bloom_filter_size(spark, max_bits):
    short_id_chunker = Chunker(id_bytes=2)
    first_text_by_id = {}
    texts = [f"text {i}" for i in range(2_000)]
    first_texts = (
        first_text_by_id.setdefault(short_id_chunker.identify(text.encode()), text)
        for text in texts
    )
    collision_index = next(
        i for i, first_text in enumerate(first_texts) if first_text != texts[i]
    )
    records = [*enumerate(texts[: collision_index + 1]), (None, None), (0, "")]
    with settings(spark, {MAX_BITS_SETTING: max_bits}):
        input_df = make_documents(spark, records)
        assert resolve_chunk_id_collisions(input_df, Chunker(id_bytes=1)).id_bytes == 4
        assert_same_rows(
            rows(find_exact_duplicates(input_df, short_id_chunker), *RESULT_COLUMNS),
            reference_exact_dedup(records),
        )


def test_recipes_and_chunk_store_reconstruct_original_texts(spark):
    records = [
        (1, generate_text(1) + generate_text(2)),
        (2, generate_text(2) + generate_text(1)),
        (3, ""),
    ]
    input_df = make_documents(spark, records)
    store = dict(rows(build_chunk_store(input_df, TINY_CHUNKS)))
    recipes = rows(build_chunk_recipes(input_df, TINY_CHUNKS), "doc_id", "recipe")
    assert [
        (key, b"".join(map(store.get, recipe)).decode()) for key, recipe in recipes
    ] == records
    assert len(store) < 0.75 * sum(len(recipe) for _, recipe in recipes)


def test_insertion_changes_only_adjacent_chunks():
    content = generate_text(3, 20_000).encode()
    before, after = (
        list(Chunker().chunks(text)) for text in (content, b"new words " + content)
    )
    assert all(1024 <= len(chunk) <= 6144 for chunk in before[:-1])
    assert len(before) > 50 and len(set(after) - set(before)) <= 2


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(make_documents(spark, [])).isEmpty()


def test_chunker_rejects_min_bytes_smaller_than_hash_window():
    with pytest.raises(ValueError, match="min_bytes"):
        Chunker(min_bytes=4)
