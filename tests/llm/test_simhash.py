"""Tests for SimHash grouping against reference fingerprints and brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from pledgecast.llm import queries
from pledgecast.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    fingerprint,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    smallest_reachable,
    query_rows,
)
from tests.support import column, rows


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "a\x0bB",
        "É\xa0x\x1cy\x85z w",
        "a b c d",
        "a " * 9,
        generate_text(1, 70_000),
    ],
    ids=len,
)
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


def test_simhash_groups_query_matches_brute_force(spark, data_dir, tmp_path):
    near_duplicates = [
        (-n, f"{generate_text('edited', 600)} {generate_text(n, n)}")
        for n in range(1, 30)
    ]
    records = [
        *query_rows(data_dir, "SELECT doc_id, text FROM documents"),
        *near_duplicates,
    ]
    make_documents(spark, records).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in records}
    links = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in links)
    assert rows(queries.simhash_groups(spark, str(tmp_path))) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", root, doc_id == root)
        for doc_id, root in sorted(smallest_reachable(fingerprints, links).items())
    ]


@pytest.mark.parametrize(
    ("max_distance", "key_blocks", "max_bucket"), [(3, 3, 40), (2, 1, 2048)]
)
def test_skewed_buckets_preserve_connected_components(
    spark, max_distance, key_blocks, max_bucket
):
    rng = random.Random(2)
    centre = rng.getrandbits(64)
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(40, 64), n % 3 + 4))
        for n in range(400)
    )
    fingerprints = {(centre ^ mask) - 2**63 for mask in flip_masks}
    expected_links = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    input_df = column(spark, "fingerprint long", fingerprints)
    actual_links = link_similar_fingerprints(
        input_df, max_distance, key_blocks, max_bucket
    ).collect()
    expected = smallest_reachable(fingerprints, expected_links)
    assert 1 < len(set(expected.values())) < len(fingerprints)
    assert smallest_reachable(fingerprints, actual_links) == expected


def test_keeps_one_full_row_per_group_for_edge_case_rows(spark):
    input_df = make_documents(
        spark, [*EDGE_CASE_ROWS, (8, EDGE_CASE_ROWS[-1][1] + " and one more line")]
    )
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.dtypes == input_df.dtypes
    assert rows(deduped_df, "doc_id") == [(None,), (-7,), (1,), (4,), (5,), (5,), (8,)]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()
