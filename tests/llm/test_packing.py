"""Sequence packing tests: compare pieces to full-text tokenization and layouts to a lower bound."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pledgecast.llm import queries
from pledgecast.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from pledgecast.llm.packing_plan import best_fit, plan_layouts, round_up_lengths
from pledgecast.llm.text_encoders import TextEncoder, WordwiseEncoder
from pledgecast.llm.vocabularies import read_tokenizer, tokenizer_file
from tests.llm.support import EDGE_CASE_ROWS, make_documents, generate_text, query_rows
from tests.support import assert_same_rows, column, table


@pytest.fixture(scope="module")
def tokenizer_path():
    return tokenizer_file("word_bpe_49k.json")


def reference_pieces(
    records: list[tuple], tokenizer_path, capacity: int
) -> list[tuple]:
    tokenizer = read_tokenizer(tokenizer_path)
    pieces = []
    for doc_id, text in records:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece = token_ids[start : start + capacity]
            pieces.append((doc_id, piece_index, start, len(piece), piece.tobytes()))
    return pieces


def sequence_lengths(packed_pieces: list) -> list[int]:
    """Return each sequence's length, asserting it is filled from 0 without gaps or overlaps."""
    lengths = Counter()
    for piece in sorted(packed_pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def test_query_packs_all_pieces_into_near_optimal_sequence_count(
    spark, data_dir, tokenizer_path
):
    packed_pieces = queries.packed_sequences(spark, data_dir).collect()
    records = query_rows(data_dir, "SELECT doc_id, text FROM documents")
    pieces = reference_pieces(records, tokenizer_path, 2048)
    expected = [
        (*metadata, zlib.crc32(token_bytes)) for *metadata, token_bytes in pieces
    ]
    assert_same_rows([piece[:5] for piece in packed_pieces], expected)
    lengths = sequence_lengths(packed_pieces)
    assert max(lengths) <= 2048 and len(lengths) <= 1.005 * math.ceil(
        sum(lengths) / 2048
    )


@pytest.mark.parametrize("wordwise", [False, True])
def test_edge_case_pieces_match_full_text_tokenization(spark, tokenizer_path, wordwise):
    edge_case_text = "ΟΔΟΣ \u0301x it 's\x0b<|endoftext|>\x1c\x85a\xa0b\u2003 "
    records = [*EDGE_CASE_ROWS, (8, edge_case_text), (9, "a " * 63), (10, "a " * 64)]
    pieces_df = tokenize_into_pieces(
        make_documents(spark, records), tokenizer_path, 64, wordwise=wordwise
    )
    assert_same_rows(pieces_df.collect(), reference_pieces(records, tokenizer_path, 64))


def test_word_cache_does_not_change_token_ids(tokenizer_path):
    tokenizer_json = read_tokenizer(tokenizer_path).to_str()
    text_encoder = TextEncoder(tokenizer_json)
    word_encoder = WordwiseEncoder(tokenizer_json, memory_bytes=3000)
    for seed in (1, 2, 1, 3, 3):
        texts = pa.array([generate_text(seed), "", generate_text(-seed)])
        slices = [slice(0, 1), slice(1, 3)]
        assert list(word_encoder.encode(texts, slices)) == list(
            text_encoder.encode(texts, slices)
        )


def test_assembled_sequences_contain_each_piece_at_its_offset(spark, tokenizer_path):
    packed_df = pack_pieces(
        tokenize_into_pieces(
            make_documents(spark, EDGE_CASE_ROWS[:-1]), tokenizer_path, 100
        ),
        100,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_duplicate_rows_are_packed_at_distinct_positions(spark):
    schema = "length int, number string, times string, piece string, offset string"
    pieces_df = table(
        spark, schema, [(3, "a", "b", "c", "d")] * 90 + [(1, None, "", "", "")] * 30
    )
    assert sequence_lengths(pack_pieces(pieces_df, capacity=10).collect()) == [10] * 30


def test_empty_input_returns_no_rows_and_invalid_lengths_raise(spark):
    assert queries.pack_documents(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(column(spark, "length long", [5, 11, None]), capacity=10)


@settings(max_examples=150, database=None, deadline=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 10**12)), st.integers(1, 20))
def test_any_histogram_is_packed_exactly(histogram, n_groups):
    packed_counts = Counter()
    for layout, n_sequences in plan_layouts(histogram, 60, n_groups).items():
        assert (
            n_sequences > 0
            and 0 < sum(length * count for length, count in layout) <= 60
        )
        packed_counts.update({length: count * n_sequences for length, count in layout})
    assert packed_counts == histogram


def test_lengths_round_up_to_max_of_equal_frequency_group():
    assert round_up_lengths({9: 1, 8: 2, 6: 5, 5: 2, 4: 1}, n_groups=4) == {
        9: 3,
        6: 6,
        5: 2,
    }


def test_plan_layouts_outperforms_best_fit_on_adversarial_input():
    histogram = {510: 600, 270: 600, 260: 600, 230: 1200}
    assert best_fit({}, histogram, 1000).total() == 1100
    assert plan_layouts(histogram, 1000).total() == 900


def test_plan_for_100_billion_pieces_is_compact_and_near_optimal():
    rng = random.Random(6)
    histogram = {
        n: int(rng.uniform(1e8, 2e8) * math.exp(-n / 700)) for n in range(30, 2049)
    }
    layouts = plan_layouts(histogram, 2048)
    assert len(layouts) < 10_000
    assert (
        layouts.total()
        < 1.002 * sum(n * count for n, count in histogram.items()) / 2048
    )
