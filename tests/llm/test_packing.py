"""Test vector best-fit packing against a naive reference, and sequences against source documents."""

import zlib
from collections import defaultdict
from math import ceil

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanlake.llm import queries
from loanlake.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    tokenize_and_split,
    pack_pieces,
)
from tests.comparing import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    documents,
    library_ids,
    prose,
    read_table_rows,
    tokenizer_path,
)
from tests.rows import values


def expected_pieces(rows: list[tuple], max_tokens: int = 4096) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        token_ids = np.array([*library_ids(text), 1], "<u4")
        for piece_idx, start in enumerate(range(0, len(token_ids), max_tokens)):
            piece = token_ids[start : start + max_tokens]
            pieces.append((doc_id, piece_idx, start, len(piece), zlib.crc32(piece)))
    return pieces


def validate_and_count_sequences(placements: list, max_tokens: int = 4096) -> int:
    """Assert that each sequence is contiguous and within `max_tokens`; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert all(length <= max_tokens for length in sequence_lengths.values())
    return len(sequence_lengths)


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 16), max_size=50),
    st.sampled_from(["residual_norm", "dot_product"]),
)
def test_assigns_each_piece_to_best_feasible_sequence(lengths, heuristic):
    limits, weights = (16, 4, 128), (1.0, 0.5, 0.25)
    sequence_ids, offsets = pack_best_fit(
        lengths, SequenceCapacity(*limits, weights, heuristic)
    )
    lengths_by_sequence = defaultdict(list)
    for length, assigned_id, offset in zip(lengths, sequence_ids, offsets):
        costs = {}
        for sequence_id, packed_lengths in lengths_by_sequence.items():
            candidate_lengths = [*packed_lengths, length]
            usage = (
                sum(candidate_lengths),
                len(candidate_lengths),
                sum(n * n for n in candidate_lengths),
            )
            residual = [1 - used / limit for used, limit in zip(usage, limits)]
            demand = [
                -required / limit
                for required, limit in zip((length, 1, length**2), limits)
            ]
            if min(residual) >= 0:
                factors = residual if heuristic == "residual_norm" else demand
                costs[sequence_id] = sum(map(np.prod, zip(weights, residual, factors)))
        assert assigned_id == min(
            costs, key=costs.get, default=len(lengths_by_sequence)
        )
        assert offset == sum(lengths_by_sequence[assigned_id])
        lengths_by_sequence[assigned_id].append(length)


def test_enforces_token_document_and_attention_limits():
    assert pack_best_fit([4, 4, 4], SequenceCapacity(8))[0] == [0, 0, 1]
    assert pack_best_fit([1, 1, 1], SequenceCapacity(8, documents=2))[0] == [0, 0, 1]
    assert pack_best_fit([6, 4, 4, 2], SequenceCapacity(8, attention=20))[0] == [
        0,
        1,
        2,
        1,
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_packs_all_edge_case_rows(spark, rows):
    placements = queries.build_packing_plan(documents(spark, rows)).collect()
    assert_same_rows([row[:5] for row in placements], expected_pieces(rows))
    assert validate_and_count_sequences(placements) == ceil(
        sum(row.length for row in placements) / 4096
    )


def test_splits_only_documents_exceeding_max_length_including_eos(spark):
    pieces = tokenize_and_split(
        documents(spark, [(1, "a " * 7), (2, "a " * 8)]), 8, end_id=1
    )
    assert values(pieces, "doc_id", "start", "length") == [
        (1, 0, 8),
        (2, 0, 8),
        (2, 8, 1),
    ]


@pytest.mark.parametrize("tokenizer", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_assembled_sequences_preserve_all_document_tokens(spark, tokenizer):
    rows = [(doc_id, prose(doc_id, doc_id % 12)) for doc_id in range(100)]
    pieces = tokenize_and_split(
        documents(spark, rows), 128, 7, tokenizer_path(tokenizer)
    )
    actual = {}
    for row in assemble_sequences(
        pack_pieces(pieces, SequenceCapacity(128), pool_pieces=30)
    ).collect():
        segments = np.split(row.input_ids, np.cumsum(row.lengths)[:-1])
        actual |= {
            doc_id: token_ids.tolist()
            for doc_id, token_ids in zip(row.doc_ids, segments)
        }
    assert actual == {
        doc_id: [*library_ids(text, tokenizer), 7] for doc_id, text in rows
    }


def test_duplicate_pieces_are_distributed_across_pools(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    pieces = spark.range(6000).selectExpr(
        "1L AS doc_id", "0 AS piece", "2048L AS length"
    )
    placements = pack_pieces(pieces, pool_pieces=1000).collect()
    assert validate_and_count_sequences(placements) <= 3004
    assert np.bincount([row.sequence_id >> 32 for row in placements]).max() < 1000


def test_packing_is_near_optimal_on_sample_data(spark, sample_data):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(sample_data, "documents")
    ]
    placements = queries.packed_documents(spark, sample_data).collect()
    assert_same_rows([row[:5] for row in placements], expected_pieces(rows))
    assert (
        validate_and_count_sequences(placements)
        <= ceil(sum(row.length for row in placements) / 4096) + 1
    )


@pytest.mark.parametrize("doc_id", ["NULL", "7", "id % 4"])
def test_pool_size_is_bounded_with_duplicate_ids_in_small_files(spark, doc_id):
    columns = [f"bigint({doc_id}) AS doc_id", "0 AS piece", "9L AS length"]
    placements = pack_pieces(spark.range(6000).selectExpr(*columns), pool_pieces=200)
    pools = (
        placements.selectExpr("shiftright(sequence_id, 32) AS pool")
        .groupBy("pool")
        .count()
    )
    pool_sizes = [row["count"] for row in pools.collect()]
    assert sum(pool_sizes) == 6000 and max(pool_sizes) < 400
