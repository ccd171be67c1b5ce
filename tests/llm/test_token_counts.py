"""Tests for the compiled transducer and its chunked scan against the ``tokenizers`` library."""

from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanlake.llm import queries, token_counts, transducer
from loanlake.llm.token_counts import count_tokens, compute_running_token_counts
from loanlake.llm.word_bpe import START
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

TEXT_FRAGMENTS = [
    *"''strevlLdm  \n\t1²!=a\0",
    *"İΣßé́\x1c\x85\xa0​中😀",
    *("<|endoftext|>", "<|startoftext|>", "<|", "</w>", "the", "ing"),
]
TOKENIZER_EDGE_CASES = [
    "They'll say we're 'really' o'clock's?!'s 'l 'v' 'r<|endoftext|><|ENDOFTEXT|>",
    "x" + "a" * 700,
    "=" * 900 + " " + "😀" * 150,
    "é" * 100 + "ΟΔΟΣ İstanbul 1234567890",
    prose("glued", 150).replace(" ", ""),
]


@pytest.fixture(scope="module")
def machine():
    return transducer.compiled(Path(tokenizer_path()).read_text(encoding="utf-8"))


def expected_token_counts(rows: list[tuple]) -> list[tuple]:
    return [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in rows
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), max_size=40
    )
)
def test_transducer_matches_reference_tokenizer(machine, texts):
    expected = [library_ids(text) for text in texts]
    assert [ids.tolist() for ids in machine.encode(texts)] == expected
    prepared = [machine.rules.prepare(text) + " " for text in texts]
    assert machine.run([START] * len(texts), prepared)[1].tolist() == [
        *map(len, expected)
    ]


def test_recompiling_transition_table_during_encoding_preserves_tokens(
    machine, monkeypatch
):
    monkeypatch.setattr(transducer, "MAX_TRANSITIONS", 10)
    monkeypatch.setattr(transducer, "_CHARACTERS_AT_ONCE", 97)
    assert [ids.tolist() for ids in machine.encode(TOKENIZER_EDGE_CASES)] == [
        *map(library_ids, TOKENIZER_EDGE_CASES)
    ]


@pytest.mark.parametrize("size", [7, 150])
def test_token_counts_are_independent_of_chunk_boundaries(spark, size):
    rows = list(enumerate(TOKENIZER_EDGE_CASES)) * 2
    result_df = count_tokens(documents(spark, rows), chunk_characters=size)
    assert_same_rows(result_df.collect(), expected_token_counts(rows))


def test_recovers_from_mispredicted_entry_states(spark, monkeypatch):
    original_chunks = token_counts._chunks
    rows = [(1, TOKENIZER_EDGE_CASES[-1])]

    def mispredict_entry_states(*args):
        return original_chunks(*args).withColumn("entries", F.lit([START]))

    monkeypatch.setattr(token_counts, "_chunks", mispredict_entry_states)
    assert count_tokens(
        documents(spark, rows), chunk_characters=200
    ).collect() == expected_token_counts(rows)


def test_scan_returns_cumulative_token_count_per_chunk(spark):
    result_df = compute_running_token_counts(
        documents(spark, [(1, "cat dog " * 9)]), chunk_characters=16
    )
    assert values(result_df, "chunk", "n_tokens") == [
        (0, 4),
        (1, 8),
        (2, 12),
        (3, 16),
        (4, 18),
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_edge_case_rows_are_counted_independently(spark, rows):
    assert_same_rows(
        count_tokens(documents(spark, rows)).collect(), expected_token_counts(rows)
    )


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="can't be compiled"):
        count_tokens(documents(spark), tokenizer_path("byte_bpe_50k.json"))


def test_sample_token_counts_match_reference_tokenizer(spark, sample_data):
    expected = expected_token_counts(
        [
            (row["doc_id"], row["text"])
            for row in read_table_rows(sample_data, "documents")
        ]
    )
    actual = queries.document_token_counts(spark, sample_data).collect()
    assert_same_rows(actual, [(*row, row[2] > 2048) for row in expected])
