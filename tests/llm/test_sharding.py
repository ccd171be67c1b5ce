"""Tests for the Feistel permutation and the shard assignment built on it."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanlake.llm import queries
from loanlake.llm.sharding import (
    RowPermutation,
    assign_shards,
    with_row_numbers,
    write_shards,
)
from tests.llm.texts import EDGE_CASE_DOCUMENTS, documents, read_table_rows
from tests.rows import values


def expected_shard_positions(num_rows: int, num_shards: int) -> list[tuple[int, int]]:
    return sorted(
        (position % num_shards, position // num_shards) for position in range(num_rows)
    )


@settings(deadline=None)
@given(st.integers(1, 3000), st.integers(-(2**63), 2**63))
def test_permutation_is_bijective_and_invertible(size, seed):
    permutation = RowPermutation(size, seed)
    row_numbers = np.arange(size)
    positions = permutation.positions(row_numbers)
    assert (np.sort(positions) == row_numbers).all()
    assert (permutation.row_numbers(positions) == row_numbers).all()


def test_permutation_is_well_distributed_over_trillions_of_rows():
    row_numbers = np.arange(20_000)
    positions = RowPermutation(3 * 10**12).positions(row_numbers)
    assert abs(np.corrcoef(row_numbers, positions)[0, 1]) < 0.03
    assert np.bincount(positions % 40).min() > 400
    assert (
        positions != RowPermutation(3 * 10**12, seed=1).positions(row_numbers)
    ).all()
    with pytest.raises(ValueError, match="from 0 to 4"):
        RowPermutation(5).positions(np.array([5]))


def test_shard_assignment_is_independent_of_partitioning(spark):
    docs = documents(spark, [(i * i, str(i)) for i in range(101)])
    positions = RowPermutation(101, seed=3).positions(np.arange(101)).tolist()
    expected = [
        (i**2, position % 7, position // 7) for i, position in enumerate(positions)
    ]
    for partitioned_df in (docs.coalesce(1), docs.repartition(5)):
        assert (
            values(assign_shards(partitioned_df, 7, seed=3), "doc_id", "shard", "slot")
            == expected
        )


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_edge_case_rows_get_unique_slots(spark, rows):
    sharded_df = assign_shards(documents(spark, rows), 3)
    assert values(sharded_df, "shard", "slot") == expected_shard_positions(len(rows), 3)
    assert values(sharded_df, "doc_id", "key") == values(
        documents(spark, rows), "doc_id", "key"
    )


def test_row_numbering_splits_skewed_key_across_tasks(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(0, 8000, 1, 8).selectExpr("id div 10000 AS doc_id")
    numbered_df, count = with_row_numbers(skewed_df, "number", [F.col("doc_id")])
    assert (
        values(numbered_df, "number") == list(range(count))
        and len(numbered_df.inputFiles()) >= 4
    )


def test_written_shards_are_in_slot_order(spark, folder):
    sharded_df = assign_shards(spark.range(500).toDF("doc_id"), 3)
    assert write_shards(sharded_df, folder / "out") and not write_shards(
        sharded_df, folder / "out"
    )
    files = sorted(Path(folder.path, "out/shard=1").glob("part-*"))
    assert [slot for f in files for slot in pq.read_table(f)["slot"].to_pylist()] == [
        *range(167)
    ]


def test_sample_documents_split_evenly_into_forty_shards(spark, sample_data):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(sample_data, "documents")
    }
    result_df = queries.shuffled_shards(spark, sample_data)
    assert values(result_df, "shard", "slot") == expected_shard_positions(
        len(texts), 40
    )
    assert values(result_df, "doc_id", "size", "text_crc32", "law", "grown_shard") == [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows", None)
        for doc_id, text in sorted(texts.items())
    ]
