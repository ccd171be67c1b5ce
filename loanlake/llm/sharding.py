"""Deterministic shuffling into shards, using a Feistel permutation of the row numbers.

Row ``r`` of ``n`` moves to position ``p = permutation(r)``, which is slot ``p // n_shards`` of
shard ``p % n_shards``. Shard sizes therefore differ by at most one row, and slots are contiguous.
Given ``n`` and the seed, the mapping can be computed in either direction without a lookup table.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.llm.corpus import make_temp_column_name
from loanlake.llm.words import mix64
from loanlake.llm.workers import make_arrow_udf
from loanlake.sources.folders import Folder
from loanlake.sources.scratch import materialize_to_parquet

_FEISTEL_ROUNDS = 8
# monotonically_increasing_id stores the row offset in this many low bits, the partition id above.
_PARTITION_SHIFT = 33


@dataclass(frozen=True)
class RowPermutation:
    """A pseudo-random permutation of the integers from 0 to ``size - 1``."""

    size: int
    seed: int = 0

    def positions(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to shuffled positions."""
        return self._walk(row_numbers, self._round_keys())

    def row_numbers(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to row numbers."""
        return self._walk(positions, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        seeds = mix64(np.full(_FEISTEL_ROUNDS, self.seed % (1 << 64), np.uint64))
        return mix64(seeds + np.arange(1, _FEISTEL_ROUNDS + 1, dtype=np.uint64))

    def _walk(self, numbers: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        """Cycle-walk each number back into range. At least a quarter of the domain is in range."""
        values = np.asarray(numbers).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"the numbers must be from 0 to {self.size - 1}")
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right + key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def with_row_numbers(
    df: DataFrame, output_col: str, order_by: Sequence[Column]
) -> tuple[DataFrame, int]:
    """Add global zero-based row numbers in the given order, and also return the row count.

    Range partitions are sorted in parallel and materialized; only their sizes are collected. Ties
    are split by source partition id, so heavily repeated sort keys do not skew a single task.
    """
    partitioned_df = df.withColumn(
        output_col, F.spark_partition_id()
    ).repartitionByRange(*order_by, output_col)
    sorted_df = partitioned_df.sortWithinPartitions(*order_by)
    indexed_df = materialize_to_parquet(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _PARTITION_SHIFT).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    partition_ids = range(max(partition_sizes, default=0) + 1)
    offsets = list(
        accumulate((partition_sizes.get(i, 0) for i in partition_ids), initial=0)
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    return (
        indexed_df.withColumn(
            output_col, partition_offset + F.col(output_col) % (1 << _PARTITION_SHIFT)
        ),
        offsets[-1],
    )


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` columns, replacing any with the same names.

    Rows are ordered by ``doc_id`` (nulls first), then by content hash, so the result depends on the
    rows and the seed but not on the input partitioning. Every row gets a unique slot regardless of
    its text, including duplicates. Empty input gives empty output. All columns are carried through
    the shuffle, so pass only those needed.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    row_number_col = make_temp_column_name("number")
    hash_col = make_temp_column_name("content")
    hashed_df = docs.withColumn(hash_col, F.xxhash64(F.struct("*").cast("string")))
    numbered_df, n_rows = with_row_numbers(
        hashed_df, row_number_col, [F.col("doc_id"), F.col(hash_col)]
    )
    permutation = RowPermutation(n_rows, seed)

    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.positions(row_numbers.to_numpy()))

    position = make_arrow_udf(docs.sparkSession, permute, "bigint")(row_number_col)
    shard_columns = {
        "row_number": F.col(row_number_col),
        "shard": (position % n_shards).cast("int"),
        "slot": F.call_function("div", position, F.lit(n_shards)),
    }
    return numbered_df.withColumns(shard_columns).drop(row_number_col, hash_col)


def write_shards(sharded_df: DataFrame, folder: Folder) -> bool:
    """Write sharded rows as Parquet, partitioned by shard with files in slot order.

    Multiple tasks write each shard. If the folder exists, nothing is written and False is returned.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    return folder.fill(
        lambda staging: staging.writer(sorted_df)
        .partitionBy("shard")
        .parquet(staging.path)
    )
