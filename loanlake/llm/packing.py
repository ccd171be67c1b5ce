"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacity limits: tokens, documents, and attention cost (the sum of its squared
piece lengths). Pieces are placed longest first. Among the sequences where it fits all three limits,
a piece goes to the one left with the smallest weighted norm of residual capacity, or the one whose
residual has the largest weighted dot product with the piece's demand (Panigrahy, Talwar, Uyeda and
Wieder, "Heuristics for vector bin packing", 2011).
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from loanlake.llm.corpus import (
    get_shuffle_partitions,
    make_temp_column_name,
    sanitize_text,
)
from loanlake.llm.transducer import compiled
from loanlake.llm.word_bpe import is_word_bpe, broadcast_tokenizer
from loanlake.llm.workers import (
    make_arrow_udf,
    map_batches,
    prepare_workers,
    iter_text_slices,
)
from loanlake.operators.skew import join_lookup
from loanlake.sources.scratch import materialize_to_parquet

# Target number of pieces packed together. Each pool may end with one partially filled sequence.
PIECES_PER_POOL = 8192

_POOL_SHIFT = 32
# Rows with the same (doc_id, piece) key share a pool up to this count; hotter keys are salted.
_FEW_REPEATS = 16
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence capacity limits, with the weights and rule used to select a sequence.

    ``attention`` defaults to the cost of one full-length piece, the smallest limit that lets every
    piece fit. A piece that exceeds a limit by itself gets its own sequence.
    """

    tokens: int = 4096
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)
    rule: Literal["residual_norm", "dot_product"] = "residual_norm"

    def limits(self) -> np.ndarray:
        """Return the capacity limits in the same order as ``weights``."""
        return np.array(
            [self.tokens, self.documents, self.attention or self.tokens**2], float
        )


def pack_best_fit(
    lengths: Sequence[int], capacity: SequenceCapacity
) -> tuple[list[int], list[int]]:
    """Pack pieces in input order. Return their zero-based sequence ids and token offsets."""
    limits = capacity.limits()
    weights = np.array(capacity.weights) / limits**2
    residuals = np.tile(limits[:, None], len(lengths))
    sequence_ids, offsets, num_sequences = [], [], 0
    for length in lengths:
        demand = np.array([length, 1, length**2], float)
        candidates = np.flatnonzero(residuals[0, :num_sequences] >= length)
        remaining = residuals.take(candidates, axis=1) - demand[:, None]
        costs = (
            weights @ remaining**2
            if capacity.rule == "residual_norm"
            else -weights * demand @ remaining
        )
        feasible = np.flatnonzero(remaining.min(axis=0) >= 0)
        sequence_id = (
            int(candidates[feasible[costs[feasible].argmin()]])
            if len(feasible)
            else num_sequences
        )
        num_sequences = max(num_sequences, sequence_id + 1)
        sequence_ids.append(sequence_id)
        offsets.append(capacity.tokens - int(residuals[0, sequence_id]))
        residuals[:, sequence_id] -= demand
    return sequence_ids, offsets


def _make_hf_encoder(tokenizer_json: str) -> Callable[[list[str]], list[list[int]]]:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def tokenize_and_split(
    docs: DataFrame, max_tokens: int, end_id: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it every ``max_tokens`` tokens.

    Return one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the
    document), ``length``, and ``ids`` as little-endian uint32 values. ``tokenizer_path`` can point
    to any ``tokenizers`` JSON file. Word-level BPE tokenizers use a compiled encoder, which
    produces the same ids much faster.

    A null or empty text yields one piece containing only the end token. Rows are processed
    independently, including duplicates and rows with null ids. Empty input gives empty output.
    Other columns are ignored.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    use_compiled = is_word_bpe(tokenizer_bc.value)

    def split_tokens(doc_id: int | None, tokens: Sequence[int]) -> Iterator[tuple]:
        ids = np.full(len(tokens) + 1, end_id, "<u4")
        ids[:-1] = tokens
        for piece_index, start in enumerate(range(0, len(ids), max_tokens)):
            piece = ids[start : start + max_tokens]
            yield doc_id, piece_index, start, len(piece), piece.tobytes()

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer_json = tokenizer_bc.value
        encode = (
            compiled(tokenizer_json).encode
            if use_compiled
            else _make_hf_encoder(tokenizer_json)
        )
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                doc_ids, texts = (
                    column[text_slice].to_pylist() for column in batch.columns
                )
                rows = [
                    row
                    for pair in zip(doc_ids, encode(texts))
                    for row in split_tokens(*pair)
                ]
                yield pa.RecordBatch.from_struct_array(
                    pa.array(rows, pa.struct(_PIECE_SCHEMA))
                )

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    return map_batches(texts, tokenize_partition, from_arrow_schema(_PIECE_SCHEMA))


def _dealt(pieces: DataFrame, pool_col: str, num_pools: int) -> DataFrame:
    """Assign materialized pieces a pool in ``pool_col`` by hashing ``doc_id`` and ``piece``.

    Hot keys are salted with each row's position in the files to spread them across pools.
    """
    key_col = make_temp_column_name("identity")
    count_col = make_temp_column_name("repeats")
    hashed = pieces.withColumn(key_col, F.xxhash64("doc_id", "piece"))
    key_counts = hashed.groupBy(key_col).agg(F.count("*").alias(count_col))
    hot_keys = materialize_to_parquet(key_counts.where(F.col(count_col) > _FEW_REPEATS))
    with_row_ids = hashed.withColumn(pool_col, F.monotonically_increasing_id())
    salt = F.when(F.col(count_col).isNotNull(), F.col(pool_col))
    return (
        join_lookup(with_row_ids, hot_keys, [key_col])
        .withColumn(pool_col, F.pmod(F.xxhash64(key_col, salt), F.lit(num_pools)))
        .drop(key_col, count_col)
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` columns to rows with ``doc_id``, ``piece`` and ``length``.

    Pieces are hash-partitioned into pools that are packed in parallel. Each pool is a
    representative sample of lengths, so it has enough short pieces to fill its gaps. Length ties
    are broken by id, and duplicate rows are each packed. Other columns are preserved, but existing
    ``sequence_id`` and ``offset`` columns are replaced.
    """
    prepare_workers(pieces.sparkSession)
    pool_col = make_temp_column_name("pool")
    materialized = materialize_to_parquet(pieces.drop("sequence_id", "offset"))
    num_pools = 1 + materialized.count() // pool_pieces
    pooled = _dealt(materialized, pool_col, num_pools)

    def pack_pool(key: tuple, table: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        table = table.drop_columns(pool_col).sort_by(sort_keys)
        local_ids, offsets = pack_best_fit(table["length"].to_pylist(), capacity)
        sequence_ids = np.array(local_ids, np.int64) + (key[0].as_py() << _POOL_SHIFT)
        return table.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    placement_fields = [
        StructField(name, LongType()) for name in ("sequence_id", "offset")
    ]
    # Repartition explicitly: AQE would coalesce these small but CPU-heavy partitions into few tasks.
    repartitioned = pooled.repartition(
        min(num_pools, get_shuffle_partitions(pieces.sparkSession)), pool_col
    )
    return repartitioned.groupBy(pool_col).applyInArrow(
        pack_pool, StructType([*materialized.schema, *placement_fields])
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into ``sequence_id``, ``input_ids``, ``doc_ids`` and ``lengths``."""

    def deserialize_ids(binary_ids: pa.Array) -> pa.Array:
        ids = (np.frombuffer(value.as_buffer(), "<i4") for value in binary_ids)
        return pa.array(ids, pa.list_(pa.int32()))

    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            make_arrow_udf(packed_pieces.sparkSession, deserialize_ids, "array<int>")(
                concatenated_ids
            ).alias("input_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )
