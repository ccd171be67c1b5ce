"""Bloom filtering to avoid shuffling wide rows when only a few of their keys can match."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.sources.scratch import materialize_to_parquet

# Cap the filter size because it is broadcast. Extra keys only raise the false positive rate.
MOST_WORDS = 1 << 21

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


def _bits(key_hash: Column) -> Column:
    """Build a 64-bit mask, taking the positions to set from the low-order bits of the hash."""
    positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    )
    one = F.lit(1).cast("long")
    bits = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches of ``keys_df``.

    Uses a Bloom filter with a false positive rate of about 1%, so ``rows`` is not shuffled. Rows
    with the same key stay together, and matching is null-safe. Both inputs are read twice.
    """
    # Equal keys of different types hash differently, so no row can be safely ruled out.
    if rows.select(*on).dtypes != keys_df.select(*on).dtypes:
        return rows, rows.limit(0)
    num_words = min(1 + keys_df.count() // _KEYS_PER_WORD, MOST_WORDS)
    key_hash = F.xxhash64(*on)
    word_index = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), num_words)
    mask = _bits(key_hash)
    bitset = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    bloom_filter = F.broadcast(materialize_to_parquet(bitset))
    might_match = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(bloom_filter, might_match, "left_semi"), rows.join(
        bloom_filter, might_match, "left_anti"
    )
