"""Anti-join logic that determines which rows a merge inserts or retains."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.operators.key_filters import split_by_bloom_filter
from loanlake.operators.sizing import can_broadcast
from loanlake.operators.skew import join_lookup
from loanlake.schema import PERIOD


def anti_join_by_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``other_df``. Null-safe; duplicates are retained.

    ``other_df`` is reduced to its distinct keys before it is shuffled. If the period is the only
    key, the cardinality is bounded by the calendar and the keys are broadcast: shuffling on the
    period would send a whole delivery to one task. For other keys too large to broadcast, a Bloom
    filter limits the shuffle to rows that might match.
    """
    join_key = F.struct(*keys).alias("_key")
    other_keys = other_df.select(*keys).distinct().select(join_key)
    if list(keys) == [PERIOD] or can_broadcast(other_keys):
        return (
            df.select("*", join_key)
            .join(F.broadcast(other_keys), "_key", "left_anti")
            .drop("_key")
        )
    candidates, unmatched = split_by_bloom_filter(df, other_df, keys)
    false_positives = join_lookup(
        candidates.select("*", join_key), other_keys, ["_key"], "left_anti"
    )
    return unmatched.union(false_positives.drop("_key"))
