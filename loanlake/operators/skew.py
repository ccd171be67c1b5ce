"""Joins and aggregations that use salting to keep tasks balanced on skewed data."""

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlake.operators.sizing import can_broadcast
from loanlake.sources.scratch import checkpoint_dataframe

_SALT = "_salt"
# Number of salt buckets that a hot key or group is split into.
NUM_SALT_BUCKETS = 1024

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_HITS = 10
_MAX_HOT_KEYS = 1000


def _key_hash(on: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{name}`' for name in on)})"


def find_hot_keys(rows: DataFrame, on: Sequence[str]) -> list[int]:
    """Return the hashes of the most frequent keys, estimated by sampling the key columns.

    Any other key has under 0.1% of the rows, or very few rows. The list only affects how a join
    distributes its work, so sampling error can't change the result. It is empty for small inputs,
    which need no salting, and for streams, which can't be sampled.
    """
    if rows.isStreaming or can_broadcast(rows):
        return []
    sample = rows.selectExpr(f"{_key_hash(on)} AS key").sample(_SAMPLE_FRACTION, seed=0)
    frequent_keys = (
        sample.groupBy("key").count().filter(F.col("count") >= _MIN_SAMPLE_HITS)
    )
    return [
        row.key for row in frequent_keys.orderBy(F.desc("count")).take(_MAX_HOT_KEYS)
    ]


def _input_split_id(rows: DataFrame) -> Column:
    """Return an ID for each row's input file split, falling back to its partition ID.

    ``spark_partition_id`` blocks predicate pushdown, whereas file metadata is an ordinary column.
    """
    try:
        metadata = rows.metadataColumn("_metadata")
    except AnalysisException:
        return F.spark_partition_id()
    return F.xxhash64(metadata["file_path"], metadata["file_block_start"])


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    hot_keys: Sequence[int],
    how: str = "left",
) -> DataFrame:
    """Join to a lookup table with unique keys, salting the keys whose hash is in ``hot_keys``.

    Lookup rows for those keys are replicated to every salt bucket. Each input row is salted by its
    file split or partition. This distributes even identical rows and, unlike a random salt, is
    deterministic across task retries.
    """
    # Equal keys of different types hash differently, so the sides would disagree on which are hot.
    if not hot_keys or rows.select(*on).dtypes != lookup.select(*on).dtypes:
        return rows.join(lookup, list(on), how)
    is_hot = F.expr(f"{_key_hash(on)} IN ({', '.join(f'{key}L' for key in hot_keys)})")
    salted = rows.withColumn(
        _SALT,
        F.when(is_hot, F.pmod(_input_split_id(rows), NUM_SALT_BUCKETS)).otherwise(0),
    )
    max_salt = F.when(is_hot, NUM_SALT_BUCKETS - 1).otherwise(0)
    replicated_lookup = lookup.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), max_salt))
    )
    return salted.join(replicated_lookup, [*on, _SALT], how).drop(_SALT)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table with unique keys, preserving the column order of ``rows``.

    Broadcasts the lookup if it is small enough. Otherwise uses :func:`salted_join`, eagerly
    sampling ``rows`` to find the hot keys.
    """
    if can_broadcast(lookup):
        joined = rows.join(F.broadcast(lookup), list(on), how)
    else:
        joined = salted_join(rows, lookup, on, find_hot_keys(rows, on), how)
    ordered_columns = dict.fromkeys([*rows.columns, *joined.columns])
    return joined.selectExpr(*(f"`{name}`" for name in ordered_columns))


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    **aggregates: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add group-level aggregates to each row, like a window, without sending a group to one task.

    Each aggregate is a pair of a function that can merge its own partial results (``sum``, ``min``
    or ``max``) and its input column. Groups are salted on the ``salt_by`` columns, so a task merges
    at most ``NUM_SALT_BUCKETS`` partial aggregates per group. Null keys form their own group.
    The input is used twice, so it is checkpointed eagerly.
    """
    salt = F.pmod(F.hash(*salt_by), NUM_SALT_BUCKETS)
    salted = checkpoint_dataframe(rows).withColumns(
        {"_group": F.struct(*keys), _SALT: salt}
    )
    per_bucket = salted.groupBy("_group", _SALT).agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in aggregates.items())
    )
    group_window = Window.partitionBy("_group")
    per_group = per_bucket.withColumns(
        {
            name: agg_func(F.col(name)).over(group_window)
            for name, (agg_func, _) in aggregates.items()
        }
    )
    return salted.join(per_group, ["_group", _SALT]).drop("_group", _SALT)
