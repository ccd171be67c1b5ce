"""Broadcast and repartitioning decisions based on file sizes, without running a Spark job."""

from pyspark.sql import DataFrame


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the DataFrame's sources. An unknown size counts as very large."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def can_broadcast(df: DataFrame) -> bool:
    """True if the rows' whole input is within ``spark.sql.autoBroadcastJoinThreshold``.

    That bounds rows which filter or aggregate their input, with no guess at how much they keep.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_input_bytes(df) <= threshold


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small scan to use idle cores before costly per-row work, such as writing text.

    A Parquet row group is read by a single task regardless of the number of cores. Input large
    enough to use all cores is returned unchanged, without a shuffle.
    """
    min_bytes_per_task = 512 << 10
    target_bytes_per_task = 16 << 20
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = estimate_input_bytes(df)
    num_tasks = min(num_cores, input_bytes // min_bytes_per_task)
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 and input_bytes < num_cores * target_bytes_per_task
        else df
    )
