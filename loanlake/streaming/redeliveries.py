"""Deduplicate redelivered messages, with no limit on the time between deliveries.

``dropDuplicates`` without a watermark would keep one state row per message indefinitely. Offsets
are nearly consecutive, so one bit per offset is enough: seen offsets are stored as bitmaps in
blocks of 32,768. Joining on these blocks also spreads a skewed partition across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanlake.schema import MESSAGE_SCHEMA
from loanlake.sources.folders import Folder
from loanlake.sources.stored_tables import KeyedTable
from loanlake.streaming.batches import BatchHandler, for_each_batch

_BLOCK_BITS = 15
_BLOCK_KEY = ["topic", "partition_no", "block"]
_SEEN_OFFSETS_SCHEMA = (
    StructType([MESSAGE_SCHEMA["topic"], MESSAGE_SCHEMA["partition_no"]])
    .add("block", "long")
    .add("offsets", "binary")
)


def _bit_position() -> Column:
    return F.pmod("msg_offset", F.lit(1 << _BLOCK_BITS))


def _merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.groupBy(_BLOCK_KEY).agg(F.bitmap_or_agg("offsets").alias("offsets"))


def _flag_new_messages(messages: DataFrame, seen_offsets: KeyedTable) -> DataFrame:
    if seen_offsets.table.is_new():
        return messages.withColumn("is_new", F.lit(True))
    bitmaps = seen_offsets.read(keys=messages.select(_BLOCK_KEY).distinct())
    bit = _bit_position().cast("int")
    byte = F.conv(
        F.hex(F.substring("offsets", F.shiftright(bit, 3) + 1, 1)), 16, 10
    ).cast("int")
    was_seen = F.getbit(byte, bit % 8).eqNullSafe(1)
    return (
        messages.join(bitmaps, _BLOCK_KEY, "left")
        .withColumn("is_new", ~was_seen)
        .drop("offsets")
    )


def for_each_message_batch(
    messages: DataFrame, handler: BatchHandler, folder: Folder, every: str | None = None
) -> None:
    """Like :func:`for_each_batch`, but deduplicate each batch to one row per message.

    The stream must include topic, partition and offset; any other columns must be identical across
    redeliveries. Adds ``deliveries``, the message's row count in the batch, and ``is_new``, which
    is true if no earlier batch contained it.
    Offsets are committed last, so a retried batch flags the same messages as new.
    """
    seen_offsets = KeyedTable.at(
        folder / "seen_offsets", _SEEN_OFFSETS_SCHEMA, _BLOCK_KEY
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if seen_offsets.table.has(label):
            return
        keyed_df = batch_df.withColumn("block", F.shiftright("msg_offset", _BLOCK_BITS))
        deduped_df = (
            keyed_df.groupBy(keyed_df.columns)
            .agg(F.count("*").alias("deliveries"))
            .persist()
        )
        try:
            handler(_flag_new_messages(deduped_df, seen_offsets), label)
            bitmaps = deduped_df.groupBy(_BLOCK_KEY).agg(
                F.bitmap_construct_agg(_bit_position()).alias("offsets")
            )
            if not seen_offsets.table.is_new():
                bitmaps = _merge_bitmaps(bitmaps.union(seen_offsets.read(keys=bitmaps)))
            seen_offsets.put(bitmaps, label)
        finally:
            deduped_df.unpersist()

    for_each_batch(messages, process_batch, folder / "checkpoint", every)
