"""Message topics backed by Kafka, or by a folder when no broker is available.

Both implementations accept a stream with a binary ``value`` column and return messages matching
:data:`loanlake.schema.MESSAGE_SCHEMA`.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loanlake.sources.folders import Folder

_KAFKA_READ_OPTIONS = {
    "startingOffsets": "earliest",
    "maxOffsetsPerTrigger": "500000000",
    # Without this, a single task would read a hot Kafka partition's entire share of a batch.
    "maxRecordsPerPartition": "250000",
}


class Topic(Protocol):
    """Interface for publishing and subscribing to messages."""

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes each value as a message without a key."""

    def subscribe(self) -> DataFrame:
        """Stream messages from the earliest offset, unless resuming from a checkpoint."""


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the message schema."""
    return records.selectExpr(
        "topic",
        "cast(`partition` AS bigint) AS partition_no",
        "`offset` AS msg_offset",
        "`timestamp` AS sent_at",
        "key AS msg_key",
        "value AS msg_value",
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, which provides at-least-once delivery."""

    spark: SparkSession = field(repr=False)
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes each value as a message without a key."""
        options = self._options(topic=self.name)
        return df.select("value").writeStream.format("kafka").options(**options)

    def subscribe(self) -> DataFrame:
        """Stream messages from the earliest offset, unless resuming from a checkpoint."""
        options = self._options(subscribe=self.name, **_KAFKA_READ_OPTIONS)
        return from_kafka_records(self.spark.readStream.load(format="kafka", **options))


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, with exactly-once writes.

    The folder name is the topic name, each file is a partition, and the row index is the offset.
    """

    folder: Folder

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes each value as a message without a key."""
        timestamped_df = df.select(F.current_timestamp().alias("sent_at"), "value")
        options = {
            **self.folder.settings,
            "path": self.folder.path,
            "compression": "zstd",
        }
        return timestamped_df.writeStream.format("parquet").options(**options)

    def subscribe(self) -> DataFrame:
        """Stream messages from the earliest offset, unless resuming from a checkpoint."""
        reader = self.folder.stream_reader().schema("sent_at timestamp, value binary")
        return reader.parquet(self.folder.path).select(
            F.lit(self.folder.name).alias("topic"),
            F.shiftrightunsigned(F.xxhash64("_metadata.file_name"), 1).alias(
                "partition_no"
            ),
            F.col("_metadata.row_index").alias("msg_offset"),
            "sent_at",
            F.lit(None).cast("binary").alias("msg_key"),
            F.col("value").alias("msg_value"),
        )
