"""Helpers for running streaming queries with exactly-once micro-batch semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from loanlake.sources.folders import Folder

BatchHandler = Callable[[DataFrame, str], None]


def run_stream(
    writer: DataStreamWriter, checkpoint: Folder, every: str | None = None
) -> None:
    """Process all available data, or run indefinitely at a trigger interval such as '5 minutes'."""
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    query = (
        writer.option("checkpointLocation", checkpoint.path).trigger(**trigger).start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: Folder,
    every: str | None = None,
) -> None:
    """Pass each micro-batch to ``handler``, with a label that makes its table writes idempotent.

    A batch replayed after a restart gets the same label, so its committed writes are skipped. The
    label includes the query ID because batch IDs restart from 0 with a new checkpoint.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"batch-{query_id}-{batch_id}")

    run_stream(stream.writeStream.foreachBatch(process_batch), checkpoint, every)


def append_to_files(
    df: DataFrame, folder: Folder, every: str | None = None
) -> DataFrame:
    """Append a stream to Parquet with Spark's exactly-once file sink, and read the output back."""
    output_dir = folder / "rows"
    writer = df.writeStream.format("parquet").options(
        **output_dir.settings, path=output_dir.path
    )
    run_stream(writer, folder / "checkpoint", every)
    return output_dir.reader().schema(df.schema).parquet(output_dir.path)
