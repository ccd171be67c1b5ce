"""Replay the cleaned history to a topic and consume it back into a table."""

from pyspark.sql import DataFrame

from loanlake.functions.messages import encode_statement
from loanlake.operators.cleaning import clean
from loanlake.operators.lookups import Lookups
from loanlake.schema import CLEANED_SCHEMA
from loanlake.sources.catalog import scan_statements
from loanlake.sources.csv_files import BULK_CODEC, READ_OPTIONS, stage_csv
from loanlake.sources.folders import Folder
from loanlake.sources.topics import Topic
from loanlake.streaming.batches import append_to_files, run_stream
from loanlake.streaming.consumers import decode


def publish_staged(staging_dir: Folder, topic: Topic, checkpoint: Folder) -> None:
    """Publish each row of the staged CSV files as a message. Reruns skip files already sent."""
    # Message payloads are text, so numbers and dates are passed through as unparsed strings.
    string_schema = ", ".join(f"{name} string" for name in CLEANED_SCHEMA.names)
    df = (
        staging_dir.stream_reader()
        .options(**READ_OPTIONS)
        .csv(staging_dir.path, string_schema, header=True)
    )
    run_stream(topic.writer(df.select(encode_statement().alias("value"))), checkpoint)


def replay(
    table_name: str, lookups: Lookups, topic: Topic, folder: Folder
) -> DataFrame:
    """Clean a catalog table, publish its rows to a topic, and return the consumed, decoded rows.

    The cleaned rows are staged first, so a restarted producer sees the same input.
    """
    staging_dir = folder / "staged"
    stage_csv(
        clean(scan_statements(folder.spark, table_name), lookups),
        staging_dir,
        compression=BULK_CODEC,
    )
    publish_staged(staging_dir, topic, folder / "producer_checkpoint")
    return append_to_files(decode(topic.subscribe(), keep=()), folder / "consumer")
