"""Streaming queries that process all available input and return the stored output."""

import sys
from functools import partial
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.jobs.history import open_history
from loanlake.operators.cleaning import clean
from loanlake.schema import LOAN
from loanlake.sources.key_value import VERSION_COLUMNS
from loanlake.sources.scratch import create_scratch_folder
from loanlake.sources.tables import (
    catalog_history,
    read_history,
    read_lookups,
    stream_table,
)
from loanlake.sources.topics import FolderTopic
from loanlake.streaming import arrivals, consumers
from loanlake.streaming.item_changes import send_line_changes
from loanlake.streaming.replay import replay
from loanlake.streaming.status_tracker import track_statuses


def _read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "topic_messages")


def topic_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every cleaned statement to a topic, and consume it from the earliest offset."""
    folder = create_scratch_folder(spark, "replay")
    topic = FolderTopic(folder / "loan_statements")
    return replay(
        catalog_history(spark, data_dir), read_lookups(spark, data_dir), topic, folder
    )


def stream_topic_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic into a typed table, deduplicating redelivered messages."""
    folder = create_scratch_folder(spark, "topic-table")
    return consumers.topic_to_table(
        _read_message_stream(spark, data_dir), folder
    ).read()


def stream_message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log a readable line for every delivered message."""
    return consumers.message_log(
        _read_message_stream(spark, data_dir),
        create_scratch_folder(spark, "message-log"),
    )


def stream_region_year_principal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate principal by region and year from the topic."""
    folder = create_scratch_folder(spark, "region-totals")
    return consumers.region_year_totals(
        _read_message_stream(spark, data_dir), folder
    ).read()


def stream_hourly_topic_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries, distinct messages and invalid messages per hour of ``sent_at``."""
    folder = create_scratch_folder(spark, "topic-traffic")
    return consumers.hourly_traffic(
        _read_message_stream(spark, data_dir), folder
    ).read()


def stream_loan_status_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each loan's current status and status changes from the topic."""
    folder = create_scratch_folder(spark, "status-tracker")
    return (
        track_statuses(_read_message_stream(spark, data_dir), folder)
        .read()
        .drop("timeline")
    )


def stream_exports_to_key_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert export records into the item table, and return a summary of each item."""
    lines_df = stream_table(spark, data_dir, "export_lines")
    items_df = arrivals.export_lines_to_items(
        lines_df, create_scratch_folder(spark, "item-stream")
    ).read()
    status = F.col("item")["loan_status"]["S"].alias("loan_status")
    return items_df.select(
        LOAN, *VERSION_COLUMNS, status, F.size("item").alias("attributes")
    )


def send_item_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send each export file's new and changed items to a stub client, and return the puts."""
    # An export file's lines can span the table's part files, so read them all in one micro-batch.
    lines_df = stream_table(spark, data_dir, "export_lines", batch_bytes=sys.maxsize)
    folder = create_scratch_folder(spark, "item-changes")
    stub_client_factory = partial(
        SimpleNamespace, batch_write_item=lambda RequestItems: {}
    )
    return send_line_changes(lines_df, folder, "loans", stub_client_factory).read()


def stream_clean_and_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the snapshot stream, merge it into the history, and return the inserted rows."""
    folder = create_scratch_folder(spark, "merge-stream")
    lookups = read_lookups(spark, data_dir)
    history = open_history(
        folder / "history", clean(read_history(spark, data_dir), lookups)
    )
    snapshot_df = stream_table(spark, data_dir, "loan_snapshot")
    return arrivals.clean_and_merge(snapshot_df, lookups, history, folder)
