"""Consumers that turn the statement topic into a table, a log and running totals."""

from collections.abc import Mapping, Sequence
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.functions.messages import is_statement, log_line, explode_statement_fields
from loanlake.functions.money import sum_amount
from loanlake.functions.parsing import EXPORT_FORMAT
from loanlake.schema import (
    BLANK_LABEL,
    CLEANED_SCHEMA,
    MESSAGE_KEY,
    MESSAGE_SCHEMA,
    PERIOD,
    UNKNOWN_DATE,
)
from loanlake.sources.folders import Folder
from loanlake.sources.stored_tables import StoredTable
from loanlake.streaming.batches import append_to_files
from loanlake.streaming.redeliveries import for_each_message_batch


def decode(messages: DataFrame, keep: Sequence[str] = MESSAGE_KEY) -> DataFrame:
    """Decode valid messages into typed statement columns, preceded by the columns in ``keep``."""
    records = messages.withColumn("fields", explode_statement_fields())
    return records.selectExpr(*keep, *EXPORT_FORMAT.columns(CLEANED_SCHEMA))


def topic_to_table(
    messages: DataFrame, folder: Folder, every: str | None = None
) -> StoredTable:
    """Deduplicate messages, append valid ones to a typed table, and quarantine the rest."""
    table = StoredTable.create(folder / "statements", decode(messages).schema)
    quarantine = StoredTable.create(folder / "quarantine", MESSAGE_SCHEMA)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        new_messages = batch_df.filter("is_new")
        table.append(decode(new_messages), label)
        quarantine.append(new_messages.filter(~is_statement()), label)

    for_each_message_batch(messages, write_batch, folder, every)
    return table


def message_log(
    messages: DataFrame, folder: Folder, every: str | None = None
) -> DataFrame:
    """Log one readable line for every delivery, valid or not."""
    lines = messages.select(*MESSAGE_KEY, log_line().alias("log_line"))
    return append_to_files(lines, folder, every)


def _maintain_running_totals(
    facts: DataFrame,
    keys: Sequence[str],
    metrics: Mapping[str, Column],
    folder: Folder,
    every: str | None,
) -> StoredTable:
    """Aggregate ``metrics`` by key for each batch and add them to the stored totals.

    ``facts`` contains only the topic, partition, offset and the columns needed for aggregation, so
    deduplication does not shuffle message payloads.
    """

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*keys).agg(
            *(expr.alias(name) for name, expr in metrics.items())
        )

    template_df = facts.withColumns({"deliveries": F.lit(1), "is_new": F.lit(True)})
    totals = StoredTable.create(folder / "totals", aggregate_batch(template_df).schema)

    def update_totals(batch_df: DataFrame, label: str) -> None:
        combined_df = aggregate_batch(batch_df).union(totals.read())
        totals.replace(
            combined_df.groupBy(*keys).agg(
                *(F.sum(name).alias(name) for name in metrics)
            ),
            label,
        )

    for_each_message_batch(facts, update_totals, folder, every)
    return totals


def region_year_totals(
    messages: DataFrame, folder: Folder, every: str | None = None
) -> StoredTable:
    """Maintain the message count and total principal per region and statement year."""
    principal = F.col("orig_prin_amount")
    is_new = F.col("is_new")
    facts = decode(messages).select(
        *MESSAGE_KEY,
        F.coalesce("region", F.lit(BLANK_LABEL.upper())).alias("region"),
        F.coalesce(F.year(PERIOD), F.lit(UNKNOWN_DATE.year)).alias("period_year"),
        principal,
    )
    metrics = {
        "messages": F.count_if(is_new),
        "principal": sum_amount(F.when(is_new & (F.abs(principal) < inf), principal)),
    }
    return _maintain_running_totals(
        facts, ["region", "period_year"], metrics, folder, every
    )


def hourly_traffic(
    messages: DataFrame, folder: Folder, every: str | None = None
) -> StoredTable:
    """Maintain delivery, message, invalid message and byte counts per topic and UTC hour sent."""
    is_new = F.col("is_new")
    facts = messages.select(
        *MESSAGE_KEY,
        F.timestamp_seconds(F.floor(F.unix_seconds("sent_at") / 3600) * 3600).alias(
            "hour_start"
        ),
        is_statement().alias("is_valid"),
        F.coalesce(F.octet_length("msg_value"), F.lit(0)).alias("size"),
    )
    metrics = {
        "deliveries": F.sum("deliveries"),
        "messages": F.count_if(is_new),
        "invalid_messages": F.count_if(is_new & ~F.col("is_valid")),
        "value_bytes": F.sum(F.when(is_new, F.col("size")).otherwise(0)),
    }
    return _maintain_running_totals(
        facts, ["topic", "hour_start"], metrics, folder, every
    )
