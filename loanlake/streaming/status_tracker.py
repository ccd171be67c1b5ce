"""Track the current status of each loan from messages that may arrive out of order.

A late message can belong to an earlier period and alter a loan's status change count. Each loan
row therefore stores a ``timeline`` of the latest message per period, which is one small entry per
month. Each batch is first deduplicated to these entries, and then reads and rewrites only the
partitions of the affected loans.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.operators.statements import deduplicate_by_rank
from loanlake.schema import LOAN, MESSAGE_KEY, PERIOD, STATEMENT_KEY, UNKNOWN_DATE
from loanlake.sources.folders import Folder
from loanlake.sources.stored_tables import KeyedTable
from loanlake.streaming.batches import for_each_batch
from loanlake.streaming.consumers import decode

STATUS = "loan_status"
_PRECEDENCE = ["sent_at", *MESSAGE_KEY]
_ENTRY_COLUMNS = [PERIOD, *_PRECEDENCE, STATUS]


def _extract_status_entries(messages: DataFrame) -> DataFrame:
    statements = decode(messages, _PRECEDENCE).select(LOAN, *_ENTRY_COLUMNS)
    return statements.dropna(subset=[LOAN, STATUS]).filter(
        F.col(PERIOD) != UNKNOWN_DATE
    )


def _build_loan_timelines(entries: DataFrame) -> DataFrame:
    timeline = F.col("timeline")
    status_starts = F.filter(
        timeline,
        lambda entry, i: ~entry[STATUS].eqNullSafe(F.get(timeline, i - 1)[STATUS]),
    )
    return (
        deduplicate_by_rank(entries, STATEMENT_KEY, rank_by=_PRECEDENCE)
        .groupBy(LOAN)
        .agg(F.sort_array(F.collect_list(F.struct(*_ENTRY_COLUMNS))).alias("timeline"))
        .select(
            LOAN,
            F.element_at(timeline, -1)[PERIOD].alias("latest_period"),
            F.element_at(timeline, -1)[STATUS].alias(STATUS),
            F.element_at(status_starts, -1)[PERIOD].alias("status_since"),
            (F.size(status_starts) - 1).cast("long").alias("status_changes"),
            F.size(timeline).cast("long").alias("periods"),
            timeline,
        )
    )


def track_statuses(
    messages: DataFrame, folder: Folder, every: str | None = None
) -> KeyedTable:
    """Maintain one row per loan with its latest status, status start period and change count.

    If a period has multiple messages, the most recently sent one takes precedence.
    """
    schema = _build_loan_timelines(_extract_status_entries(messages)).schema
    status_table = KeyedTable.at(folder / "loans", schema, [LOAN])

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        incoming_df = deduplicate_by_rank(
            _extract_status_entries(batch_df), STATEMENT_KEY, rank_by=_PRECEDENCE
        ).persist()
        try:
            stored_df = status_table.read(keys=incoming_df).select(
                LOAN, F.inline("timeline")
            )
            status_table.put(
                _build_loan_timelines(incoming_df.unionByName(stored_df)), label
            )
        finally:
            incoming_df.unpersist()

    for_each_batch(messages, upsert_batch, folder / "checkpoint", every)
    return status_table
