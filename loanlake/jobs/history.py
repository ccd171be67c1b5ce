"""Statement history maintenance: merges, corrections, backfills and compaction.

The history is partitioned by period, so each job reads and rewrites only the affected partitions.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanlake.operators.key_filters import split_by_bloom_filter
from loanlake.operators.merging import anti_join_by_keys
from loanlake.operators.skew import join_lookup
from loanlake.operators.statements import (
    deduplicate_by_rank,
    has_key,
    in_periods,
    collect_periods,
)
from loanlake.schema import LOAN, PERIOD, STATEMENT_KEY
from loanlake.sources.folders import Folder
from loanlake.sources.scratch import materialize_to_parquet
from loanlake.sources.stored_tables import StoredTable

log = logging.getLogger(__name__)

# Optional metadata columns of a history table. Incoming rows may omit them in a merge.
COPY_COUNT_COL = "copies"
METADATA_COLUMNS = {"file_name", "line_no", "file_digest", COPY_COUNT_COL}

COMPLETED_PERIODS_SCHEMA = StructType().add(PERIOD, "date").add("source_rows", "long")


class ReconciliationError(RuntimeError):
    """Raised when a loaded period's row count doesn't match the source."""


def open_history(
    folder: Folder, initial_df: DataFrame, file_format: str = "parquet"
) -> StoredTable:
    """Open the history table, seeding it with ``initial_df`` if it has never been loaded."""
    history = StoredTable.create(folder, initial_df.schema, PERIOD, file_format)
    if history.is_new():
        history.append(initial_df, "start", regroup=False)
    return history


def store(
    df: DataFrame, folder: Folder, partition_by: str | None = None
) -> StoredTable:
    """Overwrite the stored table in ``folder`` with ``df``, creating the table if needed."""
    table = StoredTable.create(folder, df.schema, partition_by)
    table.replace(df)
    return table


def _compute_content_hash(df: DataFrame) -> str:
    """Return an order-independent fingerprint built from the row count and a checksum."""
    hashes = F.xxhash64(F.struct("*").cast("string")).cast("decimal(20)")
    count, checksum = df.agg(F.count("*"), F.sum(hashes)).first()
    return f"{count}-rows-{int(checksum or 0) % 2**64:016x}"


def _quarantine_null_keys(df: DataFrame, quarantine: Folder) -> None:
    """Append rows with a null key to the quarantine table. Idempotent for the same input."""
    null_key_df = df.filter(~has_key()).withColumn("reason", F.lit("no_key"))
    StoredTable.create(quarantine, null_key_df.schema).append(
        null_key_df, _compute_content_hash(df)
    )


def _with_metadata_columns(df: DataFrame, history: StoredTable) -> DataFrame:
    """Align ``df`` with the history schema. Missing metadata is null, except ``copies`` (1)."""
    missing_fields = [
        field
        for field in history.schema
        if field.name in METADATA_COLUMNS - {*df.columns}
    ]
    defaults = {
        c.name: F.lit(1 if c.name == COPY_COUNT_COL else None).cast(c.dataType)
        for c in missing_fields
    }
    return df.withColumns(defaults).select(history.schema.names)


def insert_missing(
    history: StoredTable,
    updates_df: DataFrame,
    keys: Sequence[str] = (PERIOD,),
    label: str | None = None,
) -> None:
    """Insert rows whose key is not yet in the history. Nothing is updated or deleted.

    The default merge key is the period, so no rows are added to existing periods. Include the loan
    number in ``keys`` to also insert late-arriving loans into their periods.
    """
    history.finish_change()
    if label is not None and history.has(label):
        log.info("%s has already been merged", label)
        return
    existing_df = history.read()
    if PERIOD in keys:
        existing_df = existing_df.filter(in_periods(collect_periods(updates_df)))
    missing_df = anti_join_by_keys(
        _with_metadata_columns(updates_df, history), existing_df, keys
    )
    history.append(missing_df, label, regroup=False)


def upsert_corrections(
    history: StoredTable, snapshot_df: DataFrame, quarantine: Folder
) -> DataFrame:
    """Upsert one snapshot row per loan and period, replacing all existing rows with that key.

    Snapshot rows with a null key are appended to the quarantine table. Returns the upserted keys
    with a ``merge_action`` of 'replaced' or 'inserted'.
    """
    history.finish_change()
    aligned_df = _with_metadata_columns(snapshot_df, history)
    _quarantine_null_keys(aligned_df, quarantine)
    valid_df = aligned_df.filter(has_key())
    existing_df = history.read().filter(in_periods(collect_periods(valid_df)))
    existing_keys_df = existing_df.groupBy(STATEMENT_KEY).agg(
        F.lit("replaced").alias("merge_action")
    )
    changes_df = materialize_to_parquet(
        deduplicate_by_rank(valid_df, STATEMENT_KEY)
        .join(existing_keys_df, STATEMENT_KEY, "left")
        .fillna("inserted", ["merge_action"])
    )
    unchanged_df = anti_join_by_keys(existing_df, changes_df, STATEMENT_KEY)
    history.replace_partitions(
        unchanged_df.unionByName(changes_df.drop("merge_action")), regroup=False
    )
    return changes_df.select(*STATEMENT_KEY, "merge_action")


def upsert(
    history: StoredTable, snapshot_df: DataFrame, quarantine: Folder
) -> DataFrame:
    """Run :func:`upsert_corrections` and return the full history, marking untouched rows 'kept'."""
    actions_df = upsert_corrections(history, snapshot_df, quarantine)
    updated_df = history.read()
    may_have_changed = (in_periods(collect_periods(actions_df)) & has_key()).eqNullSafe(
        True
    )
    annotated_df = join_lookup(
        updated_df.filter(may_have_changed), actions_df, STATEMENT_KEY
    )
    merged_df = updated_df.filter(~may_have_changed).unionByName(
        annotated_df, allowMissingColumns=True
    )
    return merged_df.fillna("kept", ["merge_action"])


def _count_rows_by_period(df: DataFrame) -> dict[date | None, int]:
    return dict(df.groupBy(PERIOD).count().collect())


def _validate_row_counts(
    expected_counts: dict[date | None, int], loaded_df: DataFrame
) -> None:
    actual_counts = _count_rows_by_period(
        loaded_df.filter(in_periods(list(expected_counts)))
    )
    mismatches = [
        f"{period} has {actual_counts.get(period, 0)} rows instead of {expected_count}"
        for period, expected_count in expected_counts.items()
        if actual_counts.get(period) != expected_count
    ]
    if mismatches:
        raise ReconciliationError("; ".join(mismatches))


def backfill(
    source_df: DataFrame, folder: Folder, periods_per_batch: int = 24
) -> tuple[StoredTable, StoredTable]:
    """Backfill a table partitioned by period. Return it and the checkpoint of completed periods.

    A period is checkpointed once it is written and its row count is validated. A restarted run
    skips completed periods and fully overwrites the others, replacing any partial writes.
    A row count mismatch with the source fails the job, even for previously completed periods.
    """
    table = StoredTable.create(folder / "statements", source_df.schema, PERIOD)
    checkpoint = StoredTable.create(
        folder / "finished_periods", COMPLETED_PERIODS_SCHEMA
    )
    counts_df = materialize_to_parquet(
        source_df.groupBy(PERIOD).agg(F.count("*").alias("source_rows"))
    )
    expected_counts = dict(counts_df.collect())
    completed = set(collect_periods(checkpoint.read())) & set(expected_counts)
    if completed:
        _validate_row_counts(
            {period: expected_counts[period] for period in completed}, table.read()
        )
    pending = sorted(
        set(expected_counts) - completed, key=lambda period: period or date.min
    )
    log.info(
        "%d periods are finished and %d still to load", len(completed), len(pending)
    )
    for offset in range(0, len(pending), periods_per_batch):
        batch = pending[offset : offset + periods_per_batch]
        table.replace_partitions(source_df.filter(in_periods(batch)))
        _validate_row_counts(
            {period: expected_counts[period] for period in batch}, table.read()
        )
        checkpoint.append(counts_df.filter(in_periods(batch)))
    return table, checkpoint


def _deduplicate_by_key(df: DataFrame, count_as: str | None = None) -> DataFrame:
    """Keep the highest-sorting row per loan and period, shuffling only potential duplicates."""
    valid_df = df.filter(has_key())
    duplicate_keys_df = (
        valid_df.groupBy(STATEMENT_KEY).count().filter(F.col("count") > 1)
    )
    candidates_df, unique_df = split_by_bloom_filter(
        valid_df, materialize_to_parquet(duplicate_keys_df), STATEMENT_KEY
    )
    if count_as is not None:
        unique_df = unique_df.select("*", F.lit(1).cast("long").alias(count_as))
    return unique_df.union(
        deduplicate_by_rank(candidates_df, STATEMENT_KEY, count_as=count_as)
    )


def compact(df: DataFrame, folder: Folder, quarantine: Folder) -> StoredTable:
    """Store one intact row per loan and period, with the key's original row count in ``copies``.

    Rows with a null key are quarantined.
    """
    _quarantine_null_keys(df.filter(~has_key()), quarantine)
    return store(_deduplicate_by_key(df, count_as=COPY_COUNT_COL), folder, PERIOD)


def compact_in_place(history: StoredTable, quarantine: Folder) -> None:
    """Deduplicate the history in place by loan and period, and quarantine rows with a null key."""
    history.finish_change()
    df = history.read()
    _quarantine_null_keys(df.filter(~has_key()), quarantine)
    history.replace(_deduplicate_by_key(df), regroup=False)


def refresh_loan_book(
    history_df: DataFrame, snapshot_df: DataFrame, folder: Folder
) -> StoredTable:
    """Store each loan's latest row with a non-null status, tagged with its ``origin``.

    Within a period, the snapshot takes precedence over the history.
    """
    combined_df = history_df.withColumn("origin", F.lit("history")).unionByName(
        snapshot_df.withColumn("origin", F.lit("snapshot"))
    )
    candidates_df = combined_df.dropna(subset=[*STATEMENT_KEY, "loan_status"])
    return store(
        deduplicate_by_rank(candidates_df, [LOAN], rank_by=[PERIOD, "origin"]), folder
    )
