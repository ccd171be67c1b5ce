"""Incrementally sync new and changed items from export files to a key-value service."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanlake.jobs.ingest import QUARANTINE
from loanlake.jobs.items import get_latest_items
from loanlake.operators.lines import REJECTED_LINES, rejected_exports
from loanlake.schema import CLEANED_SCHEMA, LINE_SCHEMA, LOAN, PERIOD
from loanlake.sources.folders import Folder
from loanlake.sources.key_value import ITEM_TABLE_SCHEMA, VERSION_COLUMNS, send_items
from loanlake.sources.scratch import materialize_to_parquet
from loanlake.sources.stored_tables import KeyedTable, StoredTable
from loanlake.sources.text_files import as_csv_lines, stream_text
from loanlake.streaming.batches import for_each_batch

PUT_LOG_SCHEMA = (
    StructType([CLEANED_SCHEMA[LOAN]])
    .add("put_no", "integer")
    .add(LINE_SCHEMA["file_name"])
    .add(LINE_SCHEMA["line_no"])
    .add(CLEANED_SCHEMA[PERIOD])
    .add("changed_attributes", "integer")
)
_ITEM_STATE_SCHEMA = StructType([*ITEM_TABLE_SCHEMA, PUT_LOG_SCHEMA["put_no"]])


def _count_changed_attributes(old: Column, new: Column) -> Column:
    """Count added, removed and modified attributes. If ``old`` is null, all count as added."""
    matches = F.map_zip_with(
        old, new, lambda _, a, b: F.map_values(a).eqNullSafe(F.map_values(b))
    )
    changed_count = F.size(F.map_filter(matches, lambda _, is_equal: ~is_equal))
    return F.when(old.isNull(), F.size(new)).otherwise(changed_count)


def _select_newer_items(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the incoming items (one per loan and file) that are newer than all preceding versions.

    Adds ``changed_attributes``, the loan's running put count ``put_no``, and ``is_last``, which
    flags the loan's latest item.
    """
    loan_window = Window.partitionBy(LOAN).orderBy(
        F.col("put_no").isNull(), "file_name"
    )
    preceding_rows = loan_window.rowsBetween(Window.unboundedPreceding, -1)
    version = F.struct(*VERSION_COLUMNS)
    is_incoming = F.col("put_no").isNull()
    put_count = F.coalesce("put_no", (F.col("changed_attributes") > 0).cast("int"))
    return (
        stored_df.unionByName(incoming_df, allowMissingColumns=True)
        .withColumn(
            "overtaken",
            (version <= F.max(version).over(preceding_rows)).eqNullSafe(True),
        )
        .filter(~F.col("overtaken"))
        .withColumn("old_item", F.lag("item").over(loan_window))
        .withColumn(
            "changed_attributes",
            _count_changed_attributes(F.col("old_item"), F.col("item")),
        )
        .select(
            *ITEM_TABLE_SCHEMA.names,
            "changed_attributes",
            is_incoming.alias("arrived"),
            F.sum(put_count).over(loan_window).cast("int").alias("put_no"),
            F.lead(LOAN).over(loan_window).isNull().alias("is_last"),
        )
        .filter("arrived")
    )


def send_line_changes(
    stream: DataFrame,
    folder: Folder,
    table_name: str,
    client_factory: Callable[[], object],
    every: str | None = None,
    to_lines: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StoredTable:
    """Sync each loan's latest record from a stream of whole export files to a key-value table.

    Files in a batch are applied in name order, each producing one put per loan whose item it
    changes. ``client_factory`` creates the service client, as in :func:`send_items`.
    Item state is committed last, so delivery is at least once: a restart may resend a put.
    Returns the put log, which records each put exactly once.
    """
    item_state = KeyedTable.at(folder / "held_items", _ITEM_STATE_SCHEMA, [LOAN])
    put_log = StoredTable.create(folder / "puts", PUT_LOG_SCHEMA)
    quarantine = StoredTable.create(folder / QUARANTINE, REJECTED_LINES)

    def sync_batch(batch_df: DataFrame, label: str) -> None:
        if item_state.table.has(label):
            return
        lines = to_lines(batch_df)
        incoming_df = materialize_to_parquet(
            get_latest_items(lines, [LOAN, "file_name"])
        )
        newer_df = materialize_to_parquet(
            _select_newer_items(incoming_df, item_state.read(keys=incoming_df))
        )
        changed_df = newer_df.filter("changed_attributes > 0")
        if not put_log.has(label):
            send_items(changed_df, table_name, client_factory, in_order_of="put_no")
            put_log.append(changed_df, label)
        quarantine.append(rejected_exports(lines), label)
        item_state.put(
            newer_df.filter("is_last").select(_ITEM_STATE_SCHEMA.names), label
        )

    for_each_batch(stream, sync_batch, folder / "checkpoint", every)
    return put_log


def send_file_changes(
    input_dir: Folder,
    folder: Folder,
    table_name: str,
    client_factory: Callable[[], object],
    every: str | None = None,
) -> StoredTable:
    """Like :func:`send_line_changes`, but for CSV files arriving in ``input_dir``."""
    to_lines = partial(as_csv_lines, width=len(CLEANED_SCHEMA))
    return send_line_changes(
        stream_text(input_dir), folder, table_name, client_factory, every, to_lines
    )
