"""Monthly pipeline: clean, merge and export a delivered snapshot, then load the item table.

Every stage is idempotent and detects its own completed output, so a rerun resumes from the first
incomplete stage and is a no-op once all stages have completed.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from loanlake.functions.parsing import DELIVERY_FORMAT, FieldFormat
from loanlake.jobs.formats import convert_datasets
from loanlake.jobs.history import insert_missing, open_history
from loanlake.jobs.items import load_published_export
from loanlake.operators.cleaning import clean
from loanlake.operators.lines import delivered_statements, rejected_deliveries
from loanlake.operators.lookups import Lookups
from loanlake.schema import CLEANED_SCHEMA
from loanlake.session import run_concurrently
from loanlake.sources.catalog import scan_statements
from loanlake.sources.csv_files import BULK_CODEC, read_like_table, stage_csv
from loanlake.sources.datasets import read_dataset
from loanlake.sources.exports import publish_export
from loanlake.sources.folders import Folder, validate_label
from loanlake.sources.key_value import ItemTable
from loanlake.sources.scratch import materialize_to_parquet
from loanlake.sources.stored_tables import StoredTable


@dataclass(frozen=True)
class SnapshotDelivery:
    """The raw CSV lines of a snapshot, identified by a unique name such as '2020-08'.

    By default, the files have a header row and month/day/year dates.
    """

    name: str
    lines: DataFrame
    header: bool = True
    notation: FieldFormat = DELIVERY_FORMAT

    def __post_init__(self) -> None:
        validate_label(self.name)


@dataclass(frozen=True)
class MergeFolders:
    """Storage locations for the pipeline's staged datasets, tables and export."""

    datasets: Folder
    tables: Folder
    exports: Folder
    history_format: str = "parquet"
    export_compression: str = BULK_CODEC

    @classmethod
    def under(cls, root: Folder) -> "MergeFolders":
        """Return the default layout, with all three folders directly under ``root``."""
        return cls(root / "datasets", root / "tables", root / "exports")


def publish_history(
    history: StoredTable, destination: Folder, compression: str = BULK_CODEC
) -> None:
    """Export the cleaned history, unless the destination already has this version and codec."""
    label = (
        f"{history.folder.path} change {history.changes()} compression {compression}"
    )
    publish_export(history.read(), destination, label, compression)


def merge_snapshot(
    table: str, lookups: Lookups, delivery: SnapshotDelivery, folders: MergeFolders
) -> StoredTable:
    """Insert the new periods of a delivery into the cleaned history, and export that history.

    ``table`` is the raw history table in the catalog. Its schema is used to parse the delivery,
    and its cleaned rows seed the stored history on the first run.
    """
    spark = folders.tables.spark
    raw_df = scan_statements(spark, table)

    def stage_delivery() -> StoredTable:
        dataset = folders.datasets / f"df_csv_{delivery.name}"
        parsed_df = delivered_statements(
            delivery.lines, raw_df.schema, delivery.header, delivery.notation
        )
        stage_csv(clean(parsed_df, lookups), dataset, compression=BULK_CODEC)
        read_staged = partial(read_dataset, text_schema=CLEANED_SCHEMA)
        return convert_datasets(folders.datasets, folders.tables, read_staged)[
            dataset.name
        ]

    def init_history() -> StoredTable:
        return open_history(
            folders.tables / "history", clean(raw_df, lookups), folders.history_format
        )

    def quarantine_rejected() -> None:
        rejected_df = rejected_deliveries(
            delivery.lines, raw_df.schema, delivery.header
        )
        quarantine_table = StoredTable.create(
            folders.tables / "quarantine", rejected_df.schema
        )
        quarantine_table.append(rejected_df, delivery.name)

    updates, history, _ = run_concurrently(
        spark, [stage_delivery, init_history, quarantine_rejected]
    )
    insert_missing(history, updates.read(), label=f"delivery-{delivery.name}")
    publish_history(history, folders.exports, folders.export_compression)
    return history


def merge_headerless(
    table: str,
    lookups: Lookups,
    input_folder: Folder,
    history_folder: Folder,
    file_format: str,
    export_folder: Folder,
    compression: str = BULK_CODEC,
) -> None:
    """Merge new periods from headerless CSV files into the cleaned history, then publish it.

    The files must have the columns of the catalog table ``table`` and yyyy-MM-dd dates. The history
    is stored as ``file_format`` and seeded with that table's cleaned rows on the first run.
    """
    history = open_history(
        history_folder,
        clean(scan_statements(input_folder.spark, table), lookups),
        file_format,
    )
    insert_missing(
        history,
        materialize_to_parquet(clean(read_like_table(input_folder, table), lookups)),
    )
    publish_history(history, export_folder, compression)


def snapshot_to_items(
    table: str, lookups: Lookups, delivery: SnapshotDelivery, folders: MergeFolders
) -> ItemTable:
    """Merge and export a delivery, then update the item table from that export."""
    merge_snapshot(table, lookups, delivery, folders)
    item_table = ItemTable.at(folders.tables / "items")
    load_published_export(folders.exports, item_table)
    return item_table
