"""Queries that run history table maintenance jobs and return the results."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.jobs import history
from loanlake.jobs.catalog_history import HistoryInputs, maintain_history
from loanlake.jobs.release import release_complete_periods
from loanlake.jobs.snapshots import (
    SnapshotDelivery,
    MergeFolders,
    merge_snapshot,
    snapshot_to_items,
)
from loanlake.jobs.star_schema import StarSchema
from loanlake.operators.cleaning import clean
from loanlake.operators.lookups import Lookups
from loanlake.schema import STATEMENT_KEY
from loanlake.sources.scratch import create_scratch_folder
from loanlake.sources.tables import (
    catalog_history,
    read_history,
    read_lookups,
    read_table,
)


def _prepare_merge_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[str, Lookups, SnapshotDelivery, MergeFolders]:
    lines_df = read_table(spark, data_dir, "statement_lines")
    return (
        catalog_history(spark, data_dir),
        read_lookups(spark, data_dir),
        SnapshotDelivery(
            "latest", lines_df.filter(F.col("file_name").startswith("latest/"))
        ),
        MergeFolders.under(create_scratch_folder(spark, "snapshot-chain")),
    )


def merge_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new periods from the latest files into the cleaned history and export it."""
    return merge_snapshot(*_prepare_merge_inputs(spark, data_dir)).read()


def snapshot_to_key_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest files, load the key-value table and return its items as typed columns."""
    return snapshot_to_items(*_prepare_merge_inputs(spark, data_dir)).statements()


def merge_by_loan_and_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert snapshot statements whose (loan, period) key is not already in the history."""
    table = history.open_history(
        create_scratch_folder(spark, "history"), read_history(spark, data_dir)
    )
    history.insert_missing(
        table, read_table(spark, data_dir, "loan_snapshot"), STATEMENT_KEY
    )
    return table.read()


def upsert_restated_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the snapshot's statements into the history."""
    folder = create_scratch_folder(spark, "upsert")
    table = history.open_history(folder / "history", read_history(spark, data_dir))
    snapshot_df = read_table(spark, data_dir, "loan_snapshot")
    return history.upsert(table, snapshot_df, folder / "quarantine")


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the history, deduplicated by loan and period."""
    folder = create_scratch_folder(spark, "compaction")
    history_df = read_history(spark, data_dir)
    return history.compact(history_df, folder / "history", folder / "quarantine").read()


def current_loan_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the latest statement for each loan."""
    snapshot_df = read_table(spark, data_dir, "loan_snapshot")
    folder = create_scratch_folder(spark, "loan-book")
    return history.refresh_loan_book(
        read_history(spark, data_dir), snapshot_df, folder
    ).read()


def catalog_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run load, merge, upsert and compaction on a catalog table and return per-stage metrics."""
    table_names = ("statement_lines", "loan_history", "loan_snapshot")
    inputs = HistoryInputs(*(read_table(spark, data_dir, name) for name in table_names))
    folder = create_scratch_folder(spark, "catalog-history")
    suffix = uuid4().hex[:12]
    return maintain_history(inputs, folder, f"history_{suffix}", f"latest_{suffix}")


def release_complete_periods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release the snapshot's complete new periods for merging and return each period's status."""
    snapshot_df = read_table(spark, data_dir, "loan_snapshot")
    folder = create_scratch_folder(spark, "release")
    return release_complete_periods(read_history(spark, data_dir), snapshot_df, folder)


def dimensional_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history, then the snapshot's new periods, into fact and dimension tables."""
    model = StarSchema.at(create_scratch_folder(spark, "star"))
    lookups = read_lookups(spark, data_dir)
    model.load(clean(read_history(spark, data_dir), lookups), 1)
    model.load_new_periods(
        clean(read_table(spark, data_dir, "loan_snapshot"), lookups), 2
    )
    return model.statements()
