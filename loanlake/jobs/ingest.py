"""Ingestion of delivered text files. Records that can't be loaded are quarantined."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.jobs.history import store
from loanlake.operators.cleaning import drop_reason
from loanlake.operators.lines import (
    broken_records,
    damaged_lines,
    delivered_statements,
    rejected_deliveries,
    unrecovered_lines,
)
from loanlake.operators.skew import join_lookup
from loanlake.schema import PERIOD
from loanlake.session import run_concurrently
from loanlake.sources.folders import Folder
from loanlake.sources.scratch import checkpoint_dataframe, materialize_to_parquet
from loanlake.sources.stored_tables import StoredTable

# Delivery folders with a dedicated target table. All other folders share one table.
TARGETS = ["history", "latest"]
OTHER_TARGETS = "other"
QUARANTINE = "quarantine"
FILE_KEY = ["file_name", "file_digest"]


def target() -> Column:
    """Return the top-level folder of the row's source file."""
    return F.substring_index("file_name", "/", 1)


def compute_file_digests(lines_df: DataFrame) -> DataFrame:
    """Compute a content hash, ``file_digest``, per ``file_name``. Together they identify a file."""
    digest = F.bit_xor(F.xxhash64("line_no", "line_text")).alias("file_digest")
    return lines_df.groupBy("file_name").agg(digest)


def append_new_files(
    rows: DataFrame, folder: Folder, name: str | None = None
) -> StoredTable:
    """Append rows to the table in ``folder``, skipping source files that already have rows in it.

    Statements are partitioned by period. If ``name`` is set, registers the table in the catalog.
    """
    partition_col = PERIOD if PERIOD in rows.columns else None
    table = StoredTable.create(folder, rows.schema, partition_col, name=name)
    if not table.is_new():
        loaded_files_df = materialize_to_parquet(
            table.read().select(FILE_KEY).distinct()
        )
        rows = join_lookup(rows, loaded_files_df, FILE_KEY, "left_anti")
    table.append(rows)
    return table


def load_statement_files(
    lines_df: DataFrame, folder: Folder, catalog_names: Mapping[str, str] | None = None
) -> dict[str, StoredTable]:
    """Load the lender's CSV files into one typed table per delivery folder, plus a quarantine.

    ``catalog_names`` optionally names tables in the catalog. Rows keep their source file and line.

    Files are identified by name and content hash, so new data under a reused name is loaded. Each
    file is appended to a table atomically and only once, even if corrections have since replaced
    all its rows. The job is therefore safe to run incrementally or rerun after an interruption.
    """
    files_df = compute_file_digests(lines_df)
    checkpoint = StoredTable.create(folder / "loaded_files", files_df.schema)
    new_files_df = materialize_to_parquet(
        files_df.join(checkpoint.read(), FILE_KEY, "left_anti")
    )
    lines_df = join_lookup(lines_df, new_files_df, ["file_name"], "inner")
    # The prefix check is logically redundant, but can be pushed down to the scan.
    target_filters = {
        name: F.col("file_name").startswith(name) & (target() == name)
        for name in TARGETS
    }
    output_dfs = {
        name: delivered_statements(lines_df.filter(predicate))
        for name, predicate in target_filters.items()
    }
    output_dfs[OTHER_TARGETS] = delivered_statements(
        lines_df.filter(~target().isin(TARGETS))
    )
    output_dfs[QUARANTINE] = rejected_deliveries(lines_df)
    load_tasks = (
        partial(append_new_files, df, folder / name, (catalog_names or {}).get(name))
        for name, df in output_dfs.items()
    )
    tables = dict(zip(output_dfs, run_concurrently(folder.spark, load_tasks)))
    checkpoint.append(new_files_df)
    return tables


def recover_broken_records(lines_df: DataFrame, folder: Folder) -> StoredTable:
    """Reassemble and store dump records split across lines, and quarantine unrecoverable lines."""
    malformed_df = checkpoint_dataframe(damaged_lines(lines_df))
    recovered_table = store(broken_records(malformed_df), folder / "recovered")
    store(unrecovered_lines(malformed_df, recovered_table.read()), folder / QUARANTINE)
    return recovered_table


def quarantine_dropped(rows: DataFrame, folder: Folder) -> StoredTable:
    """Store the raw statements dropped by cleaning, each with its ``reason``."""
    return store(
        rows.withColumn("reason", drop_reason()).dropna(subset=["reason"]), folder
    )
