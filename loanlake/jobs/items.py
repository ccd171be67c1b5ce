"""Jobs that load exports into the key-value table of each loan's latest statement."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.functions.items import item_from_fields
from loanlake.functions.records import to_export_fields, export_key_sql
from loanlake.jobs.ingest import QUARANTINE, append_new_files, compute_file_digests
from loanlake.operators.key_filters import split_by_bloom_filter
from loanlake.operators.lines import export_records, rejected_exports
from loanlake.operators.skew import join_lookup
from loanlake.operators.statements import deduplicate_by_rank
from loanlake.schema import LOAN, PERIOD, STATEMENT_KEY
from loanlake.sources.exports import read_export_version, read_export
from loanlake.sources.folders import Folder
from loanlake.sources.key_value import VERSION_COLUMNS, ItemTable
from loanlake.sources.scratch import materialize_to_parquet


def get_latest_items(lines_df: DataFrame, keys: Sequence[str] = (LOAN,)) -> DataFrame:
    """Return the latest item per key from export lines, ranked by period, then delivery order."""
    records_df = export_records(lines_df).selectExpr(*export_key_sql(), "*")
    latest_df = deduplicate_by_rank(records_df, keys, rank_by=VERSION_COLUMNS)
    return latest_df.select(LOAN, *VERSION_COLUMNS, item_from_fields().alias("item"))


def load_export_lines(lines_df: DataFrame, folder: Folder) -> ItemTable:
    """Upsert valid export records into the folder's item table and quarantine rejected lines."""
    rejected_df = join_lookup(
        rejected_exports(lines_df), compute_file_digests(lines_df), ["file_name"]
    )
    append_new_files(rejected_df, folder / QUARANTINE)
    table = ItemTable.at(folder / "items")
    table.put_newer(get_latest_items(lines_df))
    return table


def load_published_export(export_folder: Folder, table: ItemTable) -> None:
    """Upsert each loan's latest statement from the current export, unless it is already loaded.

    Export row order is arbitrary, so the highest-sorting row in a loan's latest period is kept.
    That period is computed first to avoid sorting or shuffling older rows.
    """
    export_df = (
        read_export(export_folder).replace("", None).filter(F.col(LOAN).isNotNull())
    )
    export_label = f"export-{read_export_version(export_folder).published_at}"
    latest_periods_df = materialize_to_parquet(
        export_df.groupBy(LOAN).agg(F.max(PERIOD).alias(PERIOD))
    )
    candidates_df, _ = split_by_bloom_filter(
        export_df, latest_periods_df, STATEMENT_KEY
    )
    items_df = (
        deduplicate_by_rank(candidates_df, [LOAN], rank_by=[PERIOD])
        .withColumns(
            {"file_name": F.lit(export_label), "line_no": F.lit(0).cast("long")}
        )
        .withColumn("fields", to_export_fields())
        .select(LOAN, *VERSION_COLUMNS, item_from_fields().alias("item"))
    )
    table.put_newer(items_df, label=export_label)
