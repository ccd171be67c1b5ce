"""Maintenance of a history table whose catalog name stays the same across all write operations."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.functions.money import sum_amount
from loanlake.jobs.history import upsert_corrections, compact_in_place, insert_missing
from loanlake.jobs.ingest import load_statement_files
from loanlake.jobs.reporting import write_portfolio_reports
from loanlake.schema import LOAN, PERIOD, STATEMENT_KEY
from loanlake.sources.catalog import scan_statements
from loanlake.sources.folders import Folder
from loanlake.sources.scratch import materialize_to_parquet


@dataclass(frozen=True)
class HistoryInputs:
    """Job inputs: source file ``lines``, statements to insert if missing, and corrections."""

    lines: DataFrame
    additions: DataFrame
    corrections: DataFrame


def _compute_period_metrics(df: DataFrame) -> DataFrame:
    return df.groupBy(PERIOD).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(LOAN).alias("loans"),
        sum_amount("orig_prin_amount").alias("principal"),
        sum_amount("due_to_ibrd").alias("exposure"),
    )


def maintain_history(
    inputs: HistoryInputs, folder: Folder, history_name: str, latest_name: str
) -> DataFrame:
    """Load the history, apply inserts and upserts, compact it, and write the nine reports.

    The source files populate the history and latest tables. The latest table is upserted last, as
    additional corrections. Rows with a null key go to ``keyless`` and malformed records to
    ``quarantine``. Returns per-period metrics read from the catalog table after each ``stage``.
    """
    table_names = {"history": history_name, "latest": latest_name}
    tables = load_statement_files(inputs.lines, folder, table_names)
    history = tables["history"]
    null_key_folder = folder / "keyless"
    stage_metrics = []

    def record_metrics(stage: str) -> None:
        metrics_df = _compute_period_metrics(folder.spark.table(history_name))
        stage_metrics.append(
            materialize_to_parquet(metrics_df.select(F.lit(stage).alias("stage"), "*"))
        )

    record_metrics("load")
    insert_missing(history, inputs.additions, STATEMENT_KEY)
    record_metrics("insert")
    upsert_corrections(history, inputs.corrections, null_key_folder)
    record_metrics("upsert")
    upsert_corrections(history, folder.spark.table(latest_name), null_key_folder)
    record_metrics("latest")
    compact_in_place(history, null_key_folder)
    record_metrics("compact")
    write_portfolio_reports(
        scan_statements(folder.spark, history_name), folder / "reports"
    )
    return reduce(DataFrame.union, stage_metrics)
