"""Reporting jobs. Each report is written as Parquet to a folder of the same name.

A report's folder is replaced only once the new version is fully written, so rerunning after an
interruption leaves no partial or duplicate output.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from loanlake.analytics import reports
from loanlake.operators.cleaning import clean
from loanlake.operators.lookups import Lookups
from loanlake.operators.sizing import repartition_small_input
from loanlake.schema import FULLY_CANCELLED
from loanlake.session import run_concurrently
from loanlake.sources.catalog import scan_statements
from loanlake.sources.csv_files import BULK_CODEC
from loanlake.sources.exports import publish_export
from loanlake.sources.folders import Folder


def write_reports(
    named: Mapping[str, DataFrame], output: Folder, supersede: bool = True
) -> dict[str, DataFrame]:
    """Write each named report and read it back. Keep existing reports if ``supersede`` is false."""

    def write_report(df: DataFrame, folder: Folder) -> DataFrame:
        folder.fill(lambda staging: staging.writer(df).parquet(staging.path), supersede)
        return folder.reader().schema(df.schema).parquet(folder.path)

    write_tasks = (
        partial(write_report, df, output / name) for name, df in named.items()
    )
    return dict(zip(named, run_concurrently(output.spark, write_tasks)))


def write_portfolio_reports(
    raw_df: DataFrame, output: Folder, country: str = "India"
) -> dict[str, DataFrame]:
    """Write the nine reports directly from raw statements in a columnar table."""
    summaries = reports.build_summary_reports(clean(raw_df), country)
    return write_reports(
        {"loan_durations": reports.loan_durations(raw_df), **summaries}, output
    )


def run_portfolio_reports(
    table_name: str,
    lookups: Lookups,
    output: Folder,
    export_folder: Folder,
    country: str = "India",
    compression: str = BULK_CODEC,
) -> dict[str, DataFrame]:
    """Clean a catalog table, write the nine reports, and publish the cleaned rows as CSV.

    The cleaned rows are first materialized as Parquet under 'cleaned', so cleaning runs once and
    reports benefit from column pruning regardless of the source format. Returns the stored reports.
    """
    raw_df = repartition_small_input(scan_statements(output.spark, table_name))
    initial_outputs = write_reports(
        {
            "cleaned": clean(raw_df, lookups),
            "loan_durations": reports.loan_durations(raw_df),
        },
        output,
    )
    cleaned_df = initial_outputs.pop("cleaned")
    summaries = reports.build_summary_reports(cleaned_df, country)
    publish_task = partial(
        publish_export, cleaned_df, export_folder, compression=compression
    )
    _, summary_outputs = run_concurrently(
        output.spark, [publish_task, partial(write_reports, summaries, output)]
    )
    return initial_outputs | summary_outputs


def run_raw_reports(table_name: str, output: Folder) -> dict[str, DataFrame]:
    """Write and return four reports on the raw statements in a catalog table."""
    raw_df = scan_statements(output.spark, table_name)
    report_dfs = {
        "loan_durations": reports.loan_durations(raw_df),
        "top_countries": reports.top_countries(raw_df),
        "fully_cancelled": reports.countries_with_cancellations(
            raw_df, [FULLY_CANCELLED]
        ),
        "average_repayment": reports.compute_average_repayment_of_repaid(raw_df),
    }
    return write_reports(report_dfs, output)
