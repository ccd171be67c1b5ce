"""Queries for statement cleaning, the standard reports and the reporting jobs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.analytics import reports
from loanlake.jobs.history import open_history
from loanlake.jobs.refresh import refresh_reports
from loanlake.jobs.reporting import run_portfolio_reports, run_raw_reports
from loanlake.operators.cleaning import clean
from loanlake.sources.catalog import scan_statements
from loanlake.sources.scratch import create_scratch_folder
from loanlake.sources.tables import (
    catalog_history,
    read_history,
    read_lookups,
    read_table,
)


def _read_cleaned_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the history, skipping lookups as no report reads the columns they affect."""
    return clean(read_history(spark, data_dir))


def clean_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned 32-column history."""
    raw_df = scan_statements(spark, catalog_history(spark, data_dir))
    return clean(raw_df, read_lookups(spark, data_dir))


def loan_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add signing and repayment durations, in days, to each raw statement."""
    return reports.loan_durations(read_history(spark, data_dir))


def top_countries_by_principal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three countries by total original principal."""
    return reports.top_countries(_read_cleaned_history(spark, data_dir))


def countries_with_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count statements for each country that has had a cancelled loan."""
    return reports.countries_with_cancellations(_read_cleaned_history(spark, data_dir))


def average_repayment_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean scheduled repayment period per country."""
    return reports.average_repayment(_read_cleaned_history(spark, data_dir))


def loan_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count statements per loan type."""
    return reports.loan_type_counts(_read_cleaned_history(spark, data_dir))


def country_project_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count statements per project name for India."""
    # Filter before cleaning relabels blank countries so the predicate is pushed down to the scan.
    history_df = read_history(spark, data_dir).filter(F.col("country") == "India")
    return reports.count_rows_by_project(clean(history_df), "India")


def region_principal_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's principal and percentage of the total."""
    return reports.compute_region_share(_read_cleaned_history(spark, data_dir))


def latest_year_region_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's principal and share for the latest year, counting each loan once."""
    return reports.compute_region_share_for_year(read_history(spark, data_dir))


def region_year_principal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum principal by region and statement year."""
    return reports.region_year_principal(_read_cleaned_history(spark, data_dir))


def cancelled_by_region_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cancelled amounts by region and loan type."""
    return reports.cancelled_by_region_type(_read_cleaned_history(spark, data_dir))


def portfolio_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the portfolio report job and union its reports into one overview."""
    folder = create_scratch_folder(spark, "portfolio-reports")
    table = catalog_history(spark, data_dir)
    lookups = read_lookups(spark, data_dir)
    report_dfs = run_portfolio_reports(
        table, lookups, folder / "reports", folder / "exports"
    )
    return reports.build_overview(report_dfs)


def refresh_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the snapshot's corrections, refresh the reports and return their old and new values."""
    folder = create_scratch_folder(spark, "report-refresh")
    history_table = open_history(folder / "history", read_history(spark, data_dir))
    snapshot_df = read_table(spark, data_dir, "loan_snapshot")
    return refresh_reports(history_table, folder / "reports", snapshot_df)


def raw_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report job on raw statements and union its three country-level reports."""
    folder = create_scratch_folder(spark, "raw-reports")
    report_dfs = run_raw_reports(catalog_history(spark, data_dir), folder)
    aligned_dfs = (
        df.selectExpr(
            f"'{name}' AS report", "country", f"double({df.columns[1]}) AS figure"
        )
        for name, df in report_dfs.items()
        if name != "loan_durations"
    )
    return reduce(DataFrame.union, aligned_dfs)
