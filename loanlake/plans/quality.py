"""Data quality queries on the raw statements."""

from pyspark.sql import DataFrame, SparkSession

from loanlake.analytics import quality
from loanlake.jobs.ingest import quarantine_dropped
from loanlake.jobs.lookups import derive_country_list
from loanlake.operators.lookups import flag_selected_pairs
from loanlake.sources.scratch import create_scratch_folder
from loanlake.sources.tables import read_history, read_table


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each statement column."""
    return quality.count_missing_values(read_history(spark, data_dir))


def cleaning_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows dropped by cleaning and reconcile all input rows by period and outcome."""
    history_df = read_history(spark, data_dir)
    quarantine_dropped(history_df, create_scratch_folder(spark, "dropped-statements"))
    return quality.summarize_cleaning_outcomes(history_df)


def statement_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans whose balances do not reconcile or whose dates are out of order."""
    return quality.find_rule_violations(read_history(spark, data_dir))


def conflicting_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans with conflicting statements for the same period."""
    return quality.find_conflicting_statements(read_history(spark, data_dir))


def snapshot_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored statements restated by the new snapshot, per period and column."""
    snapshot_df = read_table(spark, data_dir, "loan_snapshot")
    return quality.count_restatements(read_history(spark, data_dir), snapshot_df)


def missing_statement_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each loan's monthly statement history."""
    return quality.find_missing_months(read_history(spark, data_dir))


def country_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country code's names with their date ranges, plus its current name."""
    return quality.build_country_name_history(read_history(spark, data_dir))


def build_country_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a country list derived from the statements and flag the code/name pairs lookups use."""
    folder = create_scratch_folder(spark, "country-list") / "countries"
    return flag_selected_pairs(
        derive_country_list(read_history(spark, data_dir), folder)
    )
