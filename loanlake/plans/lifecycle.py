"""Queries that track loans across statement periods."""

from pyspark.sql import DataFrame, SparkSession

from loanlake.analytics import lifecycle
from loanlake.sources.tables import read_history, read_table


def loan_status_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each loan's status."""
    return lifecycle.build_status_scd2(read_history(spark, data_dir))


def monthly_loan_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each loan's disbursements, repayments and cancellations between statements."""
    return lifecycle.compute_monthly_flows(read_history(spark, data_dir))


def quarter_end_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's position as of each quarter end."""
    return lifecycle.compute_quarter_end_positions(read_history(spark, data_dir))


def stalled_disbursements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals of a year or more in which a loan had undrawn funds but no disbursements."""
    return lifecycle.find_stalled_disbursements(read_history(spark, data_dir))


def snapshot_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loans added, removed or changed in the new snapshot."""
    snapshot_df = read_table(spark, data_dir, "loan_snapshot")
    return lifecycle.build_change_feed(read_history(spark, data_dir), snapshot_df)


def status_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month loan status transition matrix."""
    return lifecycle.count_status_transitions(read_history(spark, data_dir))


def status_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the number of loans in each status over the next 24 months."""
    return lifecycle.forecast_status_counts(read_history(spark, data_dir))
