"""Queries that train a model and return its scores."""

from pyspark.sql import DataFrame, SparkSession

from loanlake.models import loan_terms, segments, surprises
from loanlake.sources.tables import read_history, read_table


def cancellation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cancellation risk for each loan."""
    return loan_terms.predict_cancellation_risk(read_history(spark, data_dir))


def signing_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the days from approval to signing for each loan."""
    return loan_terms.predict_signing_delay(read_history(spark, data_dir))


def country_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster countries into four segments by their mix of loan types."""
    return segments.country_segments(read_history(spark, data_dir))


def unusual_statement_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score and reason for each row of the new snapshot."""
    snapshot_df = read_table(spark, data_dir, "loan_snapshot")
    return surprises.score_snapshot(read_history(spark, data_dir), snapshot_df)
