"""Approximate queries based on sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession

from loanlake.analytics import estimates
from loanlake.sources.tables import read_history


def approx_distinct_loans_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct loan and borrower counts per region, by year and across all years."""
    return estimates.estimate_distinct_counts(read_history(spark, data_dir))


def approx_principal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of loan principal per loan type and year."""
    return estimates.estimate_principal_quantiles(read_history(spark, data_dir))


def monetary_unit_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of loans, weighted by outstanding balance."""
    return estimates.draw_monetary_unit_sample(read_history(spark, data_dir))
