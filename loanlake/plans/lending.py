"""Queries on loan terms, counting each loan once."""

from pyspark.sql import DataFrame, SparkSession

from loanlake.analytics import lending
from loanlake.sources.tables import read_history


def region_share_of_new_lending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's share of new lending by approval year."""
    return lending.compute_new_lending_share(read_history(spark, data_dir))


def top_cancelling_region_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region with the largest cancelled amount for each loan type."""
    return lending.get_top_regions_by_cancellations(read_history(spark, data_dir))


def vintage_disbursement_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the disbursed share of principal by approval year and loan age."""
    return lending.compute_vintage_curves(read_history(spark, data_dir))


def signing_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and p90 days from approval to signing per region and loan type."""
    return lending.compute_signing_delay_percentiles(read_history(spark, data_dir))


def project_financing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loan counts and amounts by project."""
    return lending.summarize_project_financing(read_history(spark, data_dir))
