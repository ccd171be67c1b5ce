"""Queries on outstanding debt."""

from pyspark.sql import DataFrame, SparkSession

from loanlake.analytics import exposure
from loanlake.sources.tables import read_history, read_table


def country_exposure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's debt per period, with its change, moving average and rank."""
    return exposure.compute_exposure_trend(read_history(spark, data_dir))


def steepest_exposure_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three countries with the largest decrease in debt within a year."""
    return exposure.find_largest_exposure_drops(read_history(spark, data_dir))


def exposure_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of debt across countries for each period."""
    return exposure.concentration(read_history(spark, data_dir))


def portfolio_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals per period, with subtotals by region, country and loan type."""
    return exposure.compute_portfolio_rollup(read_history(spark, data_dir))


def overdue_loan_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the debt outstanding after the last scheduled repayment, grouped by age."""
    return exposure.compute_overdue_ageing(read_history(spark, data_dir))


def projected_repayments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast principal repayments per country and year."""
    return exposure.forecast_repayments(read_history(spark, data_dir))


def top_borrowers_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five borrowers in each country by outstanding debt."""
    return exposure.get_top_borrowers(read_history(spark, data_dir))


def guarantor_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the domestic and foreign debt guaranteed by each country."""
    countries = read_table(spark, data_dir, "country_lookup")
    return exposure.compute_guarantor_exposure(read_history(spark, data_dir), countries)


def guarantee_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by how much others depend on their guarantees, using PageRank."""
    return exposure.compute_guarantor_pagerank(read_history(spark, data_dir))


def exposure_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate each country's debt trend twelve months ahead."""
    return exposure.forecast_exposure(read_history(spark, data_dir))


def repayment_arrears(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the loans that are behind their repayment schedule, by country."""
    return exposure.compute_repayment_arrears(read_history(spark, data_dir))


def debt_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movements that reconcile each month's opening and closing debt."""
    return exposure.compute_roll_forward(read_history(spark, data_dir))
