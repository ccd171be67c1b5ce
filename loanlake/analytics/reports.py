"""The standard portfolio reports.

They count rows, not loans: a loan appears once for every period in which it was reported. Filter
the input to one period for a point-in-time view of the portfolio. Each report is one aggregation
with a map-side combine, so skew toward one country or region adds no cost.

Reports that count rows take a ``weight``: a SQL expression for the number of statements a row
represents. This lets every report except loan durations also be computed from a :func:`digest`.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.functions.money import known, sum_amount
from loanlake.operators.cleaning import clean, repayment_days, signing_days
from loanlake.operators.statements import latest_statements
from loanlake.schema import CANCELLED_STATUSES, FULLY_REPAID, PERIOD, UNKNOWN_DATE

# Report name -> SQL expressions for the overview's label, sub_label and figure columns.
_OVERVIEW_COLUMNS = {
    "top_countries_by_principal": ("country", "''", "total_amount"),
    "countries_with_cancellations": ("country", "''", "total_requests"),
    "average_repayment_by_country": ("country", "''", "average_repayment_days"),
    "loan_type_counts": ("loan_type", "''", "occurrences"),
    "country_project_counts": ("project_name", "country", "occurrences"),
    "region_principal_share": ("region", "''", "percentage_of_loan"),
    "region_year_principal": ("region", "string(period_year)", "principal"),
    "cancelled_by_region_type": ("region", "loan_type", "cancelled_amount"),
    "loan_durations": ("''", "''", "count(*)"),
}


def loan_durations(raw_df: DataFrame) -> DataFrame:
    """Add to each raw statement the days taken to sign the loan and, if fully repaid, to repay."""
    days_to_repay = F.when(F.col("loan_status") == FULLY_REPAID, repayment_days())
    return raw_df.withColumns(
        {
            "days_to_sign_the_loan": signing_days(),
            "time_taken_for_repayment": days_to_repay,
        }
    )


def top_countries(df: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` countries by original principal, ranking null totals last."""
    amount = F.when(
        F.count(known("orig_prin_amount")) > 0, sum_amount("orig_prin_amount")
    )
    totals_df = df.groupBy("country").agg(amount.alias("total_amount"))
    return totals_df.orderBy(F.desc("total_amount"), F.asc_nulls_last("country")).limit(
        n
    )


def countries_with_cancellations(
    df: DataFrame, statuses: Sequence[str] = CANCELLED_STATUSES, weight: str = "1"
) -> DataFrame:
    """Count all rows, regardless of status, for each country that has had a cancelled loan."""
    has_cancellation = F.bool_or(F.col("loan_status").isin(list(statuses)))
    return (
        df.filter(F.col("country").isNotNull())
        .groupBy("country")
        .agg(
            F.sum(F.expr(weight)).alias("total_requests"),
            has_cancellation.alias("cancelled"),
        )
        .filter("cancelled")
        .drop("cancelled")
        .orderBy(F.desc("total_requests"), "country")
    )


def average_repayment(cleaned_df: DataFrame, weight: str = "1") -> DataFrame:
    """Compute each country's mean scheduled repayment period, rounded to whole days.

    A single unknown duration makes ``average_repayment_days`` infinite; ``finite_average_days``
    excludes such rows.
    """
    days = F.col("time_taken_for_repayment")
    count = F.expr(weight)
    finite_days, finite_count = (
        F.sum(F.when(days < inf, column)) for column in (days, count)
    )
    averages_df = cleaned_df.groupBy("country").agg(
        F.round(F.sum(days) / F.sum(count)).alias("average_repayment_days"),
        F.round(finite_days / finite_count).alias("finite_average_days"),
    )
    return averages_df.orderBy("average_repayment_days", "country")


def compute_average_repayment_of_repaid(raw_df: DataFrame) -> DataFrame:
    """Compute each country's mean repayment period for fully repaid loans; null if it has none."""
    average_days = F.round(F.avg("time_taken_for_repayment")).alias(
        "average_repayment_days"
    )
    return (
        loan_durations(raw_df).groupBy("country").agg(average_days).orderBy("country")
    )


def loan_type_counts(
    cleaned_df: DataFrame, n: int | None = None, weight: str = "1"
) -> DataFrame:
    """Rank loan types by row count, optionally limited to the top ``n``."""
    counts_df = cleaned_df.groupBy("loan_type").agg(
        F.sum(F.expr(weight)).alias("occurrences")
    )
    ranked_df = counts_df.orderBy(F.desc("occurrences"), "loan_type")
    return ranked_df if n is None else ranked_df.limit(n)


def count_rows_by_project(
    cleaned_df: DataFrame, country: str = "India", weight: str = "1"
) -> DataFrame:
    """Rank one country's project names by row count."""
    return (
        cleaned_df.filter(F.col("country") == country)
        .groupBy("project_name", "country")
        .agg(F.sum(F.expr(weight)).alias("occurrences"))
        .orderBy(F.desc("occurrences"), F.asc_nulls_last("project_name"))
    )


def _is_in_year(year: int) -> Column:
    return F.expr(
        f"{PERIOD} BETWEEN make_date({year:d}, 1, 1) AND make_date({year:d}, 12, 31)"
    )


def compute_region_share(cleaned_df: DataFrame, year: int | None = None) -> DataFrame:
    """Compute each region's principal and rounded percentage share, optionally for one year."""
    if year is not None:
        cleaned_df = cleaned_df.filter(_is_in_year(year))
    regions_df = cleaned_df.groupBy("region").agg(
        sum_amount("orig_prin_amount").alias("principal")
    )
    percentage = F.try_divide(
        F.col("principal") * 100, regions_df.agg(sum_amount("principal")).scalar()
    )
    shares_df = regions_df.withColumn("percentage_of_loan", F.round(percentage))
    return shares_df.orderBy(F.desc("percentage_of_loan"), F.asc_nulls_last("region"))


def compute_region_share_for_year(
    raw_df: DataFrame, year: int | None = None
) -> DataFrame:
    """Apply :func:`compute_region_share` to one year (default: latest), counting each loan once.

    Uses each loan's latest valid statement in that year. The year filter is applied as a date
    range before cleaning, so it is pushed down to the scan.
    """
    year = year or raw_df.agg(F.year(F.max(PERIOD))).first()[0] or UNKNOWN_DATE.year
    cleaned_df = clean(raw_df.filter(_is_in_year(year)))
    return compute_region_share(
        latest_statements(cleaned_df, "region", "orig_prin_amount")
    )


def region_year_principal(cleaned_df: DataFrame) -> DataFrame:
    """Sum the original principal by region and statement year."""
    grouped = cleaned_df.groupBy("region", F.year(PERIOD).alias("period_year"))
    return grouped.agg(sum_amount("orig_prin_amount").alias("principal"))


def cancelled_by_region_type(cleaned_df: DataFrame) -> DataFrame:
    """Sum the cancelled amount by region and loan type."""
    grouped = cleaned_df.groupBy("region", "loan_type")
    return grouped.agg(sum_amount("cancelled_amount").alias("cancelled_amount"))


def digest(cleaned_df: DataFrame, country: str = "India") -> DataFrame:
    """Pre-aggregate to the grain the summary reports need, with row counts in ``statements``."""
    days = F.col("time_taken_for_repayment")
    project = F.when(F.col("country") == country, F.col("project_name")).alias(
        "project_name"
    )
    group_keys = [PERIOD, "region", "country", "loan_type", "loan_status", project]
    return cleaned_df.groupBy(*group_keys, (days == inf).alias("endless")).agg(
        F.count("*").alias("statements"),
        F.sum(days).alias("time_taken_for_repayment"),
        *(
            sum_amount(column).alias(column)
            for column in ("orig_prin_amount", "cancelled_amount")
        ),
    )


def build_summary_reports(
    cleaned_df: DataFrame, country: str = "India", weight: str = "1"
) -> dict[str, DataFrame]:
    """Build the eight aggregate portfolio reports, keyed by name."""
    return {
        "top_countries_by_principal": top_countries(cleaned_df),
        "countries_with_cancellations": countries_with_cancellations(
            cleaned_df, weight=weight
        ),
        "average_repayment_by_country": average_repayment(cleaned_df, weight),
        "loan_type_counts": loan_type_counts(cleaned_df, weight=weight),
        "country_project_counts": count_rows_by_project(cleaned_df, country, weight),
        "region_principal_share": compute_region_share(cleaned_df),
        "region_year_principal": region_year_principal(cleaned_df),
        "cancelled_by_region_type": cancelled_by_region_type(cleaned_df),
    }


def build_overview(reports_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Union portfolio reports into rows of ``report``, ``label``, ``sub_label`` and ``figure``."""
    report_dfs = (
        reports_by_name[name].selectExpr(
            f"'{name}'", label, sub_label, f"double({metric})"
        )
        for name, (label, sub_label, metric) in _OVERVIEW_COLUMNS.items()
        if name in reports_by_name
    )
    return reduce(DataFrame.union, report_dfs).toDF(
        "report", "label", "sub_label", "figure"
    )
