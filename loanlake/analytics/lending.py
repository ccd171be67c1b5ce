"""Analyses of lending activity and loan terms. Raw rows are deduplicated to avoid double counting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlake.functions.labels import filled, is_non_empty, region_label
from loanlake.functions.money import zero_if_missing, round_to_cents, sum_amount
from loanlake.functions.months import month_number
from loanlake.operators.cleaning import signing_days
from loanlake.operators.statements import latest_statements, statements
from loanlake.schema import PERIOD

APPROVAL_DATE_COL = "board_approval_date"
PRINCIPAL_COL = "orig_prin_amount"


def compute_new_lending_share(df: DataFrame) -> DataFrame:
    """Compute each region's share of the principal approved in each year."""
    region_totals = (
        latest_statements(df, "region", APPROVAL_DATE_COL, PRINCIPAL_COL)
        .filter(F.col(APPROVAL_DATE_COL).isNotNull())
        .groupBy(F.year(APPROVAL_DATE_COL).alias("approval_year"), region_label())
        .agg(F.count("*").alias("loans"), sum_amount(PRINCIPAL_COL).alias("principal"))
    )
    annual_principal = F.sum("principal").over(Window.partitionBy("approval_year"))
    return region_totals.withColumn(
        "share", F.try_divide("principal", annual_principal)
    )


def get_top_regions_by_cancellations(df: DataFrame) -> DataFrame:
    """Return the region with the largest cancelled amount for each loan type."""
    cancelled = round_to_cents(zero_if_missing("cancelled_amount"))
    top_region = F.min(
        F.struct((-F.col("amount")).alias("rank"), "region", "amount", "loans")
    )
    return (
        latest_statements(df, "region", "loan_type", "cancelled_amount")
        .filter(is_non_empty("region") & is_non_empty("loan_type"))
        .groupBy("loan_type", region_label())
        .agg(F.sum(cancelled).alias("amount"), F.count_if(cancelled > 0).alias("loans"))
        .groupBy("loan_type")
        .agg(top_region.alias("top"))
        .select(
            "loan_type",
            "top.region",
            F.col("top.amount").cast("double").alias("cancelled_amount"),
            F.col("top.loans").alias("cancelled_loans"),
        )
    )


def compute_vintage_curves(df: DataFrame) -> DataFrame:
    """Compute the share of principal disbursed, by approval year and loan age in months."""
    age_months = month_number(PERIOD) - month_number(APPROVAL_DATE_COL)
    return (
        statements(df, APPROVAL_DATE_COL, PRINCIPAL_COL, "disbursed_amount")
        .filter((F.col(PRINCIPAL_COL) > 0) & F.col("disbursed_amount").isNotNull())
        .filter(F.col(APPROVAL_DATE_COL) <= F.col(PERIOD))
        .groupBy(
            F.year(APPROVAL_DATE_COL).alias("approval_year"),
            age_months.alias("age_months"),
        )
        .agg(
            F.count("*").alias("statements"),
            sum_amount(PRINCIPAL_COL).alias("principal"),
            (sum_amount("disbursed_amount") / sum_amount(PRINCIPAL_COL)).alias(
                "disbursed_share"
            ),
        )
    )


def compute_signing_delay_percentiles(df: DataFrame) -> DataFrame:
    """Compute the exact median and p90 of days from approval to signing, per region and loan type.

    Delays are whole days, so they are counted per value first. The percentiles then come from a
    histogram whose size depends on the number of distinct delays, not the number of loans.
    """
    percentiles = F.percentile("delay", [0.5, 0.9], F.col("loans"))
    return (
        latest_statements(
            df, "region", "loan_type", "agreement_signing_date", APPROVAL_DATE_COL
        )
        .select(region_label(), "loan_type", signing_days().alias("delay"))
        .dropna(subset=["loan_type", "delay"])
        .groupBy("region", "loan_type", "delay")
        .agg(F.count("*").alias("loans"))
        .groupBy("region", "loan_type")
        .agg(
            F.sum("loans").alias("loans"),
            percentiles[0].alias("median_days"),
            percentiles[1].alias("p90_days"),
        )
    )


def summarize_project_financing(df: DataFrame) -> DataFrame:
    """Summarize each project's loans, labelled with its most frequent project name.

    Grouping sets count loans per name and per country in one pass, then the counts are combined per
    project. This avoids collecting an unbounded set of names and countries for each project.
    """
    metric_cols = {
        "principal": PRINCIPAL_COL,
        "disbursed": "disbursed_amount",
        "cancelled": "cancelled_amount",
    }
    project_col = "project_id"
    name_col = "project_name"
    country_col = "country_code"
    preaggregated_df = (
        latest_statements(
            df,
            project_col,
            name_col,
            country_col,
            APPROVAL_DATE_COL,
            *metric_cols.values(),
        )
        .filter(is_non_empty(project_col))
        .withColumns({name_col: filled(name_col), country_col: filled(country_col)})
        .groupingSets(
            [[project_col, name_col], [project_col, country_col]],
            project_col,
            name_col,
            country_col,
        )
        .agg(
            (F.grouping(country_col) == 1).alias("per_name"),
            F.count("*").alias("loans"),
            F.min(APPROVAL_DATE_COL).alias("first_approval"),
            *(
                sum_amount(column).alias(metric)
                for metric, column in metric_cols.items()
            ),
        )
    )
    is_name_group = F.col("per_name")
    name_sort_key = F.when(
        F.col(name_col).isNotNull(), F.struct(-F.col("loans"), name_col)
    )
    return preaggregated_df.groupBy(project_col).agg(
        F.min_by(name_col, name_sort_key).alias(name_col),
        F.sum(F.when(is_name_group, F.col("loans"))).alias("loans"),
        F.count(country_col).alias("countries"),
        F.min("first_approval").alias("first_approval"),
        *(
            sum_amount(F.when(is_name_group, F.col(metric))).alias(metric)
            for metric in metric_cols
        ),
    )
