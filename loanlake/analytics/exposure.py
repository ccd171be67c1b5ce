"""Exposure: the debt outstanding to the lender, by country and over time.

All reports take raw rows and first deduplicate them to one statement per loan and period.
Loans are aggregated per period before windowing, so no window partition holds all of a country's loans.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlake.functions.labels import filled, is_non_empty, label_or_others
from loanlake.functions.money import zero_if_missing, round_to_cents, sum_amount
from loanlake.functions.months import month_end, month_number
from loanlake.functions.schedule import (
    SCHEDULE_COLUMNS,
    instalment_date,
    count_instalments_due_by,
)
from loanlake.operators.graphs import page_rank
from loanlake.operators.lookups import codes_by_name
from loanlake.operators.skew import join_lookup
from loanlake.operators.statements import (
    closing_statements,
    has_key,
    loan_window,
    statements,
)
from loanlake.schema import BLANK_LABEL, LOAN, PERIOD

DUE_COL = "due_to_ibrd"
COUNTRY_CODE_COL = "country_code"


def _aggregate_by_country_period(df: DataFrame, exposure: Column) -> DataFrame:
    grouped = (
        statements(df, COUNTRY_CODE_COL, DUE_COL)
        .filter(is_non_empty(COUNTRY_CODE_COL))
        .groupBy(COUNTRY_CODE_COL, PERIOD)
    )
    return grouped.agg(F.count("*").alias("loans"), exposure.alias("exposure"))


def _compute_exact_exposures(df: DataFrame) -> DataFrame:
    return _aggregate_by_country_period(
        df, F.sum(round_to_cents(zero_if_missing(DUE_COL)))
    )


def _get_outstanding_loans(df: DataFrame, *columns: str) -> DataFrame:
    return closing_statements(df, DUE_COL, *columns).filter(F.col(DUE_COL) > 0)


def compute_exposure_trend(df: DataFrame, window_size: int = 12) -> DataFrame:
    """Compute each country's exposure per period, with its change, moving average and rank."""
    country_window = Window.partitionBy(COUNTRY_CODE_COL).orderBy(PERIOD)
    rolling_window = country_window.rowsBetween(1 - window_size, Window.currentRow)
    exposure = F.col("exposure")
    return _compute_exact_exposures(df).select(
        COUNTRY_CODE_COL,
        PERIOD,
        "loans",
        exposure.cast("double"),
        (exposure - F.lag(exposure).over(country_window))
        .cast("double")
        .alias("exposure_change"),
        F.avg(exposure.cast("double")).over(rolling_window).alias("moving_average"),
        F.rank()
        .over(Window.partitionBy(PERIOD).orderBy(exposure.desc()))
        .alias("exposure_rank"),
    )


def find_largest_exposure_drops(
    df: DataFrame, n: int = 3, lookback_days: int = 366
) -> DataFrame:
    """Return the ``n`` countries with the largest exposure drop in any ``lookback_days`` window.

    The largest drop ending in a period starts at the preceding peak, so a rolling maximum avoids
    comparing all pairs of periods. Ties go to the earliest pair.
    """
    day = F.unix_date(PERIOD)
    lookback_window = (
        Window.partitionBy(COUNTRY_CODE_COL)
        .orderBy(day)
        .rangeBetween(-lookback_days, -1)
    )
    peak = F.max(F.struct("exposure", (-day).alias("earliness"), PERIOD)).over(
        lookback_window
    )
    rank_window = Window.partitionBy(COUNTRY_CODE_COL).orderBy(
        F.desc("drop"), "from_period", "to_period"
    )
    return (
        _compute_exact_exposures(df)
        .withColumn("peak", peak)
        .select(
            COUNTRY_CODE_COL,
            F.col("peak")[PERIOD].alias("from_period"),
            F.col(PERIOD).alias("to_period"),
            F.col("peak.exposure").cast("double").alias("from_exposure"),
            (F.col("peak.exposure") - F.col("exposure")).alias("drop"),
        )
        .filter(F.col("drop") > 0)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") == 1)
        .orderBy(F.desc("drop"), COUNTRY_CODE_COL)
        .limit(n)
        .withColumn("drop_amount", F.col("drop").cast("double"))
        .drop("drop", "place")
    )


def concentration(df: DataFrame) -> DataFrame:
    """Compute the Herfindahl index of country exposure and the top-five share per period."""
    rank_window = Window.partitionBy(PERIOD).orderBy(F.desc("owed"))
    exposure = F.col("owed")
    total_exposure = sum_amount("owed")
    return (
        statements(df, COUNTRY_CODE_COL, DUE_COL)
        .filter(is_non_empty(COUNTRY_CODE_COL) & (F.col(DUE_COL) > 0))
        .groupBy(PERIOD, COUNTRY_CODE_COL)
        .agg(sum_amount(DUE_COL).alias("owed"))
        .withColumn("place", F.row_number().over(rank_window))
        .groupBy(PERIOD)
        .agg(
            F.count("*").alias("countries"),
            total_exposure.alias("exposure"),
            (F.sum(exposure * exposure) / total_exposure / total_exposure).alias(
                "concentration"
            ),
            (sum_amount(F.when(F.col("place") <= 5, exposure)) / total_exposure).alias(
                "top_five_share"
            ),
        )
    )


def compute_portfolio_rollup(df: DataFrame) -> DataFrame:
    """Compute each period's totals and weighted interest rate, with subtotals at three levels.

    ``detail`` is the grouping depth, from 0 (period total) to 3 (region, country code, loan type).
    Pre-aggregating at the finest grain means grouping sets expand those rows, not every statement.
    """
    dimensions = ["region", COUNTRY_CODE_COL, "loan_type"]
    weight = F.when(
        F.col("interest_rate").isNotNull() & (F.col(DUE_COL) > 0), F.col(DUE_COL)
    )
    preaggregated_df = (
        statements(df, *dimensions, "orig_prin_amount", DUE_COL, "interest_rate")
        .withColumns(
            {dimension: label_or_others(dimension) for dimension in dimensions}
        )
        .withColumn("region", F.upper("region"))
        .groupBy(PERIOD, *dimensions)
        .agg(
            F.count("*").alias("loans"),
            sum_amount("orig_prin_amount").alias("principal"),
            sum_amount(DUE_COL).alias("exposure"),
            F.sum(weight * F.col("interest_rate")).alias("interest"),
            F.sum(weight).alias("weight"),
        )
    )
    grouping_sets = [
        [PERIOD, *dimensions[:depth]] for depth in range(len(dimensions) + 1)
    ]
    metric_cols = ["loans", "principal", "exposure"]
    return (
        preaggregated_df.groupingSets(grouping_sets, PERIOD, *dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("detail"),
            F.sum("loans").alias("loans"),
            sum_amount("principal").alias("principal"),
            sum_amount("exposure").alias("exposure"),
            (F.sum("interest") / F.sum("weight")).alias("weighted_rate"),
        )
        .select(PERIOD, "detail", *dimensions, *metric_cols, "weighted_rate")
    )


def compute_overdue_ageing(df: DataFrame) -> DataFrame:
    """Sum balances outstanding after the final repayment date, per period, country and age band."""
    days_overdue = F.datediff(PERIOD, "last_repayment_date")
    age_band = (
        F.when(days_overdue <= 90, "1-90")
        .when(days_overdue <= 365, "91-365")
        .otherwise("366+")
    )
    return (
        statements(df, COUNTRY_CODE_COL, DUE_COL, "last_repayment_date")
        .filter((F.col(DUE_COL) > 0) & (days_overdue > 0))
        .groupBy(PERIOD, COUNTRY_CODE_COL, age_band.alias("age_band"))
        .agg(
            F.count("*").alias("loans"),
            sum_amount(DUE_COL).alias("overdue_amount"),
            F.max(days_overdue).alias("max_days"),
        )
    )


def _with_instalment_counts(loans: DataFrame) -> DataFrame:
    """Add the total instalment count (``scheduled``) and the count due to date (``past``)."""
    scheduled = count_instalments_due_by("last_repayment_date")
    return loans.withColumn("scheduled", scheduled).withColumn(
        "past", F.least("scheduled", count_instalments_due_by(PERIOD))
    )


def forecast_repayments(df: DataFrame) -> DataFrame:
    """Forecast principal repayments per country and year.

    A loan's current balance is split evenly across its remaining instalments. If none remain, the
    balance is reported under a null year.
    """
    past = F.col("past")
    scheduled = F.col("scheduled")
    year = F.col("due_year")
    years = F.sequence(
        F.year(instalment_date(past)), F.year(instalment_date(scheduled - 1))
    )
    due_by_year_end, due_by_year_start = (
        count_instalments_due_by(F.make_date(cutoff_year, F.lit(12), F.lit(31)))
        for cutoff_year in (year, year - 1)
    )
    due_in_year = F.least(scheduled, due_by_year_end) - F.greatest(
        past, due_by_year_start
    )
    balance_share = F.when(year.isNull(), 1.0).otherwise(
        F.try_divide(due_in_year, scheduled - past)
    )
    return (
        _with_instalment_counts(
            _get_outstanding_loans(df, COUNTRY_CODE_COL, *SCHEDULE_COLUMNS)
        )
        .withColumn("due_year", F.explode_outer(F.when(scheduled > past, years)))
        .withColumn("amount", F.col(DUE_COL) * balance_share)
        .groupBy(COUNTRY_CODE_COL, "due_year")
        .agg(F.count("*").alias("loans"), sum_amount("amount").alias("amount"))
    )


def compute_repayment_arrears(df: DataFrame) -> DataFrame:
    """Count the loans currently in arrears and sum their shortfall per country.

    Expected repayments assume equal instalments of the disbursed amount. A loan is in arrears if
    its shortfall exceeds half an instalment. This flags problems years before
    :func:`compute_overdue_ageing`, which only covers loans past their final repayment date.
    """
    instalment = F.col("disbursed_amount") / F.col("scheduled")
    shortfall = instalment * F.col("past") - F.col("repaid_to_ibrd")
    return (
        _with_instalment_counts(
            _get_outstanding_loans(
                df,
                COUNTRY_CODE_COL,
                "disbursed_amount",
                "repaid_to_ibrd",
                *SCHEDULE_COLUMNS
            )
        )
        .filter("past > 0 AND disbursed_amount > 0 AND repaid_to_ibrd IS NOT NULL")
        .withColumn("arrears", F.when(shortfall > instalment / 2, shortfall))
        .groupBy(COUNTRY_CODE_COL)
        .agg(
            F.count("*").alias("repaying_loans"),
            F.count("arrears").alias("loans_behind"),
            sum_amount("arrears").alias("arrears"),
            sum_amount(F.when(F.col("arrears").isNotNull(), F.col(DUE_COL))).alias(
                "exposure_behind"
            ),
        )
    )


def compute_roll_forward(df: DataFrame) -> DataFrame:
    """Compute the monthly roll-forward of reported balances, exact to the cent.

    ``closing`` is ``opening + entered + increased - decreased - departed``. A loan counts as
    entered if it was absent the previous month, and as departed in the first month it is absent.
    """
    window = loan_window("month")
    month = F.col("month")
    balance = F.col("debt")
    prev_balance = F.col("before")
    latest_month = df.filter(has_key()).agg(month_number(F.max(PERIOD))).scalar()
    reported_row = F.struct(month, prev_balance, balance)
    departure_row = F.struct(
        (month + 1).alias("month"), balance.alias("before"), F.lit(None).alias("debt")
    )
    movements = {
        "opening": prev_balance,
        "entered": F.when(prev_balance.isNull(), balance),
        "increased": F.when(balance > prev_balance, balance - prev_balance),
        "decreased": F.when(balance < prev_balance, prev_balance - balance),
        "departed": F.when(balance.isNull(), prev_balance),
        "closing": balance,
    }
    return (
        statements(df, DUE_COL)
        .repartition(LOAN)
        .groupBy(LOAN, month_number(PERIOD).alias("month"))
        .agg(round_to_cents(zero_if_missing(F.max_by(DUE_COL, PERIOD))).alias("debt"))
        .withColumn("continued", F.lag(month).over(window) == month - 1)
        .withColumn("continues", F.lead(month).over(window) == month + 1)
        .withColumn("before", F.when(F.col("continued"), F.lag(balance).over(window)))
        .select(
            F.inline(
                F.array(
                    reported_row,
                    F.when(~F.col("continues").eqNullSafe(True), departure_row),
                )
            )
        )
        .filter(month <= latest_month)
        .groupBy(month_end(month).alias("month_end"))
        .agg(
            *(
                F.sum(amount).cast("double").alias(name)
                for name, amount in movements.items()
            )
        )
        .fillna(0)
    )


def get_top_borrowers(df: DataFrame, n: int = 5) -> DataFrame:
    """Return each country's top ``n`` borrowers by current exposure, with their share of its total.

    Country totals are joined after ranking. That leaves a plain top-n window, for which
    Spark keeps only ``n`` rows per country in each task before the shuffle.
    """
    borrower_totals = (
        closing_statements(df, COUNTRY_CODE_COL, "borrower", DUE_COL)
        .withColumn(DUE_COL, round_to_cents(DUE_COL))
        .filter(
            (F.col(DUE_COL) > 0)
            & is_non_empty(COUNTRY_CODE_COL)
            & is_non_empty("borrower")
        )
        .groupBy(COUNTRY_CODE_COL, F.trim(F.upper("borrower")).alias("borrower"))
        .agg(F.count("*").alias("loans"), F.sum(DUE_COL).alias("exposure"))
    )
    country_totals = borrower_totals.groupBy(COUNTRY_CODE_COL).agg(
        F.sum("exposure").cast("double").alias("owed")
    )
    rank_window = Window.partitionBy(COUNTRY_CODE_COL).orderBy(
        F.desc("exposure"), "borrower"
    )
    return (
        borrower_totals.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= n)
        .join(country_totals, COUNTRY_CODE_COL)
        .withColumn("exposure", F.col("exposure").cast("double"))
        .withColumn("country_share", F.col("exposure") / F.col("owed"))
        .select(
            COUNTRY_CODE_COL, "place", "borrower", "loans", "exposure", "country_share"
        )
    )


def compute_guarantor_exposure(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute the current domestic and foreign exposure guaranteed by each country.

    Missing guarantor codes are looked up by name in ``countries``.
    """
    loans = _get_outstanding_loans(
        df, COUNTRY_CODE_COL, "guarantor_countrycode", "guarantor_country"
    )
    guarantor_code = F.coalesce(
        filled("guarantor_countrycode"), "listed_code", F.lit(BLANK_LABEL)
    )
    is_domestic = F.col(COUNTRY_CODE_COL).eqNullSafe(F.col("guarantor_code"))
    return (
        join_lookup(loans, codes_by_name(countries), ["guarantor_country"])
        .withColumn("guarantor_code", guarantor_code)
        .groupBy("guarantor_code")
        .agg(
            F.count("*").alias("loans"),
            sum_amount(F.when(is_domestic, F.col(DUE_COL))).alias("home_exposure"),
            sum_amount(F.when(~is_domestic, F.col(DUE_COL))).alias("foreign_exposure"),
        )
    )


def compute_guarantor_pagerank(
    df: DataFrame, iterations: int = 30, damping: float = 0.85
) -> DataFrame:
    """Rank countries by how much others depend on their guarantees, directly or transitively.

    Runs PageRank on edges from borrower country to foreign guarantor, weighted by current balance.
    """
    guarantor_col = "guarantor_countrycode"
    edges = (
        _get_outstanding_loans(df, COUNTRY_CODE_COL, guarantor_col)
        .filter(
            is_non_empty(COUNTRY_CODE_COL)
            & is_non_empty(guarantor_col)
            & (F.col(COUNTRY_CODE_COL) != F.col(guarantor_col))
        )
        .groupBy(
            F.col(COUNTRY_CODE_COL).alias("source"),
            F.col(guarantor_col).alias("target"),
        )
        .agg(sum_amount(DUE_COL).alias("weight"))
    )
    return page_rank(edges, iterations, damping).withColumnRenamed(
        "node", COUNTRY_CODE_COL
    )


def forecast_exposure(
    df: DataFrame, months: int = 12, min_months: int = 6
) -> DataFrame:
    """Extrapolate the least-squares trend of each country's exposure beyond its latest period.

    Countries with fewer than ``min_months`` months of data are skipped. Forecasts are floored at 0.
    """
    trends = (
        _aggregate_by_country_period(df, sum_amount(DUE_COL))
        .withColumn("month", month_number(PERIOD))
        .groupBy(COUNTRY_CODE_COL)
        .agg(
            F.regr_slope("exposure", "month").alias("slope"),
            F.avg("exposure").alias("mean_exposure"),
            F.avg("month").alias("mean_month"),
            F.max("month").alias("last_month"),
            F.count("*").cast("int").alias("periods_used"),
            F.size(F.collect_set("month")).alias("months_seen"),
        )
        .filter(F.col("months_seen") >= min_months)
    )
    forecast_month = F.explode(
        F.sequence(F.col("last_month") + 1, F.col("last_month") + months)
    )
    prediction = F.col("mean_exposure") + F.col("slope") * (
        F.col("month") - F.col("mean_month")
    )
    return trends.withColumn("month", forecast_month).select(
        COUNTRY_CODE_COL,
        month_end(F.col("month")).alias("forecast_period"),
        F.greatest(prediction, F.lit(0.0)).alias("forecast_exposure"),
        "periods_used",
    )
