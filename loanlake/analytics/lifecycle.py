"""Loan lifecycle analyses that track individual loans across statements.

Raw rows are always aggregated to one per loan and period before applying per-loan window functions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlake.functions.labels import is_non_empty
from loanlake.functions.money import known, round_to_cents
from loanlake.functions.months import quarter_end, quarter_number
from loanlake.operators.graphs import normalize_edge_weights, propagate_mass
from loanlake.operators.statements import (
    filter_latest_period,
    loan_window,
    monthly_statuses,
    statements,
)
from loanlake.schema import LOAN, PERIOD
from loanlake.sources.scratch import checkpoint_dataframe

STATUS_COL = "loan_status"


def _run_number(continues_run: Column) -> Column:
    """Number each loan's runs from 1 (gaps and islands); a false or null condition starts a run."""
    return F.count_if(~continues_run.eqNullSafe(True)).over(loan_window())


def build_status_scd2(df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each loan's status.

    ``valid_to`` is exclusive, and null for the current version. Missing months don't close a version.
    """
    is_same_status = F.col(STATUS_COL) == F.lag(STATUS_COL).over(loan_window())
    return (
        statements(df.filter(is_non_empty(STATUS_COL)), STATUS_COL)
        .withColumn("version_no", _run_number(is_same_status).cast("int"))
        .groupBy(LOAN, "version_no", STATUS_COL)
        .agg(F.min(PERIOD).alias("valid_from"), F.count("*").alias("periods"))
        .withColumn("valid_to", F.lead("valid_from").over(loan_window("version_no")))
        .select(LOAN, "version_no", STATUS_COL, "valid_from", "valid_to", "periods")
    )


def compute_monthly_flows(df: DataFrame) -> DataFrame:
    """Compute amounts disbursed, repaid and cancelled between a loan's statements, to the cent.

    Statements missing a running total are skipped, and months with no change are omitted.
    """
    cumulative_cols = {
        "disbursed": "disbursed_amount",
        "repaid": "repaid_to_ibrd",
        "cancelled": "cancelled_amount",
    }
    window = loan_window()
    flows = [
        (F.col(column) - F.lag(column).over(window)).cast("double").alias(flow)
        for flow, column in cumulative_cols.items()
    ]
    return (
        statements(df, *cumulative_cols.values())
        .dropna()
        .withColumns(
            {column: round_to_cents(column) for column in cumulative_cols.values()}
        )
        .select(
            LOAN, PERIOD, F.lag(PERIOD).over(window).alias("previous_period"), *flows
        )
        .filter(" OR ".join(f"{flow} != 0" for flow in cumulative_cols))
    )


def compute_quarter_end_positions(df: DataFrame) -> DataFrame:
    """Return each loan's quarter-end status and balance between its first and last statement.

    Each statement is forward-filled to the quarter ends before the next, avoiding a calendar join.
    """
    superseded_on = F.coalesce(
        F.lead(PERIOD).over(loan_window()), F.date_add(PERIOD, 1)
    )
    return (
        statements(df, STATUS_COL, "due_to_ibrd")
        .withColumn("superseded_on", superseded_on)
        .withColumns(
            {
                "first": quarter_number(PERIOD),
                "last": quarter_number("superseded_on") - 1,
            }
        )
        .filter(F.col("first") <= F.col("last"))
        .withColumn("quarter", F.explode(F.sequence("first", "last")))
        .withColumn("quarter_end", quarter_end(F.col("quarter")))
        .select(
            LOAN,
            "quarter_end",
            F.col(PERIOD).alias("statement_period"),
            STATUS_COL,
            "due_to_ibrd",
            F.datediff("quarter_end", PERIOD).alias("days_stale"),
        )
    )


def find_stalled_disbursements(df: DataFrame, min_days: int = 365) -> DataFrame:
    """Find disbursement gaps of at least ``min_days`` for effective loans with undisbursed funds."""
    disbursed_col = "disbursed_amount"
    undisbursed_col = "undisbursed_amount"
    window = loan_window()
    has_undisbursed = F.col(undisbursed_col) > 0
    is_disbursed_unchanged = F.col(disbursed_col) == F.lag(disbursed_col).over(window)
    return (
        statements(df, disbursed_col, undisbursed_col, "effective_date")
        .withColumn(
            "effective_date", F.min("effective_date").over(Window.partitionBy(LOAN))
        )
        .filter(F.col(PERIOD) >= F.col("effective_date"))
        .dropna(subset=[disbursed_col, undisbursed_col])
        .withColumn("is_last", F.lead(PERIOD).over(window).isNull())
        .withColumn(
            "run",
            _run_number(is_disbursed_unchanged & F.lag(has_undisbursed).over(window)),
        )
        .filter(has_undisbursed)
        .groupBy(LOAN, "run")
        .agg(
            F.min(PERIOD).alias("stall_start"),
            F.max(PERIOD).alias("stall_end"),
            F.count("*").alias("statements"),
            F.max_by(undisbursed_col, PERIOD).alias(undisbursed_col),
            F.bool_or("is_last").alias("ongoing"),
        )
        .filter(F.datediff("stall_end", "stall_start") >= min_days)
        .drop("run")
    )


def build_change_feed(history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return loans added, removed or changed between the latest periods of history and snapshot."""

    def get_latest_positions(df: DataFrame, alias: str) -> DataFrame:
        position = F.struct(
            F.max(STATUS_COL).alias("status"), F.max(known("due_to_ibrd")).alias("due")
        )
        loans = filter_latest_period(df).filter(F.col(LOAN).isNotNull())
        return loans.groupBy(LOAN).agg(position.alias(alias))

    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        get_latest_positions(history, "old")
        .join(get_latest_positions(snapshot, "new"), LOAN, "full")
        .filter(~old.eqNullSafe(new))
        .select(
            LOAN,
            change_type.alias("change_type"),
            old["status"].alias("old_status"),
            new["status"].alias("new_status"),
            old["due"].alias("old_due"),
            new["due"].alias("new_due"),
        )
    )


def _transitions(statuses: DataFrame, weight: Column) -> DataFrame:
    transitions = statuses.filter(F.col("next_status").isNotNull())
    grouped = transitions.groupBy(
        F.col(STATUS_COL).alias("source"), F.col("next_status").alias("target")
    )
    return normalize_edge_weights(grouped.agg(weight.alias("weight")))


def count_status_transitions(df: DataFrame) -> DataFrame:
    """Count loan status transitions between consecutive months, including self-transitions."""
    transitions = _transitions(monthly_statuses(df), F.count("*"))
    return transitions.toDF("from_status", "to_status", "transitions", "share")


def forecast_status_counts(df: DataFrame, months: int = 24) -> DataFrame:
    """Forecast the expected number of loans per status and month.

    Projects the latest month's counts with a Markov chain fitted to the observed transitions.
    A status with no observed outgoing transitions is treated as an absorbing state.
    """
    counts = checkpoint_dataframe(
        monthly_statuses(df).groupBy("month", STATUS_COL, "next_status").count()
    )
    is_latest_month = F.col("month") == counts.agg(F.max("month")).first()[0]
    statuses = counts.groupBy(F.col(STATUS_COL).alias("node")).agg(
        F.sum(F.when(is_latest_month, F.col("count")).otherwise(0)).alias("mass"),
        F.count("next_status").alias("moves"),
    )
    self_loops = statuses.filter("moves = 0").select("node", "node", F.lit(1.0))
    transitions = _transitions(counts, F.sum("count")).drop("weight").union(self_loops)
    forecast_steps = F.posexplode("trail").alias("months_ahead", "expected_loans")
    forecast = propagate_mass(statuses, transitions, months).select(
        F.col("node").alias(STATUS_COL), forecast_steps
    )
    return forecast.select("months_ahead", STATUS_COL, "expected_loans")
