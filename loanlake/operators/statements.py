"""Deduplicate raw rows into statements: one row per loan and period.

The history has no primary key. A loan can have any number of rows for one period, including
corrections, with no way to tell which is the latest. Analyses that must count each loan once
therefore aggregate these rows into a *statement* holding each column's maximum, ignoring null
and NaN.

Deduplication here always uses aggregation, so duplicates are combined before the shuffle.
Afterwards a loan has at most one row per calendar day, so a window partitioned by loan is safe.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from loanlake.functions.labels import is_non_empty
from loanlake.functions.money import known
from loanlake.functions.months import month_number
from loanlake.schema import LOAN, PERIOD, STATEMENT_KEY


def has_key() -> Column:
    """Return true for rows whose loan number and period are both non-null."""
    return F.col(LOAN).isNotNull() & F.col(PERIOD).isNotNull()


def loan_window(order_by: str = PERIOD) -> WindowSpec:
    """Return a window partitioned by loan and ordered oldest first."""
    return Window.partitionBy(LOAN).orderBy(order_by)


def _null_if_nan(rows: DataFrame, column: str) -> Column:
    is_fractional = isinstance(rows.schema[column].dataType, FractionalType)
    return known(column) if is_fractional else F.col(column)


def statements(rows: DataFrame, *columns: str) -> DataFrame:
    """Return the maximum of each given column per loan and period, ignoring null and NaN."""
    max_values = [F.max(_null_if_nan(rows, column)).alias(column) for column in columns]
    return rows.filter(has_key()).groupBy(STATEMENT_KEY).agg(*max_values)


def latest_statements(rows: DataFrame, *columns: str) -> DataFrame:
    """Return the latest statement for each loan, regardless of its age.

    Taking the maximum of (period, value) structs selects and deduplicates it in a single shuffle.
    """
    latest_values = [
        F.max(F.struct(PERIOD, _null_if_nan(rows, column).alias("value")))[
            "value"
        ].alias(column)
        for column in columns
    ]
    return (
        rows.filter(has_key())
        .groupBy(LOAN)
        .agg(F.max(PERIOD).alias(PERIOD), *latest_values)
    )


def filter_latest_period(rows: DataFrame) -> DataFrame:
    """Return the rows in the latest period."""
    return rows.filter(F.col(PERIOD) == rows.agg(F.max(PERIOD)).scalar())


def closing_statements(rows: DataFrame, *columns: str) -> DataFrame:
    """Return the current portfolio snapshot: the statements of the latest period that has any."""
    return statements(filter_latest_period(rows.filter(has_key())), *columns)


def monthly_statuses(rows: DataFrame) -> DataFrame:
    """Return each loan's status per calendar ``month``, with the next month's as ``next_status``.

    ``next_status`` is null if the loan has no status in the immediately following month.
    """
    window = loan_window("month")
    is_consecutive = F.lead("month").over(window) == F.col("month") + 1
    return (
        rows.filter(has_key() & is_non_empty("loan_status"))
        .groupBy(LOAN, month_number(PERIOD).alias("month"))
        .agg(F.max("loan_status").alias("loan_status"))
        .withColumn(
            "next_status", F.when(is_consecutive, F.lead("loan_status").over(window))
        )
    )


def deduplicate_by_rank(
    rows: DataFrame,
    keys: Sequence[str],
    rank_by: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Keep the highest-ranked row per key by ``rank_by``, breaking ties on all columns in order.

    Null ranks lowest and NaN highest. The ranking depends only on the values, so the result is
    deterministic. ``count_as`` adds a column with the number of input rows for each key.
    """
    rank_columns = [
        name for name in dict.fromkeys([*rank_by, *rows.columns]) if name not in keys
    ]
    deduplicated = rows.groupBy(*keys).agg(
        F.max(F.struct(*rank_columns)).alias("_row"), F.count("*").alias("_rows")
    )
    columns = [
        f"`{name}`" if name in keys else f"_row.`{name}`" for name in rows.columns
    ]
    return deduplicated.selectExpr(
        *columns, *([f"_rows AS `{count_as}`"] if count_as else [])
    )


def collect_periods(rows: DataFrame) -> list[date | None]:
    """Collect the distinct periods. Their count is bounded by the calendar, not the data volume."""
    return [row[PERIOD] for row in rows.select(PERIOD).distinct().collect()]


def in_periods(periods: Sequence[date | None]) -> Column:
    """Build a filter on ``periods`` that allows partition pruning. ``None`` matches null."""
    date_literals = ", ".join(
        f"DATE '{period.isoformat()}'" for period in periods if period is not None
    )
    predicate = (
        F.expr(f"{PERIOD} IN ({date_literals})") if date_literals else F.lit(False)
    )
    return predicate | F.col(PERIOD).isNull() if None in periods else predicate
