"""Calendar arithmetic using consecutive month and quarter indexes."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_number(date_col: Column | str) -> Column:
    """Return the date's month index, counted from January of year 0."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_end(month_index: Column) -> Column:
    """Return the last day of the month with the given index."""
    return F.last_day(
        F.make_date(F.floor(month_index / 12), F.pmod(month_index, 12) + 1, F.lit(1))
    )


def quarter_number(date_col: Column | str) -> Column:
    """Return the date's quarter index, counted from the first quarter of year 0."""
    return F.year(date_col) * 4 + F.quarter(date_col) - 1


def quarter_end(quarter_index: Column) -> Column:
    """Return the last day of the quarter with the given index."""
    return month_end(quarter_index * 3 + 2)
