"""Column expressions for monetary amounts, which arrive as doubles and can be null or NaN."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def known(amount: Column | str) -> Column:
    """Replace NaN with null. Spark would otherwise sort NaN above every number."""
    return F.nanvl(amount, F.lit(None))


def zero_if_missing(amount: Column | str) -> Column:
    """Replace null and NaN with 0."""
    return F.coalesce(known(amount), F.lit(0.0))


def round_to_cents(amount: Column | str) -> Column:
    """Cast the amount to a decimal rounded to cents, so sums and differences are exact."""
    return known(amount).cast("decimal(28,2)")


def sum_amount(amount: Column | str) -> Column:
    """Sum an amount column, treating null and NaN as 0.

    Integer and fractional parts are summed separately. Integer-valued doubles add exactly up to
    9e15, so totals don't drift by cents with task completion order. Decimals would cost far more.
    """
    value = known(amount)
    integer_part = F.rint(value)
    return F.coalesce(F.sum(integer_part) + F.sum(value - integer_part), F.lit(0.0))
