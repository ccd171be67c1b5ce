"""Loan repayment schedules: equal semiannual instalments from the first to the last repayment date.

Instalments are counted arithmetically to avoid exploding each loan into one row per instalment.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlake.functions.months import month_number

SCHEDULE_COLUMNS = ["first_repayment_date", "last_repayment_date"]
INSTALMENT_INTERVAL_MONTHS = 6


def instalment_date(index: Column) -> Column:
    """Return the due date for a zero-based instalment index, clamped to the end of the month."""
    return F.add_months("first_repayment_date", index * INSTALMENT_INTERVAL_MONTHS)


def count_instalments_due_by(as_of_date: Column | str) -> Column:
    """Count the instalments due on or before ``as_of_date``, ignoring the end of the schedule.

    Returns 0 if ``as_of_date`` or the first repayment date is null.
    """
    months_elapsed = month_number(as_of_date) - month_number("first_repayment_date")
    latest_index = F.floor(months_elapsed / INSTALMENT_INTERVAL_MONTHS).cast("int")
    is_due = F.datediff(as_of_date, instalment_date(latest_index)) >= 0
    return F.greatest(latest_index + is_due.cast("int"), F.lit(0))
