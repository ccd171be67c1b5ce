"""Column expressions for string labels such as regions, countries and statuses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlake.schema import BLANK_LABEL


def is_non_empty(column: str) -> Column:
    """Check that a string is neither null nor empty. Never returns null, so it can be negated."""
    return F.col(column).isNotNull() & (F.col(column) != "")


def filled(column: str) -> Column:
    """Replace empty strings with null."""
    return F.when(F.col(column) != "", F.col(column))


def label_or_others(column: str) -> Column:
    """Replace nulls and empty strings with ``BLANK_LABEL``."""
    return F.coalesce(filled(column), F.lit(BLANK_LABEL))


def blank_as_others(column: str) -> Column:
    """Replace empty strings with ``BLANK_LABEL``, preserving nulls."""
    return F.when(F.col(column) == "", BLANK_LABEL).otherwise(F.col(column))


def region_label() -> Column:
    """Return the region label for reports, uppercased because case varies between deliveries."""
    return F.upper(blank_as_others("region")).alias("region")
