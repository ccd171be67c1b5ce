"""Clean raw statements into the 32-column schema used by reports, merges and exports.

:func:`clean` runs all steps; each can also be applied on its own with ``DataFrame.transform``. No
step shuffles the statements unless a lookup table is too large to broadcast.
"""

from collections.abc import Sequence
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.functions.labels import filled
from loanlake.operators.lookups import (
    Lookups,
    codes_by_name,
    current_translations,
    names_by_code,
)
from loanlake.operators.skew import join_lookup
from loanlake.schema import (
    BLANK_LABEL,
    CLEANED_SCHEMA,
    DURATION_COLUMNS,
    PERIOD,
    SHIFTED_COUNTRIES,
    UNKNOWN_DATE,
    UNNAMED_BORROWER,
)

# Text columns that default to BLANK_LABEL, and date columns that default to UNKNOWN_DATE.
LABEL_COLUMNS = [
    "country",
    "region",
    "borrower",
    "project_id",
    "project_name",
    "guarantor_countrycode",
    "guarantor_country",
]
FILLED_DATES = [PERIOD, "effective_date", "closed_date", "last_disbursed_date"]

# Characters that are not allowed in a standardized borrower name.
_NON_STANDARD_CHAR_PATTERN = "[^A-Z ,&.]"


def _validation_rules() -> dict[str, Column]:
    return {
        "no_status": F.col("loan_status").isNotNull(),
        "no_type": F.col("loan_type").isNotNull(),
        "no_country": F.col("country").isNotNull(),
        "shifted": ~F.col("country").isin(SHIFTED_COUNTRIES),
    }


def drop_reason() -> Column:
    """Return the name of the first validation rule a row fails, or null if the row is valid."""
    return F.coalesce(
        *(F.when(~rule, reason) for reason, rule in _validation_rules().items())
    )


def drop_invalid_rows(rows: DataFrame) -> DataFrame:
    """Drop rows with a null status, type or country, and rows with misaligned columns."""
    for rule in _validation_rules().values():
        rows = rows.filter(rule)
    return rows


def join_guarantor_lookups(rows: DataFrame, countries: DataFrame) -> DataFrame:
    """Look up the guarantor's ``listed_name`` by country code and ``listed_code`` by name."""
    with_names = join_lookup(rows, names_by_code(countries), ["guarantor_countrycode"])
    return join_lookup(with_names, codes_by_name(countries), ["guarantor_country"])


def fill_from_lookup(
    column: str, lookup_column: str, overwrite: bool = False
) -> Column:
    """Fill null or blank values from ``lookup_column``, or always prefer it with ``overwrite``."""
    lookup_value = F.coalesce(lookup_column, column)
    return lookup_value if overwrite else F.coalesce(filled(column), lookup_value)


def repair_guarantors(
    rows: DataFrame, countries: DataFrame, overwrite: bool = False
) -> DataFrame:
    """Fill in the guarantor's country name from its code, and its code from its name."""
    repairs = {
        "guarantor_country": fill_from_lookup(
            "guarantor_country", "listed_name", overwrite
        ),
        "guarantor_countrycode": fill_from_lookup(
            "guarantor_countrycode", "listed_code", overwrite
        ),
    }
    joined = join_guarantor_lookups(rows, countries)
    return joined.withColumns(repairs).drop("listed_name", "listed_code")


def fill_blank_labels(
    rows: DataFrame, columns: Sequence[str] = LABEL_COLUMNS, fill_nulls: bool = False
) -> DataFrame:
    """Replace empty strings with ``BLANK_LABEL``. Also replace nulls if ``fill_nulls`` is set."""
    labelled = rows.replace("", BLANK_LABEL, list(columns))
    return labelled.fillna(BLANK_LABEL, list(columns)) if fill_nulls else labelled


def translate_borrowers(rows: DataFrame, translations: DataFrame) -> DataFrame:
    """Replace each borrower name with its English translation, if one exists."""
    joined = join_lookup(rows, current_translations(translations), ["borrower"])
    english_name = F.coalesce("translated_name", "borrower")
    return joined.withColumn("borrower", english_name).drop("translated_name")


def standard_name(column: str) -> Column:
    """Uppercase a borrower name and strip accented letters, digits and most punctuation."""
    stripped = F.regexp_replace(F.upper(column), _NON_STANDARD_CHAR_PATTERN, "")
    return F.coalesce(
        F.nullif(stripped, F.lit("")),
        F.when(F.col(column).isNotNull(), UNNAMED_BORROWER),
    )


def standardize_text(rows: DataFrame) -> DataFrame:
    """Standardize the borrower name and uppercase the region."""
    return rows.withColumns(
        {"borrower": standard_name("borrower"), "region": F.upper("region")}
    )


def fill_numbers(rows: DataFrame) -> DataFrame:
    """Replace null and NaN with 0 in every float and double column."""
    return rows.fillna(
        0, [name for name, dtype in rows.dtypes if dtype in ("float", "double")]
    )


def fill_dates(rows: DataFrame, columns: Sequence[str] = FILLED_DATES) -> DataFrame:
    """Replace null dates with ``UNKNOWN_DATE``, a sentinel far earlier than any real date."""
    unknown_date = F.lit(UNKNOWN_DATE)
    return rows.withColumns(
        {column: F.coalesce(column, unknown_date) for column in columns}
    )


def signing_days() -> Column:
    """Return the number of days from board approval to signing."""
    return F.datediff("agreement_signing_date", "board_approval_date")


def repayment_days() -> Column:
    """Return the number of days from the first scheduled repayment to the last."""
    return F.datediff("last_repayment_date", "first_repayment_date")


def with_durations(rows: DataFrame) -> DataFrame:
    """Add the signing and repayment durations in days, using infinity if a date is missing."""
    durations = zip(DURATION_COLUMNS, (signing_days(), repayment_days()))
    return rows.withColumns(
        {name: F.coalesce(days, F.lit(inf)) for name, days in durations}
    )


def has_unknown_duration() -> Column:
    """Return true for cleaned rows in which either duration is unknown."""
    return F.greatest(*DURATION_COLUMNS) == inf


def clean(rows: DataFrame, lookups: Lookups = Lookups()) -> DataFrame:
    """Clean raw statements and return the columns in export order. Duplicates are retained."""
    rows = drop_invalid_rows(rows)
    rows = fill_blank_labels(rows, ["borrower"])
    # The translations may be too large to broadcast. Join them first to keep predicate pushdown.
    if lookups.translations is not None:
        rows = translate_borrowers(rows, lookups.translations)
    if lookups.countries is not None:
        rows = repair_guarantors(rows, lookups.countries)
    return (
        fill_blank_labels(rows, [name for name in LABEL_COLUMNS if name != "borrower"])
        .transform(standardize_text)
        .transform(fill_numbers)
        .transform(fill_dates)
        .transform(with_durations)
        .selectExpr(*CLEANED_SCHEMA.names)
    )
