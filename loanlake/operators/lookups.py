"""Lookup tables used in cleaning: countries and borrower name translations.

Both are maintained manually and contain duplicates and invalid entries. Each is deduplicated to
one row per join key, so a lookup join never duplicates statements.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.functions.labels import is_non_empty
from loanlake.operators.skew import with_group_aggregates
from loanlake.schema import COUNTRY_SCHEMA, SHIFTED_COUNTRIES


@dataclass(frozen=True)
class Lookups:
    """Optional lookup tables for cleaning. A step is skipped if its table is not provided."""

    countries: DataFrame | None = None
    translations: DataFrame | None = None


def _is_valid_pair() -> Column:
    def is_valid(column: str) -> Column:
        return is_non_empty(column) & ~F.col(column).isin(SHIFTED_COUNTRIES)

    return is_valid("country_code") & is_valid("country")


def names_by_code(countries: DataFrame) -> DataFrame:
    """Return the smallest valid country name per ``guarantor_countrycode`` as ``listed_name``."""
    by_code = countries.filter(_is_valid_pair()).groupBy(
        F.col("country_code").alias("guarantor_countrycode")
    )
    return by_code.agg(F.min("country").alias("listed_name"))


def codes_by_name(countries: DataFrame) -> DataFrame:
    """Return the smallest valid country code per ``guarantor_country`` as ``listed_code``."""
    by_name = countries.filter(_is_valid_pair()).groupBy(
        F.col("country").alias("guarantor_country")
    )
    return by_name.agg(F.min("country_code").alias("listed_code"))


def current_translations(translations: DataFrame) -> DataFrame:
    """Return the latest ``translated_name`` per ``borrower``. A blank entry acts as a delete."""
    return (
        translations.filter(F.col("borrower").isNotNull())
        .groupBy("borrower")
        .agg(F.max_by("translated_name", "entry_no").alias("translated_name"))
        .filter(is_non_empty("translated_name"))
    )


def country_pairs(df: DataFrame) -> DataFrame:
    """Return the distinct country code and name pairs, for building a country lookup table."""
    return df.select(COUNTRY_SCHEMA.names).distinct()


def flag_selected_pairs(pairs: DataFrame) -> DataFrame:
    """Add ``name_for_code`` and ``code_for_name`` flags marking the pairs the lookups select."""
    flagged = pairs
    for flag, key, value in (
        ("name_for_code", "country_code", "country"),
        ("code_for_name", "country", "country_code"),
    ):
        candidate = F.when(_is_valid_pair(), F.col(value))
        flagged = (
            with_group_aggregates(flagged, [key], [value], smallest=(F.min, candidate))
            .withColumn(
                flag, _is_valid_pair() & F.col(value).eqNullSafe(F.col("smallest"))
            )
            .drop("smallest")
        )
    return flagged
