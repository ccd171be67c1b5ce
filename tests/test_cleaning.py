"""Tests for the cleaning steps and downstream reports against hand-computed results."""

from datetime import date
from math import inf, nan

import pytest

from loanlake.analytics import reports
from loanlake.operators import cleaning
from loanlake.operators.cleaning import clean
from loanlake.operators.lookups import Lookups
from loanlake.schema import (
    CLEANED_SCHEMA,
    COUNTRY_SCHEMA,
    TRANSLATION_SCHEMA,
    UNKNOWN_DATE,
)
from tests.rows import FEB, JAN, make_dataframe, raw, values


@pytest.fixture
def countries(spark):
    pairs = [
        ("MK", "Mid"),
        ("MK", "Low"),
        ("MK", "Low"),
        ("NA", "Nara"),
        ("ZZ", "Nara"),
    ]
    pairs += [("XX", "Repaid"), ("", "Blank"), (None, "Nothing")]
    return make_dataframe(
        spark, COUNTRY_SCHEMA, (dict(zip(COUNTRY_SCHEMA.names, pair)) for pair in pairs)
    )


def dictionary(spark, *pairs):
    rows = (
        dict(zip(TRANSLATION_SCHEMA.names, (i, *pair))) for i, pair in enumerate(pairs)
    )
    return make_dataframe(spark, TRANSLATION_SCHEMA, rows)


def numbered(spark, columns, cases):
    rows = (
        {"loan_number": f"{i:02}", **dict(zip(columns, case))}
        for i, case in enumerate(cases)
    )
    return raw(spark, *rows)


def values_by_loan_number(df, *columns):
    return [row[1:] for row in values(df, "loan_number", *columns)]


def test_output_matches_export_schema(spark):
    assert clean(raw(spark, {})).schema.simpleString() == CLEANED_SCHEMA.simpleString()


def test_drops_rows_with_null_or_shifted_values_but_keeps_blanks(spark):
    invalid_rows = [
        {"loan_status": None},
        {"loan_type": None},
        {"country": None},
        {"country": "Repaid"},
    ]
    valid_rows = [
        {"loan_status": "", "loan_type": "", "country": ""},
        {"country": "repaid"},
    ]
    assert values(clean(raw(spark, *invalid_rows, *valid_rows)), "country") == [
        "Others",
        "repaid",
    ]


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_fills_missing_guarantors_without_join_fanout(
    spark, configure, countries, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    columns = ["guarantor_countrycode", "guarantor_country"]
    cases = {
        ("MK", ""): ("MK", "Low"),
        ("MK", "Kept"): ("MK", "Kept"),
        (None, "Nara"): ("NA", "Nara"),
        ("XX", ""): ("XX", "Others"),
        ("", "Blank"): ("Others", "Blank"),
        (None, None): (None, None),
    }
    cleaned_df = clean(numbered(spark, columns, cases), Lookups(countries))
    assert values_by_loan_number(cleaned_df, *columns) == list(cases.values())


def test_guarantor_overwrite_uses_original_values_as_lookup_keys(spark, countries):
    df = raw(spark, {"guarantor_countrycode": "MK", "guarantor_country": "Nara"})
    repaired_df = cleaning.repair_guarantors(df, countries, overwrite=True)
    assert repaired_df.columns == df.columns
    assert values(repaired_df, "guarantor_countrycode", "guarantor_country") == [
        ("NA", "Low")
    ]


def test_borrowers_are_translated_once_and_standardized(spark):
    entries = [("Banco", "Old"), ("Banco", "Bank"), ("Bank", "Again")]
    entries += [("Caja", "Fund"), ("Caja", "")]
    cases = {
        "Banco": "BANK",
        "Caja": "CAJA",
        "Crédito-1 S.A.": "CRDITO S.A.",
        "Straße": "STRASSE",
        "123": "OTHER",
        "1 2": " ",
        "": "OTHERS",
        None: None,
    }
    df = numbered(spark, ["borrower"], zip(cases))
    cleaned_df = clean(df, Lookups(translations=dictionary(spark, *entries)))
    assert values_by_loan_number(cleaned_df, "borrower") == list(zip(cases.values()))


def test_missing_numbers_dates_and_durations_get_sentinel_values(spark):
    overrides = {
        "end_of_period": None,
        "interest_rate": nan,
        "first_repayment_date": JAN,
    }
    result = clean(
        raw(
            spark,
            overrides | {"agreement_signing_date": JAN, "board_approval_date": FEB},
        )
    )
    result = result.first()
    assert (result.interest_rate, result.loans_held) == (0, 0)
    assert (result.end_of_period, result.last_repayment_date) == (UNKNOWN_DATE, None)
    assert (result.days_to_sign_the_loan, result.time_taken_for_repayment) == (-29, inf)


def test_null_labels_are_filled_only_when_enabled(spark):
    df = raw(spark, {"region": None})
    assert values(cleaning.fill_blank_labels(df), "region") == [None]
    assert values(cleaning.fill_blank_labels(df, fill_nulls=True), "region") == [
        "Others"
    ]


def test_missing_date_makes_average_repayment_infinite(spark):
    date_ranges = [(JAN, date(2020, 2, 2)), (JAN, date(2020, 2, 3)), (JAN, None)]
    cleaned_df = clean(
        numbered(spark, ["first_repayment_date", "last_repayment_date"], date_ranges)
    )
    assert tuple(reports.average_repayment(cleaned_df).first()) == ("Arca", inf, 3.0)


def test_counts_all_rows_for_countries_with_cancellations(spark):
    df = raw(spark, {}, {"loan_status": "Cancelled"}, {"country": "Bora"})
    assert reports.countries_with_cancellations(df).collect() == [("Arca", 2)]
    assert reports.countries_with_cancellations(df, ["Fully Cancelled"]).isEmpty()


def test_region_share_is_null_when_total_is_zero(spark):
    cleaned_df = clean(
        raw(spark, {"region": "a", "orig_prin_amount": 5}, {"orig_prin_amount": -5})
    )
    assert values(reports.compute_region_share(cleaned_df), "percentage_of_loan") == [
        None,
        None,
    ]


def test_region_share_filters_by_year(spark):
    cases = [("a", 1, JAN), ("b", 7, JAN), ("a", 99, date(2019, 1, 31))]
    cleaned_df = clean(
        numbered(spark, ["region", "orig_prin_amount", "end_of_period"], cases)
    )
    assert reports.compute_region_share(cleaned_df, 2020).collect() == [
        ("B", 7, 88),
        ("A", 1, 13),
    ]


def test_rankings_break_ties_by_name_and_sort_missing_values_last(spark):
    cases = [("B", 5), (None, 5), ("A", 5), ("C", nan), ("D", -1)]
    df = numbered(spark, ["country", "orig_prin_amount"], cases)
    ranked_rows = reports.top_countries(df, 5).collect()
    assert [row.country for row in ranked_rows] == ["A", "B", None, "D", "C"]
    loan_types_df = numbered(spark, ["loan_type"], zip("cbba"))
    assert reports.loan_type_counts(loan_types_df, 2).collect() == [("b", 2), ("a", 1)]
