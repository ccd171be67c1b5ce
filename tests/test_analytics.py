"""Edge-case tests for the analytics queries against hand-computed results."""

from datetime import date, timedelta
from math import nan

from loanlake.analytics import deliveries, exposure, lifecycle, quality
from loanlake.operators.statements import closing_statements, latest_statements
from loanlake.schema import MESSAGE_SCHEMA, PERIOD, TRANSLATION_SCHEMA
from tests.rows import (
    APR,
    FEB,
    JAN,
    MAR,
    delivery_line,
    make_dataframe,
    lines,
    make_message,
    raw,
    values,
)

DUE_COLUMN = "due_to_ibrd"


def table(spark, columns, *rows):
    return raw(
        spark, *(dict(zip(["loan_number", PERIOD, *columns], row)) for row in rows)
    )


def test_deduplication_takes_max_non_missing_values_within_period(spark):
    df = table(
        spark,
        [DUE_COLUMN, "borrower", "region"],
        ("a", JAN, 99, "old", "old"),
        ("a", FEB, 5, "x", None),
        ("a", FEB, nan, "y", None),
        (None, MAR, 1, "keyless", None),
    )
    for deduplicate in (latest_statements, closing_statements):
        assert deduplicate(df, DUE_COLUMN, "borrower", "region").collect() == [
            ("a", FEB, 5, "y", None)
        ]


def test_age_band_upper_bounds_are_inclusive(spark):
    loans = (
        (str(days), JAN, 1, JAN - timedelta(days)) for days in (0, 1, 90, 91, 365, 366)
    )
    ageing_df = exposure.compute_overdue_ageing(
        table(spark, [DUE_COLUMN, "last_repayment_date"], *loans)
    )
    assert values(ageing_df, "max_days", "age_band", "loans") == [
        (90, "1-90", 2),
        (365, "91-365", 2),
        (366, "366+", 1),
    ]


def test_instalments_preserve_day_of_month_after_short_month(spark):
    columns = [DUE_COLUMN, "first_repayment_date", "last_repayment_date"]
    df = table(
        spark,
        columns,
        ("a", FEB, 300, date(2019, 8, 31), date(2022, 2, 27)),
        ("ended", FEB, 7, date(2010, 1, 1), FEB),
        ("undated", FEB, 4, None, APR),
    )
    assert values(exposure.forecast_repayments(df), "due_year", "loans", "amount") == [
        (None, 2, 11),
        (2020, 1, 100),
        (2021, 1, 200),
    ]


def test_loan_is_in_arrears_when_shortfall_exceeds_half_an_instalment(spark):
    columns = [DUE_COLUMN, "disbursed_amount", "repaid_to_ibrd"]
    columns += ["first_repayment_date", "last_repayment_date"]
    half_elapsed_schedule = (date(2019, 7, 31), date(2021, 1, 31))
    loans = [
        (str(paid), JAN, 400 - paid, 400, paid, *half_elapsed_schedule)
        for paid in (200, 150, 100)
    ]
    not_yet_due_loan = ("new", JAN, 400, 400, 0, FEB, date(2030, 1, 1))
    arrears_df = exposure.compute_repayment_arrears(
        table(spark, columns, *loans, not_yet_due_loan)
    )
    assert arrears_df.collect() == [("AA", 3, 1, 100, 300)]


def test_roll_forward_opening_balance_matches_previous_closing_balance(spark):
    consecutive_rows = [("a", JAN, 10.1), ("a", FEB, 10.3), ("a", MAR, 4)]
    df = table(spark, [DUE_COLUMN], *consecutive_rows, ("gap", JAN, 5), ("gap", MAR, 6))
    assert sorted(exposure.compute_roll_forward(df).collect()) == [
        (JAN, 0, 15.1, 0, 0, 0, 15.1),
        (FEB, 15.1, 0, 0.2, 0, 5, 10.3),
        (MAR, 10.3, 6, 0, 6.3, 0, 10),
    ]


def test_positions_are_forward_filled_only_until_last_statement(spark):
    df = table(
        spark,
        [DUE_COLUMN],
        ("a", FEB, 1),
        ("a", date(2020, 9, 29), 2),
        ("short", APR, 3),
    )
    assert values(
        lifecycle.compute_quarter_end_positions(df),
        "quarter_end",
        DUE_COLUMN,
        "days_stale",
    ) == [
        (MAR, 1, 31),
        (date(2020, 6, 30), 1, 122),
    ]


def test_status_without_observed_transitions_is_absorbing(spark):
    status_history = [
        ("a", JAN, "open"),
        ("a", FEB, "open"),
        ("b", JAN, "open"),
        ("b", FEB, "done"),
    ]
    df = table(spark, ["loan_status"], *status_history, ("c", JAN, "gone"))
    final_month_df = lifecycle.forecast_status_counts(df, months=2).filter(
        "months_ahead = 2"
    )
    assert values(final_month_df, "loan_status", "expected_loans") == [
        ("done", 1.75),
        ("gone", 0),
        ("open", 0.25),
    ]


def test_null_differs_from_a_value_but_nan_equals_nan(spark):
    duplicates = [("a", JAN, nan, None)] * 2
    conflicts = [("b", JAN, nan, None), ("b", JAN, nan, "")]
    df = table(spark, [DUE_COLUMN, "region"], *duplicates, *conflicts, conflicts[0])
    assert quality.find_conflicting_statements(df).collect() == [
        ("b", JAN, 3, 2, "region")
    ]


def test_only_changes_to_stored_statements_are_restatements(spark):
    columns = [DUE_COLUMN, "region"]
    history_df = table(
        spark, columns, ("a", JAN, 10, "x"), ("b", JAN, None, "x"), ("c", JAN, 1, "x")
    )
    incoming_rows = [
        ("a", JAN, 7.5, None),
        ("b", JAN, 1, "x"),
        ("c", JAN, 1, "x"),
        ("a", FEB, 0, "y"),
    ]
    assert sorted(
        quality.count_restatements(
            history_df, table(spark, columns, *incoming_rows)
        ).collect()
    ) == [
        (JAN, DUE_COLUMN, 2, -1.5),
        (JAN, "region", 1, None),
    ]


def test_file_audit_counts_unparseable_values(spark):
    unparseable_line = delivery_line("2020-02-29", "b", loans_held="n/a")
    files = {
        "a": ["titles", delivery_line("1/31/2020", "a"), unparseable_line, "cut"],
        "b": ["titles"],
    }
    assert sorted(deliveries.audit_files(lines(spark, files)).collect()) == [
        ("a", 2, 1, 2, JAN, JAN),
        ("b", 0, 0, 0, None, None),
    ]


def test_delivery_lag_counts_a_loan_once_per_period(spark):
    offsets_and_periods = [(0, APR), (1, APR), (2, MAR)]
    messages = (
        make_message(offset, loan_number="a", end_of_period=str(period))
        for offset, period in offsets_and_periods
    )
    assert sorted(
        deliveries.compute_delivery_lag(
            make_dataframe(spark, MESSAGE_SCHEMA, messages)
        ).collect()
    ) == [
        (MAR, 1, 1, 31, 31),
        (APR, 1, 0, 1, 1),
    ]
