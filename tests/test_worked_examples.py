"""One hand-computed test case per analysis, covering ties, missing values and boundary cases."""

from datetime import date
from math import nan

from loanlake.analytics import deliveries, exposure, lending, lifecycle, quality
from loanlake.schema import COUNTRY_SCHEMA, MESSAGE_SCHEMA, PERIOD
from tests.comparing import assert_same_rows
from tests.rows import (
    APR,
    FEB,
    JAN,
    MAR,
    export_line,
    make_dataframe,
    lines,
    make_message,
    raw,
)

CODE = "country_code"
DUE = "due_to_ibrd"
PRINCIPAL = "orig_prin_amount"
APPROVED = "board_approval_date"
SIGNED = "agreement_signing_date"
STATUS = "loan_status"
MAY, JUN = date(2020, 5, 31), date(2020, 6, 30)


def table(spark, columns, *rows):
    return raw(
        spark, *(dict(zip(["loan_number", PERIOD, *columns], row)) for row in rows)
    )


def assert_result_rows(result_df, *expected_rows):
    assert_same_rows(result_df.collect(), expected_rows)


def test_exposure_trend_handles_rank_ties_and_period_gaps(spark):
    df = table(
        spark,
        [CODE, DUE],
        *[
            ("a", JAN, "A", 10),
            ("a", JAN, "A", 4),
            ("b", JAN, "B", 10),
            ("c", JAN, "C", nan),
        ],
        *[("a", MAR, "A", 3.004), ("d", MAR, "A", 1), ("e", MAR, "", 99)],
    )
    assert_result_rows(
        exposure.compute_exposure_trend(df),
        ("A", JAN, 1, 10.0, None, 10.0, 1),
        ("B", JAN, 1, 10.0, None, 10.0, 1),
        ("C", JAN, 1, 0.0, None, 0.0, 3),
        ("A", MAR, 2, 4.0, -6.0, 7.0, 1),
    )


def test_exposure_drops_span_at_most_366_days_and_break_ties_by_earliest_period(spark):
    within_window = date(2021, 1, 31)
    outside_window = date(2021, 2, 1)
    df = table(
        spark,
        [CODE, DUE],
        *[
            ("a", JAN, "A", 9),
            ("a", within_window, "A", 2),
            ("a", outside_window, "A", 0),
        ],
        *[
            ("b", JAN, "B", 8),
            ("b", FEB, "B", 8),
            ("b", MAR, "B", 3),
            ("b", APR, "B", 3),
        ],
        *[("c", JAN, "C", 1), ("c", FEB, "C", 2)],
        *[
            ("d", JAN, "D", 5),
            ("d", FEB, "D", None),
            ("e", JAN, "E", 5),
            ("e", FEB, "E", 0),
        ],
    )
    assert exposure.find_largest_exposure_drops(df).collect() == [
        ("A", JAN, within_window, 9, 7),
        ("B", JAN, MAR, 8, 5),
        ("D", JAN, FEB, 5, 5),
    ]


def test_concentration_counts_only_positive_exposure(spark):
    balances = {"A": 5, "B": 1, "C": 1, "D": 1, "E": 1, "F": 1, "G": 0, "H": -3, "": 7}
    df = table(
        spark, [CODE, DUE], *((code, JAN, code, due) for code, due in balances.items())
    )
    assert_result_rows(exposure.concentration(df), (JAN, 6, 10.0, 0.25 + 5 * 0.01, 0.9))


def test_portfolio_rollup_weights_rates_by_positive_balance(spark):
    df = table(
        spark,
        ["region", CODE, "loan_type", PRINCIPAL, DUE, "interest_rate"],
        ("a", JAN, "east", "A", "X", 10, 1, 8.0),
        ("b", JAN, "East", "A", "X", 20, 3, 4.0),
        ("c", JAN, "EAST", "A", "", nan, -2, 99.0),
    )
    assert_result_rows(
        exposure.compute_portfolio_rollup(df),
        (JAN, 3, "EAST", "A", "X", 2, 30.0, 4.0, 5.0),
        (JAN, 3, "EAST", "A", "Others", 1, 0.0, -2.0, None),
        (JAN, 2, "EAST", "A", None, 3, 30.0, 2.0, 5.0),
        (JAN, 1, "EAST", None, None, 3, 30.0, 2.0, 5.0),
        (JAN, 0, None, None, None, 3, 30.0, 2.0, 5.0),
    )


def test_top_borrowers_normalize_names_and_break_ties_by_name(spark):
    balances = [
        (" z ", 2),
        ("Z", 3),
        *((name, 1) for name in "edcba"),
        ("tiny", 0.004),
        ("", 50),
    ]
    rows = [
        (str(loan_number), FEB, *balance)
        for loan_number, balance in enumerate(balances)
    ]
    assert_result_rows(
        exposure.get_top_borrowers(
            table(spark, ["borrower", DUE], *rows, ("old", JAN, "y", 99))
        ),
        ("AA", 1, "Z", 2, 5.0, 0.5),
        *(("AA", rank, name, 1, 1.0, 0.1) for rank, name in enumerate("ABCD", 2)),
    )


def test_missing_guarantor_code_falls_back_to_name_lookup(spark):
    pairs = [
        ("ZZ", "Arca"),
        ("AA", "Arca"),
        ("AA", "Arca"),
        ("", "Arca"),
        ("RE", "Repaid"),
    ]
    countries_df = make_dataframe(
        spark, COUNTRY_SCHEMA, (dict(zip(COUNTRY_SCHEMA.names, pair)) for pair in pairs)
    )
    df = table(
        spark,
        [CODE, "guarantor_countrycode", "guarantor_country", DUE],
        *[("a", JAN, "AA", "", "Arca", 1), ("b", JAN, None, "AA", "Other", 2)],
        *[("c", JAN, "AA", None, "Repaid", 4), ("d", JAN, "AA", "BB", None, 0)],
    )
    result_df = exposure.compute_guarantor_exposure(df, countries_df)
    assert_result_rows(result_df, ("AA", 2, 1.0, 2.0), ("Others", 1, 0.0, 4.0))


def test_forecast_requires_six_months_and_is_floored_at_zero(spark):
    months = [JAN, FEB, MAR, APR, MAY, JUN]
    declining_rows = [
        ("a", month, "A", 75 - 10 * step) for step, month in enumerate(months)
    ]
    five_month_rows = [("b", day, "B", 1) for day in [date(2020, 1, 15), *months[:5]]]
    df = table(spark, [CODE, DUE], *declining_rows, *five_month_rows)
    forecasts = sorted(exposure.forecast_exposure(df).collect())
    assert [round(row.forecast_exposure, 6) for row in forecasts] == [15, 5, *[0] * 10]
    assert (forecasts[0][1], forecasts[7][1]) == (date(2020, 7, 31), date(2021, 2, 28))
    assert {(row.country_code, row.periods_used) for row in forecasts} == {("A", 6)}


def test_new_lending_counts_each_loan_by_its_latest_statement(spark):
    approved_2018 = date(2018, 12, 31)
    approved_2019 = date(2019, 1, 1)
    df = table(
        spark,
        ["region", APPROVED, PRINCIPAL],
        *[
            ("a", JAN, "gone", approved_2018, 99),
            ("a", FEB, "", approved_2019, 3),
            ("b", JAN, None, approved_2019, 1),
        ],
        *[("c", JAN, "east", approved_2018, nan), ("d", JAN, "east", None, 5)],
    )
    assert_result_rows(
        lending.compute_new_lending_share(df),
        (2018, "EAST", 1, 0.0, None),
        (2019, "OTHERS", 1, 3.0, 0.75),
        (2019, None, 1, 1.0, 0.25),
    )


def test_top_cancellation_regions_break_ties_by_name_and_include_zero_totals(spark):
    df = table(
        spark,
        ["loan_type", "region", "cancelled_amount"],
        *[
            ("a", JAN, "X", "west", 0.1),
            ("b", JAN, "X", "West", 0.2),
            ("c", JAN, "X", "east", 0.3),
        ],
        *[
            ("d", JAN, "X", "east", 0.004),
            ("e", JAN, "X", "", 9),
            ("f", JAN, "Y", "south", None),
        ],
    )
    assert_result_rows(
        lending.get_top_regions_by_cancellations(df),
        ("X", "EAST", 0.3, 1),
        ("Y", "SOUTH", 0.0, 0),
    )


def test_vintage_curves_measure_age_in_calendar_months(spark):
    df = table(
        spark,
        [APPROVED, PRINCIPAL, "disbursed_amount"],
        *[
            ("a", JAN, JAN, 10, 0),
            ("a", date(2020, 2, 1), JAN, 10, 25),
            ("b", MAR, FEB, 10, 5),
        ],
        *[("b", JAN, FEB, 10, 1), ("c", JAN, JAN, 0, 1), ("d", JAN, JAN, 10, nan)],
    )
    assert_result_rows(
        lending.compute_vintage_curves(df),
        (2020, 0, 1, 10.0, 0.0),
        (2020, 1, 2, 20.0, 1.5),
    )


def test_signing_delay_percentiles_interpolate_and_include_negative_delays(spark):
    signing_days = {"a": 8, "b": 10, "c": 14, "d": 24}
    rows = [
        (loan, JAN, "", date(2019, 1, 10), date(2019, 1, day))
        for loan, day in signing_days.items()
    ]
    rows += [("unsigned", JAN, "", JAN, None), ("e", JAN, None, JAN, FEB)]
    assert_result_rows(
        lending.compute_signing_delay_percentiles(
            table(spark, ["region", APPROVED, SIGNED], *rows)
        ),
        ("OTHERS", "FIXED", 4, 2.0, 11.0),
        (None, "FIXED", 1, 29.0, 29.0),
    )


def test_project_financing_uses_most_frequent_project_name(spark):
    df = table(
        spark,
        ["project_id", "project_name", CODE, APPROVED, PRINCIPAL],
        *[("a", JAN, "P", "Road", "A", FEB, 9), ("a", FEB, "P", "Road", "A", FEB, 1)],
        *[("b", JAN, "P", "Dam", "B", JAN, 2), ("c", JAN, "P", "", "", None, nan)],
        *[
            ("d", JAN, "P", "", "A", None, 4),
            ("e", JAN, "Q", None, None),
            ("f", JAN, "", "x"),
        ],
    )
    assert_result_rows(
        lending.summarize_project_financing(df),
        ("P", "Dam", 4, 2, JAN, 7.0, 0.0, 0.0),
        ("Q", None, 1, 0, None, 0.0, 0.0, 0.0),
    )


def test_recurring_status_creates_new_scd2_version(spark):
    statuses = [
        (JAN, "A"),
        (FEB, ""),
        (MAR, "A"),
        (APR, "A"),
        (APR, "B"),
        (JUN, "A"),
        (None, "Z"),
    ]
    assert_result_rows(
        lifecycle.build_status_scd2(
            table(spark, [STATUS], *(("a", *row) for row in statuses))
        ),
        ("a", 1, "A", JAN, APR, 2),
        ("a", 2, "B", APR, JUN, 1),
        ("a", 3, "A", JUN, None, 1),
    )


def test_monthly_flows_skip_incomplete_and_unchanged_statements(spark):
    df = table(
        spark,
        ["disbursed_amount", "repaid_to_ibrd", "cancelled_amount"],
        *[("a", JAN, 0.1, 0, 5), ("a", FEB, 9, nan, 5), ("a", MAR, 0.3, 0, 4)],
        *[("a", APR, 0.304, 0, 4), ("b", JAN, 7, 7, 7)],
    )
    assert lifecycle.compute_monthly_flows(df).collect() == [
        ("a", MAR, JAN, 0.2, 0, -1)
    ]


def test_stalled_disbursement_requires_365_days_on_or_after_effective_date(spark):
    day_364 = date(2021, 1, 29)
    day_365 = date(2021, 1, 30)
    later_period = date(2021, 3, 31)
    df = table(
        spark,
        ["disbursed_amount", "undisbursed_amount", "effective_date"],
        *[
            ("a", JAN, 1, 9, None),
            ("a", day_365, 1, 8, JAN),
            ("a", later_period, None, 8, JAN),
        ],
        *[
            ("b", JAN, 1, 9, JAN),
            ("b", day_365, 1, 9, JAN),
            ("b", later_period, 2, 8, JAN),
        ],
        *[("short", JAN, 1, 9, JAN), ("short", day_364, 1, 9, JAN)],
        *[("late", JAN, 1, 9, FEB), ("late", day_365, 1, 9, FEB)],
        *[("drawn", JAN, 1, 0, JAN), ("drawn", day_365, 1, 0, JAN)],
    )
    assert_result_rows(
        lifecycle.find_stalled_disbursements(df),
        ("a", JAN, day_365, 2, 8.0, True),
        ("b", JAN, day_365, 2, 9.0, False),
    )


def test_change_feed_compares_only_latest_periods(spark):
    old_rows = [
        ("same", FEB, None, nan),
        ("up", FEB, "A", None),
        ("gone", FEB, "A", 1),
        ("new", JAN),
    ]
    new_rows = [
        ("same", MAR, None, None),
        ("up", MAR, "A", 0),
        ("new", MAR, "B", 2),
        ("gone", FEB),
    ]
    assert_result_rows(
        lifecycle.build_change_feed(
            table(spark, [STATUS, DUE], *old_rows),
            table(spark, [STATUS, DUE], *new_rows),
        ),
        ("up", "changed", "A", "A", None, 0.0),
        ("gone", "removed", "A", None, 1.0, None),
        ("new", "added", None, "B", None, 2.0),
    )


def test_status_transitions_require_consecutive_months(spark):
    loan_a_rows = [
        ("a", date(2019, 12, 1), "A"),
        ("a", JAN, "A"),
        ("a", FEB, "A"),
        ("a", APR, "C"),
    ]
    loan_b_rows = [
        ("b", JAN, "A"),
        ("b", date(2020, 2, 1), "B"),
        ("b", FEB, "A"),
        ("b", MAR, ""),
    ]
    assert_result_rows(
        lifecycle.count_status_transitions(
            table(spark, [STATUS], *loan_a_rows, *loan_b_rows)
        ),
        ("A", "A", 2, 2 / 3),
        ("A", "B", 1, 1 / 3),
    )


def test_null_empty_and_nan_values_are_counted_separately(spark):
    df = table(
        spark, [DUE], ("", JAN, nan), ("", None, nan), (" ", JAN, None), (None, JAN, 0)
    )
    counts_by_column = {
        row[0]: row[1:] for row in quality.count_missing_values(df).collect()
    }
    assert len(counts_by_column) == 33
    assert [
        counts_by_column[name] for name in ("loan_number", PERIOD, DUE, "region")
    ] == [
        (4, 1, 2, 0),
        (4, 1, 0, 0),
        (4, 1, 0, 2),
        (4, 4, 0, 0),
    ]


def test_quality_rules_tolerate_half_a_cent_and_missing_inputs(spark):
    df = table(
        spark,
        [DUE, "disbursed_amount", "repaid_to_ibrd", SIGNED, APPROVED],
        *[
            ("close", JAN, 1.004, 3, 2, JAN, JAN),
            ("unknown", JAN, nan, 3, 2, None, JAN),
        ],
        *[("a", MAR, 1.006, 3, 2), ("a", JAN, 0, 3, 2), ("a", None, 0, 3, 2)],
        (None, None, None, None, None, JAN, FEB),
    )
    assert_result_rows(
        quality.find_rule_violations(df),
        ("a", "due", 3, JAN, MAR),
        (None, "signing_order", 1, None, None),
    )


def test_finds_gaps_between_reported_months(spark):
    periods = [date(2019, 11, 5), MAR, MAR, APR, None, JUN]
    assert_result_rows(
        quality.find_missing_months(
            table(spark, [], *(("a", period) for period in periods), ("b", FEB))
        ),
        ("a", date(2019, 12, 31), FEB, 3),
        ("a", MAY, MAY, 1),
    )


def test_current_country_name_uses_latest_period_per_code(spark):
    df = table(
        spark,
        [CODE, "country"],
        *[("a", JAN, "A", "Old")] * 3,
        *[("a", FEB, "A", "Old"), ("a", FEB, "A", "New"), ("a", MAR, "A", "Repaid")],
        *[("b", APR, "B", "Bel"), ("b", None, "B", "Undated")],
    )
    assert_result_rows(
        quality.build_country_name_history(df),
        ("A", "Old", JAN, FEB, 4, "New"),
        ("A", "New", FEB, FEB, 1, "New"),
        ("B", "Bel", APR, APR, 1, "Bel"),
    )


def test_type_inference_requires_strict_majority(spark):
    samples = [
        (JAN, "1e3", "inf"),
        (FEB, " 1", "-.5"),
        ("2020-02-30", "", "n/a"),
        ("", "", ""),
    ]
    records = [
        export_line(period, loan, due_to_ibrd=due) for period, loan, due in samples
    ]
    result_df = quality.infer_export_column_types(
        lines(spark, {"a": [records[0], *records, "cut,short"]})
    )
    assert_result_rows(
        result_df.filter(
            result_df.column_name.isin("loan_number", DUE, PERIOD, "region")
        ),
        (1, "loan_number", "string", 2, 0, 1, 1),
        (14, DUE, "double", 1, 0, 2, 1),
        (26, PERIOD, "date", 1, 2, 0, 1),
        (32, "region", "string", 4, 0, 0, 0),
    )


def test_message_is_out_of_order_only_if_timestamp_is_strictly_earlier(spark):
    offset_hour_pairs = [(3, 5), (4, 5), (6, 2), (6, 2), (9, 4), (10, 6)]
    messages = [
        *(make_message(*pair) for pair in offset_hour_pairs),
        make_message(0, partition=1),
    ]
    assert_result_rows(
        deliveries.audit_offsets(make_dataframe(spark, MESSAGE_SCHEMA, messages)),
        ("statements", 0, 3, 10, 5, 1, 3, 2),
        ("statements", 1, 0, 0, 1, 0, 0, 0),
    )


def test_balances_are_reconciled_numerically(spark):
    topic_balances = [
        ("equal", "1e2"),
        ("equal", "7"),
        ("unknown", "inf"),
        ("off", "1"),
        ("sent", "1"),
    ]
    export_balances = [("equal", "100.0"), ("unknown", ""), ("off", "n/a"), ("", "1")]
    messages = (
        make_message(offset, loan_number=loan, end_of_period=str(JAN), due_to_ibrd=due)
        for offset, (loan, due) in enumerate(topic_balances)
    )
    records = [export_line(JAN, loan, due_to_ibrd=due) for loan, due in export_balances]
    exports_df = lines(spark, {"a": ["header", *records, export_line(FEB, "sent")]})
    assert_result_rows(
        deliveries.reconcile(
            make_dataframe(spark, MESSAGE_SCHEMA, messages), exports_df
        ),
        (JAN, 2, 1, 1, 0),
        (FEB, 0, 0, 0, 1),
    )
