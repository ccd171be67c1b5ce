"""Tests for successive jobs on one history table: catalog access, recovery and corrections."""

from datetime import date
from math import inf
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from loanlake.analytics import reports
from loanlake.functions.parsing import ISO_DELIVERY_FORMAT
from loanlake.jobs import history, ingest
from loanlake.jobs.catalog_history import HistoryInputs, maintain_history
from loanlake.jobs.refresh import refresh_reports
from loanlake.jobs.release import release_complete_periods
from loanlake.jobs.reporting import run_portfolio_reports
from loanlake.jobs.snapshots import (
    SnapshotDelivery,
    MergeFolders,
    merge_headerless,
    merge_snapshot,
)
from loanlake.jobs.star_schema import DIMENSIONS, StarSchema
from loanlake.operators.cleaning import clean
from loanlake.operators.lookups import Lookups
from loanlake.plans.history import dimensional_model_job
from loanlake.plans.reports_sql import CLEAN_STATEMENTS
from loanlake.plans.streams_sql import STREAM_CLEAN_AND_MERGE
from loanlake.schema import PERIOD, STATEMENT_KEY, UNKNOWN_DATE
from loanlake.sources.stored_tables import StoredTable
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.local_spark import stopping_at
from tests.rows import APR, FEB, JAN, MAR, delivery_line, lines, raw, values

DUE_COLUMN = "due_to_ibrd"


def statements(spark, *rows):
    return raw(spark, *(dict(zip([*STATEMENT_KEY, DUE_COLUMN], row)) for row in rows))


def make_delivery_df(spark, file_name, *records):
    content = [
        delivery_line(period, loan, due_to_ibrd=due) for period, loan, due in records
    ]
    return lines(spark, {file_name: ["titles", *content]})


@pytest.fixture
def name():
    return f"history_{uuid4().hex}"


def test_reads_by_name_and_path_return_current_rows_after_each_job(spark, folder, name):
    def assert_table_rows(*expected_rows):
        for df in (
            spark.table(name),
            spark.read.parquet(table.folder.path),
            table.read(),
        ):
            assert_same_rows(values(df, *STATEMENT_KEY, DUE_COLUMN), expected_rows)

    delivery_df = make_delivery_df(
        spark, "history/a.csv", ("1/31/2020", "a", "1"), ("soon", "a", "0")
    )
    table = ingest.load_statement_files(delivery_df, folder, {"history": name})[
        "history"
    ]
    assert_table_rows(("a", JAN, 1.0), ("a", None, 0.0))
    late_df = statements(spark, ("a", JAN, 9), ("b", FEB, 2), ("b", FEB, 3))
    history.insert_missing(table, late_df, STATEMENT_KEY)
    assert_table_rows(
        ("a", JAN, 1.0), ("a", None, 0.0), ("b", FEB, 2.0), ("b", FEB, 3.0)
    )
    history.upsert(table, statements(spark, ("a", JAN, 4)), folder / "keyless")
    assert_table_rows(
        ("a", JAN, 4.0), ("a", None, 0.0), ("b", FEB, 2.0), ("b", FEB, 3.0)
    )
    history.compact_in_place(table, folder / "keyless")
    assert_table_rows(("a", JAN, 4.0), ("b", FEB, 3.0))
    ingest.load_statement_files(delivery_df, folder, {"history": name})
    assert_table_rows(("a", JAN, 4.0), ("b", FEB, 3.0))

    report_dfs = run_portfolio_reports(
        name, Lookups(), folder / "reports", folder / "export"
    )
    assert report_dfs["loan_type_counts"].collect() == [("FIXED", 2)]
    assert spark.catalog.getTable(name).tableType == "EXTERNAL"
    assert spark.newSession().table(name).count() == 2


def test_create_rejects_name_registered_to_another_table(spark, folder, name):
    df = statements(spark, ("a", JAN))
    StoredTable.create(folder / "it's here", df.schema, PERIOD, name=name).append(df)
    with pytest.raises(ValueError, match="is not the table"):
        StoredTable.create(folder / "elsewhere", df.schema, PERIOD, name=name)
    assert spark.table(name).count() == 1


def test_each_maintenance_stage_writes_rejected_rows(spark, folder, name):
    lines_df = lines(
        spark,
        {"history/a": ["titles", "cut"], "latest/a": ["", delivery_line("", "z")]},
    )
    additions_df = statements(spark, ("x", None), ("a", JAN))
    inputs = HistoryInputs(
        lines_df, additions_df, corrections=raw(spark, {PERIOD: None})
    )
    metrics_df = maintain_history(inputs, folder, name, f"latest_{name}")
    assert values(metrics_df.filter("stage = 'compact'"), PERIOD, "row_count") == [
        (JAN, 1)
    ]
    assert values(spark.read.parquet(f"{folder.path}/keyless"), "loan_number") == [
        "L1",
        "x",
        "z",
    ]
    assert values(spark.read.parquet(f"{folder.path}/quarantine"), "line_text") == [
        "cut"
    ]
    assert len((folder / "reports").children()) == 9


def test_compacted_history_accepts_upserts_and_inserts(spark, folder):
    df = statements(spark, ("a", JAN, 1), ("a", JAN, 2), ("b", JAN, 1), ("b", JAN, 1))
    table = history.compact(df, folder / "table", folder / "dropped")
    history.upsert(table, statements(spark, ("a", JAN, 5)), folder / "keyless")
    history.insert_missing(table, statements(spark, ("c", FEB, 6)))
    assert values(table.read(), DUE_COLUMN, "copies") == [(1, 2), (5, 1), (6, 1)]


def test_quarantine_retains_rows_from_earlier_snapshots(spark, folder):
    table = history.open_history(folder / "history", statements(spark, ("a", JAN, 1)))
    for rows in ([("x", None)], [("b", FEB)], [("x", None), ("c", MAR)], [("x", None)]):
        history.upsert(table, statements(spark, *rows), folder / "keyless")
    assert values(spark.read.parquet(f"{folder.path}/keyless"), "loan_number") == [
        "x",
        "x",
    ]


def test_loads_new_period_with_reused_file_name(spark, folder):
    for period in ("1/31/2020", "2/29/2020", "1/31/2020"):
        lines_by_file = {
            "latest/statement.csv": ["titles", delivery_line(period, "a"), "cut,short"]
        }
        tables = ingest.load_statement_files(lines(spark, lines_by_file), folder)
    assert values(tables["latest"].read(), PERIOD) == [JAN, FEB]
    assert tables["quarantine"].read().count() == 2


def headerless_records():
    fields = {"country": "Arca", "loan_type": "FIXED", "loan_status": "Signed"}
    return [delivery_line("2020-02-29", loan, **fields) for loan in "bcd"]


def test_merge_snapshot_includes_all_headerless_records(spark, folder, name):
    statements(spark, ("a", JAN)).createTempView(name)
    lines_df = lines(spark, {"a.csv": headerless_records()})
    delivery = SnapshotDelivery(
        "feb", lines_df, header=False, notation=ISO_DELIVERY_FORMAT
    )
    merged_df = merge_snapshot(
        name, Lookups(), delivery, MergeFolders.under(folder)
    ).read()
    assert values(merged_df, *STATEMENT_KEY) == [
        ("a", JAN),
        ("b", FEB),
        ("c", FEB),
        ("d", FEB),
    ]


def test_merge_headerless_uses_requested_format_and_is_idempotent(spark, folder, name):
    statements(spark, ("a", JAN)).createTempView(name)
    Path(folder.path, "a.csv").write_text("\r\n".join(headerless_records()))
    args = (
        name,
        Lookups(),
        folder / "a.csv",
        folder / "history",
        "orc",
        folder / "out/csv",
    )
    with stopping_at("/out/"):
        merge_headerless(*args)
    for _ in range(2):
        merge_headerless(*args)
        assert spark.read.orc(f"{folder.path}/history").count() == 4
        exported_df = spark.read.csv(f"{folder.path}/out/csv", header=True)
        assert values(exported_df, "loan_number") == ["a", "b", "c", "d"]


def test_incremental_refresh_matches_full_recompute_and_skips_unchanged_periods(
    spark, folder
):
    india_record = {
        "country": "India",
        "project_name": "Dam",
        "loan_status": "Cancelled",
        PERIOD: FEB,
    }
    repayment_record = {
        "first_repayment_date": JAN,
        "last_repayment_date": FEB,
        "orig_prin_amount": 5.0,
    }
    initial_df = raw(
        spark,
        repayment_record,
        india_record,
        repayment_record | {PERIOD: None},
        {PERIOD: MAR},
    )
    table = history.open_history(folder / "history", initial_df)
    refresh_reports(table, folder / "reports", raw(spark))

    # Corrupt the January partition so that the job fails if it reads it.
    (january_file,) = Path(table.folder.path, f"{PERIOD}={JAN}").glob("part-*")
    original_bytes = january_file.read_bytes()
    january_file.write_bytes(bytes(len(original_bytes)))
    snapshot_df = raw(
        spark,
        india_record | {"loan_status": None},
        repayment_record | {PERIOD: MAR},
        repayment_record | {PERIOD: UNKNOWN_DATE},
    )
    with stopping_at("/digest/"):
        refresh_reports(table, folder / "reports", snapshot_df)
    changes = refresh_reports(table, folder / "reports", snapshot_df).collect()
    january_file.write_bytes(original_bytes)

    expected = reports.build_overview(
        reports.build_summary_reports(clean(table.read()))
    ).collect()
    assert_same_rows(
        [(*row[:3], row[4]) for row in changes if row[4] is not None], expected
    )
    assert ("country_project_counts", "Dam", "India", 1, None) in changes
    assert ("average_repayment_by_country", "Arca", "", inf, 29) in changes


def test_releases_only_new_periods_with_at_least_90_percent_of_loans(spark, folder):
    def make_loan_rows(period, count):
        return [(f"L{i}", period) for i in range(count)]

    gap_period = date(2020, 3, 1)
    empty_period = date(2020, 4, 29)
    early_period = date(2019, 1, 31)
    history_df = statements(
        spark, *make_loan_rows(JAN, 10), *make_loan_rows(MAR, 20), ("", empty_period)
    )
    delivery_rows = [
        *make_loan_rows(gap_period, 9),
        *make_loan_rows(APR, 17) * 2,
        *make_loan_rows(empty_period, 1),
        *make_loan_rows(None, 1),
    ]
    snapshot_df = statements(spark, *delivery_rows, (None, early_period))
    assert_same_rows(
        release_complete_periods(history_df, snapshot_df, folder).collect(),
        [
            (gap_period, 9, 9, JAN, 10, 1, "released"),
            (APR, 34, 17, MAR, 20, 3, "incomplete"),
            (early_period, 1, 0, JAN, 10, 10, "incomplete"),
            (empty_period, 1, 1, MAR, 20, 19, "known"),
            (None, 1, 1, None, 0, 0, "undated"),
        ],
    )
    released_df = StoredTable.open(folder / "released").read()
    assert_same_rows(
        released_df.collect(),
        statements(spark, *make_loan_rows(gap_period, 9)).collect(),
    )
    held_back_counts_df = (
        spark.read.parquet(f"{folder.path}/held_back").groupBy("verdict").count()
    )
    assert dict(held_back_counts_df.collect()) == {
        "incomplete": 35,
        "known": 1,
        "undated": 1,
    }


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_surrogate_keys_map_one_to_one_to_dimension_members(spark, request, data):
    data_dir = request.getfixturevalue(data)
    facts_df = dimensional_model_job(spark, data_dir)
    expected_sql = f"""SELECT 1 AS load_no, * FROM ({CLEAN_STATEMENTS})
                UNION ALL SELECT 2, * FROM ({STREAM_CLEAN_AND_MERGE})"""
    assert_matches_sql(
        facts_df.drop(*(f"{name}_key" for name in DIMENSIONS)), expected_sql, data_dir
    )
    for name, columns in DIMENSIONS.items():
        keys, members = zip(
            *facts_df.select(f"{name}_key", F.struct(*columns)).distinct().collect()
        )
        assert None not in keys and len(set(keys)) == len(set(members)) == len(keys)


def test_surrogate_keys_are_stable_across_incremental_and_repeated_loads(spark, folder):
    model = StarSchema.at(folder)
    model.load(clean(raw(spark, {"borrower": "a"}, {"borrower": None})), 1)
    first_load_rows = model.statements().collect()
    second_load_df = clean(
        raw(spark, *({PERIOD: FEB, "borrower": name} for name in ("b", None)), {})
    )
    with stopping_at("/facts/"):
        model.load_new_periods(second_load_df, 2)
    for _ in range(2):
        model.load_new_periods(second_load_df, 2)
    assert_same_rows(
        model.statements().filter("load_no = 1").collect(), first_load_rows
    )
    assert values(model.statements().filter("load_no = 2"), "borrower") == [None, "B"]
    assert [table.read().count() for table in model.dimensions.values()] == [1, 3, 1]
