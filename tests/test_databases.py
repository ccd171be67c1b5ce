"""Tests for database imports and the warehouse, using a database embedded in the Spark process."""

from datetime import date
from math import inf
from unittest.mock import patch
from uuid import uuid4

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from loanlake.schema import CLEANED_SCHEMA, PERIOD, STATEMENT_SCHEMA
from loanlake.sources.databases import Database, get_trial_database
from loanlake.sources.folders import Folder
from tests.awkward_data import EDGE_CASE_STRINGS
from tests.local_spark import get_physical_plan
from tests.rows import FEB, JAN, make_dataframe, raw, values


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory):
    return Database.embedded(Folder(spark, str(tmp_path_factory.mktemp("database"))))


def unique_table_name() -> str:
    return f"t_{uuid4().hex[:12]}"


def write_temp_table(database, df) -> str:
    table_name = unique_table_name()
    database.create(df, table_name)
    return table_name


def loans(spark, **periods):
    return raw(
        spark,
        *({"loan_number": loan, PERIOD: period} for loan, period in periods.items()),
    )


def spy_on(target: type, method: str):
    return patch.object(
        target, method, autospec=True, side_effect=getattr(target, method)
    )


def test_jdbc_options_are_passed_to_reader_and_writer(spark, database, configure):
    configure("spark.loanlake.trial.url", database.url)
    configure("spark.loanlake.trial.connections", "3")
    configure("spark.loanlake.trial.option.queryTimeout", "77")
    trial_db = get_trial_database(spark)
    with spy_on(DataFrameWriter, "save") as save_spy:
        table_name = write_temp_table(trial_db, spark.range(5000))
    with spy_on(DataFrameReader, "load") as load_spy:
        df = trial_db.read(table_name)
    expected = {"url": database.url, "numPartitions": 3, "queryTimeout": "77"}
    assert all(
        expected.items() <= spy.call_args.kwargs.items() for spy in (save_spy, load_spy)
    )
    assert (df.rdd.getNumPartitions(), df.count()) == (3, 5000)
    index_count_sql = f"""SELECT COUNT(*) AS n FROM sys.sysconglomerates NATURAL JOIN sys.systables
                  WHERE isindex AND tablename = '{table_name.upper()}'"""
    assert trial_db._load(query=index_count_sql).first()[0] == 1


def test_filter_is_pushed_down_to_database(spark, database):
    df = database.read(
        write_temp_table(database, loans(spark, a=JAN, b=FEB)), after=JAN
    )
    assert "Filter " not in get_physical_plan(df)
    assert values(df, "loan_number") == ["b"]


def test_task_retry_does_not_duplicate_rows_in_target_table(
    spark, database, monkeypatch
):
    original_write = Database._write
    staging_tables = []

    def duplicate_first_write(self, df, table):
        staging_tables.append(table)
        original_write(self, df.union(df) if len(staging_tables) == 1 else df, table)

    monkeypatch.setattr(Database, "_write", duplicate_first_write)
    table_name = write_temp_table(database, loans(spark, a=JAN))
    assert values(database.read(table_name), "loan_number") == ["a"]
    assert len(staging_tables) == 2 and not any(map(database.has_table, staging_tables))


@pytest.fixture
def cleaned(spark):
    base_row = {
        PERIOD: date(1850, 1, 1),
        "interest_rate": 6.97,
        "days_to_sign_the_loan": inf,
        "time_taken_for_repayment": -3.0,
    }
    return make_dataframe(
        spark,
        CLEANED_SCHEMA,
        (base_row | {"borrower": text} for text in [*EDGE_CASE_STRINGS, "水", None]),
    )
