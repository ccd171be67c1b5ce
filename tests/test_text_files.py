"""Tests for reading and ingesting text files on disk. The malformed records are synthetic."""

import gzip
import random
from pathlib import Path

import pytest

from loanlake.jobs import ingest
from loanlake.schema import PERIOD, STATEMENT_SCHEMA
from loanlake.sources.catalog import declare_dump
from tests.local_spark import stopping_at
from tests.rows import JAN, delivery_line, lines, raw, make_text_fields, values


def put(folder, name: str, text: str) -> None:
    path = Path(folder.path, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
    )


def test_dump_parses_every_line_into_a_typed_row(spark, folder):
    fields = make_text_fields(
        STATEMENT_SCHEMA,
        end_of_period="2020-01-31",
        loan_number='"a',
        loans_held="1.4E8",
    )
    put(
        folder,
        "a.tsv",
        "\n".join(["\t".join([*fields, "surplus"]), "", "null\tnull\t\\N", "x\t"]),
    )
    for _ in range(2):
        declare_dump("dumped", folder)
    assert spark.table("dumped").schema == STATEMENT_SCHEMA
    assert values(
        spark.table("dumped"), "loan_number", PERIOD, "region", "loans_held"
    ) == [
        (None, None, None, None),
        ("", None, None, None),
        ('"a', JAN, "", 1.4e8),
        ("null", None, None, None),
    ]


def test_files_are_loaded_exactly_once_across_restarts(spark, folder):
    record = delivery_line("1/31/2020", "L1")
    files = {
        "history/a.csv": ["titles", record, record, "too,short"],
        "latest/a.csv": ["titles", delivery_line("1/31/2020", "L2")],
    }
    with stopping_at("/latest/"):
        ingest.load_statement_files(lines(spark, files), folder)
    files["history/b.csv"] = [record, delivery_line("1/31/2020", "L3"), '"open']
    for _ in range(2):
        tables = ingest.load_statement_files(lines(spark, files), folder)
        assert values(tables["history"].read(), "loan_number") == ["L1", "L1", "L3"]
        assert values(tables["latest"].read(), "loan_number", "region") == [("L2", "")]
        assert values(tables["quarantine"].read(), "file_name", "line_no") == [
            ("history/a.csv", 4),
            ("history/b.csv", 3),
        ]


def test_dropped_statements_are_quarantined_with_first_rejection_reason(spark, folder):
    statements_df = raw(
        spark, {}, {"loan_status": None, "country": None}, {"country": "Disbursed"}
    )
    quarantine = ingest.quarantine_dropped(statements_df, folder)
    assert values(quarantine.read(), "reason") == ["no_status", "shifted"]
