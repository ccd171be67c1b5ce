"""End-to-end CLI tests, from delivered files to reports, exports, key-value items and a topic."""

import inspect
import json
from pathlib import Path

import pytest

from loanlake.cli import main
from loanlake.cli.commands import COMMANDS
from loanlake.cli.options import OPTIONS
from loanlake.schema import PERIOD
from loanlake.sources.exports import read_export
from loanlake.sources.folders import Folder
from loanlake.sources.key_value import ItemTable
from loanlake.sources.stored_tables import StoredTable
from tests.rows import FEB, JAN, MAR, delivery_line, raw, values


def run(command: str, **options) -> None:
    argv = [command]
    for name, value in options.items():
        argv.append(f"--{name.replace('_', '-')}")
        if value is not True:
            argv.append(value.path if isinstance(value, Folder) else value)
    main(argv)


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory) -> Folder:
    """Create a folder with delivery files, their loaded raw tables and the two lookup files."""
    root = tmp_path_factory.mktemp("site")
    fields = {
        "country": "India",
        "borrower": "Caja\nRural",
        "guarantor_countrycode": "NA",
    }
    files = {
        "inbox/history/a.csv": ["titles", delivery_line("1/31/2020", "L1", **fields)],
        "inbox/latest/a.csv": ["titles", delivery_line("2/29/2020", "L1", **fields)],
        "countries.csv": ["code,name", "NA,Nara"],
        "names.csv": ["name,english", '"Caja\nRural",Rural Fund'],
    }
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text("\n".join(content))
    site = Folder(spark, str(root))
    run("load-statements", files=site / "inbox", output=site / "raw")
    return site


@pytest.fixture
def cleaning(site) -> dict:
    return {
        "table": site / "raw/history",
        "countries": site / "countries.csv",
        "dictionary": site / "names.csv",
    }


def test_every_option_is_documented_and_used():
    used_options = {
        name
        for command in COMMANDS
        for name in list(inspect.signature(command).parameters)[1:]
    }
    assert used_options == set(OPTIONS)


def test_queries_can_be_listed_shown_and_written(spark, folder, sample_data, capsys):
    run("list-queries")
    assert "loan_type_counts" in capsys.readouterr().out
    run("run-query", query="loan_type_counts", data=sample_data, rows="2")
    assert "occurrences" in capsys.readouterr().out
    run(
        "run-query",
        query="top_countries_by_principal",
        data=sample_data,
        output=folder / "top",
    )
    assert spark.read.parquet((folder / "top").path).count() == 3
    with pytest.raises(SystemExit, match="no query"):
        run("run-query", query="nothing", data=sample_data)


def test_reports_and_lookup_files(spark, folder, cleaning, capsys):
    run("report", output=folder / "reports", export_to=folder / "exports", **cleaning)
    assert values(read_export(folder / "exports"), "borrower", "guarantor_country") == [
        ("RURAL FUND", "Nara")
    ]
    run("raw-report", table=cleaning["table"], output=folder / "raw")
    assert "India" in capsys.readouterr().out
    run("country-list", table=cleaning["table"], output=folder / "list")
    assert values(spark.read.csv((folder / "list").path, header=True), "country") == [
        "India"
    ]
    run(
        "worklist",
        table=cleaning["table"],
        dictionary=cleaning["dictionary"],
        output=folder / "w",
    )
    (worklist_file,) = Path(folder.path, "w").glob("part-*")
    assert (
        worklist_file.read_text() == 'borrower,loans,translated\n"Caja\nRural",1,true\n'
    )


def test_monthly_pipeline_and_streaming_jobs(spark, folder, site, cleaning):
    run(
        "merge-snapshot",
        files=site / "inbox/latest/a.csv",
        delivery="2020-02",
        datasets=folder / "datasets",
        output=folder / "tables",
        export_to=folder / "exports",
        with_items=True,
        **cleaning,
    )
    assert values(ItemTable.at(folder / "tables/items").read(), PERIOD) == [FEB]
    for command in ("load-items", "watch-exports"):
        run(command, files=folder / "exports", output=folder / command)
        assert values(ItemTable.at(folder / command / "items").read(), PERIOD) == [FEB]

    raw(spark, {PERIOD: FEB}, {PERIOD: MAR}).write.parquet((folder / "arriving").path)
    history = folder / "tables/history"
    run(
        "watch-statements",
        files=folder / "arriving",
        history=history,
        output=folder / "stream",
    )
    assert values(StoredTable.open(history).read(), PERIOD) == [JAN, FEB, MAR]


def test_history_maintenance(folder, site):
    history = folder / "history/statements"
    latest = site / "raw/latest"
    run("backfill", table=site / "raw/history", output=folder / "history")
    run("insert-missing", history=history, snapshot=latest, by_loan=True)
    run("upsert", history=history, snapshot=latest, output=folder / "keyless")
    run("compact", table=history, output=folder / "compact")
    run("loan-book", table=history, snapshot=latest, output=folder / "book")
    compacted_df = StoredTable.open(folder / "compact/statements").read()
    assert values(compacted_df, PERIOD, "copies") == [(JAN, 1), (FEB, 1)]
    assert values(StoredTable.open(folder / "book").read(), PERIOD) == [FEB]


def test_delivery_is_released_merged_and_loaded_into_star_schema(
    spark, folder, site, capsys
):
    table_names = {"history_name": "kept_history", "latest_name": "kept_latest"}
    inputs = {"table": "statement_history", "snapshot": "latest_statements"}
    run(
        "keep-history",
        files=site / "inbox",
        output=folder / "kept",
        **inputs,
        **table_names,
    )
    raw(spark, {PERIOD: MAR}).write.parquet((folder / "march").path)
    run(
        "release",
        table="kept_history",
        snapshot=folder / "march",
        output=folder / "gate",
    )
    history = folder / "kept/history"
    released = folder / "gate/released"
    run("refresh", history=history, snapshot=released, output=folder / "reports")
    assert "Arca" in capsys.readouterr().out
    run("compact-in-place", history=history, output=folder / "keyless")
    run("load-star", table="kept_history", output=folder / "star", load_no="1")
    assert values(spark.read.parquet(f"{folder.path}/star/facts"), PERIOD) == [
        JAN,
        FEB,
        MAR,
    ]


def test_headerless_snapshots(spark, folder, site):
    labels = {"country": "Arca", "loan_type": "FIXED", "loan_status": "Signed"}
    (folder / "a.csv").write_text(delivery_line("2020-03-31", "L2", **labels))
    common_options = {
        "table": "statement_history",
        "files": folder / "a.csv",
        "file_format": "orc",
    }
    run(
        "merge-headerless",
        history=folder / "history",
        export_to=folder / "one",
        **common_options,
    )
    merge_options = {
        "delivery": "march",
        "datasets": folder / "datasets",
        "output": folder / "tables",
    }
    merge_options |= {"no_header": True, "iso_dates": True}
    run("merge-snapshot", export_to=folder / "other", **merge_options, **common_options)
    for export in ("one", "other"):
        assert values(read_export(folder / export), PERIOD) == [JAN, MAR]


def test_format_conversion_bucketing_and_publishing(spark, folder, site):
    table = site / "raw/history"
    run("write-formats", table=table, datasets=folder / "datasets", formats="orc:zstd")
    run("convert", datasets=folder / "datasets", output=folder / "tables")
    assert StoredTable.open(folder / "tables/df_orc_zstd").read().count() == 1
    run("bucket", table=table, by="row-id", name="numbered", output=folder / "numbered")
    run(
        "bucket", table=table, by="country", name="bucketed", output=folder / "bucketed"
    )
    assert spark.table("numbered").columns[0] == "row_id"
    run("publish", table="bucketed", export_to=folder / "exports")
    assert spark.read.csv(f"{folder.path}/exports", header=True).count() == 1


def test_dump_registration_and_recovery(spark, folder, tmp_path):
    (tmp_path / "dump").mkdir()
    (tmp_path / "dump/a.tsv").write_text(
        "2020-01-31\tL1\t\t\t\tCaja\nRural" + "\t" * 27
    )
    run("declare-dump", files=folder / "dump", name="declared")
    run("recover-dump", files=folder / "dump", output=folder / "out")
    assert values(spark.table("declared"), PERIOD) == [None, JAN]
    assert values(StoredTable.open(folder / "out/recovered").read(), "borrower") == [
        "Caja Rural"
    ]


def test_topic_replay_and_consumption(folder, site):
    run(
        "replay-topic",
        table=site / "raw/history",
        topic=folder / "topic",
        output=folder / "out",
    )
    run(
        "consume",
        topic=folder / "topic",
        into="region-totals",
        output=folder / "consumer",
    )
    assert StoredTable.open(folder / "consumer/totals").read().collect() == [
        ("OTHERS", 2020, 1, 0)
    ]
