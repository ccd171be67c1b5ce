"""Tests for folders, stored tables, exports, datasets and catalog tables."""

import gzip
from datetime import date
from math import inf
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyarrow import orc
from pyspark.sql.types import StructType

from loanlake.analytics.deliveries import aggregate_loan_totals
from loanlake.analytics.lifecycle import compute_monthly_flows
from loanlake.jobs import formats
from loanlake.jobs.history import insert_missing
from loanlake.plans.lifecycle_sql import MONTHLY_LOAN_FLOWS
from loanlake.plans.reports_sql import CLEAN_STATEMENTS
from loanlake.schema import CLEANED_SCHEMA, LEGACY_NAMES, PERIOD, STATEMENT_SCHEMA
from loanlake.sources.catalog import (
    validate_table_name,
    register_table,
    scan_statements,
)
from loanlake.sources.datasets import CODECS, read_dataset, write_dataset
from loanlake.sources.exports import read_export_version, publish_export, read_export
from loanlake.sources.folders import Folder
from loanlake.sources.scratch import create_scratch_folder
from loanlake.sources.stored_tables import KeyedTable, StoredTable
from loanlake.sources.tables import read_history
from tests.awkward_data import EDGE_CASE_STRINGS
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.local_spark import get_physical_plan, stopping_at
from tests.rows import FEB, JAN, make_dataframe, raw, values


def loans(spark, period, *loan_numbers):
    return raw(
        spark, *({"loan_number": number, PERIOD: period} for number in loan_numbers)
    )


def with_task_failure(df):
    """Return a DataFrame that fails inside a task after a write has started."""
    return df.repartition(2).filter("assert_true(spark_partition_id() < 0) IS NULL")


def make_edge_case_df(spark):
    base_record = {
        PERIOD: date(1850, 1, 1),
        "days_to_sign_the_loan": inf,
        "interest_rate": 6.97,
    }
    rows = [
        base_record | {"loan_number": text, "region": text}
        for text in [*EDGE_CASE_STRINGS, None]
    ]
    return make_dataframe(spark, CLEANED_SCHEMA, [*rows, {}])


def data_files(folder: Folder) -> list[Path]:
    return sorted(Path(folder.path).rglob("part-*"))


@pytest.fixture
def table(folder):
    return StoredTable.create(folder / "table", STATEMENT_SCHEMA, PERIOD)


def test_fill_overwrites_existing_output_only_with_supersede(folder):
    target = folder / "note"
    assert target.fill(lambda staging: staging.write_text("one"))
    assert not target.fill(lambda staging: staging.write_text("two"))
    assert target.read_text() == "one"
    assert target.fill(lambda staging: staging.write_text("three"), supersede=True)
    assert target.read_text() == "three"
    assert [child.name for child in folder.children()] == ["note"]
    assert [
        backup.read_text() for backup in Path(folder.path).glob(".superseded-*")
    ] == ["one"]


def test_failed_write_leaves_existing_dataset_unchanged(spark, folder):
    write_dataset(loans(spark, JAN, "old"), folder, "parquet", "snappy")
    with pytest.raises(Exception, match="is not true"):
        write_dataset(
            with_task_failure(loans(spark, JAN, "new")), folder, "parquet", "snappy"
        )
    assert [
        values(read_dataset(child), "loan_number") for child in folder.children()
    ] == [["old"]]


def test_folder_passes_hadoop_conf_to_file_system(spark, tmp_path):
    hadoop_conf = {"fs.viewfs.mounttable.store.link./out": tmp_path.as_uri()}
    mounted_folder = Folder(spark, "viewfs://store/out/export", hadoop_conf)
    publish_export(make_edge_case_df(spark), mounted_folder)
    local_folder = Folder(spark, str(tmp_path / "export"))
    assert read_export(mounted_folder).count() == read_export(local_folder).count() > 0


def test_scratch_folder_is_under_checkpoint_dir(spark):
    scratch = create_scratch_folder(spark, "trial")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch.absolute_path.startswith(Folder(spark, checkpoint_dir).absolute_path)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "trial")


def test_new_table_is_empty_and_opens_by_path(table, folder):
    reopened = StoredTable.open(table.folder)
    assert reopened.partition_by == PERIOD
    assert reopened.read().schema == STATEMENT_SCHEMA and reopened.read().isEmpty()
    with pytest.raises(ValueError, match="other columns"):
        StoredTable.create(table.folder, CLEANED_SCHEMA)
    with pytest.raises(FileNotFoundError):
        StoredTable.open(folder / "nothing")


def test_append_and_replace(spark, table):
    table.append(loans(spark, JAN, "a").union(loans(spark, FEB, "b")))
    table.append(loans(spark, None, "c").union(loans(spark, FEB, "d")))
    assert values(spark.read.parquet(table.folder.path), "loan_number") == [
        "a",
        "b",
        "c",
        "d",
    ]
    table.replace_partitions(loans(spark, FEB, "e").union(loans(spark, None, "f")))
    table.append(loans(spark, FEB, "g"))
    assert values(table.read(), "loan_number") == ["a", "e", "f", "g"]
    table.replace(table.read().filter("loan_number = 'f'"))
    assert values(table.read(), "loan_number", PERIOD) == [("f", None)]
    assert values(spark.read.parquet(table.folder.path), "loan_number") == ["f"]


def test_append_with_same_label_is_idempotent(spark, table):
    for loan_number in "ab":
        table.append(loans(spark, JAN, loan_number), "2020-01")
    assert values(table.read(), "loan_number") == ["a"]
    with pytest.raises(ValueError, match="may hold only"):
        table.append(loans(spark, JAN, "c"), "../elsewhere")


def test_uncommitted_append_is_invisible_and_can_be_retried(spark, table):
    table.append(loans(spark, JAN, "a"))
    with stopping_at("change.json", step="write_text"):
        table.append(loans(spark, FEB, "half"), "late")
    assert values(spark.read.parquet(table.folder.path), "loan_number") == ["a"]
    table.append(loans(spark, FEB, "b"), "late")
    assert values(table.read(), "loan_number") == ["a", "b"]


@pytest.mark.parametrize("moves", range(5))
def test_recovers_commit_interrupted_between_moves(spark, table, moves):
    table.append(loans(spark, JAN, "a").union(loans(spark, None, "b")))
    new_df = loans(spark, JAN, "c").union(loans(spark, FEB, "d"))
    with stopping_at("/table/", after=moves, step="move_to"):
        table.replace(new_df, "new")
    with pytest.raises(RuntimeError, match="middle of a change"):
        table.read()
    StoredTable.create(table.folder, STATEMENT_SCHEMA, PERIOD).append(new_df, "new")
    assert values(table.read(), "loan_number") == ["c", "d"]


def test_append_rejects_lossy_cast(spark, folder):
    table = StoredTable.create(
        folder, StructType().add("amount", "integer").add("rate", "float")
    )
    table.append(spark.sql("SELECT 100D AS amount, 6.97D AS rate"))
    with pytest.raises(Exception, match="100.75 would change"):
        table.append(spark.sql("SELECT 100.75D AS amount"))
    assert values(table.read(), "amount") == [100]


def test_period_filter_prunes_partitions(spark, table):
    table.append(loans(spark, JAN, "a").union(loans(spark, FEB, "b")))
    plan = get_physical_plan(table.read().filter(f"{PERIOD} = '{JAN}'"))
    assert f"PartitionFilters: [isnotnull({PERIOD}" in plan


def test_keyed_table_upserts_are_visible_to_parquet_readers(spark, folder):
    schema = StructType().add("key", "string").add("value", "long")
    keyed_table = KeyedTable.at(folder, schema, ["key"])
    keyed_table.put(
        make_dataframe(
            spark, schema, [{"key": "a", "value": 9}, {"key": "b", "value": 2}]
        )
    )
    keyed_table.put(make_dataframe(spark, schema, [{"key": "a", "value": 1}]))
    assert values(keyed_table.read(), "key", "value") == [("a", 1), ("b", 2)]
    assert values(
        keyed_table.read(make_dataframe(spark, schema, [{"key": "b"}])), "value"
    ) == [2]
    KeyedTable.at(folder, schema, ["key"]).put(
        make_dataframe(spark, schema, [{"key": "c", "value": 3}])
    )
    assert values(spark.read.parquet(folder.path), "key", "value") == [
        ("a", 1),
        ("b", 2),
        ("c", 3),
    ]


def test_keyed_table_is_repartitioned_as_it_grows(spark, folder, monkeypatch):
    monkeypatch.setattr("loanlake.sources.stored_tables.FIRST_BUCKETS", 1)
    monkeypatch.setattr("loanlake.sources.stored_tables.BUCKET_BYTES", 20_000)
    df = spark.range(2000).selectExpr("id", "md5(string(id)) AS value")
    keyed_table = KeyedTable.at(folder, df.schema, ["id"])
    keyed_table.put(df)
    assert max(partition.data_bytes() for partition in folder.children()) < 20_000
    keyed_table.put(spark.sql("SELECT 7L AS id, 'new' AS value"))
    assert values(keyed_table.read(spark.range(7, 8)), "value") == ["new"]
    assert values(spark.read.parquet(folder.path), "id") == list(range(2000))


def test_export_round_trips_and_replaces_previous_version(spark, folder):
    export = folder / "export"
    publish_export(
        make_dataframe(spark, CLEANED_SCHEMA, [{"loan_number": "old"}]), export
    )
    publish_export(make_edge_case_df(spark), export, "new")
    assert_same_rows(read_export(export).collect(), make_edge_case_df(spark).collect())
    assert (
        data_files(export)[0]
        .read_text()
        .startswith(",".join(CLEANED_SCHEMA.names) + "\n")
    )
    version = read_export_version(export)
    publish_export(make_edge_case_df(spark), export, "new")
    assert read_export_version(export) == version


def test_failed_export_preserves_previous_version(spark, folder):
    export = folder / "export"
    with pytest.raises(FileNotFoundError):
        read_export(export)
    publish_export(
        make_dataframe(spark, CLEANED_SCHEMA, [{"loan_number": "old"}]), export
    )
    with pytest.raises(Exception, match="is not true"):
        publish_export(with_task_failure(make_edge_case_df(spark)), export)
    assert values(spark.read.csv(export.path, header=True), "loan_number") == ["old"]


def test_export_does_not_overwrite_unrelated_files(spark, folder):
    (folder / "shared/notes.txt").write_text("not an export")
    with pytest.raises(FileExistsError):
        publish_export(make_edge_case_df(spark), folder / "shared")


def test_all_supported_formats_and_codecs_round_trip(spark, folder):
    format_codecs = [
        (file_format, codec)
        for file_format, codecs in CODECS.items()
        for codec in codecs
    ]
    expected = make_edge_case_df(spark).collect()
    for dataset in formats.write_formats(
        make_edge_case_df(spark).coalesce(1), folder, format_codecs
    ):
        assert_same_rows(read_dataset(dataset, CLEANED_SCHEMA).collect(), expected)
    (gzip_file,) = data_files(folder / "df_csv_gzip")
    assert gzip.decompress(gzip_file.read_bytes())
    assert (folder / "df_csv_gzip").data_bytes() == gzip_file.stat().st_size
    assert orc.ORCFile(data_files(folder / "df_orc_zlib")[0]).compression == "ZLIB"
    footer = pq.read_metadata(data_files(folder / "df_parquet_gzip")[0])
    assert footer.row_group(0).column(0).compression == "GZIP"


def test_unsupported_format_codec_pair_fails_before_writing(spark, folder):
    with pytest.raises(ValueError, match="orc files can't be compressed with gzip"):
        formats.write_formats(
            make_edge_case_df(spark), folder, [("csv", "gzip"), ("orc", "gzip")]
        )
    assert not folder.children()


def test_conversion_retries_only_incomplete_tables(spark, folder):
    datasets = folder / "datasets"
    tables = folder / "tables"
    for file_format in ("orc", "csv"):
        write_dataset(
            loans(spark, JAN, "a", "two\nlines"), datasets, file_format, "none"
        )
    with stopping_at("tables/df_csv"):
        formats.convert_datasets(datasets, tables)
    committed_files = data_files(tables / "df_orc_none")
    assert committed_files and not data_files(tables / "df_csv_none")
    for name in formats.convert_datasets(datasets, tables):
        df = StoredTable.open(tables / name).read()
        assert values(df, "loan_number", PERIOD) == [("a", JAN), ("two\nlines", JAN)]
    assert data_files(tables / "df_orc_none") == committed_files


def test_conversion_allows_fractional_inserts_and_strips_line_endings(spark, folder):
    (folder / "in/df_json_like/a.csv").write_text(
        f"{PERIOD},due_to_ibrd,region\r\n{JAN},100,X\r\n"
    )
    table = formats.convert_datasets(folder / "in", folder / "tables")["df_json_like"]
    insert_missing(table, raw(spark, {PERIOD: FEB, "due_to_ibrd": 100.75}))
    assert values(table.read(), "due_to_ibrd", "region") == [(100, "X"), (100.75, None)]


def test_loan_totals_parallelism_is_not_limited_by_bucket_count(spark, folder):
    bucketed_df = formats.bucket_by_country(
        loans(spark, JAN, "a", "a", None), "by_country", folder / "t"
    )
    metadata_df = spark.sql("DESCRIBE EXTENDED by_country")
    assert ("Num Buckets", "4") in values(metadata_df, "col_name", "data_type")
    totals_df = aggregate_loan_totals(bucketed_df, "country")
    assert "Bucketed: false" in get_physical_plan(totals_df)
    assert totals_df.collect() == [("Arca", 3, 1, 0)]


def test_monthly_flows_avoid_shuffle_when_bucketed_by_loan(spark, folder, awkward_data):
    bucketed_df = formats.bucket_by_loan(
        read_history(spark, awkward_data), "by_loan", folder / "t", 4
    )
    flows_df = compute_monthly_flows(bucketed_df)
    assert "Exchange" not in get_physical_plan(flows_df)
    assert_matches_sql(flows_df, MONTHLY_LOAN_FLOWS, awkward_data)


def test_scan_statements_accepts_legacy_column_names(spark, folder):
    legacy_df = loans(spark, JAN, "a").withColumnsRenamed(
        {new: old for old, new in LEGACY_NAMES.items()}
    )
    legacy_df.write.parquet((folder / "old").path)
    register_table("old_statements", folder / "old", legacy_df.schema)
    assert scan_statements(spark, "old_statements").columns == STATEMENT_SCHEMA.names


@pytest.mark.parametrize("name", ["", "a b", "a;b", "a..b", "1a", "a\n"])
def test_rejects_unsafe_table_names(name):
    with pytest.raises(ValueError):
        validate_table_name(name)
