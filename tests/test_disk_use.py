"""Tests for shuffle volume and disk usage of jobs that process the full history."""

import gzip
from datetime import date
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loanlake.jobs import history, snapshots
from loanlake.jobs.items import load_published_export
from loanlake.operators import key_filters
from loanlake.operators.cleaning import clean
from loanlake.operators.lookups import Lookups
from loanlake.operators.merging import anti_join_by_keys
from loanlake.schema import LOAN, PERIOD, STATEMENT_SCHEMA, STATEMENT_KEY
from loanlake.sources.exports import publish_export
from loanlake.sources.key_value import ItemTable
from loanlake.sources.scratch import materialize_to_parquet
from loanlake.sources.topics import FolderTopic
from loanlake.streaming.replay import replay
from tests.local_spark import measure_shuffle_bytes
from tests.rows import JAN, VALID_RECORD, delivery_line, lines, raw, values

LOANS, MONTHS = 1000, 12
NAME_BYTES = LOANS * MONTHS * 512


@pytest.fixture(scope="module")
def wide(spark):
    """Return synthetic statements whose project names total ``NAME_BYTES`` when shuffled."""
    digests = (F.sha2(F.concat_ws("-", "id", F.lit(i)), 512) for i in range(4))
    column_exprs = {name: F.lit(value) for name, value in VALID_RECORD.items()} | {
        LOAN: F.col("id") % LOANS,
        PERIOD: F.add_months(F.lit(JAN), F.floor(F.col("id") / LOANS).cast("int")),
        "project_name": F.concat(*digests),
    }
    columns = (
        column_exprs.get(c.name, F.lit(None)).cast(c.dataType).alias(c.name)
        for c in STATEMENT_SCHEMA
    )
    return materialize_to_parquet(
        spark.range(0, LOANS * MONTHS, 1, MONTHS).select(*columns)
    )


@pytest.fixture(scope="module")
def wide_table(wide):
    view_name = f"wide_{uuid4().hex}"
    wide.createTempView(view_name)
    return view_name


def read_part_files(folder) -> list[bytes]:
    return [file.read_bytes() for file in Path(folder.path).rglob("part-*")]


def count_gzipped_records(folder) -> int:
    return sum(
        len(gzip.decompress(content).splitlines()[1:])
        for content in read_part_files(folder)
    )


def late_record(period: str) -> str:
    return delivery_line(
        period, "new", country="Arca", loan_type="FIXED", loan_status="Signed"
    )


def test_history_maintenance_shuffles_only_candidate_rows(
    spark, folder, wide, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = history.open_history(
        folder / "history", raw(spark, {LOAN: "1"}, {LOAN: "1"})
    )
    corrections_df = wide.filter(F.col(LOAN) == "2").withColumn(
        "region", F.lit("corrected")
    )
    stages = [
        (lambda: history.insert_missing(table, wide, STATEMENT_KEY), 1),
        (
            lambda: history.upsert_corrections(
                table, corrections_df, folder / "keyless"
            ),
            1,
        ),
        (lambda: history.compact_in_place(table, folder / "keyless"), 0),
    ]
    for stage, duplicate_count in stages:
        assert 0 < measure_shuffle_bytes(spark, stage) < NAME_BYTES / 10
        assert table.read().count() == LOANS * MONTHS + duplicate_count
    assert values(table.read().filter("region = 'corrected'"), LOAN) == ["2"] * MONTHS


@pytest.mark.parametrize("most_words", [1, 20, key_filters.MOST_WORDS])
@pytest.mark.parametrize("kind", ["bigint", "int"])
def test_anti_join_is_exact_regardless_of_key_filter_saturation(
    spark, configure, monkeypatch, most_words, kind
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(key_filters, "MOST_WORDS", most_words)
    left_df = spark.range(2000).selectExpr("nullif(id % 1000, 0) AS key")
    right_df = spark.range(0, 1000, 2).selectExpr(f"{kind}(nullif(id, 0)) AS key")
    assert values(anti_join_by_keys(left_df, right_df, ["key"]), "key") == sorted(
        [*range(1, 1000, 2)] * 2
    )


def test_initial_load_avoids_history_shuffle_and_compresses_export(
    spark, folder, wide_table
):
    input_file = folder / "a.csv"
    export = folder / "export"
    input_file.write_text(late_record("2021-01-31"))
    args = (wide_table, Lookups(), input_file, folder / "history", "orc", export)
    assert (
        measure_shuffle_bytes(spark, lambda: snapshots.merge_headerless(*args))
        < NAME_BYTES / 10
    )
    assert spark.read.csv(export.path, header=True).count() == LOANS * MONTHS + 1
    decompressed = sorted(map(gzip.decompress, read_part_files(export)))
    snapshots.merge_headerless(*args, compression="none")
    assert sorted(read_part_files(export)) == decompressed


def test_item_load_excludes_older_statements_from_shuffle(
    spark, folder, wide, configure
):
    configure("spark.sql.files.maxPartitionBytes", "1m")
    export = folder / "export"
    item_table = ItemTable.at(folder / "items")
    publish_export(clean(wide), export)
    assert (
        measure_shuffle_bytes(spark, lambda: load_published_export(export, item_table))
        < NAME_BYTES / 3
    )
    assert values(item_table.read(), PERIOD) == [date(2020, 12, 31)] * LOANS


def test_replay_compresses_staged_rows_and_messages(folder, wide_table):
    consumed_df = replay(wide_table, Lookups(), FolderTopic(folder / "topic"), folder)
    assert (
        consumed_df.count()
        == count_gzipped_records(folder / "staged")
        == LOANS * MONTHS
    )
    footers = map(pq.read_metadata, Path(folder.path, "topic").glob("part-*"))
    assert {footer.row_group(0).column(1).compression for footer in footers} == {"ZSTD"}


def test_merge_snapshot_avoids_history_shuffle_and_compresses_output(
    spark, folder, wide_table
):
    lines_df = lines(spark, {"a.csv": ["titles", late_record("1/31/2021")]})
    folders = snapshots.MergeFolders.under(folder)
    args = (
        wide_table,
        Lookups(),
        snapshots.SnapshotDelivery("january", lines_df),
        folders,
    )
    assert (
        measure_shuffle_bytes(spark, lambda: snapshots.merge_snapshot(*args))
        < NAME_BYTES / 10
    )
    assert count_gzipped_records(folders.datasets) == 1
    assert count_gzipped_records(folders.exports) == LOANS * MONTHS + 1
