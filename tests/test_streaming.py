"""Tests for streaming jobs across multiple micro-batches, mid-batch failures and restarts."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path
from unittest.mock import MagicMock

import pyarrow.parquet as pq
import pytest

from loanlake.jobs.history import open_history
from loanlake.operators.cleaning import clean
from loanlake.operators.lookups import Lookups
from loanlake.plans import streams_sql
from loanlake.schema import MESSAGE_SCHEMA, PERIOD
from loanlake.sources.stored_tables import StoredTable
from loanlake.sources.tables import SCHEMAS, read_history, read_lookups, stream_table
from loanlake.sources.topics import FolderTopic, KafkaTopic
from loanlake.streaming import arrivals, consumers
from loanlake.streaming.item_changes import send_file_changes
from loanlake.streaming.replay import replay
from loanlake.streaming.status_tracker import track_statuses
from tests.awkward_data import generate_edge_case_tables
from tests.comparing import assert_matches_sql
from tests.local_spark import stopping_at
from tests.rows import (
    FEB,
    JAN,
    MAR,
    make_arrow_table,
    export_line,
    make_message,
    raw,
    values,
)


class FileStreamSource:
    """A directory-backed streaming source for a standard table, with one file per micro-batch."""

    def __init__(self, folder, name: str):
        self.folder, self.name = folder, name
        self.path = Path(folder.path, f"{name}.parquet")
        self.path.mkdir()

    def deliver(self, rows: list[dict]) -> None:
        file_index = len(list(self.path.iterdir()))
        pq.write_table(
            make_arrow_table(SCHEMAS[self.name], rows), self.path / "_arriving"
        )
        (self.path / "_arriving").rename(self.path / f"{file_index}.parquet")

    def stream(self):
        return stream_table(
            self.folder.spark, self.folder.path, self.name, batch_bytes=1
        )


def feed_with_interruption(folder, name: str, run_job, fail_at: str):
    """Stream an edge-case table in three batches, failing the second before the `fail_at` write."""
    stream_source = FileStreamSource(folder, name)
    rows = generate_edge_case_tables()[name]
    stream_source.deliver(rows[0::3])
    run_job(stream_source.stream())
    stream_source.deliver(rows[1::3])
    with stopping_at(fail_at):
        run_job(stream_source.stream())
    stream_source.deliver(rows[2::3])
    return run_job(stream_source.stream())


@pytest.mark.parametrize(
    ("job", "stop", "sql"),
    [
        (consumers.topic_to_table, "/quarantine/", streams_sql.STREAM_TOPIC_TO_TABLE),
        (
            consumers.region_year_totals,
            "/seen_offsets/",
            streams_sql.STREAM_REGION_YEAR_PRINCIPAL,
        ),
        (
            consumers.hourly_traffic,
            "/seen_offsets/",
            streams_sql.STREAM_HOURLY_TOPIC_TRAFFIC,
        ),
        (track_statuses, "/loans/", streams_sql.STREAM_LOAN_STATUS_TRACKER),
    ],
    ids=["table", "totals", "traffic", "statuses"],
)
def test_consumers_match_sql_across_batches_and_restarts(
    folder, configure, awkward_data, job, stop, sql
):
    configure("spark.sql.session.timeZone", "Asia/Kathmandu")
    table = feed_with_interruption(
        folder, "topic_messages", lambda df: job(df, folder / "job"), stop
    )
    assert_matches_sql(table.read().drop("timeline"), sql, awkward_data)


def test_items_match_sql_across_batches_and_restarts(folder, awkward_data):
    def run_job(stream_df):
        return arrivals.export_lines_to_items(stream_df, folder / "job")

    items_df = feed_with_interruption(
        folder, "export_lines", run_job, "/quarantine/"
    ).read()
    reference_sql = streams_sql.STREAM_EXPORTS_TO_KEY_VALUE
    sql = f"SELECT * EXCLUDE (loan_status, attributes) FROM ({reference_sql})"
    assert_matches_sql(items_df.drop("item"), sql, awkward_data)
    quarantine_df = StoredTable.open(folder / "job/quarantine").read()
    assert 0 < quarantine_df.count() == quarantine_df.distinct().count()


def test_new_period_is_fully_inserted_across_batches_and_restarts(
    spark, folder, awkward_data
):
    lookups = read_lookups(spark, awkward_data)
    history = open_history(
        folder / "history", clean(read_history(spark, awkward_data), lookups)
    )
    initial_count = history.read().count()

    def run_job(stream_df):
        return arrivals.clean_and_merge(stream_df, lookups, history, folder / "job")

    inserted_df = feed_with_interruption(folder, "loan_snapshot", run_job, "/history/")
    assert_matches_sql(inserted_df, streams_sql.STREAM_CLEAN_AND_MERGE, awkward_data)
    assert history.read().count() == initial_count + inserted_df.count()


@pytest.mark.parametrize("buckets", [1, 16])
def test_redeliveries_are_deduplicated_at_bitmap_boundaries(
    folder, monkeypatch, buckets
):
    monkeypatch.setattr("loanlake.sources.stored_tables.FIRST_BUCKETS", buckets)
    stream_source = FileStreamSource(folder, "topic_messages")
    first_offsets = [-1, 0, 7, 8, 32_767, 32_768, 2**40]
    second_offsets = [-2, 1, 6, 9, 32_766, 32_769, 65_536, 2**40 + 1]
    stream_source.deliver([make_message(offset) for offset in first_offsets])
    stream_source.deliver(
        [make_message(offset) for offset in first_offsets + second_offsets]
        + [make_message(0, partition=1)]
    )
    stream_source.deliver(
        [make_message(offset) for offset in first_offsets + second_offsets]
    )
    table = consumers.topic_to_table(stream_source.stream(), folder / "job")
    assert values(table.read(), "msg_offset") == sorted(
        [*first_offsets, *second_offsets, 0]
    )


def test_invalid_messages_are_quarantined_once_with_raw_payload(folder):
    stream_source = FileStreamSource(folder, "topic_messages")
    for _ in range(2):
        stream_source.deliver([make_message(5) | {"msg_value": b"\xff\x00"}])
    assert (
        consumers.topic_to_table(stream_source.stream(), folder / "job")
        .read()
        .isEmpty()
    )
    quarantine_df = StoredTable.open(folder / "job/quarantine").read()
    assert values(quarantine_df, "msg_offset", "msg_value") == [(5, b"\xff\x00")]


def test_late_message_updates_loan_status_history(folder):
    stream_source = FileStreamSource(folder, "topic_messages")

    def process_batch(*messages):
        stream_source.deliver(
            [
                make_message(
                    hour,
                    hour,
                    loan_number="a",
                    end_of_period=str(period),
                    loan_status=status,
                )
                for hour, period, status in messages
            ]
        )
        return tuple(
            track_statuses(stream_source.stream(), folder / "job")
            .read()
            .drop("timeline")
            .first()
        )

    assert process_batch((5, JAN, "Drawing"), (6, MAR, "Drawing")) == (
        "a",
        MAR,
        "Drawing",
        JAN,
        0,
        2,
    )
    assert process_batch((3, FEB, "Suspended"), (1, MAR, "Stale")) == (
        "a",
        MAR,
        "Drawing",
        MAR,
        2,
        3,
    )


def test_stream_with_trigger_interval_keeps_processing_new_input(spark, folder):
    stream_source = FileStreamSource(folder, "topic_messages")
    totals_dir = folder / "job/totals"

    def wait_for_messages(expected_count: int) -> None:
        deadline = time.monotonic() + 120
        while not job_future.done() and time.monotonic() < deadline:
            if (
                StoredTable.exists(totals_dir)
                and StoredTable.open(totals_dir).changes() == expected_count
            ):
                assert values(StoredTable.open(totals_dir).read(), "messages") == [
                    expected_count
                ]
                return
            time.sleep(0.2)
        pytest.fail(f"the totals never reached {expected_count} messages")

    with ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(
            consumers.hourly_traffic, stream_source.stream(), folder / "job", "1 second"
        )
        try:
            for offset in range(2):
                stream_source.deliver([make_message(offset)])
                wait_for_messages(offset + 1)
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    job_future.result()


def test_message_log_does_not_reprocess_messages_after_restart(folder):
    stream_source = FileStreamSource(folder, "topic_messages")
    for offsets in ([0, 0], [0, 1]):
        stream_source.deliver([make_message(offset) for offset in offsets])
        log_df = consumers.message_log(stream_source.stream(), folder / "job")
    assert values(log_df, "msg_offset") == [0, 0, 0, 1]


def test_replay_is_idempotent(spark, folder):
    raw(spark, {}, {}, {"loan_number": "two\nlines"}).createOrReplaceTempView(
        "replayed"
    )
    topic = FolderTopic(folder / "statements")
    for _ in range(2):
        consumed_df = replay("replayed", Lookups(), topic, folder / "job")
        assert values(consumed_df, "loan_number") == ["L1", "L1", "two\nlines"]
    log_df = consumers.message_log(topic.subscribe(), folder / "log")
    assert log_df.select("partition_no", "msg_offset").distinct().count() == 3
    assert all(': key=None value=["' in line for line in values(log_df, "log_line"))


def test_export_files_are_ingested_incrementally(folder, tmp_path):
    (tmp_path / "inbox").mkdir()
    for name, period in [("1.csv", FEB), ("2.csv", JAN)]:
        records = [
            export_line(period, "a", borrower="two\nlines"),
            export_line(JAN, "b"),
        ]
        (tmp_path / "inbox" / name).write_text("\n".join(["header", *records]))
        items_table = arrivals.export_files_to_items(folder / "inbox", folder / "job")
    assert values(
        items_table.read(), "loan_number", PERIOD, "file_name", "item.borrower.S"
    ) == [
        ("a", FEB, "1.csv", "two\nlines"),
        ("b", JAN, "2.csv", None),
    ]


def loan_message(number: int, period) -> dict:
    fields = {
        "loan_number": f"L{number}",
        PERIOD: str(period),
        "loan_status": "Drawing",
    }
    return make_message(number + 1000 * period.month, **fields)


def loan_line(number: int, period) -> dict:
    text = export_line(period, f"L{number}")
    return {"file_name": f"{period}.csv", "line_no": number + 2, "line_text": text}


@pytest.mark.parametrize(
    ("source", "row", "job", "table"),
    [
        ("topic_messages", loan_message, track_statuses, "loans"),
        ("export_lines", loan_line, arrivals.export_lines_to_items, "items"),
    ],
)
def test_single_loan_batch_reads_and_writes_one_partition(
    spark, folder, source, row, job, table
):
    stream_source = FileStreamSource(folder, source)
    stream_source.deliver([row(number, JAN) for number in range(400)])
    job(stream_source.stream(), folder / "job")
    stored_df = spark.read.parquet(f"{folder.path}/job/{table}")
    (target_path,) = values(
        stored_df.filter("loan_number = 'L7'"), "_metadata.file_path"
    )
    files = Path(folder.path, "job", table).glob("bucket*/part-*")
    other_files = {
        file: file.read_bytes() for file in files if not target_path.endswith(str(file))
    }
    assert len(other_files) == 15

    # Corrupt the other partitions so the job fails if it reads any of them.
    for file, content in other_files.items():
        file.write_bytes(bytes(len(content)))
    stream_source.deliver([row(7, FEB)])
    result = job(stream_source.stream(), folder / "job")
    for file, content in other_files.items():
        assert file.exists()
        file.write_bytes(content)
    assert sorted(record[1] for record in result.read().collect()) == [JAN] * 399 + [
        FEB
    ]


def make_logging_service(log_path: Path):
    """Return a fake key-value client class that appends each written item to `log_path`."""

    class FakeClient:
        def batch_write_item(self, RequestItems):
            items = [request["PutRequest"]["Item"] for request in RequestItems["loans"]]
            assert len({item["loan_number"]["S"] for item in items}) == len(items)
            with log_path.open("a") as file:
                file.write("".join(json.dumps(item) + "\n" for item in items))
            return {}

    return FakeClient


def test_sends_only_changed_items_without_data_loss(folder, tmp_path):
    def write_export(name: str, *records: str) -> None:
        (folder / "inbox" / name).write_text("\n".join(["header", *records]))

    def send_changes(log_path: Path = tmp_path / "log"):
        return send_file_changes(
            folder / "inbox", folder / "job", "loans", make_logging_service(log_path)
        )

    write_export(
        "1.csv", export_line(JAN, "a", due_to_ibrd="1"), export_line(FEB, "b"), "cut"
    )
    write_export("2.csv", export_line(JAN, "a", due_to_ibrd="2"), export_line(FEB, "b"))
    send_changes()
    write_export(
        "3.csv",
        export_line(FEB, "a", region="x"),
        export_line(JAN, "b", region="stale"),
    )
    with pytest.raises(Exception, match="No such file"):
        send_changes(tmp_path / "unreachable/log")
    with stopping_at("/held_items/"):
        send_changes()

    assert values(
        send_changes().read(),
        "loan_number",
        "put_no",
        "file_name",
        "changed_attributes",
    ) == [
        ("a", 1, "1.csv", 3),
        ("a", 2, "2.csv", 1),
        ("a", 3, "3.csv", 3),
        ("b", 1, "1.csv", 2),
    ]
    sent_items = [
        json.loads(line) for line in (tmp_path / "log").read_text().splitlines()
    ]
    balances = [
        item.get("due_to_ibrd")
        for item in sent_items
        if item["loan_number"] == {"S": "a"}
    ]
    assert len(sent_items) == 4 and balances == [{"N": "1"}, {"N": "2"}, None]
    assert StoredTable.open(folder / "job/quarantine").read().count() == 1


def test_kafka_topic_reads_from_earliest_offset_with_message_schema(spark):
    position_ddl = "topic string, partition int, offset long"
    kafka_schema = f"key binary, value binary, {position_ddl}, timestamp timestamp"
    mock_spark = MagicMock()
    mock_load = mock_spark.readStream.load
    mock_load.return_value = spark.createDataFrame(
        [(None, b"v", "t", 3, 9, datetime.now())], kafka_schema
    )

    messages_df = KafkaTopic(
        mock_spark, "broker:9092", "t", {"maxOffsetsPerTrigger": "5"}
    ).subscribe()
    assert mock_load.call_args.kwargs == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "t",
        "startingOffsets": "earliest",
        "maxRecordsPerPartition": "250000",
        "maxOffsetsPerTrigger": "5",
    }
    assert messages_df.schema == MESSAGE_SCHEMA
    assert values(messages_df, "partition_no", "msg_offset", "msg_value") == [
        (3, 9, b"v")
    ]
