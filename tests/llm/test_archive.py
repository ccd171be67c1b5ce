"""Round-trip tests for WARC records in the content-addressed archive. All pages are synthetic."""

import gzip
from hashlib import sha1
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.sql import functions as F

from loanlake.llm import queries, warc
from loanlake.llm.archive import Archive
from loanlake.llm.queries_sql import ARCHIVED_PAGES
from tests.comparing import assert_same_rows
from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    LONG_TEXT,
    assert_matches_corpus_sql,
    table,
)
from tests.local_spark import stopping_at
from tests.rows import values

LARGE, SMALL = "é" * 500, "x" * 999


def record(block: bytes, *fields: bytes) -> bytes:
    header = [b"WARC/1.0", *fields, b"content-length:  %d" % len(block)]
    return b"\r\n".join([*header, b"", block, b"", b""])


HTTP = b"Content-Type: application/http"
EXTERNAL_RECORDS = [
    record(b"software: made up", b"WARC-Type: warcinfo"),
    record(
        b"HTTP/1.1 200 OK\r\nX-Odd: \xff\xe2\r\n\r\n" + bytes(range(256)) + b"\r\n\r\n",
        HTTP,
    ),
    record(
        b"HTTP/1.0 404\r\n\r\n" + bytes(range(256)) + b"\r\n\r\n",
        HTTP,
        b"X-Name: \xc3\xa9",
    ),
    record(b"GET / HTTP/1.1 without an end", HTTP),
    record(b""),
    record(b""),
]


def pages(spark, *rows):
    return table(spark, "pages", rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    )


def test_archives_edge_case_pages_as_response_and_revisit_records(spark, folder):
    cases = [
        (1, LARGE, 9),
        (None, LARGE, 9),
        (9, LARGE, None),
        (9, LARGE, None),
        *((page_id, SMALL, None) for page_id in (2, 3)),
        *(
            (4, None, None),
            (5, "", None),
            (6, "a\r\n\r\nWARC/1.1\r\n", None),
            (7, LONG_TEXT, None),
        ),
    ]
    urls = [None, "", "http://example.org/a b\r\nPage-ID: 0"]
    archive = Archive(folder)
    archive.add_pages(
        pages(spark, *((i, urls[(i or 0) % 3], html) for i, html, _ in cases)), "odd"
    )
    payloads = [(html or "").encode() for _, html, _ in cases]
    assert_same_rows(
        warc.parse_warc_records(archive.records()).drop("record_id", "url").collect(),
        [
            (
                page_id,
                len(payload),
                sha1(payload).hexdigest(),
                "revisit" if refers_to else "response",
                refers_to,
            )
            for (page_id, _, refers_to), payload in zip(cases, payloads)
        ],
    )
    assert archive.payloads().count() == 4


def test_empty_input_produces_no_records(spark, folder):
    Archive(folder).add_pages(pages(spark), "none")
    assert warc.parse_warc_records(Archive(folder).records()).isEmpty()


def test_warc_files_round_trip_and_revisit_references_response(spark, folder):
    archive = Archive(folder / "archive")
    archive.add_pages(
        pages(spark, *((i, f"http://{i}.example", LARGE) for i in (1, 2))), "a"
    )
    warc.write_warc_files(archive.records(), folder / "files")
    response, revisit = values(warc.read_warc_files(folder / "files"), "record")
    assert [response, revisit] == values(archive.records(), "record")
    record_id = response.split(b"WARC-Record-ID: ")[1].split()[0]
    assert b"WARC-Refers-To: " + record_id in revisit and LARGE.encode() not in revisit


def test_external_records_round_trip_byte_for_byte(spark, folder):
    (folder / "in/a.warc").write_bytes(b"".join(EXTERNAL_RECORDS[:2]))
    (folder / "in/b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, EXTERNAL_RECORDS[2:]))
    )
    archive = Archive(folder / "archive")
    archive.add_records(warc.read_warc_files(folder / "in"), "crawl")
    assert values(archive.records(), "record") == sorted(EXTERNAL_RECORDS)
    assert archive.payloads().count() == 2


def test_truncated_file_raises_error(folder):
    (folder / "a.warc").write_bytes(EXTERNAL_RECORDS[1][:-9])
    with pytest.raises(Exception, match="broken record"):
        warc.read_warc_files(folder).collect()


def test_append_deduplicates_payloads_and_is_idempotent_after_interruption(
    spark, folder
):
    archive = Archive(folder)
    second_batch = pages(spark, (2, None, SMALL), (3, None, "new"))
    archive.add_pages(pages(spark, (1, None, SMALL)), "first")
    with stopping_at("draft-second", after=1):
        archive.add_pages(second_batch, "second")
    assert archive.add_pages(second_batch, "second") and not archive.add_pages(
        second_batch, "second"
    )
    assert values(warc.parse_warc_records(archive.records()), "payload_bytes") == [
        3,
        999,
        999,
    ]
    assert archive.payloads().count() == 2


def test_rejects_digest_collision(spark, folder, monkeypatch):
    monkeypatch.setattr(warc, "address_of", lambda payload: F.substring(payload, 1, 1))
    with pytest.raises(ValueError, match="same digest"):
        Archive(folder).add_pages(
            pages(spark, (1, None, "ab"), (2, None, "ac")), "weak"
        )


def test_detects_corrupted_payload(spark, folder):
    Archive(folder).add_pages(pages(spark, (1, None, "original")), "first")
    payload_dir = Path(folder.path, "first/payloads")
    # Simulate corruption by writing a different payload under the same content address.
    corrupted = pq.read_table(payload_dir).set_column(
        1, "blob", pa.array([zstandard.compress(b"other")])
    )
    pq.write_table(corrupted, payload_dir / "forged.parquet")
    with pytest.raises(Exception, match="missing or damaged"):
        Archive(folder).records().collect()


def test_archived_pages_match_reference_sql(spark, sample_data):
    actual = queries.archived_pages(spark, sample_data)
    assert_matches_corpus_sql(actual, ARCHIVED_PAGES, sample_data)
