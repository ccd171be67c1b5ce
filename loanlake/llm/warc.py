"""Read, write and parse records and files in the WARC 1.1 format.

A ``record`` column holds complete records as bytes. A record's *head* is everything before its
payload: the WARC header and, if the record contains an HTTP message, the HTTP header.
"""

import gzip
import io
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.llm.corpus import to_utf8_bytes
from loanlake.llm.workers import SLICE_BYTES, map_batches
from loanlake.operators.skew import join_lookup
from loanlake.sources.folders import Folder
from loanlake.sources.scratch import materialize_to_parquet

# The blank line that terminates both headers and records.
END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
LEAST_REVISIT_BYTES = 1000

_GZIP_MARK = b"\x1f\x8b"


def address_of(payload: Column) -> Column:
    """Return a payload's content address: its 32-byte SHA-256 digest."""
    return F.unhex(F.sha2(payload, 256))


def _build_header(first_line: str, fields: Mapping[str, Column]) -> Column:
    """Build a header, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat(F.concat_ws("\r\n", F.lit(first_line), *lines), F.lit(END))


def _build_record_id(page: Column) -> Column:
    """Build a name-based UUID from a page's id, URL and payload digest."""
    hex_digest = F.md5(F.concat(page.cast("string"), F.col("sha1")))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _target_uri(url: Column) -> Column:
    for character in "\r\n\t ":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return F.coalesce(F.nullif(url, F.lit("")), F.lit("about:blank"))


def build_record_heads(
    pages: DataFrame,
    fetched_at: str = UNKNOWN_DATE,
    min_revisit_bytes: int = LEAST_REVISIT_BYTES,
) -> DataFrame:
    """Build the ``head`` of each page's record and the content ``address`` of its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the largest ``page_id`` gets a
    response record, and its duplicates get revisit records with no payload and a null address.
    """
    payload = to_utf8_bytes("html")
    url = _target_uri(F.col("url").cast("string"))
    digests_df = materialize_to_parquet(
        pages.select(
            F.struct("page_id", url.alias("url")).alias("page"),
            F.octet_length(payload).alias("size"),
            F.sha1(payload).alias("sha1"),
            address_of(payload).alias("address"),
        )
    )
    originals_df = (
        digests_df.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("address")
        .agg(F.max("page").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    page = F.col("page")
    original = F.col("original")
    size = F.col("size")
    is_revisit = original.isNotNull() & ~page["page_id"].eqNullSafe(original["page_id"])
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": size,
    }
    http_header = _build_header("HTTP/1.1 200 OK", http_fields)
    stored_bytes = F.when(is_revisit, 0).otherwise(size)
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _build_record_id(page),
        "WARC-Date": F.lit(fetched_at),
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _build_record_id(original)),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, original["url"]),
        "WARC-Refers-To-Date": F.when(is_revisit, fetched_at),
        "Page-ID": page["page_id"],
        "Refers-To-Page-ID": F.when(is_revisit, original["page_id"]),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header) + stored_bytes,
    }
    return join_lookup(digests_df, originals_df, ["address"]).select(
        F.concat(_build_header("WARC/1.1", warc_fields), http_header)
        .cast("binary")
        .alias("head"),
        F.when(stored_bytes > 0, F.col("address")).alias("address"),
    )


def _extract_header_field(header: str, name: str) -> Column:
    value = F.regexp_extract(header, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1)
    return F.nullif(value, F.lit(""))


def split_records(records_df: DataFrame) -> DataFrame:
    """Split each ``record`` into ``head`` and ``payload``, plus its ``warc_header`` as text."""
    record = F.col("record")
    with_header_df = records_df.select(
        record, F.substring_index(record, END, 1).alias("warc_header")
    )
    is_http = F.lower(_extract_header_field("warc_header", "Content-Type")).startswith(
        "application/http"
    )
    headers = F.when(is_http, F.substring_index(record, END, 2)).otherwise(
        F.col("warc_header")
    )
    content_bytes = F.octet_length(record) - len(END)
    head_bytes = F.least(F.octet_length(headers) + len(END), content_bytes)
    payload_offset = F.col("cut")
    return with_header_df.withColumn("cut", head_bytes).select(
        "warc_header",
        F.substring(record, F.lit(1), payload_offset).alias("head"),
        F.substring(record, payload_offset + 1, content_bytes - payload_offset).alias(
            "payload"
        ),
    )


def parse_warc_records(records_df: DataFrame) -> DataFrame:
    """Parse each ``record`` into its main fields.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-1), ``record_type``,
    ``refers_to`` (a page id), ``record_id`` and ``url``; missing fields are null. Size and digest
    are computed from the payload, or read from the headers for revisit records.
    """
    record_type = _extract_header_field("warc_header", "WARC-Type")
    http_header = F.substring_index(F.substring_index("head", END, 2), END, -1)
    declared_bytes = _extract_header_field("http_header", "Content-Length").try_cast(
        "bigint"
    )
    declared_digest = F.substring_index(
        _extract_header_field("warc_header", "WARC-Payload-Digest"), ":", -1
    )
    is_revisit = F.col("record_type") == "revisit"
    split_df = split_records(records_df)
    return split_df.withColumns(
        {"record_type": record_type, "http_header": http_header}
    ).select(
        _extract_header_field("warc_header", "Page-ID")
        .try_cast("bigint")
        .alias("page_id"),
        F.when(is_revisit, declared_bytes)
        .otherwise(F.octet_length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(F.sha1("payload"))
        .alias("payload_digest"),
        "record_type",
        _extract_header_field("warc_header", "Refers-To-Page-ID")
        .try_cast("bigint")
        .alias("refers_to"),
        _extract_header_field("warc_header", "WARC-Record-ID").alias("record_id"),
        _extract_header_field("warc_header", "WARC-Target-URI").alias("url"),
    )


def write_warc_files(
    records_df: DataFrame, folder: Folder, records_per_file: int = 10_000
) -> bool:
    """Write each ``record`` to uncompressed WARC files. Return False if the folder exists."""
    content = F.substring("record", F.lit(1), F.octet_length("record") - len(END)).cast(
        "string"
    )

    def write_records(staging_folder: Folder) -> None:
        writer = staging_folder.writer(records_df.select(content)).option(
            "maxRecordsPerFile", records_per_file
        )
        writer.text(staging_folder.path, lineSep=END)

    return folder.fill(write_records)


def _iter_warc_records(file: BinaryIO, path: str) -> Iterator[bytes]:
    while line := file.readline():
        header, length = [line], None
        while line.strip():
            name, _, value = line.partition(b":")
            if name.lower() == b"content-length":
                length = int(value) + len(END)
            header.append(line := file.readline())
        block = file.read(length or 0)
        is_complete = len(block) == length and block.endswith(END.encode())
        if not (is_complete and header[0].startswith(b"WARC/")):
            raise ValueError(f"{path} has a broken record before byte {file.tell()}")
        yield b"".join([*header, block])


def read_warc_files(folder: Folder) -> DataFrame:
    """Read each ``record`` from a folder's plain or gzipped WARC files, failing on malformed ones.

    The format is not splittable, so each task holds one entire file in memory at a time.
    """

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                file = io.BytesIO(data := content.as_py())
                stream = gzip.open(file) if data.startswith(_GZIP_MARK) else file
                for record in _iter_warc_records(stream, path):
                    records.append(record)
                    buffered_bytes += len(record)
                    if buffered_bytes >= SLICE_BYTES:
                        yield pa.record_batch({"record": records})
                        records, buffered_bytes = [], 0
        if records:
            yield pa.record_batch({"record": records})

    files_df = (
        folder.reader().format("binaryFile").load(folder.path).select("path", "content")
    )
    return map_batches(files_df, read_records, "record binary")
