"""A content-addressed archive of WARC records with deduplicated payloads.

Each batch is a folder with two Parquet tables. ``payloads`` holds the compressed payloads that are
new to the archive, keyed by their SHA-256 ``address``. ``heads`` holds each record's exact header
bytes and payload address. Joining the two reconstructs the records byte for byte.
"""

from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.llm import warc
from loanlake.llm.corpus import to_utf8_bytes
from loanlake.llm.workers import make_arrow_udf
from loanlake.operators.skew import find_hot_keys, salted_join
from loanlake.sources.folders import Folder, validate_label

_SCHEMAS = {
    "heads": "head binary, address binary",
    "payloads": "address binary, blob binary",
}


def _compress(payloads: pa.Array) -> pa.Array:
    compressor = zstandard.ZstdCompressor()
    return pa.array(
        (compressor.compress(value.as_py()) for value in payloads), payloads.type
    )


def _decompress(blobs: pa.Array) -> pa.Array:
    decompressor = zstandard.ZstdDecompressor()
    return pa.array(
        (blob and decompressor.decompress(blob) for blob in blobs.tolist()), blobs.type
    )


@dataclass(frozen=True)
class Archive:
    """A folder-backed archive. Concurrent writers are not supported.

    Each batch is committed atomically under a label. If the label already exists, the write is
    skipped and returns False, so jobs are safe to rerun.
    """

    folder: Folder

    def add_pages(
        self,
        pages_df: DataFrame,
        label: str,
        fetched_at: str = warc.UNKNOWN_DATE,
        min_revisit_bytes: int = warc.LEAST_REVISIT_BYTES,
    ) -> bool:
        """Add a record for each row of (``page_id``, ``url``, ``html``); other columns are ignored.

        The payload is the html in UTF-8, with null as empty. Which records are revisits is decided
        within this addition, by :func:`warc.page_heads`. Rows that tie for the largest id are all
        responses, a null id counts as the smallest, and a missing URL becomes ``about:blank``.
        A long page is stored whole, and no pages make an addition without records.
        """
        heads_df = warc.build_record_heads(pages_df, fetched_at, min_revisit_bytes)
        return self._add(
            heads_df, pages_df.select(to_utf8_bytes("html").alias("payload")), label
        )

    def add_records(self, records_df: DataFrame, label: str) -> bool:
        """Add each ``record`` unchanged, e.g. from the output of :func:`warc.read_warc_files`."""
        split_df = warc.split_records(records_df)
        address = F.when(
            F.octet_length("payload") > 0, warc.address_of(F.col("payload"))
        )
        return self._add(
            split_df.select("head", address.alias("address")), split_df, label
        )

    def _add(self, heads_df: DataFrame, payloads: DataFrame, label: str) -> bool:
        compress_udf = make_arrow_udf(self.folder.spark, _compress, "binary")
        payload = F.col("payload")
        blobs_df = (
            payloads.filter(F.octet_length(payload) > 0)
            .select(
                warc.address_of(payload).alias("address"),
                compress_udf(payload).alias("blob"),
            )
            .distinct()
        )
        if existing_batches := self.folder.children():
            blobs_df = blobs_df.join(
                self._table("payloads", existing_batches), "address", "left_anti"
            )

        def write_batch(staging: Folder) -> None:
            staging.writer(blobs_df).parquet(
                (staging / "payloads").path, compression="none"
            )
            # Deduplication compared bytes, not just digests, so a repeated address is a collision.
            address_counts_df = (
                self._table("payloads", [staging]).groupBy("address").count()
            )
            if not address_counts_df.filter("count > 1").isEmpty():
                raise ValueError("different payloads have the same digest")
            staging.writer(heads_df).parquet(
                (staging / "heads").path, compression="zstd"
            )

        return (self.folder / validate_label(label)).fill(write_batch)

    def _table(self, name: str, batches: list[Folder]) -> DataFrame:
        paths = [(batch / name).path for batch in batches]
        return self.folder.reader().schema(_SCHEMAS[name]).parquet(*paths)

    def payloads(self) -> DataFrame:
        """Return the ``address`` and compressed ``blob`` of each stored payload."""
        return self._table("payloads", self.folder.children())

    def records(self) -> DataFrame:
        """Reconstruct every ``record``. Evaluation fails if a payload is missing or corrupt."""
        heads_df = self._table("heads", self.folder.children())
        address = F.col("address")
        payload = F.col("payload")
        heads_with_payload_df = heads_df.filter(address.isNotNull())
        hot_keys = find_hot_keys(heads_with_payload_df, ["address"])
        joined_df = salted_join(
            heads_with_payload_df, self.payloads(), ["address"], hot_keys
        )
        decompress_udf = make_arrow_udf(self.folder.spark, _decompress, "binary")
        integrity_error = F.raise_error(
            F.concat(F.lit("payload is missing or damaged: "), F.hex(address))
        )
        verified_payload = F.when(
            warc.address_of(payload) == address, payload
        ).otherwise(integrity_error)
        terminator = F.lit(warc.END.encode())
        records_df = joined_df.withColumn("payload", decompress_udf("blob")).select(
            F.concat("head", verified_payload, terminator).alias("record")
        )
        return records_df.union(
            heads_df.filter(address.isNull()).select(F.concat("head", terminator))
        )
