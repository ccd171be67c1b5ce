"""Exact deduplication using an extendible hash index on shared storage, without Python UDFs.

A text's *key* is its hash. The leading bits of the key select a *directory* slot, which points to
a *bucket*, so each bucket covers a key range. While any bucket has too many keys, the directory
doubles and that bucket splits; the other buckets only gain slots (Fagin, Nievergelt, Pippenger
and Strong, "Extendible hashing", 1979).

Each text is shuffled once, to its bucket's partition. There, texts with the same key form a
*chain* with one *link* per distinct byte sequence, so hash collisions never merge different texts.

Duplicates share a key, so splitting cannot separate them. A bucket skewed by duplicates is instead
salted into overflow *pages* that are processed independently. Only one representative text per
link and page is compared again to merge the results.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlake.llm.corpus import (
    select_documents,
    get_shuffle_partitions,
    to_utf8_bytes,
    text_hash,
)
from loanlake.sources.folders import Folder
from loanlake.sources.scratch import materialize_to_parquet, create_scratch_folder

KEY_BITS = 63
# The directory is broadcast, so cap it at 2 ** MAX_DEPTH slots. Overflow pages handle the excess.
MAX_DEPTH = 20

_BUCKETS_PER_OWNER = 4
_ENTRY_BYTES = 64


@dataclass(frozen=True)
class HashIndex:
    """Reader for an index written by :func:`build_hash_index`."""

    folder: Folder

    def _table(self, name: str) -> DataFrame:
        return self.folder.reader().parquet((self.folder / name).path)

    def directory(self) -> DataFrame:
        """Return each ``slot`` with its ``bucket``, ``local_depth``, ``keys`` and ``pages``."""
        return self._table("directory")

    def entries(self) -> DataFrame:
        """Return one row per document with its ``bucket``, ``page``, ``key`` and ``link``."""
        return self._table("entries")

    def groups(self) -> DataFrame:
        """Return each document's duplicate group, as described in :func:`find_exact_duplicates`."""
        entries = self.entries()
        join_keys = ["key", "page", "link"]
        text_window = Window.partitionBy("key", "text")
        merged_groups = entries.filter(F.col("text").isNotNull()).select(
            *join_keys,
            F.max("keep_id").over(text_window).alias("keep_id"),
            F.sum("group_size").over(text_window).alias("group_size"),
        )
        overflow_entries = entries.filter("pages > 1").drop("keep_id", "group_size")
        resolved = entries.filter("pages = 1").unionByName(
            overflow_entries.join(merged_groups, join_keys)
        )
        is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
        return resolved.select(
            "doc_id", "keep_id", "group_size", is_kept, "text_sha256", "text_hash"
        )


def _directory_slot(depth: int, key_bits: int) -> Column:
    return F.shiftright("key", key_bits - depth).alias("slot")


def _grow_directory(
    key_sizes: DataFrame, num_keys: int, bucket_keys: int, key_bits: int
) -> tuple[DataFrame, int]:
    """Double the directory until no bucket is overfull or the depth limit is reached.

    Return the directory and its global depth.
    """
    max_depth = min(MAX_DEPTH, key_bits)
    # At any smaller depth, the average bucket would hold at least twice its capacity.
    depth = min(max_depth, max(num_keys // bucket_keys, 1).bit_length() - 1)
    slots = (
        key_sizes.sparkSession.range(1 << depth)
        .toDF("slot")
        .withColumn("local_depth", F.lit(depth))
    )
    while True:
        slot_stats = key_sizes.groupBy(_directory_slot(depth, key_bits)).agg(
            F.count("*").alias("keys"), F.sum("bytes").alias("bytes")
        )
        first_slot = F.expr(f"slot - slot % shiftleft(1L, {depth} - local_depth)")
        bucket_window = Window.partitionBy("bucket")
        bucket_totals = {
            name: F.sum(F.zeroifnull(name)).over(bucket_window)
            for name in ("keys", "bytes")
        }
        slots_with_stats = slots.withColumn("bucket", first_slot).join(
            slot_stats, "slot", "left"
        )
        directory = materialize_to_parquet(
            slots_with_stats.withColumns(bucket_totals).repartition(1)
        )
        is_overfull = F.col("keys") > bucket_keys
        if depth == max_depth or directory.filter(is_overfull).isEmpty():
            return directory, depth
        slots = directory.select(
            F.expr("explode(array(2 * slot, 2 * slot + 1)) AS slot"),
            (F.col("local_depth") + is_overfull.cast("int")).alias("local_depth"),
        )
        depth += 1


def build_hash_index(
    docs: DataFrame,
    folder: Folder,
    bucket_keys: int | None = None,
    key_bits: int = KEY_BITS,
) -> HashIndex:
    """Build a hash index of the document texts in a new folder accessible to all executors.

    ``bucket_keys`` is the number of distinct keys above which a bucket splits. The default gives a
    few buckets per shuffle partition. Neither it nor ``key_bits`` affects the duplicate groups.
    """
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    hashed = docs.select(
        "doc_id", to_utf8_bytes().alias("text"), text_hash().alias("text_hash")
    )
    keyed = hashed.withColumn("key", F.shiftrightunsigned("text_hash", 64 - key_bits))
    entry_size = F.octet_length("text").cast("bigint") + _ENTRY_BYTES
    key_sizes = materialize_to_parquet(
        keyed.groupBy("key").agg(F.sum(entry_size).alias("bytes"))
    )
    num_keys, total_bytes = key_sizes.agg(
        F.count("*"), F.zeroifnull(F.sum("bytes"))
    ).first()

    bucket_keys = bucket_keys or max(
        num_keys // (num_partitions * _BUCKETS_PER_OWNER), 32
    )
    slots, depth = _grow_directory(key_sizes, num_keys, bucket_keys, key_bits)
    num_pages = 1 + F.floor(F.col("bytes") / (1 + total_bytes // num_partitions))
    directory = slots.withColumn("pages", num_pages)
    folder.writer(directory).parquet((folder / "directory").path)

    slot_lookup = F.broadcast(directory.select("slot", "bucket", "pages"))
    page = F.pmod(F.xxhash64("doc_id", F.spark_partition_id()), F.col("pages"))
    bucketed = (
        keyed.select("*", _directory_slot(depth, key_bits))
        .join(slot_lookup, "slot")
        .withColumn("page", page)
    )
    chain_window = Window.partitionBy("key", "bucket", "page").orderBy("text")
    link_window = chain_window.rangeBetween(Window.currentRow, Window.currentRow)
    is_representative = F.row_number().over(chain_window) == F.rank().over(chain_window)
    entries = bucketed.repartition("bucket", "page").select(
        *("bucket", "page", "pages", "key", "doc_id", "text_hash"),
        F.dense_rank().over(chain_window).alias("link"),
        F.max("doc_id").over(link_window).alias("keep_id"),
        F.count("*").over(link_window).alias("group_size"),
        F.sha2("text", 256).alias("text_sha256"),
        F.when(is_representative & (F.col("pages") > 1), F.col("text")).alias("text"),
    )
    folder.writer(entries).parquet((folder / "entries").path)
    return HashIndex(folder)


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents with byte-identical texts and mark each group's largest ``doc_id`` as kept.

    Return one row per document: ``doc_id``, its group's ``keep_id`` and ``group_size``, the
    ``kept`` flag, ``text_sha256`` and ``text_hash``.

    Null texts are treated as empty, and long texts are compared without truncation. Null ids sort
    lowest. Duplicate rows all count toward the group size and get the same flag. Empty input gives
    empty output. Other columns are ignored.
    """
    return build_hash_index(
        docs, create_scratch_folder(docs.sparkSession, "hash-index")
    ).groups()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping exactly one row per text: the one with the largest ``doc_id``."""
    return select_documents(docs, find_exact_duplicates(docs).filter("kept"))
