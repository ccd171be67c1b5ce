"""Queries that run each operator with production settings on a data directory's full tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm import (
    decontamination,
    exact_dedup,
    language,
    packing,
    pseudonyms,
    quality,
    sharding,
    simhash,
    token_counts,
    warc,
)
from loanlake.llm.archive import Archive
from loanlake.llm.corpus import is_held_out, read_corpus_table, to_utf8_bytes
from loanlake.sources.scratch import materialize_to_parquet, create_scratch_folder

log = logging.getLogger(__name__)

SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
TOKEN_LIMIT = 2048
SEQUENCE = packing.SequenceCapacity(tokens=4096)
END_OF_DOCUMENT_ID = 1
# Spark redacts a config value from logs if its key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.loanlake.pseudonyms.secret"
PUBLIC_PSEUDONYM_KEY = "public key for trying things out"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document contains benchmark items, and which ones."""
    docs = _read_documents(spark, data_dir)
    leaks = decontamination.find_leaks(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    return decontamination.flag_contaminated(docs, leaks)


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot. Shards balance rows, not bytes."""
    digests = _read_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(to_utf8_bytes()).cast("bigint") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(to_utf8_bytes()).alias("text_crc32"),
    )
    # Materialize first: the sort samples its input, which would read every text a second time.
    return sharding.assign_shards(materialize_to_parquet(digests), SHARDS).select(
        *digests.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its exact-duplicate group."""
    return exact_dedup.find_exact_duplicates(_read_documents(spark, data_dir)).drop(
        "text_hash"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each page as a WARC record, then read the records back and return their metadata."""
    archive = Archive(create_scratch_folder(spark, "archive"))
    archive.add_pages(read_corpus_table(spark, data_dir, "pages"), "pages")
    return warc.parse_warc_records(archive.records()).drop("record_id", "url")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    counts = token_counts.count_tokens(_read_documents(spark, data_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document, using the key from the session config."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can reverse these pseudonyms",
            PSEUDONYM_KEY_SETTING,
        )
    docs = _read_documents(spark, data_dir)
    pseudonymized_df = pseudonyms.pseudonymize(
        docs, (key or PUBLIC_PSEUDONYM_KEY).encode()
    )
    return pseudonymized_df.withColumn("n_pseudonyms", F.size("spans"))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return the packed position of each document piece, with a checksum instead of token ids."""
    pieces = packing.tokenize_and_split(docs, SEQUENCE.tokens, END_OF_DOCUMENT_ID)
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packing plan for all documents."""
    return build_packing_plan(_read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using dictionaries built from the training split."""
    docs = _read_documents(spark, data_dir)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    doc_components = simhash.find_near_duplicates(_read_documents(spark, data_dir))
    return doc_components.select("doc_id", fingerprint, "component_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, using a model fitted to the training split's labels."""
    docs = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return quality.score_documents(
        docs, quality.fit_quality_model(docs, labels)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "n_lines",
        "n_bad_lines",
    )
