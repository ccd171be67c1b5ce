"""Corpus table schemas and column expressions shared by the operators."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def to_utf8_bytes(column: str = "text") -> Column:
    """Convert a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def is_held_out() -> Column:
    """Return true for the holdout set: the third of documents used only for model evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def make_temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that won't collide with any input column."""
    return f"{prefix}_{uuid4().hex}"


def text_hash() -> Column:
    """Return a 64-bit hash of the text, used to distinguish rows with the same ``doc_id``."""
    return F.xxhash64(to_utf8_bytes())


def select_documents(docs_df: DataFrame, selection_df: DataFrame) -> DataFrame:
    """Return deduplicated documents whose ``doc_id`` and ``text_hash`` are in ``selection_df``.

    Among rows with the same ID and text, keep the one whose other columns sort first as a string.
    """
    join_key = make_temp_column_name("key")
    rank_column = make_temp_column_name("rank")
    # A single non-null key column lets the join reuse the window's partitioning.
    keyed_df = docs_df.withColumn(join_key, F.concat_ws(" ", "doc_id", text_hash()))
    selected_keys_df = selection_df.select(
        F.concat_ws(" ", "doc_id", "text_hash").alias(join_key)
    )
    tiebreak_columns = [
        f"`{name.replace('`', '``')}`" for name in docs_df.columns if name != "text"
    ]
    # Spark keeps only each task's top row per key before the shuffle, so duplicates cause no skew.
    dedup_window = Window.partitionBy(join_key).orderBy(
        F.struct(*tiebreak_columns).cast("string")
    )
    deduped_df = keyed_df.withColumn(
        rank_column, F.row_number().over(dedup_window)
    ).filter(F.col(rank_column) == 1)
    # Use an inner join because the optimizer would push a semi join below the window.
    return deduped_df.join(selected_keys_df.distinct(), join_key).drop(
        join_key, rank_column
    )
