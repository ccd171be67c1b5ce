"""The standard input tables, each stored in a data folder as ``<name>.parquet``."""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from loanlake import schema
from loanlake.operators.lookups import Lookups
from loanlake.sources.catalog import register_table
from loanlake.sources.folders import BATCH_BYTES, Folder

SCHEMAS = {
    "loan_history": schema.STATEMENT_SCHEMA,
    "loan_snapshot": schema.STATEMENT_SCHEMA,
    "statement_lines": schema.LINE_SCHEMA,
    "delimited_lines": schema.LINE_SCHEMA,
    "export_lines": schema.LINE_SCHEMA,
    "topic_messages": schema.MESSAGE_SCHEMA,
    "borrower_translations": schema.TRANSLATION_SCHEMA,
    "country_lookup": schema.COUNTRY_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the standard tables."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw statement history."""
    return read_table(spark, data_dir, "loan_history")


def read_lookups(spark: SparkSession, data_dir: str) -> Lookups:
    """Read the country and borrower translation lookup tables."""
    return Lookups(
        countries=read_table(spark, data_dir, "country_lookup"),
        translations=read_table(spark, data_dir, "borrower_translations"),
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read one of the standard tables as a stream, with about ``batch_bytes`` per micro-batch."""
    reader = Folder(spark, data_dir).stream_reader(batch_bytes).schema(SCHEMAS[name])
    # The streaming file source rejects a single-file path; a glob matches a file or a directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def catalog_history(spark: SparkSession, data_dir: str) -> str:
    """Register the statement history in the catalog and return the table name."""
    location = Folder(spark, data_dir) / "loan_history.parquet"
    name = f"loan_history_{sha256(location.absolute_path.encode()).hexdigest()[:12]}"
    register_table(name, location, schema.STATEMENT_SCHEMA)
    return name
