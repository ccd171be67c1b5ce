"""Queries that load and audit delivered files and messages."""

from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.analytics import deliveries, quality
from loanlake.jobs import ingest
from loanlake.jobs.items import load_export_lines
from loanlake.schema import LOAN, STATEMENT_SCHEMA
from loanlake.sources.scratch import create_scratch_folder
from loanlake.sources.tables import read_table


def load_statement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lender's CSV files into catalog tables and return the rows with their folder."""
    lines = read_table(spark, data_dir, "statement_lines")
    table_names = {
        target: f"{target}_{uuid4().hex[:12]}"
        for target in [*ingest.TARGETS, ingest.OTHER_TARGETS]
    }
    ingest.load_statement_files(
        lines, create_scratch_folder(spark, "statements"), table_names
    )
    tables = map(spark.table, table_names.values())
    return reduce(DataFrame.union, tables).select(
        ingest.target().alias("target"), *STATEMENT_SCHEMA.names
    )


def rejoin_broken_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble delimited statement records that were split by embedded line breaks."""
    lines = read_table(spark, data_dir, "delimited_lines")
    return ingest.recover_broken_records(
        lines, create_scratch_folder(spark, "broken-records")
    ).read()


def load_key_value_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export files into an item table, and return one row per item and attribute."""
    lines = read_table(spark, data_dir, "export_lines")
    items = load_export_lines(lines, create_scratch_folder(spark, "items")).read()
    attributes = items.select(LOAN, F.explode("item").alias("attribute", "tagged"))
    return attributes.select(
        LOAN, "attribute", F.explode("tagged").alias("tag", "attribute_value")
    )


def infer_export_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in the export files and count nonconforming values."""
    return quality.infer_export_column_types(
        read_table(spark, data_dir, "export_lines")
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing offsets, redeliveries and out-of-order messages per topic partition."""
    return deliveries.audit_offsets(read_table(spark, data_dir, "topic_messages"))


def reconcile_topic_with_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile loans and balances between the topic and the export files for each period."""
    messages = read_table(spark, data_dir, "topic_messages")
    return deliveries.reconcile(messages, read_table(spark, data_dir, "export_lines"))


def statement_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted records, rejected records and unparseable values in each delivered file."""
    return deliveries.audit_files(read_table(spark, data_dir, "statement_lines"))


def topic_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag between each period's end and the arrival of its statements on the topic."""
    return deliveries.compute_delivery_lag(
        read_table(spark, data_dir, "topic_messages")
    )
