"""Audit and reconciliation checks for source files, topic messages, exports and loaded tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from loanlake.functions.labels import is_non_empty
from loanlake.functions.messages import explode_statement_fields
from loanlake.functions.money import sum_amount
from loanlake.functions.parsing import DELIVERY_FORMAT, finite_number
from loanlake.functions.records import (
    parse_csv_fields,
    export_field_sql,
    export_key_sql,
    is_csv_record,
)
from loanlake.operators.cleaning import has_unknown_duration
from loanlake.operators.lines import export_records
from loanlake.operators.running import with_preceding_max
from loanlake.schema import (
    LOAN,
    MESSAGE_KEY,
    PERIOD,
    STATEMENT_SCHEMA,
    STATEMENT_KEY,
    UNKNOWN_DATE,
)


def audit_files(lines: DataFrame) -> DataFrame:
    """Return accepted and rejected record counts and the period range for each lender file.

    ``unreadable_values`` counts non-empty numbers and dates in accepted records that parse to
    null. These are not quarantined, so a change of date format would show up only here.
    """
    parse_failure_exprs = [
        f"int(fields[{i}] != '' AND {DELIVERY_FORMAT.convert(f'fields[{i}]', field.dataType)} IS NULL)"
        for i, field in enumerate(STATEMENT_SCHEMA)
        if not isinstance(field.dataType, StringType)
    ]
    fields = F.when(
        is_csv_record("line_text", len(STATEMENT_SCHEMA)), parse_csv_fields("line_text")
    )
    is_data_row = F.col("line_no") > 1
    return (
        lines.withColumn("fields", F.when(is_data_row, fields))
        .withColumn(
            PERIOD,
            F.expr(
                DELIVERY_FORMAT.date(f"fields[{STATEMENT_SCHEMA.names.index(PERIOD)}]")
            ),
        )
        .withColumn(
            "unreadable", F.expr(f"coalesce({' + '.join(parse_failure_exprs)}, 0)")
        )
        .groupBy("file_name")
        .agg(
            F.count("fields").alias("accepted"),
            (F.count_if(is_data_row) - F.count("fields")).alias("rejected"),
            F.sum("unreadable").alias("unreadable_values"),
            F.min(PERIOD).alias("first_period"),
            F.max(PERIOD).alias("last_period"),
        )
    )


def compute_delivery_lag(
    messages: DataFrame, late_threshold_days: int = 7
) -> DataFrame:
    """Summarize, per period, the days from period end to each loan's first message on the topic.

    A merge by period processes each period only once, so this shows how long to wait for late data.
    """
    utc_day = F.floor(F.unix_seconds("sent_at") / 86_400)
    return (
        messages.select("sent_at", explode_statement_fields().alias("fields"))
        .selectExpr("sent_at", *export_key_sql())
        .filter(is_non_empty(LOAN) & (F.col(PERIOD) != UNKNOWN_DATE))
        .groupBy(STATEMENT_KEY)
        .agg((F.min(utc_day) - F.unix_date(PERIOD)).alias("lag"))
        .groupBy(PERIOD)
        .agg(
            F.count("*").alias("loans"),
            F.count_if(F.col("lag") > late_threshold_days).alias("late_loans"),
            F.avg("lag").alias("mean_days"),
            F.max("lag").alias("max_days"),
        )
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Count missing offsets, redeliveries and out-of-order messages per topic partition.

    A message is out of order if one with a smaller offset was sent later.
    """
    partition_cols = ["topic", "partition_no"]
    distinct_messages = messages.groupBy(*MESSAGE_KEY, "sent_at").agg(
        F.count("*").alias("deliveries")
    )
    first_offset = F.min("msg_offset")
    last_offset = F.max("msg_offset")
    message_count = F.count("*")
    return (
        with_preceding_max(
            distinct_messages,
            "latest_before",
            F.col("sent_at"),
            partition_cols,
            "msg_offset",
        )
        .groupBy(partition_cols)
        .agg(
            first_offset.alias("first_offset"),
            last_offset.alias("last_offset"),
            message_count.alias("messages"),
            (F.sum("deliveries") - message_count).alias("redeliveries"),
            (last_offset - first_offset + 1 - message_count).alias("missing_offsets"),
            F.count_if(F.col("sent_at") < F.col("latest_before")).alias("out_of_order"),
        )
    )


def reconcile(messages: DataFrame, export_lines: DataFrame) -> DataFrame:
    """Count matching, differing, topic-only and export-only loan balances per period.

    Both sources are unioned and aggregated together to avoid a full outer join.
    """

    def select_balances(records: DataFrame, source_name: str) -> DataFrame:
        return records.selectExpr(
            *export_key_sql(),
            f"struct({finite_number(export_field_sql('due_to_ibrd'))} AS balance) AS {source_name}",
        )

    topic_records = messages.select(explode_statement_fields().alias("fields"))
    topic, export = F.col("topic"), F.col("export")
    return (
        select_balances(topic_records, "topic")
        .unionByName(
            select_balances(export_records(export_lines), "export"),
            allowMissingColumns=True,
        )
        .filter(is_non_empty(LOAN) & F.col(PERIOD).isNotNull())
        .groupBy(STATEMENT_KEY)
        .agg(F.max(topic).alias("topic"), F.max(export).alias("export"))
        .groupBy(PERIOD)
        .agg(
            F.count_if(topic == export).alias("matching"),
            F.count_if(topic != export).alias("differing"),
            F.count_if(export.isNull()).alias("topic_only"),
            F.count_if(topic.isNull()).alias("export_only"),
        )
    )


def compute_control_totals(cleaned_df: DataFrame) -> DataFrame:
    """Compute per-period control totals that consumers can use to verify an export's integrity."""
    names = F.concat_ws("", "borrower", "guarantor_country", "project_name")
    return cleaned_df.groupBy(PERIOD).agg(
        F.count("*").alias("row_count"),
        sum_amount("orig_prin_amount").alias("principal"),
        F.count_if(has_unknown_duration()).alias("endless_rows"),
        F.sum(F.length(names)).alias("name_chars"),
    )


def fingerprint(cleaned_df: DataFrame) -> DataFrame:
    """Return one row of summary metrics for comparing copies of the cleaned statements."""
    return cleaned_df.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("borrower").alias("borrowers"),
        sum_amount("orig_prin_amount").alias("principal"),
        F.count_if(has_unknown_duration()).alias("endless_rows"),
    )


def aggregate_loan_totals(df: DataFrame, *keys: str) -> DataFrame:
    """Return the row count, distinct loan count and total principal per key.

    Grouping on a struct prevents a bucketed scan when the table is bucketed on a grouping key.
    That scan would limit parallelism to one task per bucket, regardless of skew.
    """
    totals = df.groupBy(F.struct(*keys).alias("key")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(LOAN).alias("loans"),
        sum_amount("orig_prin_amount").alias("principal"),
    )
    return totals.select("key.*", "row_count", "loans", "principal")


def reconcile_load(source_counts: DataFrame, loaded_df: DataFrame) -> DataFrame:
    """Join each period's ``source_rows`` to the loaded row count, loan count and principal."""
    loaded_totals = aggregate_loan_totals(loaded_df, PERIOD).toDF(
        "loaded_period", "loaded_rows", "loans", "principal"
    )
    join_condition = F.col(PERIOD).eqNullSafe(F.col("loaded_period"))
    return (
        source_counts.join(loaded_totals, join_condition, "left")
        .drop("loaded_period")
        .fillna(0)
    )
