"""Data quality checks for missing, inconsistent and invalid values in raw statements and exports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StringType, StructField

from loanlake.functions.labels import is_non_empty
from loanlake.functions.money import known, sum_amount
from loanlake.functions.months import month_end, month_number
from loanlake.functions.parsing import iso_date, number_or_infinity
from loanlake.operators.cleaning import (
    drop_reason,
    fill_from_lookup,
    join_guarantor_lookups,
)
from loanlake.operators.lines import csv_records
from loanlake.operators.skew import join_lookup, with_group_aggregates
from loanlake.operators.statements import (
    deduplicate_by_rank,
    has_key,
    in_periods,
    collect_periods,
)
from loanlake.schema import (
    CLEANED_SCHEMA,
    LOAN,
    PERIOD,
    SHIFTED_COUNTRIES,
    STATEMENT_KEY,
)
from loanlake.sources.scratch import materialize_to_parquet

# Rule name -> (column, SQL expression for its expected value).
BALANCE_RULES = {
    "principal": (
        "orig_prin_amount",
        "cancelled_amount + undisbursed_amount + disbursed_amount",
    ),
    "due": ("due_to_ibrd", "disbursed_amount - repaid_to_ibrd"),
    "obligation": ("borrowers_obligation", "due_to_ibrd + exchange_adjustment"),
    "held": ("loans_held", "due_to_ibrd + due_3rd_party"),
}
# Rule name -> (earlier date column, later date column).
DATE_RULES = {
    "signing_order": ("board_approval_date", "agreement_signing_date"),
    "repayment_order": ("first_repayment_date", "last_repayment_date"),
}


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count the nulls, empty strings and NaNs in every column in a single pass."""

    def build_profile_sql(field: StructField) -> str:
        column = f"`{field.name}`"
        is_string, is_float = (
            isinstance(field.dataType, t) for t in (StringType, FractionalType)
        )
        return f"""struct(
            '{field.name}' AS column_name,
            count(*) AS row_count,
            count(*) - count({column}) AS null_count,
            {f"count_if(length({column}) = 0)" if is_string else "0L"} AS empty_count,
            {f"count_if(isnan({column}))" if is_float else "0L"} AS nan_count)"""

    profiles_sql = ", ".join(build_profile_sql(field) for field in df.schema)
    return df.selectExpr(f"array({profiles_sql}) AS profiles").select(
        F.inline("profiles")
    )


def summarize_cleaning_outcomes(df: DataFrame) -> DataFrame:
    """Aggregate row count and principal by period and cleaning outcome (kept or drop reason)."""
    outcome = F.coalesce(drop_reason(), F.lit("kept")).alias("outcome")
    return df.groupBy(PERIOD, outcome).agg(
        F.count("*").alias("row_count"),
        sum_amount("orig_prin_amount").alias("principal"),
    )


def get_violated_rules(tolerance: float = 0.005) -> Column:
    """Return the names of the rules a raw row violates, skipping rules with a missing input."""
    failures = {
        name: known(F.abs(F.col(column) - F.expr(expected_sql))) > tolerance
        for name, (column, expected_sql) in BALANCE_RULES.items()
    } | {
        name: F.col(later) < F.col(earlier)
        for name, (earlier, later) in DATE_RULES.items()
    }
    names = F.array(
        *(F.when(failed, name).otherwise("") for name, failed in failures.items())
    )
    return F.array_remove(names, "")


def find_rule_violations(df: DataFrame) -> DataFrame:
    """Count balance and date violations per loan and rule, with their first and last periods."""
    return (
        df.select(LOAN, PERIOD, F.explode(get_violated_rules()).alias("rule_name"))
        .groupBy(LOAN, "rule_name")
        .agg(
            F.count("*").alias("failed_rows"),
            F.min(PERIOD).alias("first_period"),
            F.max(PERIOD).alias("last_period"),
        )
    )


def find_conflicting_statements(df: DataFrame) -> DataFrame:
    """Find loans with conflicting rows for the same period, and list the columns that differ.

    Duplicate keys are rare, so they are found from the key columns alone, and only their rows
    are compared.
    """
    value_columns = [name for name in df.columns if name not in STATEMENT_KEY]
    keyed_df = df.filter(has_key())
    duplicate_keys_df = materialize_to_parquet(
        keyed_df.groupBy(STATEMENT_KEY).count().filter("count > 1").drop("count")
    )
    differing_columns_sql = ", ".join(
        f"CASE WHEN min({name}) != max({name}) OR count({name}) BETWEEN 1 AND count(*) - 1 "
        f"THEN '{name}' END"
        for name in value_columns
    )
    return (
        join_lookup(keyed_df, duplicate_keys_df, STATEMENT_KEY, "left_semi")
        .groupBy(df.columns)
        .count()
        .groupBy(STATEMENT_KEY)
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("versions"),
            F.expr(f"concat_ws(',', {differing_columns_sql})").alias(
                "differing_columns"
            ),
        )
        .filter("versions > 1")
    )


def count_restatements(history_df: DataFrame, snapshot_df: DataFrame) -> DataFrame:
    """Count the stored statements that the snapshot restates, per period and column.

    These are the corrections that an insert-only merge would skip and an upsert would apply. Both
    inputs are deduplicated to the greatest row per loan and period. For numeric columns,
    ``net_change`` sums the differences, treating missing values as 0. Large differences often
    cancel out, so they are summed as decimals to preserve precision.
    """

    def prepare_join_input(df: DataFrame, alias: str) -> DataFrame:
        row_struct = F.struct(*history_df.columns).alias(alias)
        return deduplicate_by_rank(df, STATEMENT_KEY).select(*STATEMENT_KEY, row_struct)

    def to_decimal_sql(column: str) -> str:
        return f"cast(coalesce(nanvl({column}, NULL), 0D) AS decimal(28, 6))"

    def build_diff_sql(field: StructField) -> str:
        old = f"old.{field.name}"
        new = f"new.{field.name}"
        difference = f"{to_decimal_sql(new)} - {to_decimal_sql(old)}"
        amount = difference if isinstance(field.dataType, FractionalType) else "NULL"
        return f"struct('{field.name}' AS column_name, {old} <=> {new} AS same, {amount} AS amount)"

    incoming_df = snapshot_df.filter(has_key())
    existing_df = history_df.filter(in_periods(collect_periods(incoming_df)))
    return (
        prepare_join_input(existing_df, "old")
        .join(prepare_join_input(incoming_df, "new"), STATEMENT_KEY)
        .filter("old != new")
        .selectExpr(
            PERIOD,
            f"inline(array({', '.join(map(build_diff_sql, history_df.schema))}))",
        )
        .filter("NOT same")
        .groupBy(PERIOD, "column_name")
        .agg(
            F.count("*").alias("statements"),
            F.sum("amount").cast("double").alias("net_change"),
        )
    )


def find_missing_months(df: DataFrame) -> DataFrame:
    """Find the gaps between each loan's reported months.

    A loan's set of months is bounded by the date range, and is partially aggregated before the
    single shuffle.
    """
    reported_months = F.sort_array(F.collect_set(month_number(PERIOD)))
    gaps = F.filter(
        F.zip_with(
            reported_months,
            F.slice(reported_months, 2, F.size(reported_months)),
            lambda month, next_month: F.struct(
                (month + 1).alias("first"), (next_month - 1).alias("last")
            ),
        ),
        lambda gap: gap["first"] <= gap["last"],
    )
    first_month = F.col("first")
    last_month = F.col("last")
    return (
        df.filter(has_key())
        .groupBy(LOAN)
        .agg(gaps.alias("gaps"))
        .select(LOAN, F.inline("gaps"))
        .select(
            LOAN,
            month_end(first_month).alias("gap_start"),
            month_end(last_month).alias("gap_end"),
            (last_month - first_month + 1).alias("months_missing"),
        )
    )


def build_country_name_history(df: DataFrame) -> DataFrame:
    """Return the period range of each country code and name pair, with the code's current name.

    The current name is the most frequent one in the code's latest period.
    """
    code_col, name_col = "country_code", "country"
    names_df = (
        df.filter(
            F.col(PERIOD).isNotNull() & is_non_empty(code_col) & is_non_empty(name_col)
        )
        .filter(~F.col(name_col).isin(SHIFTED_COUNTRIES))
        .groupBy(code_col, name_col, PERIOD)
        .count()
        .groupBy(code_col, name_col)
        .agg(
            F.min(PERIOD).alias("first_period"),
            F.max(PERIOD).alias("last_period"),
            F.sum("count").alias("row_count"),
            F.max_by("count", PERIOD).alias("last_rows"),
        )
    )
    sort_key = F.struct(-F.unix_date("last_period"), -F.col("last_rows"), name_col)
    return (
        with_group_aggregates(
            names_df, [code_col], [name_col], current=(F.min, sort_key)
        )
        .withColumn("current_name", F.col("current")[name_col])
        .drop("current", "last_rows")
    )


def preview_guarantor_repairs(df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Compare each raw guarantor with its values when filled or overwritten from the lookup."""
    code_col = "guarantor_countrycode"
    name_col = "guarantor_country"
    guarantors_df = df.groupBy(code_col, name_col).agg(F.count("*").alias("row_count"))
    return join_guarantor_lookups(guarantors_df, countries_df).select(
        code_col,
        name_col,
        fill_from_lookup(code_col, "listed_code").alias("filled_code"),
        fill_from_lookup(name_col, "listed_name").alias("filled_country"),
        fill_from_lookup(code_col, "listed_code", overwrite=True).alias(
            "overwritten_code"
        ),
        fill_from_lookup(name_col, "listed_name", overwrite=True).alias(
            "overwritten_country"
        ),
        "row_count",
    )


def infer_export_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer each export column's type by majority vote, and count its values of each type.

    Unlike Spark's schema inference, a single 'n/a' doesn't turn a numeric column into a string.
    """
    value_types = ["empty", "date", "number", "text"]
    value_type = (
        F.when(F.col("value") == "", "empty")
        .when(F.expr(iso_date("value")).isNotNull(), "date")
        .when(F.expr(number_or_infinity("value")).isNotNull(), "number")
        .otherwise("text")
    )
    value_types_df = (
        csv_records(lines_df, len(CLEANED_SCHEMA))
        .select(F.posexplode_outer("fields").alias("position", "value"))
        .select("position", value_type.alias("kind"))
    )
    all_positions_df = lines_df.sparkSession.range(
        0, len(CLEANED_SCHEMA), 1, 1
    ).selectExpr("int(id)", "NULL")
    date_count, number_count, text_count = (
        F.col(f"{name}_count") for name in value_types[1:]
    )
    inferred_type = F.when(date_count > number_count + text_count, "date").when(
        number_count > date_count + text_count, "double"
    )
    return (
        value_types_df.union(all_positions_df)
        .groupBy("position")
        .agg(
            *(
                F.count_if(F.col("kind") == name).alias(f"{name}_count")
                for name in value_types
            )
        )
        .select(
            (F.col("position") + 1).alias("field_no"),
            F.lit(CLEANED_SCHEMA.names)[F.col("position")].alias("column_name"),
            inferred_type.otherwise("string").alias("inferred_type"),
            *(f"{name}_count" for name in value_types),
        )
    )
