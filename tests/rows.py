"""Test data builders. Each test specifies only the values relevant to it."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanlake.schema import CLEANED_SCHEMA, LINE_SCHEMA, STATEMENT_SCHEMA

JAN = date(2020, 1, 31)
FEB = date(2020, 2, 29)
MAR = date(2020, 3, 31)
APR = date(2020, 4, 30)

VALID_RECORD = {
    "end_of_period": JAN,
    "loan_number": "L1",
    "country_code": "AA",
    "country": "Arca",
    "loan_type": "FIXED",
    "loan_status": "Repaying",
}


def make_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from ``rows``, setting omitted columns to null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame from ``rows``, setting omitted columns to null."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def raw(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Build raw statements, with each row's values overriding defaults that pass cleaning."""
    return make_dataframe(spark, STATEMENT_SCHEMA, (VALID_RECORD | row for row in rows))


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns, sorted nulls first, as tuples or as scalars for one column."""
    collected = [
        row[0] if len(columns) == 1 else tuple(row)
        for row in df.select(*columns).collect()
    ]

    def nulls_first(item: object) -> list:
        return [
            (value is not None, value)
            for value in (item if type(item) is tuple else [item])
        ]

    return sorted(collected, key=nulls_first)


def csv_line(fields: Sequence[str], quote_all: bool = False) -> str:
    """Format ``fields`` as a CSV record."""

    def format_field(field: str) -> str:
        needs_quotes = quote_all or any(char in field for char in ',"\r\n')
        return '"' + field.replace('"', '""') + '"' if needs_quotes else field

    return ",".join(map(format_field, fields))


def make_text_fields(schema: StructType, **fields: str) -> list[str]:
    """Return one string per schema column, defaulting to an empty string."""
    return [fields.get(name, "") for name in schema.names]


def delivery_line(period: str, loan: str, **fields: str) -> str:
    """Build a CSV record in the lender's delivery format."""
    return csv_line(
        make_text_fields(
            STATEMENT_SCHEMA, end_of_period=period, loan_number=loan, **fields
        )
    )


def export_line(period: date | str, loan: str, **fields: str) -> str:
    """Build a CSV record in the export format."""
    return csv_line(
        make_text_fields(
            CLEANED_SCHEMA, end_of_period=str(period), loan_number=loan, **fields
        )
    )


def make_line_rows(files: Mapping[str, Sequence[str]]) -> list[dict]:
    """Return one row per line, with its file name and 1-based line number."""
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, content in files.items()
        for line_no, text in enumerate(content, 1)
    ]


def lines(spark: SparkSession, files: Mapping[str, Sequence[str]]) -> DataFrame:
    """Build a DataFrame of numbered lines from ``files``."""
    return make_dataframe(spark, LINE_SCHEMA, make_line_rows(files))


def make_message(offset: int, hour: int = 0, partition: int = 0, **fields: str) -> dict:
    """Build a valid topic message with the given export fields."""
    return {
        "topic": "statements",
        "partition_no": partition,
        "msg_offset": offset,
        "sent_at": datetime(2020, 5, 1, hour, 30, tzinfo=timezone.utc),
        "msg_value": json.dumps(make_text_fields(CLEANED_SCHEMA, **fields)).encode(),
    }
