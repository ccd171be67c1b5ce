"""CSV record parsing and positional access to export fields.

``from_csv`` can't distinguish empty fields from missing ones and silently repairs stray quotes.
Loads must reject malformed records, so validation and splitting use regular expressions instead.
All quantifiers are possessive, keeping matching linear and avoiding stack overflows on long fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlake.functions.parsing import iso_date
from loanlake.schema import CLEANED_SCHEMA, LOAN, PERIOD

_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def is_csv_record(record_col: Column | str, width: int | None = None) -> Column:
    """Return whether the record is well-formed CSV, with exactly ``width`` fields if specified."""
    quantifier = "*+" if width is None else f"{{{width - 1}}}+"
    return F.rlike(
        record_col,
        F.lit(rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){quantifier}\z"),
    )


def parse_csv_fields(record_col: str) -> Column:
    """Split a well-formed CSV record into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        inner = F.substring(field, 2, F.length(field) - 2)
        unescaped = F.replace(inner, F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(record_col, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),")
    )
    has_quotes = F.col(record_col).contains('"')
    return F.when(has_quotes, F.transform(raw_fields, unquote)).otherwise(
        F.split(record_col, ",")
    )


def export_field_sql(col_name: str) -> str:
    """Return SQL selecting a column's raw text from ``fields``, an array in export order."""
    return f"fields[{CLEANED_SCHEMA.names.index(col_name)}]"


def export_key_sql() -> list[str]:
    """Return SQL selecting the loan number and period from ``fields``, an array in export order."""
    return [
        f"{export_field_sql(LOAN)} AS {LOAN}",
        f"{iso_date(export_field_sql(PERIOD))} AS {PERIOD}",
    ]


def to_export_fields() -> Column:
    """Convert a cleaned statement to a string array in export order. Nulls become empty strings."""
    field_exprs = ", ".join(
        f"coalesce(cast({name} AS string), '')" for name in CLEANED_SCHEMA.names
    )
    return F.expr(f"array({field_exprs})")
