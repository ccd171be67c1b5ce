"""Strict parsing of text fields as numbers and dates.

Spark's casts are lenient: they read ' 12 ', 'NaN' and '1d' as numbers, and '2020' as a date. A
value shifted into the wrong column could be accepted as valid, so every cast here is guarded by a
regular expression, and non-matching values become null.

The parsers take and return SQL expression strings, so catalog views and ``selectExpr`` can share
the same rules.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql.types import DataType, DateType, StringType, StructType

_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_YEAR_PATTERN = r"(?!0000)[0-9]{4}"


def _cast_if_matches(text: str, pattern: str, kind: str) -> str:
    return rf"CASE WHEN {text} RLIKE r'\A(?:{pattern})\z' THEN try_cast({text} AS {kind}) END"


def number(text: str, kind: str = "double") -> str:
    """Return SQL that parses a decimal number with an optional sign and exponent."""
    return _cast_if_matches(text, _DECIMAL_PATTERN, kind)


def finite_number(text: str) -> str:
    """Like :func:`number`, but produce null if the value overflows a double."""
    return f"CASE WHEN abs({number(text)}) < double('inf') THEN try_cast({text} AS double) END"


def number_or_infinity(text: str, kind: str = "double") -> str:
    """Like :func:`number`, but also accept 'inf' and 'Infinity', which exports use for unknowns."""
    return _cast_if_matches(text, f"{_DECIMAL_PATTERN}|inf|Infinity", kind)


def iso_date(text: str) -> str:
    """Return SQL that parses a valid yyyy-MM-dd date."""
    return rf"try_cast(regexp_substr({text}, r'\A{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}\z') AS date)"


def month_day_year(text: str) -> str:
    """Return SQL that parses a valid leading M/d/yyyy date, ignoring any suffix such as a time."""
    return rf"try_to_date(regexp_substr({text}, r'\A(?:[0-9]{{1,2}}/){{2}}{_YEAR_PATTERN}'), 'M/d/yyyy')"


@dataclass(frozen=True)
class FieldFormat:
    """Parsers for the string, numeric and date fields of one source format."""

    text: Callable[[str], str]
    number: Callable[[str, str], str]
    date: Callable[[str], str]

    def convert(self, text: str, kind: DataType) -> str:
        """Return SQL that converts a text field to the given data type."""
        if isinstance(kind, StringType):
            return self.text(text)
        if isinstance(kind, DateType):
            return self.date(text)
        return self.number(text, kind.simpleString())

    def columns(self, schema: StructType, fields_col: str = "fields") -> list[str]:
        """Return SQL mapping a string array to the schema by position. Missing fields are null."""
        return [
            f"{self.convert(f'get({fields_col}, {position})', field.dataType)} AS `{field.name}`"
            for position, field in enumerate(schema)
        ]


# The lender's CSV deliveries, with dates as M/d/yyyy or yyyy-MM-dd.
DELIVERY_FORMAT = FieldFormat(
    text=lambda text: text, number=number, date=month_day_year
)
ISO_DELIVERY_FORMAT = FieldFormat(text=lambda text: text, number=number, date=iso_date)
# Tab-delimited database dumps.
DUMP_FORMAT = FieldFormat(
    text=lambda text: rf"nullif({text}, r'\N')", number=number, date=iso_date
)
# Exports of cleaned statements, and the messages and items derived from them.
EXPORT_FORMAT = FieldFormat(
    text=lambda text: f"nullif({text}, '')", number=number_or_infinity, date=iso_date
)
