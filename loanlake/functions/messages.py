"""Encoding and decoding of statement messages.

A message value is a UTF-8 JSON array with one string per export column. Older producers
double-encode the array as a JSON string; both forms decode to the same fields.

``from_json`` accepts numbers in place of strings, single quotes and trailing text, so both forms
are validated with regular expressions before parsing.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlake.functions.records import to_export_fields
from loanlake.schema import CLEANED_SCHEMA

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_UNESCAPED_CHARS_PATTERN = r'[^"\\\x00-\x1f]*+'
_ESCAPE_PATTERN = r'\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})'
_JSON_STRING_PATTERN = f'{_WHITESPACE_PATTERN}"{_UNESCAPED_CHARS_PATTERN}(?:{_ESCAPE_PATTERN}{_UNESCAPED_CHARS_PATTERN})*+"{_WHITESPACE_PATTERN}'
_STATEMENT_PATTERN = rf"{_WHITESPACE_PATTERN}\[{_JSON_STRING_PATTERN}(?:,{_JSON_STRING_PATTERN}){{{len(CLEANED_SCHEMA) - 1}}}+\]{_WHITESPACE_PATTERN}"


def encode_statement() -> Column:
    """Serialize a cleaned statement as a binary JSON message value."""
    return F.to_json(to_export_fields()).cast("binary")


def _decode_utf8(col_name: str) -> Column:
    return F.try_validate_utf8(F.col(col_name).cast("string"))


def payload(value_col: str = "msg_value") -> Column:
    """Decode the value to text, unwrapping a JSON string once. Return null for invalid UTF-8."""
    text = _decode_utf8(value_col)
    unwrapped = F.get(
        F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>"), 0
    )
    return F.when(text.rlike(rf"\A{_JSON_STRING_PATTERN}\z"), unwrapped).otherwise(text)


def _matches_statement_pattern(text: Column) -> Column:
    return text.rlike(rf"\A{_STATEMENT_PATTERN}\z")


def is_statement(value_col: str = "msg_value") -> Column:
    """Return whether the value is a single- or double-encoded statement. Never null."""
    return _matches_statement_pattern(payload(value_col)).eqNullSafe(True)


def explode_statement_fields(value_col: str = "msg_value") -> Column:
    """Generate one row with the field array of a valid statement, or no row for an invalid one.

    Equivalent to a filter followed by a projection, but avoids decoding every value twice.
    """
    valid_payloads = F.filter(F.array(payload(value_col)), _matches_statement_pattern)
    return F.explode(
        F.transform(valid_payloads, lambda text: F.from_json(text, "array<string>"))
    )


def log_line() -> Column:
    """Format a message as 'topic:partition:offset: key=... value=...'.

    Invalid UTF-8 is rendered as hexadecimal, and a null key or value as 'None'.
    """
    key = F.coalesce(_decode_utf8("msg_key"), F.hex("msg_key"), F.lit("None"))
    value = F.coalesce(payload("msg_value"), F.hex("msg_value"), F.lit("None"))
    position = F.concat_ws(":", "topic", "partition_no", "msg_offset")
    return F.concat(position, F.lit(": key="), key, F.lit(" value="), value)
