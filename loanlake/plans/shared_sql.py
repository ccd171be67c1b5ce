"""DuckDB SQL fragments shared by the expected-result queries."""

from collections.abc import Callable, Iterable

from pyspark.sql.types import StructType

from loanlake.schema import (
    AMOUNT_COLUMNS,
    CLEANED_SCHEMA,
    DURATION_COLUMNS,
    STATEMENT_SCHEMA,
    STATEMENT_KEY,
)

NUMERIC_COLUMNS = ["interest_rate", *AMOUNT_COLUMNS]
EXPORT_NUMERIC_COLUMNS = [*NUMERIC_COLUMNS, *DURATION_COLUMNS]
CLEANED_STRING_COLUMNS = [
    column.name
    for column in CLEANED_SCHEMA
    if column.dataType.simpleString() == "string"
]

_DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'


def format_columns(template: str, names: Iterable[str]) -> str:
    """Format the template with each column name and join the results with commas."""
    return ", ".join(template.format(name) for name in names)


def upper(text: str) -> str:
    """Return SQL that uppercases a string.

    DuckDB's case mapping is one character to one, so the sharp s is expanded to SS first.
    """
    return f"upper(replace({text}, 'ß', 'SS'))"


def number(text: str, kind: str = "double") -> str:
    """Return SQL that parses a decimal number, or yields null if invalid."""
    return f"CASE WHEN regexp_full_match({text}, '{_DECIMAL_PATTERN}') THEN try_cast({text} AS {kind}) END"


def number_or_infinity(text: str, kind: str = "double") -> str:
    """Return SQL that parses a decimal number or infinity, or yields null if invalid."""
    return f"if({text} IN ('inf', 'Infinity'), 'inf'::{kind}, {number(text, kind)})"


def iso_date(text: str) -> str:
    """Return SQL that parses a yyyy-MM-dd date, or yields null if invalid."""
    matches_format = rf"regexp_full_match({text}, '\d\d\d\d-\d\d-\d\d')"
    return f"CASE WHEN {matches_format} THEN try_cast({text} AS date) END"


def month_day_year(text: str) -> str:
    """Return SQL that parses a leading month/day/year date, or yields null if invalid."""
    return rf"try_strptime(regexp_extract({text}, '^\d\d?/\d\d?/\d\d\d\d'), '%m/%d/%Y')::date"


def cast_fields(
    schema: StructType,
    text: str,
    to_number: Callable[[str, str], str],
    to_date: Callable[[str], str],
) -> str:
    """Return a select list that casts the string list ``f`` to the schema's columns.

    ``text`` is the template applied to string fields.
    """
    columns = []
    for position, column in enumerate(schema, 1):
        value = f"f[{position}]"
        data_type = column.dataType.simpleString()
        expr_by_type = {"string": text.format(value), "date": to_date(value)}
        columns.append(
            f"{expr_by_type.get(data_type) or to_number(value, data_type)} AS {column.name}"
        )
    return ", ".join(columns)


def field(name: str) -> str:
    """Return SQL that selects a column's raw string from the list ``f`` of export fields."""
    return f"f[{CLEANED_SCHEMA.names.index(name) + 1}]"


def csv_records(table: str, width: int) -> str:
    """Return a subquery that parses well-formed CSV lines into the list ``f``, skipping headers."""
    return f"""(
        SELECT file_name, line_no,
               [if(x LIKE '"%', replace(x[2:-2], '""', '"'), x)
                FOR x IN regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1)] AS f
        FROM {table}
        WHERE line_no > 1
          AND regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{width - 1}}}'))"""


def others(text: str) -> str:
    """Return SQL that replaces an empty string with 'Others'."""
    return f"if({text} = '', 'Others', {text})"


REGION = upper(others("region"))

IS_VALID_ROW = """loan_status IS NOT NULL AND loan_type IS NOT NULL
    AND country NOT IN ('Repaid', 'Disbursed')"""

VALID_COUNTRIES = """(
    SELECT country_code AS code, country AS name FROM country_lookup
    WHERE country_code NOT IN ('', 'Repaid', 'Disbursed')
      AND country NOT IN ('', 'Repaid', 'Disbursed'))"""

CURRENT_TRANSLATIONS = """(
    SELECT borrower AS original, nullif(translated_name, '') AS english FROM borrower_translations
    QUALIFY entry_no = max(entry_no) OVER (PARTITION BY borrower))"""


def standard_name(name: str) -> str:
    """Return SQL that normalizes a borrower name."""
    normalized = f"regexp_replace({upper(name)}, '[^A-Z ,&.]', '', 'g')"
    return f"if({normalized} = '', 'OTHER', {normalized})"


def cleaned(raw_table: str) -> str:
    """Return a subquery that cleans a raw statement table."""
    label_columns = [
        "country",
        "project_id",
        "project_name",
        "guarantor_country",
        "guarantor_countrycode",
    ]
    date_columns = [
        "end_of_period",
        "effective_date",
        "closed_date",
        "last_disbursed_date",
    ]
    return f"""(
        WITH repaired AS (
            SELECT * REPLACE (
                coalesce(nullif(guarantor_country, ''),
                         (SELECT min(name) FROM {VALID_COUNTRIES}
                          WHERE code = raw.guarantor_countrycode),
                         guarantor_country) AS guarantor_country,
                coalesce(nullif(guarantor_countrycode, ''),
                         (SELECT min(code) FROM {VALID_COUNTRIES}
                          WHERE name = raw.guarantor_country),
                         guarantor_countrycode) AS guarantor_countrycode,
                {others("borrower")} AS borrower)
            FROM {raw_table} AS raw WHERE {IS_VALID_ROW}),
        finished AS (
            SELECT * REPLACE (
                    {format_columns(others("{0}") + " AS {0}", label_columns)},
                    {REGION} AS region,
                    {standard_name("coalesce(english, borrower)")} AS borrower,
                    {format_columns("if({0} IS NULL OR isnan({0}), 0, {0}) AS {0}", NUMERIC_COLUMNS)},
                    {format_columns("coalesce({0}, DATE '1850-01-01') AS {0}", date_columns)}),
                coalesce(agreement_signing_date - board_approval_date, 'inf'::double)
                    AS days_to_sign_the_loan,
                coalesce(last_repayment_date - first_repayment_date, 'inf'::double)
                    AS time_taken_for_repayment
            FROM repaired LEFT JOIN {CURRENT_TRANSLATIONS} ON original = borrower)
        SELECT {format_columns("{0}", CLEANED_SCHEMA.names)} FROM finished)"""


def nan_safe_sum(amount: str) -> str:
    """Return SQL that sums an amount, treating null and NaN as 0."""
    return f"coalesce(fsum({amount}) FILTER (NOT isnan({amount})), 0)"


def decimal_amount(amount: str) -> str:
    """Return SQL that casts an amount to an exact decimal, treating null as 0."""
    return f"coalesce({amount}, 0)::decimal(28, 2)"


def month(date_expr: str) -> str:
    """Return SQL that converts a date to a sequential month index."""
    return f"(year({date_expr}) * 12 + month({date_expr}))"


CLEANED_HISTORY = cleaned("loan_history")

DELIVERED_STATEMENTS = f"""(
    SELECT file_name, {cast_fields(STATEMENT_SCHEMA, "{0}", number, month_day_year)}
    FROM {csv_records("statement_lines", len(STATEMENT_SCHEMA))})"""

EXPORT_RECORDS = csv_records("export_lines", len(CLEANED_SCHEMA))

LATEST_EXPORT_ATTRIBUTES = f"""(
    WITH newest AS (
        SELECT *, {iso_date(field("end_of_period"))} AS end_of_period FROM {EXPORT_RECORDS}
        WHERE f[1] <> ''
        QUALIFY row_number() OVER (
            PARTITION BY f[1]
            ORDER BY end_of_period DESC NULLS LAST, file_name DESC, line_no DESC) = 1),
    attributes AS (
        SELECT f[1] AS loan_number, end_of_period, file_name, line_no,
               unnest({CLEANED_SCHEMA.names}) AS attribute, unnest(f) AS attribute_value
        FROM newest)
    SELECT *, if(attribute IN {tuple(EXPORT_NUMERIC_COLUMNS)}, 'N', 'S') AS tag FROM attributes
    WHERE attribute_value <> '' AND (tag = 'S' OR isfinite({number("attribute_value")})))"""

HAS_KEY = "loan_number IS NOT NULL AND end_of_period IS NOT NULL"

ALL_COLUMNS_DESC = format_columns("{0} DESC NULLS LAST", STATEMENT_SCHEMA.names)

_STRING_AND_DATE_COLUMNS = [
    name
    for name in STATEMENT_SCHEMA.names
    if name not in [*STATEMENT_KEY, *NUMERIC_COLUMNS]
]

STATEMENTS = f"""(
    SELECT loan_number, end_of_period, {format_columns("max({0}) AS {0}", _STRING_AND_DATE_COLUMNS)},
           {format_columns("max({0}) FILTER (NOT isnan({0})) AS {0}", NUMERIC_COLUMNS)}
    FROM loan_history WHERE {HAS_KEY} GROUP BY 1, 2)"""

LATEST_STATEMENTS = f"""(
    FROM {STATEMENTS} QUALIFY end_of_period = max(end_of_period) OVER (PARTITION BY loan_number))"""

CLOSING_STATEMENTS = (
    f"(FROM {STATEMENTS} QUALIFY end_of_period = max(end_of_period) OVER ())"
)

# All deliveries, with the value decoded to text and one level of JSON string encoding removed.
# For valid messages, ``f`` holds the parsed fields.
DELIVERIES = f"""(
    WITH texts AS (SELECT *, try(decode(msg_value)) AS raw FROM topic_messages),
    payloads AS (
        SELECT *, CASE WHEN NOT json_valid(raw) THEN raw
                       WHEN json_type(raw) = 'VARCHAR' THEN raw ->> '$' ELSE raw END AS payload
        FROM texts)
    SELECT *, CASE WHEN NOT json_valid(payload) THEN NULL
                   WHEN json_type(payload, '$[*]') = {["VARCHAR"] * len(CLEANED_SCHEMA)}
                   THEN payload ->> '$[*]' END AS f
    FROM payloads)"""

VALID_MESSAGES = f"(SELECT DISTINCT * FROM {DELIVERIES} WHERE f IS NOT NULL)"
