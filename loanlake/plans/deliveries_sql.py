"""Reference SQL for the expected results of :mod:`loanlake.plans.deliveries`."""

from loanlake.plans.shared_sql import (
    DELIVERED_STATEMENTS,
    EXPORT_RECORDS,
    LATEST_EXPORT_ATTRIBUTES,
    NUMERIC_COLUMNS,
    VALID_MESSAGES,
    csv_records,
    field,
    iso_date,
    month_day_year,
    number,
    number_or_infinity,
)
from loanlake.schema import CLEANED_SCHEMA, STATEMENT_SCHEMA

LOAD_STATEMENT_FILES = f"""
SELECT split_part(file_name, '/', 1) AS target, * EXCLUDE (file_name) FROM {DELIVERED_STATEMENTS}"""

REJOIN_BROKEN_RECORDS = """
WITH RECURSIVE lines AS (SELECT *, len(split(line_text, chr(9))) AS width FROM delimited_lines),
grown(file_name, first_line, pieces, record_text, width) AS (
    SELECT file_name, line_no, 1, line_text, width FROM lines WHERE width = 6
    UNION ALL
    SELECT g.file_name, first_line, pieces + 1, record_text || ' ' || line_text, l.width
    FROM grown g JOIN lines l ON l.file_name = g.file_name AND line_no = first_line + pieces
    WHERE g.width <> 28 AND l.width IN (1, 28))
SELECT file_name, first_line, pieces, split(record_text, chr(9))[2] AS loan_number,
       split(record_text, chr(9))[6] AS borrower, record_text
FROM grown WHERE width = 28"""

LOAD_KEY_VALUE_ITEMS = f"""
SELECT loan_number, attribute, tag, attribute_value FROM {LATEST_EXPORT_ATTRIBUTES}"""

INFER_EXPORT_SCHEMA = f"""
WITH layout AS (
    SELECT unnest(generate_series(1, {len(CLEANED_SCHEMA)}))::int AS field_no,
           unnest({CLEANED_SCHEMA.names}) AS column_name),
cells AS (SELECT unnest({CLEANED_SCHEMA.names}) AS column_name, unnest(f) AS cell FROM {EXPORT_RECORDS}),
counts AS (
    SELECT field_no, column_name, count(*) FILTER (cell = '') AS empty_count,
           count({iso_date("cell")}) AS date_count,
           count({number_or_infinity("cell")}) AS number_count,
           count(*) FILTER (cell <> '') AS filled
    FROM layout LEFT JOIN cells USING (column_name) GROUP BY 1, 2)
SELECT field_no, column_name,
       CASE WHEN 2 * date_count > filled THEN 'date' WHEN 2 * number_count > filled THEN 'double'
            ELSE 'string' END AS inferred_type,
       empty_count, date_count, number_count, filled - date_count - number_count AS text_count
FROM counts"""

TOPIC_OFFSET_AUDIT = """
SELECT topic, partition_no, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(DISTINCT msg_offset) AS messages, count(*) - messages AS redeliveries,
       last_offset - first_offset + 1 - messages AS missing_offsets,
       count(DISTINCT msg_offset) FILTER (sent_at < latest_so_far) AS out_of_order
FROM (SELECT *, max(sent_at) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset)
                    AS latest_so_far
      FROM topic_messages)
GROUP BY 1, 2"""


def _balances_sql(records: str) -> str:
    balance = number(field("due_to_ibrd"))
    return f"""(
        SELECT f[1] AS loan_number, {iso_date(field("end_of_period"))} AS end_of_period,
               max({balance}) FILTER (isfinite({balance})) AS balance
        FROM {records} WHERE loan_number <> '' AND end_of_period IS NOT NULL GROUP BY 1, 2)"""


RECONCILE_TOPIC_WITH_EXPORTS = f"""
SELECT end_of_period,
       count(*) FILTER (t.loan_number = e.loan_number AND t.balance IS NOT DISTINCT FROM e.balance)
           AS matching,
       count(*) FILTER (t.loan_number = e.loan_number AND t.balance IS DISTINCT FROM e.balance)
           AS differing,
       count(*) FILTER (e.loan_number IS NULL) AS topic_only,
       count(*) FILTER (t.loan_number IS NULL) AS export_only
FROM {_balances_sql(VALID_MESSAGES)} t
FULL JOIN {_balances_sql(EXPORT_RECORDS)} e USING (loan_number, end_of_period)
GROUP BY 1"""

STATEMENT_FILE_AUDIT = f"""
WITH cells AS (
    SELECT file_name, unnest({STATEMENT_SCHEMA.names}) AS name, unnest(f) AS cell
    FROM {csv_records("statement_lines", len(STATEMENT_SCHEMA))}),
unreadable AS (
    FROM cells WHERE cell <> '' AND CASE
        WHEN name IN {tuple(NUMERIC_COLUMNS)} THEN {number("cell")} IS NULL
        WHEN name = 'end_of_period' OR name LIKE '%date' THEN {month_day_year("cell")} IS NULL END),
files AS (SELECT file_name, count(*) FILTER (line_no > 1) AS n FROM statement_lines GROUP BY 1)
SELECT f.file_name, count(d.file_name) AS accepted, n - count(d.file_name) AS rejected,
       (SELECT count(*) FROM unreadable u WHERE u.file_name = f.file_name) AS unreadable_values,
       min(end_of_period) AS first_period, max(end_of_period) AS last_period
FROM files f LEFT JOIN {DELIVERED_STATEMENTS} d ON d.file_name = f.file_name GROUP BY f.file_name, n"""

TOPIC_DELIVERY_LAG = f"""
WITH arrivals AS (
    SELECT f[1] AS loan_number, {iso_date(field("end_of_period"))} AS end_of_period,
           make_timestamp(epoch_us(min(sent_at)))::date AS first_sent
    FROM {VALID_MESSAGES} WHERE loan_number <> '' AND end_of_period <> '1850-01-01' GROUP BY 1, 2)
SELECT end_of_period, count(*) AS loans,
       count(*) FILTER (first_sent > end_of_period + 7) AS late_loans,
       avg(first_sent - end_of_period) AS mean_days, max(first_sent - end_of_period) AS max_days
FROM arrivals GROUP BY 1"""
