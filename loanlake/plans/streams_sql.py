"""Expected results of :mod:`loanlake.plans.streams` after all input has been processed."""

from loanlake.plans.shared_sql import (
    CLEANED_HISTORY,
    CLEANED_STRING_COLUMNS,
    DELIVERIES,
    EXPORT_NUMERIC_COLUMNS,
    EXPORT_RECORDS,
    LATEST_EXPORT_ATTRIBUTES,
    VALID_MESSAGES,
    cleaned,
    format_columns,
    field,
    iso_date,
    number,
    number_or_infinity,
    cast_fields,
)
from loanlake.schema import CLEANED_SCHEMA

_DECODED_MESSAGES = f"""(
    SELECT topic, partition_no, msg_offset, sent_at,
           {cast_fields(CLEANED_SCHEMA, "nullif({0}, '')", number_or_infinity, iso_date)}
    FROM {VALID_MESSAGES})"""

TOPIC_REPLAY_JOB = f"""
SELECT * REPLACE ({format_columns("nullif({0}, '') AS {0}", CLEANED_STRING_COLUMNS)}) FROM {CLEANED_HISTORY}"""

STREAM_TOPIC_TO_TABLE = f"SELECT * EXCLUDE (sent_at) FROM {_DECODED_MESSAGES}"

STREAM_MESSAGE_LOG = f"""
SELECT topic, partition_no, msg_offset,
       concat(topic, ':', partition_no, ':', msg_offset,
              ': key=', coalesce(try(decode(msg_key)), hex(msg_key), 'None'),
              ' value=', coalesce(payload, hex(msg_value), 'None')) AS log_line
FROM {DELIVERIES}"""

STREAM_REGION_YEAR_PRINCIPAL = f"""
SELECT coalesce(region, 'OTHERS') AS region,
       coalesce(year(end_of_period), 1850)::int AS period_year, count(*) AS messages,
       fsum(if(isfinite(orig_prin_amount), orig_prin_amount, 0)) AS principal
FROM {_DECODED_MESSAGES} GROUP BY 1, 2"""

STREAM_HOURLY_TOPIC_TRAFFIC = f"""
SELECT topic, make_timestamp(floor(epoch(sent_at) / 3600)::bigint * 3600000000) AS hour_start,
       sum(copies)::bigint AS deliveries, count(*) AS messages,
       count(*) FILTER (f IS NULL) AS invalid_messages,
       coalesce(sum(octet_length(msg_value)), 0)::bigint AS value_bytes
FROM (SELECT *, count(*) AS copies FROM {DELIVERIES} GROUP BY ALL) GROUP BY 1, 2"""

STREAM_LOAN_STATUS_TRACKER = f"""
WITH statuses AS (
    SELECT loan_number, end_of_period,
           last(loan_status ORDER BY sent_at, topic, partition_no, msg_offset) AS status
    FROM {_DECODED_MESSAGES}
    WHERE loan_number IS NOT NULL AND loan_status IS NOT NULL AND end_of_period <> '1850-01-01'
    GROUP BY 1, 2),
moves AS (
    SELECT *, status <> lag(status) OVER (PARTITION BY loan_number ORDER BY end_of_period) AS moved
    FROM statuses)
SELECT loan_number, max(end_of_period) AS latest_period,
       arg_max(status, end_of_period) AS loan_status,
       coalesce(max(end_of_period) FILTER (moved), min(end_of_period)) AS status_since,
       count(*) FILTER (moved) AS status_changes, count(*) AS periods
FROM moves GROUP BY 1"""

STREAM_EXPORTS_TO_KEY_VALUE = f"""
SELECT loan_number, end_of_period, file_name, line_no,
       max(attribute_value) FILTER (attribute = 'loan_status') AS loan_status,
       count(*)::int AS attributes
FROM {LATEST_EXPORT_ATTRIBUTES} GROUP BY ALL"""

SEND_ITEM_CHANGES_JOB = f"""
WITH records AS (
    SELECT f[1] AS loan_number, file_name, line_no,
           {iso_date(field("end_of_period"))} AS end_of_period,
           [if(f[i] <> '' AND (({CLEANED_SCHEMA.names})[i] NOT IN {tuple(EXPORT_NUMERIC_COLUMNS)}
                               OR isfinite({number("f[i]")})), f[i], '')
            FOR i IN generate_series(1, {len(CLEANED_SCHEMA)})] AS item
    FROM {EXPORT_RECORDS} WHERE f[1] <> ''),
best AS (
    SELECT r.*, arrival
    FROM (SELECT DISTINCT loan_number, file_name AS arrival FROM records)
    JOIN records r USING (loan_number) WHERE file_name <= arrival
    QUALIFY row_number() OVER (
        PARTITION BY loan_number, arrival
        ORDER BY end_of_period DESC NULLS LAST, file_name DESC, line_no DESC) = 1),
paired AS (SELECT *, lag(item) OVER (PARTITION BY loan_number ORDER BY arrival) AS held FROM best),
compared AS (
    SELECT *, len([i FOR i IN generate_series(1, {len(CLEANED_SCHEMA)})
                   IF item[i] <> coalesce(held[i], '')])::int AS changed_attributes
    FROM paired)
SELECT loan_number, (row_number() OVER (PARTITION BY loan_number ORDER BY arrival))::int AS put_no,
       file_name, line_no, end_of_period, changed_attributes
FROM compared WHERE changed_attributes > 0"""

STREAM_CLEAN_AND_MERGE = f"""
FROM {cleaned("loan_snapshot")}
WHERE end_of_period NOT IN (SELECT end_of_period FROM {CLEANED_HISTORY})"""
