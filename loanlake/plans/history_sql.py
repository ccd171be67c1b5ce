"""Reference SQL for the expected results of :mod:`loanlake.plans.history`."""

from loanlake.plans.shared_sql import (
    CLEANED_HISTORY,
    CLEANED_STRING_COLUMNS,
    DELIVERED_STATEMENTS,
    EXPORT_NUMERIC_COLUMNS,
    ALL_COLUMNS_DESC,
    HAS_KEY,
    cleaned,
    format_columns,
    nan_safe_sum,
)
from loanlake.schema import CLEANED_SCHEMA

MERGE_SNAPSHOT_JOB = f"""
WITH stored AS {CLEANED_HISTORY}
FROM stored
UNION ALL
FROM {cleaned(f"(FROM {DELIVERED_STATEMENTS} WHERE file_name LIKE 'latest/%')")}
WHERE end_of_period NOT IN (SELECT end_of_period FROM stored)"""

SNAPSHOT_TO_KEY_VALUE_JOB = f"""
WITH merged AS (
    SELECT * REPLACE ({format_columns("nullif({0}, '') AS {0}", CLEANED_STRING_COLUMNS)}) FROM ({MERGE_SNAPSHOT_JOB})),
newest AS (
    FROM merged WHERE loan_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY loan_number
        ORDER BY end_of_period DESC, {format_columns("{0} DESC NULLS LAST", CLEANED_SCHEMA.names)}) = 1)
SELECT * REPLACE ({format_columns("if(isfinite({0}), {0}, NULL) AS {0}", EXPORT_NUMERIC_COLUMNS)}) FROM newest"""

MERGE_BY_LOAN_AND_PERIOD = """
FROM loan_history
UNION ALL
FROM loan_snapshot s WHERE NOT EXISTS (
    FROM loan_history h WHERE h.loan_number IS NOT DISTINCT FROM s.loan_number
                          AND h.end_of_period IS NOT DISTINCT FROM s.end_of_period)"""

UPSERT_RESTATED_STATEMENTS = f"""
SELECT *, 'kept' AS merge_action
FROM loan_history ANTI JOIN loan_snapshot USING (loan_number, end_of_period)
UNION ALL
SELECT *, if(EXISTS (FROM loan_history h
                     WHERE h.loan_number = s.loan_number AND h.end_of_period = s.end_of_period),
             'replaced', 'inserted')
FROM loan_snapshot s WHERE {HAS_KEY}
QUALIFY row_number() OVER (
    PARTITION BY loan_number, end_of_period ORDER BY {ALL_COLUMNS_DESC}) = 1"""

COMPACT_HISTORY = f"""
SELECT *, count(*) OVER (PARTITION BY loan_number, end_of_period) AS copies
FROM loan_history WHERE {HAS_KEY}
QUALIFY row_number() OVER (
    PARTITION BY loan_number, end_of_period ORDER BY {ALL_COLUMNS_DESC}) = 1"""

CURRENT_LOAN_BOOK = f"""
FROM (SELECT *, 'history' AS origin FROM loan_history
      UNION ALL SELECT *, 'snapshot' FROM loan_snapshot)
WHERE {HAS_KEY} AND loan_status IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY loan_number
    ORDER BY end_of_period DESC, origin = 'history', {ALL_COLUMNS_DESC}) = 1"""

_DEDUPLICATE_BY_KEY = f"""WHERE {HAS_KEY} QUALIFY row_number() OVER (
    PARTITION BY loan_number, end_of_period ORDER BY {ALL_COLUMNS_DESC}) = 1"""

CATALOG_HISTORY_JOB = f"""
WITH delivered AS (
    SELECT * EXCLUDE (file_name), split_part(file_name, '/', 1) AS target FROM {DELIVERED_STATEMENTS}),
loaded AS (SELECT * EXCLUDE (target) FROM delivered WHERE target = 'history'),
latest AS (SELECT * EXCLUDE (target) FROM delivered WHERE target = 'latest'),
inserted AS (
    FROM loaded UNION ALL
    FROM loan_history s WHERE NOT EXISTS (
        FROM loaded h WHERE h.loan_number IS NOT DISTINCT FROM s.loan_number
                        AND h.end_of_period IS NOT DISTINCT FROM s.end_of_period)),
corrected AS (
    FROM inserted ANTI JOIN loan_snapshot USING (loan_number, end_of_period)
    UNION ALL FROM loan_snapshot {_DEDUPLICATE_BY_KEY}),
updated AS (
    FROM corrected ANTI JOIN latest USING (loan_number, end_of_period)
    UNION ALL FROM latest {_DEDUPLICATE_BY_KEY})
SELECT stage, end_of_period, count(*) AS row_count, count(DISTINCT loan_number) AS loans,
       {nan_safe_sum("orig_prin_amount")} AS principal, {nan_safe_sum("due_to_ibrd")} AS exposure
FROM (SELECT *, 'load' AS stage FROM loaded
      UNION ALL SELECT *, 'insert' FROM inserted
      UNION ALL SELECT *, 'upsert' FROM corrected
      UNION ALL SELECT *, 'latest' FROM updated
      UNION ALL SELECT *, 'compact' FROM updated {_DEDUPLICATE_BY_KEY})
GROUP BY 1, 2"""

RELEASE_COMPLETE_PERIODS_JOB = """
WITH stored AS (
    SELECT DISTINCT end_of_period AS day, loan_number FROM loan_history
    WHERE loan_number <> '' AND day IS NOT NULL),
periods AS (
    SELECT end_of_period, count(*) AS row_count, count(DISTINCT nullif(loan_number, '')) AS loans
    FROM loan_snapshot GROUP BY 1),
based AS (
    SELECT *, (SELECT day FROM stored WHERE end_of_period IS NOT NULL
               ORDER BY abs(day - end_of_period), day LIMIT 1) AS baseline_period
    FROM periods),
counted AS (
    SELECT *, (SELECT count(*) FROM stored WHERE day = baseline_period) AS expected_loans,
           (SELECT count(*) FROM stored h WHERE day = baseline_period AND NOT EXISTS (
                FROM loan_snapshot s
                WHERE s.end_of_period = based.end_of_period AND s.loan_number = h.loan_number))
               AS missing_loans
    FROM based)
SELECT *, CASE WHEN end_of_period IS NULL THEN 'undated'
               WHEN end_of_period IN (SELECT end_of_period FROM loan_history) THEN 'known'
               WHEN missing_loans * 10 > expected_loans THEN 'incomplete'
               ELSE 'released' END AS verdict
FROM counted"""
