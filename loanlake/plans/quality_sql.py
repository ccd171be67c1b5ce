"""Reference SQL for the expected results of :mod:`loanlake.plans.quality`."""

from loanlake.plans.shared_sql import (
    ALL_COLUMNS_DESC,
    HAS_KEY,
    NUMERIC_COLUMNS,
    format_columns,
    nan_safe_sum,
)
from loanlake.schema import STATEMENT_SCHEMA

MISSING_VALUE_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS row_count,
               count(*) FILTER ({name} IS NULL) AS null_count,
               count(*) FILTER ({name}::varchar = '') AS empty_count,
               count(*) FILTER ({f"isnan({name})" if name in NUMERIC_COLUMNS else "false"}) AS nan_count
        FROM loan_history""" for name in STATEMENT_SCHEMA.names
)

CLEANING_RECONCILIATION = f"""
SELECT end_of_period,
       CASE WHEN loan_status IS NULL THEN 'no_status' WHEN loan_type IS NULL THEN 'no_type'
            WHEN country IS NULL THEN 'no_country'
            WHEN country IN ('Repaid', 'Disbursed') THEN 'shifted' ELSE 'kept' END AS outcome,
       count(*) AS row_count, {nan_safe_sum("orig_prin_amount")} AS principal
FROM loan_history GROUP BY 1, 2"""

STATEMENT_RULE_VIOLATIONS = """
WITH errors AS (
    UNPIVOT (
        SELECT loan_number, end_of_period,
               abs(orig_prin_amount - (cancelled_amount + undisbursed_amount + disbursed_amount))
                   AS principal,
               abs(due_to_ibrd - (disbursed_amount - repaid_to_ibrd)) AS due,
               abs(borrowers_obligation - (due_to_ibrd + exchange_adjustment)) AS obligation,
               abs(loans_held - (due_to_ibrd + due_3rd_party)) AS held,
               (board_approval_date - agreement_signing_date)::double AS signing_order,
               (first_repayment_date - last_repayment_date)::double AS repayment_order
        FROM loan_history)
    ON principal, due, obligation, held, signing_order, repayment_order
    INTO NAME rule_name VALUE off_by)
SELECT loan_number, rule_name, count(*) AS failed_rows,
       min(end_of_period) AS first_period, max(end_of_period) AS last_period
FROM errors WHERE off_by > 0.005 AND NOT isnan(off_by) GROUP BY 1, 2"""

CONFLICTING_STATEMENTS = f"""
SELECT loan_number, end_of_period, count(*) AS row_count, count(DISTINCT h) AS versions,
       concat_ws(',', {format_columns("if(count(DISTINCT [{0}]) > 1, '{0}', NULL)", STATEMENT_SCHEMA.names)})
           AS differing_columns
FROM loan_history h WHERE {HAS_KEY} GROUP BY 1, 2 HAVING versions > 1"""

MISSING_STATEMENT_MONTHS = f"""
WITH months AS (
    SELECT DISTINCT loan_number, last_day(end_of_period) AS reported
    FROM loan_history WHERE {HAS_KEY}),
pairs AS (
    SELECT *, lead(reported) OVER (PARTITION BY loan_number ORDER BY reported) AS resumed
    FROM months)
SELECT loan_number, last_day(reported + 1) AS gap_start,
       date_trunc('month', resumed)::date - 1 AS gap_end,
       (date_diff('month', reported, resumed) - 1)::int AS months_missing
FROM pairs WHERE months_missing > 0"""

COUNTRY_NAME_HISTORY = """
WITH uses AS (
    SELECT country_code, country, end_of_period, count(*) AS n FROM loan_history
    WHERE end_of_period IS NOT NULL AND country_code <> ''
      AND country NOT IN ('', 'Repaid', 'Disbursed')
    GROUP BY ALL),
current_names AS (
    SELECT country_code, first(country ORDER BY end_of_period DESC, n DESC, country) AS current_name
    FROM uses GROUP BY 1)
SELECT country_code, country, min(end_of_period) AS first_period,
       max(end_of_period) AS last_period, sum(n)::bigint AS row_count, current_name
FROM uses JOIN current_names USING (country_code) GROUP BY ALL"""

BUILD_COUNTRY_LOOKUP = """
WITH pairs AS (
    SELECT DISTINCT country_code, country,
           coalesce(country_code NOT IN ('', 'Repaid', 'Disbursed')
                    AND country NOT IN ('', 'Repaid', 'Disbursed'), false) AS usable
    FROM loan_history)
SELECT country_code, country,
       usable AND country = min(country) OVER (PARTITION BY country_code, usable) AS name_for_code,
       usable AND country_code = min(country_code) OVER (PARTITION BY country, usable)
           AS code_for_name
FROM pairs"""


def _unpivot_sql(table: str) -> str:
    return f"""(
        FROM (SELECT loan_number, end_of_period,
                     COLUMNS(* EXCLUDE (loan_number, end_of_period))::varchar
              FROM (SELECT * REPLACE (interest_rate::double AS interest_rate) FROM {table}
                    QUALIFY row_number() OVER (
                        PARTITION BY loan_number, end_of_period ORDER BY {ALL_COLUMNS_DESC}) = 1))
        UNPIVOT INCLUDE NULLS (
            cell FOR column_name IN (COLUMNS(* EXCLUDE (loan_number, end_of_period)))))"""


def _decimal_sum_sql(column: str) -> str:
    return f"coalesce(sum(try_cast(try_cast({column} AS double) AS decimal(28, 6))), 0)"


SNAPSHOT_RESTATEMENTS = f"""
SELECT end_of_period, column_name, count(*) AS statements,
       CASE WHEN column_name IN {tuple(NUMERIC_COLUMNS)}
            THEN ({_decimal_sum_sql("n.cell")} - {_decimal_sum_sql("o.cell")})::double END AS net_change
FROM {_unpivot_sql("loan_history")} o
JOIN {_unpivot_sql("loan_snapshot")} n USING (loan_number, end_of_period, column_name)
WHERE o.cell IS DISTINCT FROM n.cell GROUP BY 1, 2"""
