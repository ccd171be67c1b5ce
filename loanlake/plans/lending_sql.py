"""Reference SQL for the expected results of :mod:`loanlake.plans.lending`."""

from loanlake.plans.shared_sql import (
    LATEST_STATEMENTS,
    REGION,
    STATEMENTS,
    decimal_amount,
    nan_safe_sum,
)

REGION_SHARE_OF_NEW_LENDING = f"""
SELECT *, principal / nullif(sum(principal) OVER (PARTITION BY approval_year), 0) AS share
FROM (SELECT year(board_approval_date)::int AS approval_year, {REGION} AS region,
             count(*) AS loans, {nan_safe_sum("orig_prin_amount")} AS principal
      FROM {LATEST_STATEMENTS} WHERE board_approval_date IS NOT NULL GROUP BY 1, 2)"""

TOP_CANCELLING_REGION_PER_TYPE = f"""
FROM (SELECT loan_type, {REGION} AS region,
             sum({decimal_amount("s.cancelled_amount")})::double AS cancelled_amount,
             count(*) FILTER ({decimal_amount("s.cancelled_amount")} > 0) AS cancelled_loans
      FROM {LATEST_STATEMENTS} s WHERE s.region <> '' AND loan_type <> '' GROUP BY 1, 2)
QUALIFY row_number() OVER (PARTITION BY loan_type ORDER BY cancelled_amount DESC, region) = 1"""

VINTAGE_DISBURSEMENT_CURVES = f"""
SELECT year(board_approval_date)::int AS approval_year,
       date_diff('month', board_approval_date, end_of_period)::int AS age_months,
       count(*) AS statements, fsum(orig_prin_amount) AS principal,
       fsum(disbursed_amount) / principal AS disbursed_share
FROM {STATEMENTS}
WHERE orig_prin_amount > 0 AND disbursed_amount IS NOT NULL AND board_approval_date <= end_of_period
GROUP BY 1, 2"""

SIGNING_DELAY_PERCENTILES = f"""
SELECT {REGION} AS region, loan_type, count(*) AS loans,
       quantile_cont(delay, 0.5) AS median_days, quantile_cont(delay, 0.9) AS p90_days
FROM (SELECT *, agreement_signing_date - board_approval_date AS delay FROM {LATEST_STATEMENTS})
WHERE loan_type IS NOT NULL AND delay IS NOT NULL GROUP BY 1, 2"""

PROJECT_FINANCING_SUMMARY = f"""
WITH loans AS (
    SELECT *, count(*) OVER (PARTITION BY project_id, project_name) AS namesakes
    FROM {LATEST_STATEMENTS} WHERE project_id <> '')
SELECT project_id,
       first(project_name ORDER BY namesakes DESC, project_name) FILTER (project_name <> '')
           AS project_name,
       count(*) AS loans, count(DISTINCT nullif(country_code, '')) AS countries,
       min(board_approval_date) AS first_approval, {nan_safe_sum("orig_prin_amount")} AS principal,
       {nan_safe_sum("disbursed_amount")} AS disbursed, {nan_safe_sum("cancelled_amount")} AS cancelled
FROM loans GROUP BY 1"""
