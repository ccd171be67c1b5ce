"""Reference SQL for the expected results of :mod:`loanlake.plans.reports`."""

from loanlake.plans.history_sql import UPSERT_RESTATED_STATEMENTS
from loanlake.plans.shared_sql import CLEANED_HISTORY, cleaned

CLEAN_STATEMENTS = f"FROM {CLEANED_HISTORY}"

LOAN_DURATIONS = """
SELECT *, (agreement_signing_date - board_approval_date)::int AS days_to_sign_the_loan,
       if(loan_status = 'Fully Repaid', last_repayment_date - first_repayment_date, NULL)::int
           AS time_taken_for_repayment
FROM loan_history"""

TOP_COUNTRIES_BY_PRINCIPAL = f"""
SELECT country, fsum(orig_prin_amount) AS total_amount FROM {CLEANED_HISTORY}
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 3"""

COUNTRIES_WITH_CANCELLATIONS = f"""
WITH kept AS {CLEANED_HISTORY}
SELECT country, count(*) AS total_requests FROM kept
WHERE country IN (SELECT country FROM kept WHERE loan_status IN ('Fully Cancelled', 'Cancelled'))
GROUP BY 1 ORDER BY 2 DESC, 1"""

AVERAGE_REPAYMENT_BY_COUNTRY = f"""
SELECT country, round(avg(time_taken_for_repayment)) AS average_repayment_days,
       round(avg(time_taken_for_repayment) FILTER (isfinite(time_taken_for_repayment)))
           AS finite_average_days
FROM {CLEANED_HISTORY} GROUP BY 1 ORDER BY 2, 1"""

LOAN_TYPE_COUNTS = f"""
SELECT loan_type, count(*) AS occurrences FROM {CLEANED_HISTORY} GROUP BY 1 ORDER BY 2 DESC, 1"""

COUNTRY_PROJECT_COUNTS = f"""
SELECT project_name, country, count(*) AS occurrences FROM {CLEANED_HISTORY}
WHERE country = 'India' GROUP BY 1, 2 ORDER BY 3 DESC, 1"""

_REGION_SHARE = """
SELECT region, fsum(orig_prin_amount) AS principal,
       round(100 * principal / nullif(sum(principal) OVER (), 0)) AS percentage_of_loan
FROM {} GROUP BY 1 ORDER BY 3 DESC, 1"""

REGION_PRINCIPAL_SHARE = _REGION_SHARE.format(CLEANED_HISTORY)

_LATEST_YEAR = (
    "(FROM loan_history QUALIFY year(end_of_period) = max(year(end_of_period)) OVER ())"
)

LATEST_YEAR_REGION_SHARE = _REGION_SHARE.format(f"""(
    SELECT max(region) AS region, max(orig_prin_amount) AS orig_prin_amount
    FROM {cleaned(_LATEST_YEAR)} WHERE loan_number IS NOT NULL
    GROUP BY loan_number, end_of_period
    QUALIFY end_of_period = max(end_of_period) OVER (PARTITION BY loan_number))""")

REGION_YEAR_PRINCIPAL = f"""
SELECT region, year(end_of_period)::int AS period_year, fsum(orig_prin_amount) AS principal
FROM {CLEANED_HISTORY} GROUP BY 1, 2"""

CANCELLED_BY_REGION_TYPE = f"""
SELECT region, loan_type, fsum(cancelled_amount) AS cancelled_amount
FROM {CLEANED_HISTORY} GROUP BY 1, 2"""

PORTFOLIO_REPORT_JOB = f"""
SELECT 'top_countries_by_principal' AS report, country AS label, '' AS sub_label,
       total_amount AS figure
FROM ({TOP_COUNTRIES_BY_PRINCIPAL})
UNION ALL SELECT 'countries_with_cancellations', country, '', total_requests
FROM ({COUNTRIES_WITH_CANCELLATIONS})
UNION ALL SELECT 'average_repayment_by_country', country, '', average_repayment_days
FROM ({AVERAGE_REPAYMENT_BY_COUNTRY})
UNION ALL SELECT 'loan_type_counts', loan_type, '', occurrences FROM ({LOAN_TYPE_COUNTS})
UNION ALL SELECT 'country_project_counts', project_name, country, occurrences
FROM ({COUNTRY_PROJECT_COUNTS})
UNION ALL SELECT 'region_principal_share', region, '', percentage_of_loan
FROM ({REGION_PRINCIPAL_SHARE})
UNION ALL SELECT 'region_year_principal', region, period_year::varchar, principal
FROM ({REGION_YEAR_PRINCIPAL})
UNION ALL SELECT 'cancelled_by_region_type', region, loan_type, cancelled_amount
FROM ({CANCELLED_BY_REGION_TYPE})
UNION ALL SELECT 'loan_durations', '', '', count(*) FROM loan_history"""

REFRESH_REPORTS_JOB = f"""
WITH corrected AS MATERIALIZED ({UPSERT_RESTATED_STATEMENTS})
SELECT report, label, sub_label, max(figure) FILTER (side = 'old') AS old_figure,
       max(figure) FILTER (side = 'new') AS new_figure
FROM (SELECT *, 'old' AS side FROM ({PORTFOLIO_REPORT_JOB})
      UNION ALL
      SELECT *, 'new' FROM ({PORTFOLIO_REPORT_JOB.replace("loan_history", "corrected")}))
WHERE report <> 'loan_durations' GROUP BY ALL"""

RAW_REPORT_JOB = f"""
(SELECT 'top_countries' AS report, country,
        fsum(orig_prin_amount) FILTER (NOT isnan(orig_prin_amount)) AS figure
 FROM loan_history GROUP BY country ORDER BY figure DESC NULLS LAST, country NULLS LAST LIMIT 3)
UNION ALL
SELECT 'fully_cancelled', country, count(*) FROM loan_history
WHERE country IN (SELECT country FROM loan_history WHERE loan_status = 'Fully Cancelled')
GROUP BY country
UNION ALL
SELECT 'average_repayment', country, round(avg(time_taken_for_repayment))
FROM ({LOAN_DURATIONS}) GROUP BY country"""
