"""Reference SQL for the fully deterministic results of :mod:`loanlake.plans.publishing`."""

from loanlake.plans.shared_sql import CLEANED_HISTORY, nan_safe_sum

PUBLISH_HISTORY_EXPORT = f"""
SELECT end_of_period, count(*) AS row_count, fsum(orig_prin_amount) AS principal,
       count(*) FILTER (isinf(days_to_sign_the_loan) OR isinf(time_taken_for_repayment))
           AS endless_rows,
       sum(length(concat(borrower, guarantor_country, project_name)))::bigint AS name_chars
FROM {CLEANED_HISTORY} GROUP BY 1"""

WAREHOUSE_ROUND_TRIP = f"FROM {CLEANED_HISTORY}"

BUCKET_BY_COUNTRY = f"""
SELECT country, count(*) AS row_count, count(DISTINCT loan_number) AS loans,
       {nan_safe_sum("orig_prin_amount")} AS principal
FROM loan_history GROUP BY 1"""
