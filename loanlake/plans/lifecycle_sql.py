"""Reference SQL for the expected results of :mod:`loanlake.plans.lifecycle`."""

from loanlake.plans.shared_sql import HAS_KEY, STATEMENTS, decimal_amount, month

LOAN_STATUS_VERSIONS = f"""
WITH statuses AS (
    SELECT *,
           row_number() OVER (PARTITION BY loan_number ORDER BY end_of_period)
         - row_number() OVER (PARTITION BY loan_number, loan_status ORDER BY end_of_period) AS run
    FROM {STATEMENTS} WHERE loan_status <> ''),
runs AS (
    SELECT loan_number, loan_status, min(end_of_period) AS valid_from, count(*) AS periods
    FROM statuses GROUP BY loan_number, loan_status, run)
SELECT loan_number, (row_number() OVER timeline)::int AS version_no, loan_status, valid_from,
       lead(valid_from) OVER timeline AS valid_to, periods
FROM runs WINDOW timeline AS (PARTITION BY loan_number ORDER BY valid_from)"""


def _delta_sql(column: str) -> str:
    return f"({decimal_amount(column)} - lag({decimal_amount(column)}) OVER timeline)::double"


MONTHLY_LOAN_FLOWS = f"""
SELECT loan_number, end_of_period, lag(end_of_period) OVER timeline AS previous_period,
       {_delta_sql("disbursed_amount")} AS disbursed, {_delta_sql("repaid_to_ibrd")} AS repaid,
       {_delta_sql("cancelled_amount")} AS cancelled
FROM {STATEMENTS} WHERE disbursed_amount + repaid_to_ibrd + cancelled_amount IS NOT NULL
WINDOW timeline AS (PARTITION BY loan_number ORDER BY end_of_period)
QUALIFY disbursed <> 0 OR repaid <> 0 OR cancelled <> 0"""

QUARTER_END_POSITIONS = f"""
WITH statements AS {STATEMENTS},
days AS (
    SELECT loan_number,
           unnest(generate_series(min(end_of_period), max(end_of_period), INTERVAL 1 DAY))::date
               AS quarter_end
    FROM statements GROUP BY 1),
quarters AS (FROM days WHERE quarter_end = last_day(quarter_end) AND month(quarter_end) % 3 = 0)
SELECT q.loan_number, quarter_end, end_of_period AS statement_period, loan_status, due_to_ibrd,
       (quarter_end - end_of_period)::int AS days_stale
FROM quarters q ASOF JOIN statements s
  ON q.loan_number = s.loan_number AND quarter_end >= end_of_period"""

STALLED_DISBURSEMENTS = f"""
WITH remaining AS (
    FROM {STATEMENTS}
    QUALIFY end_of_period >= min(effective_date) OVER (PARTITION BY loan_number)
        AND disbursed_amount + undisbursed_amount IS NOT NULL),
numbered AS (
    SELECT *, max(end_of_period) OVER (PARTITION BY loan_number) AS last_period,
           row_number() OVER (PARTITION BY loan_number ORDER BY end_of_period)
         - row_number() OVER (PARTITION BY loan_number, disbursed_amount, undisbursed_amount > 0
                              ORDER BY end_of_period) AS run
    FROM remaining)
SELECT loan_number, min(end_of_period) AS stall_start, max(end_of_period) AS stall_end,
       count(*) AS statements, arg_max(undisbursed_amount, end_of_period) AS undisbursed_amount,
       stall_end = max(last_period) AS ongoing
FROM numbered WHERE numbered.undisbursed_amount > 0
GROUP BY loan_number, disbursed_amount, run HAVING stall_end - stall_start >= 365"""


def _latest_positions_sql(table: str) -> str:
    return f"""(
        SELECT loan_number, max(loan_status) AS status,
               max(due_to_ibrd) FILTER (NOT isnan(due_to_ibrd)) AS due
        FROM {table}
        WHERE loan_number IS NOT NULL AND end_of_period = (SELECT max(end_of_period) FROM {table})
        GROUP BY 1)"""


SNAPSHOT_CHANGE_FEED = f"""
SELECT loan_number,
       CASE WHEN o.loan_number IS NULL THEN 'added' WHEN n.loan_number IS NULL THEN 'removed'
            WHEN o.status IS DISTINCT FROM n.status OR o.due IS DISTINCT FROM n.due THEN 'changed'
       END AS change_type,
       o.status AS old_status, n.status AS new_status, o.due AS old_due, n.due AS new_due
FROM {_latest_positions_sql("loan_history")} o
FULL JOIN {_latest_positions_sql("loan_snapshot")} n USING (loan_number)
WHERE change_type IS NOT NULL"""

_MONTHLY_STATUSES = f"""(
    SELECT loan_number, {month("end_of_period")} AS month_no, max(loan_status) AS status
    FROM loan_history WHERE {HAS_KEY} AND loan_status <> '' GROUP BY 1, 2)"""

STATUS_TRANSITION_MATRIX = f"""
SELECT a.status AS from_status, b.status AS to_status, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY a.status) AS share
FROM {_MONTHLY_STATUSES} a JOIN {_MONTHLY_STATUSES} b ON a.loan_number = b.loan_number AND a.month_no + 1 = b.month_no
GROUP BY 1, 2"""

STATUS_OUTLOOK = f"""
WITH RECURSIVE monthly AS MATERIALIZED {_MONTHLY_STATUSES},
observed AS MATERIALIZED ({STATUS_TRANSITION_MATRIX}),
moves AS MATERIALIZED (
    SELECT from_status, to_status, share FROM observed
    UNION ALL
    SELECT DISTINCT status, status, if(status IN (SELECT from_status FROM observed), 0, 1)
    FROM monthly),
outlook(months_ahead, loan_status, expected_loans) AS (
    SELECT 0, status, (count(*) FILTER (month_no = (SELECT max(month_no) FROM monthly)))::double
    FROM monthly GROUP BY status
    UNION ALL
    SELECT months_ahead + 1, to_status, sum(expected_loans * share)
    FROM outlook JOIN moves ON from_status = loan_status WHERE months_ahead < 24 GROUP BY 1, 2)
FROM outlook"""
