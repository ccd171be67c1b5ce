"""Reference SQL for the queries in :mod:`loanlake.plans.estimates` that have exact results."""

from loanlake.plans.shared_sql import CLOSING_STATEMENTS, decimal_amount

MONETARY_UNIT_AUDIT_SAMPLE = f"""
WITH loans AS (
    SELECT loan_number, ({decimal_amount("due_to_ibrd")} * 100)::bigint AS due_cents,
           sum(due_cents) OVER (ORDER BY loan_number) AS reached
    FROM {CLOSING_STATEMENTS} WHERE due_cents > 0),
points AS (SELECT (2 * i - 1) * (SELECT max(reached) FROM loans) AS point FROM range(1, 201) r(i))
SELECT loan_number, due_cents, reached::bigint AS cumulative_cents, count(*)::int AS hits
FROM loans JOIN points ON point > 400 * (reached - due_cents) AND point <= 400 * reached
GROUP BY ALL"""
