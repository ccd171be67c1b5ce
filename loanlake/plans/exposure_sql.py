"""Reference SQL for the expected results of :mod:`loanlake.plans.exposure`."""

from loanlake.plans.shared_sql import (
    CLOSING_STATEMENTS,
    STATEMENTS,
    VALID_COUNTRIES,
    decimal_amount,
    month,
    upper,
    nan_safe_sum,
)

_EXPOSURES = f"""(
    SELECT country_code, end_of_period, count(*) AS loans, sum({decimal_amount("due_to_ibrd")}) AS owed
    FROM {STATEMENTS} WHERE country_code <> '' GROUP BY 1, 2)"""

COUNTRY_EXPOSURE_TREND = f"""
SELECT country_code, end_of_period, loans, owed::double AS exposure,
       (owed - lag(owed) OVER timeline)::double AS exposure_change,
       avg(owed) OVER (timeline ROWS 11 PRECEDING) AS moving_average,
       (rank() OVER (PARTITION BY end_of_period ORDER BY owed DESC))::int AS exposure_rank
FROM {_EXPOSURES} WINDOW timeline AS (PARTITION BY country_code ORDER BY end_of_period)"""

STEEPEST_EXPOSURE_DROPS = f"""
WITH exposures AS {_EXPOSURES}
SELECT country_code, a.end_of_period AS from_period, b.end_of_period AS to_period,
       a.owed::double AS from_exposure, (a.owed - b.owed)::double AS drop_amount
FROM exposures a JOIN exposures b USING (country_code)
WHERE to_period - from_period BETWEEN 1 AND 366 AND a.owed > b.owed
QUALIFY row_number() OVER (
    PARTITION BY country_code ORDER BY drop_amount DESC, from_period, to_period) = 1
ORDER BY drop_amount DESC, country_code LIMIT 3"""

EXPOSURE_CONCENTRATION = f"""
WITH shares AS (
    SELECT end_of_period, fsum(due_to_ibrd) AS owed,
           owed / sum(owed) OVER (PARTITION BY end_of_period) AS share
    FROM {STATEMENTS} WHERE due_to_ibrd > 0 AND country_code <> ''
    GROUP BY end_of_period, country_code)
SELECT end_of_period, count(*) AS countries, fsum(owed) AS exposure,
       sum(share * share) AS concentration, list_sum(max(share, 5)) AS top_five_share
FROM shares GROUP BY 1"""

PORTFOLIO_ROLLUP = f"""
WITH labelled AS (
    SELECT * REPLACE ({upper("coalesce(nullif(region, ''), 'Others')")} AS region,
                      coalesce(nullif(country_code, ''), 'Others') AS country_code,
                      coalesce(nullif(loan_type, ''), 'Others') AS loan_type),
           if(interest_rate IS NOT NULL AND due_to_ibrd > 0, due_to_ibrd, NULL) AS weight
    FROM {STATEMENTS})
SELECT end_of_period,
       (3 - grouping(region) - grouping(country_code) - grouping(loan_type))::int AS detail,
       region, country_code, loan_type, count(*) AS loans,
       {nan_safe_sum("orig_prin_amount")} AS principal, {nan_safe_sum("due_to_ibrd")} AS exposure,
       sum(interest_rate * weight) / sum(weight) AS weighted_rate
FROM labelled GROUP BY end_of_period, ROLLUP (region, country_code, loan_type)"""

OVERDUE_LOAN_AGEING = f"""
SELECT end_of_period, country_code,
       CASE WHEN late > 365 THEN '366+' WHEN late > 90 THEN '91-365' ELSE '1-90' END AS age_band,
       count(*) AS loans, fsum(due_to_ibrd) AS overdue_amount, max(late)::int AS max_days
FROM (SELECT *, end_of_period - last_repayment_date AS late FROM {STATEMENTS})
WHERE due_to_ibrd > 0 AND late > 0 GROUP BY 1, 2, 3"""

PROJECTED_REPAYMENTS = f"""
WITH loans AS (FROM {CLOSING_STATEMENTS} WHERE due_to_ibrd > 0),
instalments AS (
    SELECT loan_number, (first_repayment_date + to_months(6 * n::int))::date AS due_on
    FROM loans, range(2 * (year(last_repayment_date) - year(first_repayment_date) + 1)) AS r(n)
    WHERE due_on > end_of_period AND due_on <= last_repayment_date),
spread AS (
    SELECT *, due_to_ibrd / count(*) OVER (PARTITION BY loan_number) AS instalment
    FROM loans LEFT JOIN instalments USING (loan_number))
SELECT country_code, year(due_on)::int AS due_year, count(DISTINCT loan_number) AS loans,
       fsum(instalment) AS amount
FROM spread GROUP BY 1, 2"""

TOP_BORROWERS_PER_COUNTRY = f"""
WITH borrowers AS (
    SELECT country_code, trim({upper("borrower")}, ' ') AS name, count(*) AS loans,
           sum({decimal_amount("due_to_ibrd")}) AS owed
    FROM {CLOSING_STATEMENTS}
    WHERE {decimal_amount("due_to_ibrd")} > 0 AND country_code <> '' AND borrower <> '' GROUP BY 1, 2)
SELECT country_code,
       (row_number() OVER (PARTITION BY country_code ORDER BY owed DESC, name))::int AS place,
       name AS borrower, loans, owed::double AS exposure,
       owed::double / (sum(owed) OVER (PARTITION BY country_code))::double AS country_share
FROM borrowers QUALIFY place <= 5"""

GUARANTOR_EXPOSURE = f"""
WITH loans AS (
    SELECT *, coalesce(nullif(guarantor_countrycode, ''),
                       (SELECT min(code) FROM {VALID_COUNTRIES} WHERE name = guarantor_country),
                       'Others') AS guarantor_code
    FROM {CLOSING_STATEMENTS} WHERE due_to_ibrd > 0)
SELECT guarantor_code, count(*) AS loans,
       fsum(if(country_code = guarantor_code, due_to_ibrd, 0)) AS home_exposure,
       fsum(if(country_code = guarantor_code, 0, due_to_ibrd)) AS foreign_exposure
FROM loans GROUP BY 1"""

GUARANTEE_NETWORK_RANK = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT country_code AS source, guarantor_countrycode AS target,
           sum(due_to_ibrd) / sum(sum(due_to_ibrd)) OVER (PARTITION BY country_code) AS share
    FROM {CLOSING_STATEMENTS}
    WHERE due_to_ibrd > 0 AND source <> '' AND target <> '' AND source <> target GROUP BY 1, 2),
nodes AS MATERIALIZED (
    SELECT node, count(*) OVER () AS n
    FROM (SELECT source AS node FROM links UNION SELECT target FROM links)),
matrix AS MATERIALIZED (
    SELECT a.node AS source, b.node AS target, a.n,
           if(a.node IN (SELECT source FROM links), coalesce(share, 0), 1 / a.n) AS share
    FROM nodes a JOIN nodes b USING (n) LEFT JOIN links ON source = a.node AND target = b.node),
scores(iteration, node, score) AS (
    SELECT 0, node, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, target, 0.15 / n + sum(0.85 * score * share)
    FROM scores JOIN matrix ON source = node WHERE iteration < 30 GROUP BY iteration, target, n)
SELECT node AS country_code, score FROM scores WHERE iteration = 30"""

EXPOSURE_FORECAST = f"""
WITH points AS (
    SELECT country_code, end_of_period, {month("end_of_period")} AS x,
           {nan_safe_sum("due_to_ibrd")} AS y
    FROM {STATEMENTS} WHERE country_code <> '' GROUP BY 1, 2),
trends AS (
    SELECT country_code, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
           max(end_of_period) AS latest, count(*)::int AS periods_used
    FROM points GROUP BY 1 HAVING count(DISTINCT x) >= 6)
SELECT country_code, last_day(latest + to_months(ahead::int)) AS forecast_period,
       greatest(intercept + slope * ({month("latest")} + ahead), 0) AS forecast_exposure,
       periods_used
FROM (SELECT *, unnest(range(1, 13)) AS ahead FROM trends)"""

REPAYMENT_ARREARS = f"""
WITH instalments AS (
    SELECT *, (first_repayment_date + to_months(6 * n::int))::date AS due_on
    FROM {CLOSING_STATEMENTS},
         range(2 * (year(last_repayment_date) - year(first_repayment_date) + 1)) AS r(n)
    WHERE due_to_ibrd > 0 AND disbursed_amount > 0 AND repaid_to_ibrd IS NOT NULL
      AND due_on <= last_repayment_date),
loans AS (
    SELECT country_code, due_to_ibrd, disbursed_amount / count(*) AS instalment,
           instalment * count(*) FILTER (due_on <= end_of_period) - repaid_to_ibrd AS shortfall,
           shortfall > instalment / 2 AS behind
    FROM instalments
    GROUP BY loan_number, country_code, due_to_ibrd, disbursed_amount, repaid_to_ibrd
    HAVING bool_or(due_on <= end_of_period))
SELECT country_code, count(*) AS repaying_loans, count(*) FILTER (behind) AS loans_behind,
       fsum(if(behind, shortfall, 0)) AS arrears,
       fsum(if(behind, due_to_ibrd, 0)) AS exposure_behind
FROM loans GROUP BY 1"""

DEBT_ROLL_FORWARD = f"""
WITH debts AS (
    SELECT loan_number, last_day(end_of_period) AS month_end,
           arg_max({decimal_amount("due_to_ibrd")}, end_of_period) AS debt
    FROM {STATEMENTS} GROUP BY 1, 2),
brought AS (SELECT loan_number, last_day(month_end + 1) AS month_end, debt AS earlier FROM debts)
SELECT month_end, sum(coalesce(earlier, 0))::double AS opening,
       sum(if(earlier IS NULL, debt, 0))::double AS entered,
       sum(if(debt > earlier, debt - earlier, 0))::double AS increased,
       sum(if(debt < earlier, earlier - debt, 0))::double AS decreased,
       sum(if(debt IS NULL, earlier, 0))::double AS departed,
       sum(coalesce(debt, 0))::double AS closing
FROM debts FULL JOIN brought USING (loan_number, month_end)
WHERE month_end <= (SELECT max(month_end) FROM debts) GROUP BY 1"""
