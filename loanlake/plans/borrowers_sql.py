"""Reference SQL for the expected results of :mod:`loanlake.plans.borrowers`."""

from loanlake.plans.shared_sql import (
    CURRENT_TRANSLATIONS,
    HAS_KEY,
    others,
    standard_name,
    upper,
)

BORROWER_TRANSLATION_WORKLIST = f"""
SELECT borrower, count(DISTINCT loan_number) AS loans, bool_or(english IS NOT NULL) AS translated
FROM loan_history LEFT JOIN {CURRENT_TRANSLATIONS} ON original = borrower WHERE borrower <> '' GROUP BY 1"""

STANDARDIZE_BORROWERS = f"""
WITH names AS (
    SELECT borrower, coalesce(english, {others("borrower")}) AS english_name,
           {standard_name("english_name")} AS standard_name
    FROM (SELECT DISTINCT borrower FROM loan_history)
    LEFT JOIN {CURRENT_TRANSLATIONS} ON original = {others("borrower")})
SELECT *, count(*) OVER (PARTITION BY standard_name) AS spellings FROM names"""

FREQUENT_BORROWERS = """
SELECT borrower, count(*) AS approx_rows FROM loan_history WHERE borrower <> '' GROUP BY 1
QUALIFY 200 * count(*) >= sum(count(*)) OVER ()"""

BORROWER_ALIAS_GROUPS = f"""
WITH RECURSIVE carried AS MATERIALIZED (
    SELECT DISTINCT country_code, loan_number, borrower FROM loan_history
    WHERE {HAS_KEY} AND country_code <> '' AND borrower <> ''),
links AS MATERIALIZED (
    SELECT DISTINCT country_code, a.borrower, b.borrower AS other
    FROM carried a JOIN carried b USING (country_code, loan_number)),
reach AS (
    FROM links
    UNION
    SELECT r.country_code, r.borrower, l.other
    FROM reach r JOIN links l ON l.country_code = r.country_code AND l.borrower = r.other)
SELECT country_code, borrower, min(other) AS group_borrower, count(*) AS group_size
FROM reach GROUP BY 1, 2"""

# DuckDB's levenshtein counts bytes, so check for a single edit at each character position instead.
SIMILAR_BORROWER_NAMES = f"""
WITH names AS (
    SELECT DISTINCT country_code, borrower, {upper("borrower")} AS form FROM loan_history
    WHERE end_of_period IS NOT NULL AND country_code <> '' AND borrower <> '')
SELECT country_code, a.borrower AS borrower_a, b.borrower AS borrower_b,
       (a.form <> b.form)::int AS edits
FROM names a JOIN names b USING (country_code)
WHERE a.borrower < b.borrower AND abs(length(a.form) - length(b.form)) <= 1
  AND list_bool_or([
      left(a.form, i) = left(b.form, i)
      AND substr(a.form, i + 1 + (length(a.form) >= length(b.form))::int)
        = substr(b.form, i + 1 + (length(b.form) >= length(a.form))::int)
      FOR i IN range(length(a.form) + 1)])"""

SUGGESTED_TRANSLATIONS = f"""
SELECT country_code, borrower, min(english) OVER aliases AS suggested_name,
       count(DISTINCT english) OVER aliases = 1 AS unanimous
FROM ({BORROWER_ALIAS_GROUPS}) LEFT JOIN {CURRENT_TRANSLATIONS} ON original = borrower
WINDOW aliases AS (PARTITION BY country_code, group_borrower)
QUALIFY english IS NULL AND suggested_name IS NOT NULL"""
