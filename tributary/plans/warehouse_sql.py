"""Expected results of the warehouse jobs, expressed in DuckDB SQL."""

from tributary.plans.common_sql import ATTRIBUTES
from tributary.plans.gold_sql import GOLD_SUMMARY_STREAM

WAREHOUSE_BRONZE_APPEND = f"""
SELECT bronze_id, cdc_op, cdc_ts_ms, cdc_lsn, emp_id, {ATTRIBUTES} FROM emp_bronze
WHERE (
    length(cdc_op) > 1 OR length(first_name) > 50 OR length(last_name) > 50
    OR length(dept_name) > 50 OR length(city_location) > 50 OR length(designation) > 50
    OR length(status) > 20 OR length(email) > 100
) IS NOT TRUE
"""

WAREHOUSE_STAGING_MERGE = f"""
WITH accepted AS (
    SELECT * FROM (SELECT DISTINCT * FROM emp_staging WHERE emp_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY emp_id) = 1
)
SELECT emp_id, {ATTRIBUTES}, is_deleted, last_cdc_op FROM accepted
UNION ALL
SELECT emp_id, {ATTRIBUTES}, is_deleted, last_cdc_op
FROM emp_silver ANTI JOIN accepted USING (emp_id)
"""

WAREHOUSE_GOLD_RELOAD = f"""
SELECT dept_name, headcount::INTEGER AS headcount, avg_salary::DECIMAL(10, 2) AS avg_salary,
    min_salary, max_salary
FROM ({GOLD_SUMMARY_STREAM}) WHERE length(dept_name) <= 50 AND min_salary IS NOT NULL
"""

GOLD_KEY_CONFLICTS = """
WITH departments AS (
    SELECT dept_name, count(*) AS headcount, strip_accents(lower(rtrim(dept_name, ' '))) AS folded
    FROM emp_silver WHERE NOT is_deleted GROUP BY dept_name
)
SELECT dept_name, headcount,
    first(dept_name) OVER (PARTITION BY folded ORDER BY headcount DESC, dept_name) AS kept_name,
    dept_name = kept_name AS is_kept
FROM departments QUALIFY count(*) OVER (PARTITION BY folded) > 1
"""

WAREHOUSE_RULE_VIOLATIONS = """
WITH texts AS (
    SELECT emp_id,
        unnest(['first_name', 'last_name', 'dept_name', 'city_location', 'designation', 'status',
            'email', 'last_cdc_op']) AS column_name,
        unnest([first_name, last_name, dept_name, city_location, designation, status,
            email, last_cdc_op]) AS content,
        unnest([50, 50, 50, 50, 50, 20, 100, 1]) AS width
    FROM emp_staging
)
SELECT emp_id, 'too_long' AS rule_name, column_name, count(*) AS bad_rows,
    max(length(content))::INTEGER AS longest
FROM texts WHERE length(content) > width GROUP BY emp_id, column_name
UNION ALL
SELECT emp_id, IF(emp_id IS NULL, 'null_key', 'repeated_key'), 'emp_id', count(*), NULL
FROM emp_staging GROUP BY emp_id HAVING emp_id IS NULL OR count(*) > 1
"""
