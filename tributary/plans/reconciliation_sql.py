"""DuckDB reference queries for the reconciliation jobs."""

from tributary.plans.common_sql import CANDIDATES, EVENTS, differing_columns

RECONCILE_COUNTS = f"""
WITH {EVENTS},
counts AS (
    SELECT count(*) AS topic_records, count(*) FILTER (verdict = 'tombstone') AS tombstones,
        count(*) FILTER (verdict NOT IN ('tombstone', 'sound')) AS quarantined,
        count(*) FILTER (verdict = 'sound') AS bronze_rows,
        (SELECT count(*) FROM replica) AS silver_rows,
        (SELECT count(*) FROM replica WHERE cdc_op = 'd') AS deleted_rows,
        (SELECT count(*) FROM replica WHERE cdc_op <> 'd') AS live_rows,
        (SELECT count(*) FROM emp_source) AS source_rows
    FROM records
)
SELECT *, live_rows - source_rows AS difference FROM counts
"""

RECONCILE_ROWS = f"""
WITH {EVENTS}
SELECT emp_id, 'differs' AS issue, {differing_columns("r", "s")} AS differing_columns
FROM replica r JOIN emp_source s USING (emp_id) WHERE cdc_op <> 'd' AND differing_columns <> ''
UNION ALL SELECT emp_id, 'missing', NULL FROM emp_source ANTI JOIN replica USING (emp_id)
UNION ALL
SELECT emp_id, 'wrongly_deleted', NULL FROM replica JOIN emp_source USING (emp_id)
WHERE cdc_op = 'd'
UNION ALL
SELECT emp_id, 'extra', NULL FROM replica ANTI JOIN emp_source USING (emp_id) WHERE cdc_op <> 'd'
"""

RECONCILE_DEPARTMENTS = f"""
WITH {EVENTS},
s AS (SELECT dept_name, count(*) AS heads, sum(salary) AS pay FROM emp_source GROUP BY ALL),
r AS (
    SELECT dept_name, count(*) AS heads, sum(salary) AS pay
    FROM replica WHERE cdc_op <> 'd' GROUP BY ALL
)
SELECT coalesce(s.dept_name, r.dept_name) AS dept_name,
    coalesce(s.heads, 0) AS source_headcount, coalesce(r.heads, 0) AS replica_headcount,
    coalesce(s.pay, 0)::DECIMAL(20, 2) AS source_payroll,
    coalesce(r.pay, 0)::DECIMAL(20, 2) AS replica_payroll,
    source_headcount = replica_headcount AND source_payroll = replica_payroll AS is_match
FROM s FULL JOIN r ON s.dept_name IS NOT DISTINCT FROM r.dept_name
"""

RESNAPSHOT_MISSED_DELETES = f"""
WITH {EVENTS}, {CANDIDATES}
SELECT emp_id, dept_name, salary, cdc_ts_ms FROM states
WHERE NOT is_deleted AND emp_id NOT IN (SELECT emp_id FROM sound)
    AND EXISTS (SELECT 1 FROM sound WHERE cdc_op = 'r')
"""
