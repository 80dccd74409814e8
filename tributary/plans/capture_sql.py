"""DuckDB reference query for the snapshot diff. Envelopes are covered by round-trip tests."""

from tributary.plans.common_sql import differing_columns

SNAPSHOT_DIFF = f"""
SELECT n.emp_id, 'u' AS op, {differing_columns("o", "n")} AS changed_columns, n.* EXCLUDE (emp_id)
FROM emp_source o JOIN emp_source_next n ON o.emp_id = n.emp_id WHERE changed_columns <> ''
UNION ALL
SELECT emp_id, 'c', NULL, * EXCLUDE (emp_id)
FROM emp_source_next ANTI JOIN emp_source USING (emp_id)
UNION ALL
SELECT emp_id, 'd', NULL, * EXCLUDE (emp_id)
FROM emp_source ANTI JOIN emp_source_next USING (emp_id)
"""
