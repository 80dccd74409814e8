"""DuckDB reference queries for the history jobs."""

from tributary.plans.common_sql import (
    ATTRIBUTES,
    BUSINESS_ATTRIBUTES,
    EVENTS,
    NEWEST_FIRST,
    OLDEST_FIRST,
    qualify_first_row,
    integer,
)

_ORDERED_WINDOW = f"WINDOW w AS (PARTITION BY emp_id ORDER BY {OLDEST_FIRST})"


def _value_runs_cte(columns: str) -> str:
    """Build CTEs that select the first event in each run of consecutive equal values.

    Each row also includes the next run's start time and delete flag.
    """
    return f"""
        flagged AS (SELECT *, cdc_op = 'd' AS is_deleted FROM emp_bronze),
        openers AS (
            SELECT * FROM (SELECT *, json_array({columns})::VARCHAR AS content FROM flagged)
            {_ORDERED_WINDOW} QUALIFY content IS DISTINCT FROM lag(content) OVER w
        ),
        runs AS (
            SELECT *, lead(cdc_ts_ms) OVER w AS next_ms, lead(is_deleted) OVER w AS next_deleted
            FROM openers {_ORDERED_WINDOW}
        )
    """


EMPLOYEE_VERSIONS = f"""
WITH {_value_runs_cte(f"{BUSINESS_ATTRIBUTES}, is_deleted")}
SELECT emp_id, row_number() OVER w AS version_no, {BUSINESS_ATTRIBUTES}, is_deleted,
    cdc_ts_ms AS valid_from_ms, next_ms AS valid_to_ms
FROM runs {_ORDERED_WINDOW}
"""

DEPT_ASSIGNMENTS_STREAM = f"""
WITH {_value_runs_cte("dept_name, is_deleted")}
SELECT emp_id, row_number() OVER w AS assignment_no, dept_name, cdc_ts_ms AS valid_from_ms,
    next_ms AS valid_to_ms,
    CASE WHEN next_deleted THEN 'delete' WHEN NOT next_deleted THEN 'transfer' END AS ended_by
FROM runs WHERE NOT is_deleted {_ORDERED_WINDOW}
"""

EMPLOYMENT_SPELLS = f"""
WITH placed AS (
    SELECT *, row_number() OVER w AS place, lead(cdc_ts_ms) OVER w AS next_ms,
        count(*) FILTER (cdc_op = 'd') OVER w AS deletes
    FROM emp_bronze {_ORDERED_WINDOW}
)
SELECT emp_id, row_number() OVER (PARTITION BY emp_id ORDER BY deletes) AS spell_no,
    first(cdc_ts_ms ORDER BY place) AS start_ms, first(cdc_op ORDER BY place) AS start_op,
    last(next_ms ORDER BY place) AS end_ms, count(*) AS events,
    last(dept_name ORDER BY place) AS last_dept_name
FROM placed WHERE cdc_op <> 'd' GROUP BY emp_id, deletes
"""

NET_CHANGES = f"""
WITH ends AS (
    SELECT *, first_value(cdc_op) OVER w <> 'c' AS existed, cdc_op <> 'd' AS remains,
        count(*) OVER w AS events, first_value(cdc_ts_ms) OVER w AS first_ts_ms
    FROM emp_bronze {_ORDERED_WINDOW} {qualify_first_row("emp_id", NEWEST_FIRST)}
)
SELECT emp_id, CASE WHEN existed AND remains THEN 'u' WHEN remains THEN 'c' ELSE 'd' END AS net_op,
    {ATTRIBUTES}, events, first_ts_ms, cdc_ts_ms AS last_ts_ms
FROM ends WHERE existed OR remains
"""

_CHANGED_COLUMNS = " UNION ALL ".join(f"""
    SELECT msg_partition, msg_offset, '{name}' AS column_name, emp_id, cdc_ts_ms,
        old_row.{name}::VARCHAR AS old_value, new_row.{name}::VARCHAR AS new_value
    FROM updates WHERE old_row.{name} IS DISTINCT FROM new_row.{name}
    """ for name in BUSINESS_ATTRIBUTES.split(", "))

COLUMN_CHANGE_LOG = f"""
WITH {EVENTS},
updates AS (
    SELECT * FROM sound_once WHERE cdc_op = 'u' AND old_json IS NOT NULL AND new_json IS NOT NULL
)
{_CHANGED_COLUMNS}
"""

TRANSACTION_SUMMARY = f"""
WITH {EVENTS},
changes AS (
    SELECT emp_id, cdc_op, cdc_lsn, concat(emp_id, '@', cdc_lsn) AS change_id,
        {integer("origin", "txId")} AS tx_id, {integer("origin", "ts_ms")} AS commit_ms
    FROM sound WHERE cdc_op <> 'r'
)
SELECT tx_id, count(DISTINCT change_id) FILTER (cdc_op = 'c') AS inserts,
    count(DISTINCT change_id) FILTER (cdc_op = 'u') AS updates,
    count(DISTINCT change_id) FILTER (cdc_op = 'd') AS deletes,
    count(DISTINCT emp_id) AS employees, min(cdc_lsn) AS first_lsn, max(cdc_lsn) AS last_lsn,
    max(commit_ms) AS commit_ts_ms
FROM changes WHERE tx_id IS NOT NULL GROUP BY tx_id
"""

KEY_CHANGE_LINEAGE = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT a.emp_id AS here, b.emp_id AS there
    FROM (SELECT * FROM emp_bronze WHERE cdc_op IN ('c', 'd')) a
    JOIN (SELECT * FROM emp_bronze WHERE cdc_op IN ('c', 'd')) b
        ON a.cdc_lsn = b.cdc_lsn AND a.cdc_op <> b.cdc_op AND a.emp_id <> b.emp_id
),
reach(emp_id, other) AS (
    SELECT here, here FROM links UNION SELECT emp_id, there FROM reach JOIN links ON other = here
),
members AS (
    SELECT emp_id, min(other) AS lineage_id, count(*) AS lineage_size FROM reach GROUP BY emp_id
),
heads AS (
    SELECT lineage_id, emp_id AS current_emp_id FROM members JOIN emp_bronze USING (emp_id)
    WHERE cdc_op <> 'd' {qualify_first_row("lineage_id", NEWEST_FIRST)}
)
SELECT emp_id, lineage_id, lineage_size, current_emp_id FROM members JOIN heads USING (lineage_id)
"""
