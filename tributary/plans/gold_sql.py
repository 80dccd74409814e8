"""DuckDB reference queries for the gold jobs."""

from tributary.plans.common_sql import (
    CANDIDATES,
    EVENTS,
    SUMMARY_AGGREGATES,
    NEWEST_FIRST,
    NEWEST_HISTORY_FIRST,
    OLDEST_FIRST,
    qualify_first_row,
    utc_day,
)
from tributary.plans.silver_sql import CURRENT_STATE_STREAM, PAY_ITEM_CURRENT_STATE

GOLD_SUMMARY_STREAM = f"""
WITH states AS (SELECT * FROM emp_history {qualify_first_row("emp_id", NEWEST_HISTORY_FIRST)})
SELECT dept_name, {SUMMARY_AGGREGATES} FROM states WHERE NOT is_deleted GROUP BY dept_name
"""

GOLD_RESCAN_STREAM = GOLD_SUMMARY_STREAM

GOLD_PUBLISH_RESTART = f"""
WITH versions AS (SELECT DISTINCT batch_no AS version_no FROM emp_history),
states AS (
    SELECT * FROM versions JOIN emp_history ON batch_no <= version_no
    {qualify_first_row("version_no, emp_id", NEWEST_HISTORY_FIRST)}
)
SELECT version_no AS batch_no, dept_name, {SUMMARY_AGGREGATES}
FROM states WHERE NOT is_deleted GROUP BY version_no, dept_name
"""


def _recomputed_summary_sql(comparison_op: str) -> str:
    return f"""
        SELECT step, dept_name, {SUMMARY_AGGREGATES}
        FROM (
            SELECT * FROM steps JOIN candidates ON batch_no IS NULL OR batch_no {comparison_op} step
            {qualify_first_row("step, emp_id", NEWEST_FIRST)}
        )
        WHERE NOT is_deleted GROUP BY step, dept_name
    """


GOLD_INCREMENTAL_REFRESH = f"""
WITH {CANDIDATES},
steps AS (SELECT DISTINCT batch_no AS step FROM emp_bronze),
o AS ({_recomputed_summary_sql("<")}),
n AS ({_recomputed_summary_sql("<=")})
SELECT coalesce(n.step, o.step) AS batch_no, coalesce(n.dept_name, o.dept_name) AS dept_name,
    coalesce(n.headcount, 0) AS headcount, n.avg_salary, n.min_salary, n.max_salary
FROM o FULL JOIN n ON o.step = n.step AND o.dept_name IS NOT DISTINCT FROM n.dept_name
WHERE o.headcount IS DISTINCT FROM n.headcount OR o.avg_salary IS DISTINCT FROM n.avg_salary
    OR o.min_salary IS DISTINCT FROM n.min_salary OR o.max_salary IS DISTINCT FROM n.max_salary
"""

GOLD_ROLLUP = f"""
SELECT
    (3 - grouping(dept_name) - grouping(city_location) - grouping(designation))::INTEGER AS depth,
    dept_name, city_location, designation, {SUMMARY_AGGREGATES}
FROM emp_silver WHERE NOT is_deleted
GROUP BY ROLLUP (dept_name, city_location, designation) HAVING count(*) > 0
"""

GOLD_DAILY_HISTORY = f"""
WITH {CANDIDATES},
calendar AS (
    SELECT DISTINCT CAST(make_timestamp(epoch_us(ingested_at)) AS DATE) AS report_day
    FROM emp_bronze
),
daily AS (
    SELECT * FROM calendar
    JOIN candidates ON cdc_ts_ms IS NULL OR cdc_ts_ms < epoch_ms(report_day + 1)
    {qualify_first_row("report_day, emp_id", NEWEST_FIRST)}
)
SELECT report_day, dept_name, {SUMMARY_AGGREGATES}
FROM daily WHERE NOT is_deleted GROUP BY report_day, dept_name
"""

PAYROLL_DELTA_STREAM = f"""
WITH {EVENTS},
counted AS (
    SELECT DISTINCT emp_id, cdc_op, cdc_lsn, old_row.dept_name AS old_dept,
        old_row.salary AS old_pay, new_row.dept_name AS new_dept, new_row.salary AS new_pay
    FROM sound
    WHERE (cdc_op = 'c' AND new_json IS NOT NULL) OR (cdc_op = 'd' AND old_json IS NOT NULL)
        OR (cdc_op = 'u' AND new_json IS NOT NULL AND old_json IS NOT NULL)
),
moves AS (
    SELECT new_dept AS dept_name, 1 AS heads, new_pay AS pay FROM counted WHERE cdc_op <> 'd'
    UNION ALL SELECT old_dept, -1, -old_pay FROM counted WHERE cdc_op <> 'c'
)
SELECT dept_name, sum(heads)::BIGINT AS headcount_delta,
    coalesce(sum(pay), 0)::DECIMAL(21, 2) AS payroll_delta
FROM moves GROUP BY dept_name
"""

DEPT_PAY_ITEMS_STREAM = f"""
SELECT staff.emp_id IS NULL AS is_orphan, dept_name, item_code, count(*) AS items,
    coalesce(sum(amount), 0)::DECIMAL(28, 4) AS total_amount,
    coalesce(sum(amount) FILTER (taxable), 0)::DECIMAL(28, 4) AS taxable_amount
FROM ({PAY_ITEM_CURRENT_STATE}) pay
LEFT JOIN ({CURRENT_STATE_STREAM}) staff ON staff.emp_id = pay.emp_id AND NOT staff.is_deleted
WHERE NOT pay.is_deleted GROUP BY ALL
"""

DEPT_HEADCOUNT_FLOW = f"""
WITH {EVENTS},
moves AS (
    SELECT 'transfer' AS flow, old_row.dept_name AS from_dept, new_row.dept_name AS to_dept,
        emp_id, cdc_lsn
    FROM sound
    WHERE cdc_op = 'u' AND old_json IS NOT NULL AND new_json IS NOT NULL
        AND old_row.dept_name IS DISTINCT FROM new_row.dept_name
    UNION SELECT 'join', NULL, new_row.dept_name, emp_id, cdc_lsn FROM sound WHERE cdc_op = 'c'
    UNION SELECT 'leave', old_row.dept_name, NULL, emp_id, cdc_lsn FROM sound WHERE cdc_op = 'd'
)
SELECT flow, from_dept, to_dept, count(*) AS moves, count(DISTINCT emp_id) AS employees
FROM moves GROUP BY ALL
"""

SALARY_CHANGE_SUMMARY = f"""
WITH steps AS (
    SELECT *, lag(cdc_op) OVER w AS previous_op,
        (salary::DECIMAL(11, 2) - lag(salary) OVER w)::DECIMAL(11, 2) AS delta
    FROM emp_bronze WINDOW w AS (PARTITION BY emp_id ORDER BY {OLDEST_FIRST})
)
SELECT date_trunc('week', {utc_day("cdc_ts_ms")})::DATE AS week_start, dept_name,
    count(*) FILTER (delta > 0) AS raises, count(*) FILTER (delta < 0) AS cuts,
    count(DISTINCT emp_id) AS employees, sum(delta)::DECIMAL(21, 2) AS net_delta,
    min(delta) AS min_delta, max(delta) AS max_delta
FROM steps WHERE cdc_op = 'u' AND previous_op <> 'd' AND delta <> 0 GROUP BY ALL
"""
