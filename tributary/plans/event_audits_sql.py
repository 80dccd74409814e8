"""DuckDB reference queries for the event audit jobs."""

from tributary.plans.common_sql import (
    NEWEST_FIRST,
    OLDEST_FIRST,
    differing_columns,
    qualify_first_row,
)

OP_SEQUENCE_AUDIT = f"""
WITH firsts AS (
    SELECT * FROM emp_bronze
    {qualify_first_row("emp_id, cdc_op, cdc_lsn", "cdc_ts_ms, bronze_id")} OR cdc_lsn IS NULL
),
chained AS (
    SELECT *, lag(cdc_op) OVER (PARTITION BY emp_id ORDER BY {OLDEST_FIRST}) AS previous_op
    FROM firsts
)
SELECT bronze_id, emp_id, cdc_ts_ms, cdc_op, previous_op,
    IF(previous_op = 'd',
        CASE cdc_op WHEN 'u' THEN 'update_after_delete' WHEN 'd' THEN 'double_delete' END,
        CASE cdc_op WHEN 'c' THEN 'insert_of_existing' END) AS issue
FROM chained WHERE previous_op IS NOT NULL AND issue IS NOT NULL
"""

LATE_EVENTS = """
SELECT bronze_id, emp_id, batch_no, cdc_op, cdc_ts_ms, max(cdc_ts_ms) OVER earlier AS seen_ts_ms,
    max(cdc_ts_ms) OVER earlier - cdc_ts_ms AS behind_ms
FROM emp_bronze
WINDOW earlier AS (
    PARTITION BY emp_id ORDER BY batch_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY behind_ms > 0
"""

STALE_OVERWRITES = f"""
WITH newest AS (SELECT * FROM emp_bronze {qualify_first_row("emp_id", NEWEST_FIRST)}),
applied AS (SELECT * FROM emp_bronze {qualify_first_row("emp_id", f"batch_no DESC, {NEWEST_FIRST}")})
SELECT emp_id, a.bronze_id AS applied_bronze_id, n.bronze_id AS newest_bronze_id,
    n.cdc_ts_ms - a.cdc_ts_ms AS behind_ms,
    CASE
        WHEN n.cdc_op = 'd' AND a.cdc_op <> 'd' THEN 'resurrected'
        WHEN a.cdc_op = 'd' AND n.cdc_op <> 'd' THEN 'wrongly_deleted'
        ELSE 'stale_values'
    END AS harm
FROM newest n JOIN applied a USING (emp_id)
WHERE harm <> 'stale_values' OR {differing_columns("a", "n")} <> ''
"""

ORDERING_DISAGREEMENTS = """
WITH logged AS (
    SELECT *, cdc_ts_ms = max(cdc_ts_ms) OVER w AS last_by_clock,
        updated_at IS NOT DISTINCT FROM max(updated_at) OVER w AS last_by_row
    FROM emp_bronze WHERE cdc_lsn IS NOT NULL WINDOW w AS (PARTITION BY emp_id)
)
SELECT emp_id, max(cdc_lsn) AS lsn_by_log, max(cdc_lsn) FILTER (last_by_clock) AS lsn_by_clock,
    max(cdc_lsn) FILTER (last_by_row) AS lsn_by_updated_at,
    count(DISTINCT cdc_lsn) FILTER (last_by_clock) AS clock_ties
FROM logged GROUP BY emp_id
HAVING lsn_by_log <> lsn_by_clock OR lsn_by_log <> lsn_by_updated_at OR clock_ties > 1
"""

LAYER_BATCH_METRICS = f"""
WITH batches AS (
    SELECT batch_no AS step, count(*) AS raw_events, count(DISTINCT emp_id) AS reduced_rows,
        (sum(count(DISTINCT emp_id)) OVER (ORDER BY batch_no))::BIGINT AS history_rows
    FROM emp_bronze GROUP BY batch_no
),
states AS (
    SELECT * FROM batches JOIN emp_bronze ON batch_no <= step
    {qualify_first_row("step, emp_id", NEWEST_FIRST)}
)
SELECT step AS batch_no, raw_events, reduced_rows, history_rows,
    count(*) FILTER (cdc_op <> 'd') AS live_employees,
    count(DISTINCT [dept_name]) FILTER (cdc_op <> 'd') AS departments
FROM states GROUP BY step, raw_events, reduced_rows, history_rows
"""

CHANGE_RATE_STREAM = """
SELECT make_timestamptz(epoch_us(date_trunc('hour', epoch_ms(cdc_ts_ms)))) AS window_start,
    count(*) AS events, count(*) FILTER (cdc_op = 'r') AS snapshot_reads,
    count(*) FILTER (cdc_op = 'c') AS inserts, count(*) FILTER (cdc_op = 'u') AS updates,
    count(*) FILTER (cdc_op = 'd') AS deletes,
    max(floor(epoch_us(ingested_at) * 0.001)::BIGINT - cdc_ts_ms) AS max_delay_ms
FROM emp_bronze GROUP BY ALL
"""
