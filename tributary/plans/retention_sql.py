"""DuckDB reference queries for the retention and compaction jobs."""

from tributary.plans.common_sql import ATTRIBUTES, utc_day

BRONZE_REPLAY_DEDUP = f"""
SELECT bronze_id, cdc_op, cdc_ts_ms, cdc_lsn, emp_id, {ATTRIBUTES}, count(*) OVER same AS copies
FROM emp_bronze
WINDOW same AS (PARTITION BY emp_id, cdc_op, cdc_lsn, {ATTRIBUTES}, coalesce(cdc_lsn, cdc_ts_ms))
QUALIFY row_number() OVER (same ORDER BY cdc_ts_ms, bronze_id) = 1
"""

BRONZE_COMPACT_BY_DAY = f"""
SELECT {utc_day("cdc_ts_ms")} AS event_day, count(*) AS events,
    count(DISTINCT emp_id) AS employees, count(*) FILTER (cdc_op = 'd') AS deletes,
    min(bronze_id) AS min_bronze_id, max(bronze_id) AS max_bronze_id,
    sum(salary)::DECIMAL(20, 2) AS salary_sum
FROM emp_bronze GROUP BY ALL
"""

HISTORY_COMPACTION = """
SELECT * FROM (SELECT DISTINCT * FROM emp_history)
QUALIFY cdc_ts_ms >= 1739577600000 OR cdc_ts_ms IS NOT DISTINCT FROM
    max(cdc_ts_ms) FILTER (cdc_ts_ms < 1739577600000) OVER (PARTITION BY emp_id)
"""

TOPIC_COMPACTION = """
SELECT topic, msg_partition, msg_offset, msg_ts, octet_length(msg_value)::INTEGER AS value_bytes,
    count(*) OVER same - 1 AS superseded
FROM (SELECT DISTINCT * FROM emp_topic WHERE msg_key IS NOT NULL)
WINDOW same AS (PARTITION BY topic, msg_partition, msg_key)
QUALIFY msg_offset = max(msg_offset) OVER same AND msg_value IS NOT NULL
"""

PURGE_DELETED_EMPLOYEES = """
SELECT emp_id, last_synced_at AS deleted_at,
    (SELECT count(*) FROM emp_history h WHERE h.emp_id = s.emp_id) AS history_rows,
    (SELECT count(*) FROM emp_bronze b WHERE b.emp_id = s.emp_id) AS bronze_rows
FROM emp_silver s
WHERE is_deleted AND epoch_us(last_synced_at) < epoch_us(TIMESTAMP '2025-03-01')
    AND emp_id NOT IN (SELECT emp_id FROM emp_bronze WHERE cdc_op <> 'd')
"""
