"""DuckDB reference queries for the end-to-end jobs."""

from tributary.plans.common_sql import (
    ATTRIBUTES,
    CANDIDATES,
    EVENT_COLUMNS,
    EVENTS,
    SUMMARY_AGGREGATES,
    FLAGS,
    NEWEST_RECORD_FIRST,
    qualify_first_row,
)

GOLD_SUMMARY_FROM_TOPIC = f"""
WITH {EVENTS}
SELECT dept_name, {SUMMARY_AGGREGATES} FROM replica WHERE cdc_op <> 'd' GROUP BY dept_name
"""

MEDALLION_END_TO_END = GOLD_SUMMARY_FROM_TOPIC

LIVE_BROKER_SERVICE = GOLD_SUMMARY_FROM_TOPIC

MEDALLION_BACKFILL = f"""
WITH {EVENTS}, {CANDIDATES},
winners AS (
    SELECT * FROM (SELECT * FROM candidates UNION ALL BY NAME SELECT {EVENT_COLUMNS}, {FLAGS} FROM sound)
    {qualify_first_row("emp_id", f"{NEWEST_RECORD_FIRST}, bronze_id DESC NULLS LAST")}
)
SELECT dept_name, {SUMMARY_AGGREGATES} FROM winners WHERE NOT is_deleted GROUP BY dept_name
"""

SOURCE_TO_GOLD_REPLICATION = (
    f"SELECT dept_name, {SUMMARY_AGGREGATES} FROM emp_source_next GROUP BY dept_name"
)

# Assumes the topic fits in a single micro-batch.
LAYERS_EXPORT = f"""
WITH {EVENTS}
SELECT row_number() OVER (ORDER BY msg_partition, msg_offset) AS bronze_id,
    cdc_op, cdc_ts_ms, cdc_lsn, emp_id, {ATTRIBUTES}, 0 AS batch_no
FROM sound
"""
