"""DuckDB reference queries for the bronze jobs."""

from tributary.plans.common_sql import (
    ATTRIBUTE_NAMES,
    ENVELOPES,
    EVENT_COLUMNS,
    EVENTS,
    text,
)

BRONZE_INGEST_STREAM = f"WITH {EVENTS} SELECT {EVENT_COLUMNS} FROM sound"

BRONZE_RESUME_FROM_CHECKPOINT = f"""
WITH {EVENTS}
SELECT {EVENT_COLUMNS} FROM sound s
WHERE NOT EXISTS (
    SELECT 1 FROM topic_checkpoint c
    WHERE c.is_committed AND c.topic = s.topic AND c.msg_partition = s.msg_partition
        AND c.next_offset > s.msg_offset
)
"""

BRONZE_RETRY_BETWEEN_SINKS = f"""
WITH {EVENTS}
SELECT unnest(['folder', 'table']) AS sink, msg_partition, count(*) AS events,
    count(DISTINCT msg_offset) AS offsets, min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset, sum(salary)::DECIMAL(20, 2) AS salary_sum
FROM sound GROUP BY msg_partition
"""

BRONZE_DEDUP_STREAM = f"""
WITH {EVENTS}
SELECT msg_partition, msg_offset, concat_ws(':', topic, msg_partition, msg_offset) AS event_id,
    cdc_op, cdc_ts_ms, cdc_lsn, emp_id
FROM sound_once
"""

BRONZE_DECODE_PERMISSIVE = (
    f"WITH {EVENTS} SELECT {EVENT_COLUMNS} FROM records WHERE msg_value IS NOT NULL"
)

_IMAGE_BY_OP = ", ".join(
    f"IF(cdc_op = 'd', old_row.{name}, new_row.{name}) AS {name}"
    for name in ATTRIBUTE_NAMES
)

BRONZE_IMAGE_BY_OP = f"""
WITH {EVENTS}
SELECT msg_partition, msg_offset, cdc_op, cdc_ts_ms, cdc_lsn, emp_id, {_IMAGE_BY_OP}
FROM sound_once
"""

BRONZE_QUARANTINE = f"""
WITH {EVENTS}
SELECT msg_partition, msg_offset, verdict AS reason,
    octet_length(msg_value)::INTEGER AS value_bytes, count(*) AS copies
FROM records WHERE verdict NOT IN ('sound', 'tombstone') GROUP BY ALL
"""

QUARANTINE_REDRIVE = f"""
WITH rewrapped AS (
    WITH {EVENTS}
    SELECT topic, msg_partition, msg_offset, encode('{{"payload":' || body || '}}') AS msg_value
    FROM records WHERE verdict = 'no_payload'
)
FROM (WITH emp_topic AS (FROM rewrapped), {EVENTS} SELECT {EVENT_COLUMNS} FROM sound)
"""

ROUTE_BY_SOURCE_TABLE = f"""
WITH {ENVELOPES},
named AS (
    SELECT cdc_op, {text("origin", "schema")} AS s, {text("origin", "table")} AS t
    FROM envelopes WHERE msg_value IS NOT NULL
)
SELECT IF(t IS NULL, NULL, s) AS schema_name, IF(s IS NULL, NULL, t) AS table_name,
    count(*) AS records, count(*) FILTER (cdc_op = 'r') AS snapshot_reads,
    count(*) FILTER (cdc_op = 'c') AS inserts, count(*) FILTER (cdc_op = 'u') AS updates,
    count(*) FILTER (cdc_op = 'd') AS deletes
FROM named GROUP BY ALL
"""
