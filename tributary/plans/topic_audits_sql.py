"""Expected results of the topic audits, expressed in DuckDB SQL."""

from tributary.plans.common_sql import (
    ATTRIBUTE_NAMES,
    ENVELOPES,
    EVENTS,
    differing_columns,
    qualify_first_row,
    integer,
    is_base64,
    text,
    utc_day,
)

ENVELOPE_SOURCE_METADATA = f"""
WITH {ENVELOPES}
SELECT DISTINCT topic, msg_partition, msg_offset, cdc_op, cdc_ts_ms,
    {text("origin", "version")} AS source_version, {text("origin", "connector")} AS connector_name,
    {text("origin", "name")} AS server_name, {integer("origin", "ts_ms")} AS commit_ts_ms,
    {text("origin", "snapshot")} AS snapshot_flag, {text("origin", "db")} AS db_name,
    {text("origin", "schema")} AS schema_name, {text("origin", "table")} AS table_name,
    {integer("origin", "txId")} AS tx_id, cdc_lsn, {integer("origin", "xmin")} AS tx_xmin
FROM envelopes WHERE origin IS NOT NULL
"""

WIRE_VALUES_DECODE = f"""
WITH {EVENTS},
sides AS (
    SELECT msg_partition, msg_offset, 'before' AS image, old_row AS r
    FROM records WHERE old_json IS NOT NULL
    UNION SELECT msg_partition, msg_offset, 'after', new_row FROM records WHERE new_json IS NOT NULL
)
SELECT msg_partition, msg_offset, image, r.salary_wire, r.salary,
    CASE
        WHEN r.salary_wire IS NULL THEN 'missing'
        WHEN NOT {is_base64("r.salary_wire")} THEN 'malformed'
        WHEN r.salary IS NULL THEN 'overflow'
        ELSE 'ok'
    END AS salary_state,
    r.hire_date, r.updated_at
FROM sides
"""

SCHEMA_DRIFT_REPORT = f"""
WITH {ENVELOPES},
members AS (
    SELECT DISTINCT msg_partition, msg_offset, msg_ts, member.key AS field_name,
        CASE
            WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(member.type)
            ELSE 'number'
        END AS json_type
    FROM envelopes, json_each(new_json) AS member WHERE topic = 'hr.public.emp'
)
SELECT field_name, json_type, field_name IN {("emp_id", *ATTRIBUTE_NAMES)} AS is_declared,
    count(*) AS records, min(msg_ts) AS first_seen, max(msg_ts) AS last_seen
FROM members GROUP BY ALL
"""

_CLEARED_COLUMNS = ", ".join(
    f"IF(new_row.{name} IS NULL AND old_row.{name} IS NOT NULL, '{name}', NULL)"
    for name in ATTRIBUTE_NAMES
)

MASKED_NULL_UPDATES = f"""
WITH {EVENTS},
cleared AS (
    SELECT emp_id, cdc_ts_ms, unnest([{_CLEARED_COLUMNS}]) AS column_name
    FROM sound_once WHERE cdc_op = 'u' AND new_json IS NOT NULL
)
SELECT emp_id, column_name, count(*) AS records, min(cdc_ts_ms) AS first_ts_ms,
    max(cdc_ts_ms) AS last_ts_ms
FROM cleared WHERE column_name IS NOT NULL GROUP BY ALL
"""

UPDATED_AT_AUDIT = f"""
WITH {EVENTS}
SELECT {utc_day("cdc_ts_ms")} AS event_day, count(*) AS updates,
    count(*) FILTER (new_row.updated_at > old_row.updated_at) AS advanced,
    count(*) FILTER (new_row.updated_at = old_row.updated_at) AS frozen,
    count(*) FILTER (new_row.updated_at < old_row.updated_at) AS backdated,
    count(*) FILTER (new_row.updated_at IS NULL OR old_row.updated_at IS NULL) AS undecided
FROM sound_once WHERE cdc_op = 'u' GROUP BY ALL
"""

BEFORE_IMAGE_BREAKS = f"""
WITH {EVENTS},
firsts AS (
    SELECT * FROM sound WHERE cdc_lsn IS NOT NULL
    {qualify_first_row("emp_id, cdc_lsn", "msg_partition, msg_offset")}
),
chained AS (
    SELECT *, lag(cdc_lsn) OVER w AS previous_lsn, lag(new_row) OVER w AS previous_row
    FROM firsts WINDOW w AS (PARTITION BY emp_id ORDER BY cdc_lsn)
)
SELECT emp_id, cdc_lsn, cdc_op, previous_lsn,
    {differing_columns("old_row", "previous_row")} AS differing_columns
FROM chained
WHERE cdc_op IN ('u', 'd') AND old_json IS NOT NULL AND previous_row IS NOT NULL
    AND differing_columns <> ''
"""

OFFSET_GAPS = """
SELECT topic, msg_partition, msg_offset + 1 AS first_missing,
    lead(msg_offset) OVER w - 1 AS last_missing,
    lead(msg_offset) OVER w - msg_offset - 1 AS missing_records,
    msg_ts AS before_ts, lead(msg_ts) OVER w AS after_ts
FROM emp_topic WINDOW w AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY missing_records > 0
"""

CONSUMER_LAG = """
WITH positions AS (
    SELECT topic, msg_partition, max(next_offset) FILTER (is_committed) AS committed_offset
    FROM topic_checkpoint GROUP BY ALL
),
followed AS (SELECT * FROM emp_topic WHERE topic IN (SELECT topic FROM topic_checkpoint)),
placed AS (
    SELECT *, coalesce(msg_offset >= committed_offset, true) AS is_pending
    FROM positions FULL JOIN followed USING (topic, msg_partition)
)
SELECT topic, msg_partition, committed_offset, max(msg_offset) + 1 AS end_offset,
    count(DISTINCT msg_offset) FILTER (is_pending) AS pending_records,
    min(msg_ts) FILTER (is_pending) AS oldest_pending_ts,
    IF(min(msg_offset) > committed_offset, min(msg_offset) - committed_offset, 0) AS expired_records
FROM placed GROUP BY topic, msg_partition, committed_offset
"""

TOMBSTONE_PAIRING = f"""
WITH {EVENTS},
kinds AS (
    SELECT DISTINCT msg_partition, msg_offset, msg_key, msg_ts,
        IF(verdict = 'sound' AND cdc_op = 'd', 'delete', verdict) AS kind
    FROM records WHERE msg_key IS NOT NULL
)
SELECT msg_partition, msg_offset,
    CASE
        WHEN kind = 'delete' AND lead(kind, 1, '') OVER w <> 'tombstone' THEN 'missing_tombstone'
        WHEN kind = 'tombstone' AND lag(kind) OVER w = 'tombstone' THEN 'repeated_tombstone'
        WHEN kind = 'tombstone' AND lag(kind, 1, '') OVER w <> 'delete' THEN 'orphan_tombstone'
    END AS issue,
    msg_ts
FROM kinds WINDOW w AS (PARTITION BY msg_partition, msg_key ORDER BY msg_offset)
QUALIFY issue IS NOT NULL
"""
