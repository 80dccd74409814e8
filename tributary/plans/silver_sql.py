"""Expected results of the silver jobs, expressed in DuckDB SQL."""

from tributary.plans.common_sql import (
    ATTRIBUTE_NAMES,
    ATTRIBUTES,
    CANDIDATES,
    ENVELOPES,
    EVENT_COLUMNS,
    EVENTS,
    FLAGS,
    NEWEST_FIRST,
    NEWEST_RECORD_FIRST,
    amount,
    day,
    differing_columns,
    qualify_first_row,
    integer,
    text,
)

SILVER_UPSERT_STREAM = f"""
WITH {CANDIDATES}
SELECT emp_id, {ATTRIBUTES}, is_deleted, last_cdc_op FROM candidates
{qualify_first_row("emp_id", f"batch_no DESC NULLS LAST, {NEWEST_FIRST}")}
"""

SILVER_HISTORY_RESTART = f"""
SELECT batch_no, emp_id, {ATTRIBUTES}, {FLAGS}, cdc_ts_ms, cdc_lsn FROM emp_bronze
{qualify_first_row("batch_no, emp_id", NEWEST_FIRST)}
"""

CURRENT_STATE_STREAM = f"""
WITH {EVENTS}
SELECT emp_id, {ATTRIBUTES}, cost_centre, {FLAGS}, cdc_ts_ms, cdc_lsn FROM replica
"""

TRUNCATE_EVENT_APPLY = f"""
WITH {EVENTS},
happenings AS (
    SELECT *, row_number() OVER (ORDER BY {NEWEST_RECORD_FIRST}) AS age FROM (
        SELECT * FROM emp_silver
        UNION ALL BY NAME SELECT {EVENT_COLUMNS}, {FLAGS} FROM records
        WHERE verdict = 'sound' OR (cdc_op = 't' AND cdc_ts_ms IS NOT NULL)
    )
),
states AS (
    SELECT * FROM happenings WHERE cdc_op IS DISTINCT FROM 't' {qualify_first_row("emp_id", "age")}
),
judged AS (
    SELECT *, (
        SELECT min(later.cdc_ts_ms) FROM happenings later
        WHERE later.cdc_op = 't' AND later.age < states.age AND states.is_deleted IS NOT TRUE
    ) AS truncated_ts_ms
    FROM states
)
SELECT emp_id, {ATTRIBUTES}, IF(truncated_ts_ms IS NULL, is_deleted, true) AS is_deleted,
    IF(truncated_ts_ms IS NULL, last_cdc_op, 't') AS last_cdc_op,
    cdc_ts_ms, cdc_lsn, truncated_ts_ms
FROM judged
"""


def _json_boolean(json: str, member: str) -> str:
    return f"IF(json_type({json}, '$.{member}') = 'BOOLEAN', {text(json, member)} = 'true', NULL)"


def _coalesce_images(extract, member: str) -> str:
    return f"coalesce({extract('new_json', member)}, {extract('old_json', member)})"


PAY_ITEM_CURRENT_STATE = f"""
WITH {ENVELOPES},
items AS (
    SELECT *, {_coalesce_images(integer, "emp_id")} AS emp_id, {_coalesce_images(text, "item_code")} AS item_code,
        {_coalesce_images(text, "amount")} AS wire, {_coalesce_images(_json_boolean, "taxable")} AS taxable,
        {_coalesce_images(day, "valid_from")} AS valid_from
    FROM envelopes WHERE topic = 'hr.public.pay_item'
),
decoded AS (SELECT *, {amount("wire", 18, 4)} AS amount FROM items)
SELECT emp_id, item_code, amount, taxable, valid_from, {FLAGS} FROM decoded
WHERE cdc_op IN ('r', 'c', 'u', 'd') AND cdc_ts_ms IS NOT NULL AND emp_id IS NOT NULL
    AND item_code IS NOT NULL AND (wire IS NULL OR amount IS NOT NULL)
{qualify_first_row("emp_id, item_code", NEWEST_RECORD_FIRST)}
"""

LATEST_EVENT_PER_EMPLOYEE = f"""
SELECT emp_id, {ATTRIBUTES}, {FLAGS}, cdc_ts_ms, cdc_lsn FROM emp_bronze
{qualify_first_row("emp_id", NEWEST_FIRST)}
"""

LATEST_ORDER_PER_CUSTOMER = f"""
SELECT o_custkey, o_orderkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority FROM orders
{qualify_first_row("o_custkey", "o_orderdate DESC NULLS LAST, o_orderkey DESC")}
"""

LIVE_EMPLOYEES = (
    f"WITH {CANDIDATES} SELECT emp_id, {ATTRIBUTES} FROM states WHERE NOT is_deleted"
)

STATE_AS_OF = f"""
WITH {CANDIDATES},
past AS (
    SELECT * FROM candidates WHERE cdc_ts_ms IS NULL OR cdc_ts_ms <= 1744675200000
    {qualify_first_row("emp_id", NEWEST_FIRST)}
)
SELECT emp_id, {ATTRIBUTES}, cdc_ts_ms FROM past WHERE NOT is_deleted
"""

MERGE_WITH_ORDER_GUARD = f"""
WITH {CANDIDATES}
SELECT emp_id, {ATTRIBUTES}, is_deleted, last_cdc_op, cdc_ts_ms, cdc_lsn FROM states
"""

# Join each staged event to the row it replaces to classify it as inserted, updated or unchanged.
_MERGE_EFFECTS = f"""
    {CANDIDATES},
    steps AS (SELECT * FROM candidates {qualify_first_row("emp_id, batch_no", NEWEST_FIRST)}),
    effects AS (
        SELECT s.emp_id, s.batch_no, CASE
            WHEN p.emp_id IS NULL THEN 'inserted'
            WHEN {differing_columns("s", "p")} <> '' OR s.is_deleted IS DISTINCT FROM p.is_deleted
                OR s.last_cdc_op IS DISTINCT FROM p.last_cdc_op THEN 'updated'
            ELSE 'unchanged'
        END AS effect
        FROM steps s
        LEFT JOIN steps p ON p.emp_id = s.emp_id AND coalesce(p.batch_no < s.batch_no, true)
        WHERE s.batch_no IS NOT NULL
        {qualify_first_row("s.emp_id, s.batch_no", "p.batch_no DESC NULLS LAST")}
    )
"""

MERGE_ROW_EFFECTS = f"""
WITH {_MERGE_EFFECTS}
SELECT batch_no, count(*) AS staged, count(*) FILTER (effect = 'inserted') AS inserted,
    count(*) FILTER (effect = 'updated') AS updated,
    count(*) FILTER (effect = 'unchanged') AS unchanged, inserted + 2 * updated AS row_effects
FROM effects GROUP BY batch_no
"""

MERGE_SYNC_TIMES = f"""
WITH {_MERGE_EFFECTS},
changes AS (
    SELECT emp_id, count(*) AS n, max(batch_no) AS batch_no
    FROM effects WHERE effect <> 'unchanged' GROUP BY emp_id
),
times AS (SELECT batch_no, max(ingested_at) AS batch_time FROM emp_bronze GROUP BY batch_no)
SELECT emp_id, coalesce(n, 0) AS changing_batches,
    coalesce(batch_time, emp_silver.last_synced_at) AS last_synced_at
FROM changes JOIN times USING (batch_no) FULL JOIN emp_silver USING (emp_id)
"""

_REPAIRED_COLUMNS = ", ".join(
    f"IF(e.emp_id IS NULL, s.{name}, e.{name}) AS {name}" for name in ATTRIBUTE_NAMES
)

SILVER_RESYNC_FROM_SOURCE = f"""
SELECT coalesce(e.emp_id, s.emp_id) AS emp_id, {_REPAIRED_COLUMNS}, e.emp_id IS NULL AS is_deleted,
    CASE
        WHEN s.emp_id IS NULL THEN 'insert'
        WHEN e.emp_id IS NULL AND s.is_deleted THEN 'none'
        WHEN e.emp_id IS NULL THEN 'delete'
        WHEN coalesce(s.is_deleted, true) THEN 'revive'
        WHEN {differing_columns("s", "e")} <> '' THEN 'update'
        ELSE 'none'
    END AS repair
FROM emp_silver s FULL JOIN emp_source e ON s.emp_id = e.emp_id
"""
