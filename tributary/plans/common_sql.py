"""DuckDB SQL fragments shared by the reference queries.

These are deliberately simple implementations that share no logic with the Spark code: JSON types
are checked field by field, and decimals are decoded byte by byte.
"""

ATTRIBUTE_NAMES = (
    "first_name last_name dept_name city_location designation salary hire_date status email "
    "updated_at"
).split()
ATTRIBUTES = ", ".join(ATTRIBUTE_NAMES)
BUSINESS_ATTRIBUTES = ", ".join(ATTRIBUTE_NAMES[:-1])
EVENT_COLUMNS = (
    f"msg_partition, msg_offset, cdc_op, cdc_ts_ms, cdc_lsn, emp_id, {ATTRIBUTES}"
)
FLAGS = "cdc_op = 'd' AS is_deleted, cdc_op AS last_cdc_op"

OLDEST_FIRST = "cdc_ts_ms NULLS FIRST, cdc_lsn NULLS FIRST, bronze_id NULLS FIRST"
NEWEST_FIRST = (
    "cdc_ts_ms DESC NULLS LAST, cdc_lsn DESC NULLS LAST, bronze_id DESC NULLS LAST"
)
NEWEST_RECORD_FIRST = (
    "cdc_ts_ms DESC NULLS LAST, cdc_lsn DESC NULLS LAST, msg_partition DESC NULLS LAST, "
    "msg_offset DESC NULLS LAST"
)
NEWEST_HISTORY_FIRST = (
    "cdc_ts_ms DESC NULLS LAST, batch_no DESC, is_deleted DESC, salary DESC NULLS LAST, "
    "dept_name DESC NULLS LAST"
)

# The average is rounded to six decimal places and then to two, half away from zero each time.
SUMMARY_AGGREGATES = """
    count(emp_id) AS headcount,
    CAST(sign(sum(salary)) * (
        ((abs(sum((salary * 100)::BIGINT)) * 20000 + count(salary)) // (2 * count(salary)) + 5000)
        // 10000
    )::BIGINT * 0.01 AS DECIMAL(11, 2)) AS avg_salary,
    min(salary) AS min_salary,
    max(salary) AS max_salary
"""


def qualify_first_row(keys: str, order: str) -> str:
    return f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order}) = 1"


def utc_day(millis: str) -> str:
    return f"CAST(epoch_ms({millis}) AS DATE)"


def differing_columns(left: str, right: str) -> str:
    """Build SQL listing the attributes that differ between two rows (empty string if none)."""
    case_exprs = (
        f"CASE WHEN {left}.{name} IS DISTINCT FROM {right}.{name} THEN '{name}' END"
        for name in ATTRIBUTE_NAMES
    )
    return f"concat_ws(',', {', '.join(case_exprs)})"


def text(json: str, member: str) -> str:
    return f"json_extract_string({json}, '$.{member}')"


def integer(json: str, member: str, sql_type: str = "BIGINT") -> str:
    return (
        f"CASE WHEN json_type({json}, '$.{member}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST({text(json, member)} AS {sql_type}) END"
    )


def json_object_field(json: str, member: str) -> str:
    json_args = f"{json}, '$.{member}'"
    return f"CASE WHEN json_type({json_args}) = 'OBJECT' THEN json_extract({json_args}) END"


def day(json: str, member: str) -> str:
    return f"DATE '1970-01-01' + {integer(json, member, 'INTEGER')}"


def is_base64(encoded: str) -> str:
    pattern = "([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?"
    return f"regexp_full_match({encoded}, '{pattern}')"


def amount(encoded: str, precision: int = 10, scale: int = 2) -> str:
    """Build SQL that decodes a base64-encoded decimal.

    The accumulator is clamped well outside the decimal's range, so long inputs cannot overflow it.
    """
    hex_bytes = f"regexp_extract_all(hex(from_base64(IF({is_base64(encoded)}, {encoded}, NULL))), '..')"
    signed_bytes = (
        f"list_transform({hex_bytes}, lambda pair, i: "
        "(('0x' || pair)::INTEGER - IF(i = 1 AND pair >= '80', 256, 0))::HUGEINT)"
    )
    unscaled = (
        f"list_reduce({signed_bytes}, lambda total, byte: "
        f"greatest(least(total * 256 + byte, {10**25}), -{10**25}), 0::HUGEINT)"
    )
    unit = f"0.{'0' * (scale - 1)}1"
    return f"TRY_CAST({unscaled}::DECIMAL(26, 0) * {unit} AS DECIMAL({precision}, {scale}))"


def _decode_image(json: str) -> str:
    field_exprs = {
        name: text(json, name) for name in [*ATTRIBUTE_NAMES, "cost_centre"]
    } | {
        "emp_id": integer(json, "emp_id"),
        "salary_wire": text(json, "salary"),
        "salary": amount(text(json, "salary")),
        "hire_date": day(json, "hire_date"),
        "updated_at": f"make_timestamptz({integer(json, 'updated_at')})",
    }
    fields = ", ".join(f"{name} := {value}" for name, value in field_exprs.items())
    return f"CASE WHEN {json} IS NOT NULL THEN struct_pack({fields}) END"


_COALESCED_IMAGE_COLUMNS = ", ".join(
    f"coalesce(new_row.{name}, old_row.{name}) AS {name}"
    for name in ["emp_id", *ATTRIBUTE_NAMES, "cost_centre"]
    if name != "salary"
)

# CTEs that extract the envelope fields of every record, across all topics.
ENVELOPES = f"""
    texts AS (SELECT *, try(decode(msg_value)) AS body FROM emp_topic),
    documents AS (
        SELECT *, CASE WHEN json_valid(body) THEN
            CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS document
        FROM texts
    ),
    payloads AS (SELECT *, {json_object_field("document", "payload")} AS payload FROM documents),
    envelopes AS (
        SELECT *, {text("payload", "op")} AS cdc_op, {integer("payload", "ts_ms")} AS cdc_ts_ms,
            {integer("payload", "source.lsn")} AS cdc_lsn, {json_object_field("payload", "source")} AS origin,
            {json_object_field("payload", "before")} AS old_json, {json_object_field("payload", "after")} AS new_json
        FROM payloads
    )
"""

# CTEs for employee records with validation status, valid events, and the latest one per employee.
EVENTS = f"""
    {ENVELOPES},
    images AS MATERIALIZED (
        SELECT *, {_decode_image("old_json")} AS old_row, {_decode_image("new_json")} AS new_row
        FROM envelopes WHERE topic = 'hr.public.emp'
    ),
    records AS (
        SELECT *, {_COALESCED_IMAGE_COLUMNS},
            IF(new_row.salary_wire IS NULL, old_row.salary, new_row.salary) AS salary,
            CASE
                WHEN msg_value IS NULL THEN 'tombstone'
                WHEN document IS NULL THEN 'bad_json'
                WHEN payload IS NULL THEN 'no_payload'
                WHEN coalesce(cdc_op, '') NOT IN ('r', 'c', 'u', 'd') THEN 'bad_op'
                WHEN cdc_ts_ms IS NULL THEN 'no_time'
                WHEN new_row.emp_id IS NULL AND old_row.emp_id IS NULL THEN 'no_key'
                WHEN new_row.salary_wire IS NOT NULL AND new_row.salary IS NULL THEN 'bad_salary'
                WHEN old_row.salary_wire IS NOT NULL AND old_row.salary IS NULL THEN 'bad_salary'
                ELSE 'sound'
            END AS verdict
        FROM images
    ),
    sound AS (SELECT * FROM records WHERE verdict = 'sound'),
    sound_once AS (SELECT DISTINCT ON (msg_partition, msg_offset) * FROM sound),
    replica AS (SELECT * FROM sound {qualify_first_row("emp_id", NEWEST_RECORD_FIRST)})
"""

# CTEs for state candidates (silver rows and unmerged events) and the latest one per employee.
CANDIDATES = f"""
    candidates AS (
        SELECT * FROM emp_silver UNION ALL BY NAME SELECT *, {FLAGS} FROM emp_bronze
    ),
    states AS (SELECT * FROM candidates {qualify_first_row("emp_id", NEWEST_FIRST)})
"""
