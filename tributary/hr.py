"""Specs for the HR database tables replicated by the bundled jobs."""

from tributary.spec import SummarySpec, TableSpec

EMPLOYEES = TableSpec(
    server="hr",
    schema="public",
    table="emp",
    keys=("emp_id",),
    columns={
        "emp_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "dept_name": "string",
        "city_location": "string",
        "designation": "string",
        "salary": "decimal(10,2)",
        "hire_date": "date",
        "status": "string",
        "email": "string",
        "updated_at": "timestamp",
    },
)

PAY_ITEMS = TableSpec(
    server="hr",
    schema="public",
    table="pay_item",
    keys=("emp_id", "item_code"),
    columns={
        "emp_id": "bigint",
        "item_code": "string",
        "amount": "decimal(18,4)",
        "taxable": "boolean",
        "valid_from": "date",
    },
    check_both_images=False,
)

DEPARTMENTS = SummarySpec(
    "dept_summary", by=("dept_name",), counted="emp_id", measure="salary"
)
POSITIONS = SummarySpec(
    "position_summary",
    by=("dept_name", "city_location", "designation"),
    counted="emp_id",
    measure="salary",
)

# Exclude updated_at: the source sets it on every write, even when no business attribute changes.
BUSINESS_ATTRIBUTES = tuple(
    name for name in EMPLOYEES.attributes if name != "updated_at"
)

# Widths of the warehouse's employee text columns, in characters.
WAREHOUSE_WIDTHS = {
    "first_name": 50,
    "last_name": 50,
    "dept_name": 50,
    "city_location": 50,
    "designation": 50,
    "status": 20,
    "email": 100,
}
