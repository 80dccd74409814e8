"""Tests for TableSpec and SummarySpec."""

import pytest

from tributary import SummarySpec, TableSpec
from tributary.hr import DEPARTMENTS, EMPLOYEES, PAY_ITEMS


def test_table_spec_derives_topic_attributes_and_amounts():
    assert PAY_ITEMS.topic == "hr.public.pay_item"
    assert PAY_ITEMS.attributes == ("amount", "taxable", "valid_from")
    assert PAY_ITEMS.amounts == ("amount",)


def test_column_pruning_keeps_columns_required_for_validation():
    assert list(EMPLOYEES.narrowed(["status"]).columns) == [
        "emp_id",
        "salary",
        "status",
    ]


def test_summary_spec_derives_metric_names_from_measure():
    assert DEPARTMENTS.figures == (
        "headcount",
        "avg_salary",
        "min_salary",
        "max_salary",
    )


@pytest.mark.parametrize(
    ("keys", "columns", "complaint"),
    [
        ((), {"id": "int"}, "keys"),
        (("other",), {"id": "int"}, "keys"),
        (("id",), {"id": "int", "a.b": "int"}, "column name"),
        (("id",), {"id": "int", "CDC_OP": "string"}, "column name"),
        (("id",), {"id": "int", "tags": "array<string>"}, "wire encoding"),
        (("id",), {"id": "int", "price": "decimal(39,2)"}, "wire encoding"),
    ],
)
def test_invalid_table_spec_is_rejected(keys, columns, complaint):
    with pytest.raises(ValueError, match=complaint):
        TableSpec("shop", "public", "item", keys, columns)


def test_summary_spec_requires_grouping_column():
    with pytest.raises(ValueError, match="grouping column"):
        SummarySpec("all", by=(), counted="id", measure="price")
