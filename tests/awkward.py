"""Generate a small version of every table with a high density of edge cases.

Values are sampled from small pools, so ties, nulls, duplicates and near-identical strings are
frequent. The data is skewed so that one employee has a third of the rows, batch numbers have gaps,
and timestamps fall on both sides of the Unix epoch and the job cutoffs. All data, including the
malformed records, is synthetic.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests.samples import EPOCH, add_table_file, make_arrow_table, record, wire
from tributary.folders import Folder

ORDERS = (
    "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
    "o_orderdate timestamp_ntz, o_orderpriority string"
)

_EDGE_CASE_IDS = [-7, 0, 5_000_000_000, *range(1, 60)]
_BATCH_NUMBERS = [-3, 2, 10]
_TIMES_MS = [
    -86_400_001,
    -1,
    0,
    3_600_000,
    1_739_577_599_999,
    1_739_577_600_000,
    1_744_675_200_000,
    1_744_675_200_001,
]
_TIMESTAMPS = [
    EPOCH - timedelta(microseconds=1),
    datetime(2025, 2, 28, 23, 59, 59, 999_999, tzinfo=UTC),
    datetime(2025, 3, 1, tzinfo=UTC),
    datetime(2025, 4, 15, 0, 0, 0, 1, tzinfo=UTC),
]
_VALUE_POOLS = {
    "first_name": ["Ann"] * 12 + ["ann", 'A"n\\n\n', "𝔸" * 50, "x" * 50 + " "],
    "last_name": ["Lee"] * 12 + [""],
    "dept_name": [
        "Sales",
        "Sales",
        "Sales ",
        "sales",
        "",
        "Étude",
        "￮",
        "😀",
        "D" * 51,
    ],
    "city_location": ["Oslo"] * 12 + ["Oslo "],
    "designation": ["Clerk"] * 12 + ["Lead Clerk"],
    "salary": [
        Decimal(s) for s in "0 -0.5 10 10 10.01 1.28 99999999.99 -99999999.99".split()
    ],
    "hire_date": [date(2020, 2, 29)] * 12 + [date(1969, 12, 31), date(1906, 1, 1)],
    "status": ["ACTIVE"] * 12 + ["INACTIVE", "s" * 21],
    "email": ["a@example.test"] * 12 + ["e" * 101],
    "updated_at": _TIMESTAMPS,
}
_MALFORMED_MESSAGES = [
    b"",
    b" ",
    b"null",
    b"[]",
    b"{}",
    b"{oops",
    b"\xff\xfe",
    b'{"payload":null}',
    b'{"payload":[1]}',
    b'{"payload":{}}',
    b"{'payload':{}}",
]
_INVALID_FIELD_VALUES = {
    "emp_id": ["1", 1.5, 2**63, None],
    "salary": [
        *("", "%%", "AA=", "AAAA\n", 1234, 12.5, True),
        *(wire(10**10), wire(-5, 17), wire(2**64)),
    ],
    "hire_date": ["2020-01-01", 2**31, [1]],
    "status": [5, False, {"code": [1]}],
    "updated_at": ["now", 1.5],
    "cost_centre": ["CC-1", 7, None],
    "Dept_Name": ["other"],
}


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def or_null(self, value, probability: float = 0.1):
        return None if self.chance(probability) else value

    def emp_id(self) -> int:
        return 1 if self.chance(1 / 3) else self.pick(_EDGE_CASE_IDS)

    def row(self, emp_id, nullable_columns=tuple(_VALUE_POOLS)) -> dict:
        row = {name: self.pick(pool) for name, pool in _VALUE_POOLS.items()}
        return {
            "emp_id": emp_id,
            **row,
            **{c: self.or_null(row[c], 0.06) for c in nullable_columns},
        }

    def state(self, emp_id) -> dict:
        return self.row(emp_id) | {
            "is_deleted": self.pick([False, False, True, None]),
            "last_cdc_op": self.pick(["r", "u", "d", "up", None]),
            "last_synced_at": self.pick(_TIMESTAMPS),
            "cdc_ts_ms": self.or_null(self.pick(_TIMES_MS)),
            "cdc_lsn": self.or_null(self.pick([1, 150, 299])),
        }

    def event(self) -> dict:
        return self.row(self.emp_id()) | {
            "cdc_op": self.pick(["r", "c", "c", "u", "u", "u", "d", "d", "D", "up"]),
            "cdc_ts_ms": self.pick(_TIMES_MS),
            "cdc_lsn": self.or_null(self.pick([299] * 10 + [*range(300)])),
        }

    def image(self, emp_id) -> object:
        if self.chance(0.15):
            return self.pick([None, None, None, "text", [], {}, {"emp_id": emp_id}])
        row = self.row(emp_id)
        encoders = {
            "salary": lambda amount: wire(
                int(amount * 100), self.pick([None, None, 8, 16])
            ),
            "hire_date": lambda day: (day - EPOCH.date()).days,
            "updated_at": lambda timestamp: (timestamp - EPOCH)
            // timedelta(microseconds=1),
        }
        row |= {
            c: encode(row[c]) for c, encode in encoders.items() if row[c] is not None
        }
        if self.chance(0.3):
            name = self.pick(list(_INVALID_FIELD_VALUES))
            row[name] = self.pick(_INVALID_FIELD_VALUES[name])
        return row

    def pay_image(self, emp_id) -> dict | None:
        amounts = [
            wire(-1),
            wire(10**18 - 1),
            wire(1 - 10**18),
            wire(10**18),
            "?",
            "",
            None,
        ]
        row = {
            "emp_id": self.or_null(emp_id),
            "item_code": self.pick(["BONUS", "bonus", "", None]),
            "amount": self.pick(amounts),
            "taxable": self.pick([True, False, "true", 1, None]),
            "valid_from": self.pick([-1, 20_000, None]),
        }
        return self.or_null(row, 0.3)

    def value(self, emp_id, make_image) -> bytes | None:
        if self.chance(0.15):
            return self.pick(_MALFORMED_MESSAGES + [None] * 15)
        source = {
            "schema": self.pick(
                ["public", "public", "archive", "Public", "a.b", "a", "", None]
            ),
            "table": self.pick(
                ["emp", "emp", "b.c", "c", "../x=1", "t" * 300, 5, None]
            ),
            "lsn": self.pick([None, "9", *range(40)]),
            "txId": self.or_null(self.pick(range(30))),
            "ts_ms": self.or_null(self.pick(_TIMES_MS)),
            "snapshot": self.pick(["true", False]),
        }
        payload = {
            "before": make_image(emp_id),
            "after": make_image(emp_id),
            "source": self.pick([source] * 15 + [None, {}, 3]),
            "op": self.pick([*"rccuuuuuddd" * 3, "t", "U", 1, None]),
            "ts_ms": self.pick(_TIMES_MS * 5 + ["1", None]),
        }
        body = json.dumps(
            {"payload": payload},
            ensure_ascii=self.chance(0.5),
            indent=self.pick([None, 1]),
        ).encode()
        malformed = [
            body[:-1],
            body[: len(body) // 2],
            body + b"}",
            body + body,
            body + b",1",
        ]
        return self.pick(malformed) if self.chance(0.05) else body

    def partition(
        self, topic: str, partition_id: int, size: int, make_image
    ) -> list[dict]:
        rows = []
        for offset in sorted(self.random.sample(range(5, 5 + size + size // 8), size)):
            emp_id = self.emp_id()
            key = self.or_null(f'{{"emp_id":{emp_id}}}'.encode(), 0.05)
            rows.append(
                record(offset, self.value(emp_id, make_image), partition_id, topic, key)
            )
        return rows

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        with_duplicates = rows + self.random.choices(rows, k=len(rows) // 5)
        return self.random.sample(with_duplicates, len(with_duplicates))


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    gen = _EdgeCaseGenerator(seed)
    topic_records = [
        *(
            row
            for p in range(3)
            for row in gen.partition("hr.public.emp", p, 120, gen.image)
        ),
        *gen.partition("hr.public.pay_item", 0, 120, gen.pay_image),
        *gen.partition("hr.archive.emp", 0, 20, gen.image),
    ]
    checkpoints = [
        (0, 0, 30, True),
        (1, 0, 60, True),
        (2, 0, 90, False),
        (0, 1, 2, True),
    ]
    checkpoints += [(2, 2, 50, False), (0, 9, 4, True)]
    bronze = [
        row
        | {"bronze_id": 3 * i - 20, "batch_no": gen.pick(_BATCH_NUMBERS)}
        | {"ingested_at": gen.pick(_TIMESTAMPS)}
        | ({"cdc_ts_ms": gen.pick(_TIMES_MS)} if gen.chance(0.3) else {})
        for i, row in enumerate(gen.with_repeats([gen.event() for _ in range(350)]))
    ]
    history = [
        gen.state(gen.or_null(gen.pick([gen.emp_id(), *range(60, 63)])))
        | {"is_deleted": gen.chance(0.2), "batch_no": gen.pick(_BATCH_NUMBERS)}
        for _ in range(500)
    ]
    nullable_columns = ("hire_date", "updated_at")
    source = [gen.row(emp_id, nullable_columns) for emp_id in range(0, 70)]
    return {
        "emp_topic": gen.with_repeats(topic_records),
        "topic_checkpoint": [
            dict(
                zip(
                    ("batch_no", "msg_partition", "next_offset", "is_committed"),
                    checkpoint,
                )
            )
            | {"topic": "hr.public.emp"}
            for checkpoint in checkpoints
        ],
        "emp_bronze": bronze,
        "emp_history": gen.with_repeats(history),
        "emp_silver": [gen.state(emp_id) for emp_id in [1, *range(20, 100)]],
        "emp_staging": gen.with_repeats(
            [gen.state(gen.or_null(gen.pick(range(120)))) for _ in range(80)]
        ),
        "emp_source": source,
        "emp_source_next": [
            *(
                gen.pick([row, gen.row(row["emp_id"], nullable_columns)])
                for row in source[8:]
            ),
            *(gen.row(emp_id, nullable_columns) for emp_id in (-7, 5_000_000_000)),
        ],
        "orders": [
            {
                "o_orderkey": order_key,
                "o_custkey": gen.or_null(gen.pick(range(20))),
                "o_orderstatus": gen.or_null("O"),
                "o_totalprice": gen.or_null(order_key / 3),
                "o_orderdate": gen.or_null(datetime(1995, 1, gen.pick([1, 2])), 0.4),
                "o_orderpriority": "1-URGENT",
            }
            for order_key in range(60)
        ],
    }


def write_tables(folder: Folder, tables: dict[str, list[dict]]) -> Path:
    """Write each table as a directory of two files, except ``orders``, which is a single file."""
    for name, rows in tables.items():
        if name == "orders":
            pq.write_table(
                make_arrow_table(ORDERS, rows), Path(folder.path) / "orders.parquet"
            )
        else:
            add_table_file(folder, name, rows[::2])
            add_table_file(folder, name, rows[1::2])
    return Path(folder.path)
