"""Builders for CDC records and small test tables. All personal and malformed data is synthetic."""

from __future__ import annotations

import base64
import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tributary.folders import Folder
from tributary.sources.tables import SCHEMAS

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def wire(unscaled: int, length: int | None = None) -> str:
    """Base64-encode an integer's two's complement bytes, using the minimum length by default."""
    length = length or (~unscaled if unscaled < 0 else unscaled).bit_length() // 8 + 1
    return base64.b64encode(unscaled.to_bytes(length, "big", signed=True)).decode()


def image(emp_id, dept="Sales", cents=100_00, **fields) -> dict:
    salary = None if cents is None else wire(cents)
    return {"emp_id": emp_id, "dept_name": dept, "salary": salary, **fields}


def make_envelope(
    op, ts_ms, before=None, after=None, lsn=None, **source_fields
) -> bytes:
    source_metadata = {"schema": "public", "table": "emp", "lsn": lsn, **source_fields}
    payload = {
        "before": before,
        "after": after,
        "source": source_metadata,
        "op": op,
        "ts_ms": ts_ms,
    }
    return json.dumps({"schema": {"type": "struct"}, "payload": payload}).encode()


def record(
    offset: int, value: bytes | None, partition=0, topic="hr.public.emp", key=b"k"
) -> dict:
    return {
        "msg_offset": offset,
        "topic": topic,
        "msg_partition": partition,
        "msg_key": key,
        "msg_value": value,
        "msg_ts": EPOCH + timedelta(seconds=offset),
        "msg_ts_type": 0,
    }


def records(values: Iterable[bytes | None], first_offset: int = 0) -> list[dict]:
    return [record(offset, value) for offset, value in enumerate(values, first_offset)]


def event(
    bronze_id, emp_id, op, ts_ms, batch_no=0, dept="Sales", salary="100", **columns
) -> dict:
    return {
        "bronze_id": bronze_id,
        "emp_id": emp_id,
        "cdc_op": op,
        "cdc_ts_ms": ts_ms,
        "batch_no": batch_no,
        "dept_name": dept,
        "salary": None if salary is None else Decimal(salary),
        "ingested_at": EPOCH + timedelta(hours=batch_no),
        **columns,
    }


def make_arrow_table(table_or_ddl: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table, taking the schema from a known table name or a DDL string."""
    schema = StructType.fromDDL(SCHEMAS.get(table_or_ddl, table_or_ddl))
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark: SparkSession, table_or_ddl: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_or_ddl, rows))


def add_table_file(folder: Folder, table_name: str, rows: list[dict]) -> Folder:
    """Append a Parquet part file to a table in ``folder`` and return the table's directory."""
    table_dir = Path(folder.path) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_count = len(list(table_dir.iterdir()))
    # Write to a hidden file, then rename, so a running stream never reads a partial file.
    pq.write_table(make_arrow_table(table_name, rows), table_dir / "_arriving")
    (table_dir / "_arriving").rename(table_dir / f"part-{file_count}.parquet")
    return folder / table_dir.name


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as tuples (scalars for a single column), sorted nulls first."""
    selected_df = df.selectExpr(*columns) if columns else df
    rows = [tuple(row) for row in selected_df.collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(selected_df.columns) == 1 else rows
