"""Tests for the CLI, run in-process with the shared test SparkSession."""

import json
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.samples import add_table_file, make_envelope, image, record, values, wire
from tributary.cli import main
from tributary.plans.catalog import JOBS
from tributary.sources.tables import read_table

STOCK_CONFIG = {
    "server": "shop",
    "schema": "public",
    "table": "stock",
    "keys": ["sku"],
    "columns": {"sku": "string", "shelf": "int", "price": "decimal(24,3)"},
    "summary": {
        "name": "shelves",
        "by": ["shelf"],
        "counted": "sku",
        "measure": "price",
    },
}


def test_replicates_json_configured_table_stage_by_stage(spark, folder, tmp_path):
    items = [
        {"sku": sku, "shelf": 4, "price": wire(n)}
        for sku, n in [("a", 10**20), ("b", 1)]
    ]
    rows = [
        record(offset, make_envelope("c", 1, after=item), topic="stock-changes")
        for offset, item in enumerate(items)
    ]
    archive = add_table_file(folder, "emp_topic", rows)
    (tmp_path / "stock.json").write_text(json.dumps(STOCK_CONFIG))
    common_args = [
        "--root",
        str(tmp_path / "lake"),
        "--table",
        str(tmp_path / "stock.json"),
    ]
    common_args += ["--topic", "stock-changes"]
    for stage in ("gold", "bronze", "silver", "gold"):
        main(["drain", stage, *common_args, "--archive", archive.path])
    main(["show", "gold", *common_args, "--result", str(tmp_path / "result")])
    summary = spark.read.parquet(str(tmp_path / "result"))
    assert values(summary, "shelf", "headcount", "avg_price") == [
        (4, 2, Decimal("50000000000000000.001"))
    ]


def test_bundled_jobs_run_on_exported_layers(spark, folder, capsys, monkeypatch):
    lake_dir = (folder / "lake").path
    export_dir = (folder / "tables").path
    newer, late = (
        record(n, make_envelope("u", 9 - n, after=image(1, dept=str(n))))
        for n in (0, 1)
    )
    for batch in ([newer, newer], [late]):
        main(
            [
                "drain",
                "--root",
                lake_dir,
                "--archive",
                add_table_file(folder, "emp_topic", batch).path,
            ]
        )
    main(["export", export_dir, "--root", lake_dir])
    bronze = read_table(spark, export_dir, "emp_bronze")
    ids = values(bronze.where("ingested_at IS NOT NULL"), "bronze_id")
    assert ids == [1, 2, 2**36 + 1]
    assert values(JOBS["late_events"](spark, export_dir), "bronze_id", "behind_ms") == [
        (ids[2], 1)
    ]
    for name in ("live_employees", "gold_rollup", "history_compaction"):
        assert set(values(JOBS[name](spark, export_dir), "dept_name")) - {None} == {"0"}
    assert pq.read_table(f"{export_dir}/emp_gold.parquet")["dept_name"].to_pylist() == [
        "0"
    ]

    main(["expired", lake_dir, "--hours", "0"])
    layers = [
        Path(path).relative_to(lake_dir).parts[0]
        for path in capsys.readouterr().out.split()
    ]
    assert layers == ["gold"] * 3 + ["silver"]

    monkeypatch.setattr("tributary.operators.ordering._IDS_PER_BATCH", 1)
    with pytest.raises(Exception, match="more events than its 1 ids"):
        main(["export", export_dir, "--root", lake_dir])


def test_job_accepts_parameters(spark, awkward_dir, tmp_path):
    result_path = str(tmp_path / "result")
    main(
        [
            "job",
            "state_as_of",
            str(awkward_dir),
            "moment_ms=-1",
            "--result",
            result_path,
        ]
    )
    assert values(spark.read.parquet(result_path), "max(cdc_ts_ms)") == [-1]


def test_all_jobs_are_listed_with_descriptions(capsys):
    main(["jobs"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(JOBS)


def test_all_jobs_are_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [name for name in JOBS if f"| `{name}` |" not in jobs_doc] == []


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["job", "state_as_of", "tables", "when=1"], "takes moment_ms"),
        (["drain", "--root", "lake"], "TRIBUTARY_KAFKA_SERVERS"),
    ],
)
def test_invalid_arguments_exit_with_error_message(arguments, complaint):
    with pytest.raises(SystemExit, match=complaint):
        main(arguments)
