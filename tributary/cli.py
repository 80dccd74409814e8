"""Run pipeline stages continuously or until drained, inspect their tables, or run a bundled job."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import signal
import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from tributary import hr
from tributary.folders import Folder, create_empty_df
from tributary.operators.decode import ImageRule
from tributary.plans.catalog import JOBS
from tributary.session import build_session
from tributary.sinks.versions import find_versioned_folders
from tributary.sources.topic import RECORD_SCHEMA, KafkaSettings, stream_archive
from tributary.spec import SummarySpec, TableSpec
from tributary.streaming.medallion import Medallion, await_any, standing
from tributary.streaming.stage import Stage
from tributary.warehouse.database import Database, JdbcSettings
from tributary.warehouse.sql import SqlWarehouse

_STAGES = ("bronze", "silver", "gold")

_TABLES: dict[str, Callable[[Medallion], DataFrame]] = {
    "bronze": lambda medallion: medallion.bronze.events.read(),
    "quarantine": lambda medallion: medallion.bronze.quarantine.read(),
    "history": lambda medallion: medallion.silver.history.read(),
    "silver": lambda medallion: medallion.silver.current.read(),
    "gold": lambda medallion: medallion.gold.read(),
    "progress": Medallion.progress,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tributary").setLevel(logging.INFO)
    options.run(options)


def _build_parser() -> argparse.ArgumentParser:
    layer_args = argparse.ArgumentParser(add_help=False)
    layer_args.add_argument(
        "--root", required=True, help="shared folder for layers and checkpoints"
    )
    layer_args.add_argument(
        "--table", type=Path, help="JSON description; default: the employee table"
    )
    layer_args.add_argument(
        "--server", help="topic prefix, if it is not the description's"
    )
    layer_args.add_argument(
        "--topic", help="the topic's whole name, if it has another form"
    )
    layer_args.add_argument(
        "--image",
        choices=get_args(ImageRule),
        default="coalesce",
        help="fill nulls of the after image from before (default), or take one whole image",
    )
    layer_args.add_argument(
        "--last-batch-wins",
        action="store_true",
        help="let a late event overwrite newer state",
    )

    stage_args = argparse.ArgumentParser(add_help=False, parents=[layer_args])
    stage_args.add_argument(
        "stages", nargs="*", choices=_STAGES, help="default: all of them"
    )
    stage_args.add_argument(
        "--archive", help="read records from this Parquet folder, not from Kafka"
    )
    stage_args.add_argument(
        "--max-batch-bytes", type=int, help="bound on a batch of archived records"
    )

    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--result", help="new folder for all rows; default: print the first ones"
    )

    parser = argparse.ArgumentParser(prog="tributary", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    serve = commands.add_parser(
        "serve", parents=[stage_args], help="run stages until stopped"
    )
    serve.add_argument(
        "--interval", type=float, help="seconds; default: 10, 15 and 20 by stage"
    )
    serve.set_defaults(run=_serve)
    drain = commands.add_parser(
        "drain", parents=[stage_args], help="process what has arrived and stop"
    )
    drain.set_defaults(run=_drain)
    show = commands.add_parser(
        "show", parents=[layer_args, output_args], help="read a stored table"
    )
    show.add_argument("name", choices=_TABLES)
    show.set_defaults(run=_show)
    export = commands.add_parser(
        "export", parents=[layer_args], help="copy layers for the jobs"
    )
    export.add_argument("data_dir", help="folder that takes the tables")
    export.set_defaults(run=_export)
    redrive = commands.add_parser(
        "redrive", parents=[layer_args], help="requeue bare payloads"
    )
    redrive.set_defaults(run=_redrive)
    expired = commands.add_parser(
        "expired", help="list superseded files that may be deleted"
    )
    expired.add_argument("root", help="folder to search")
    expired.add_argument(
        "--hours", type=float, default=24, help="the longest that a reader runs"
    )
    expired.set_defaults(run=_list_expired)
    job = commands.add_parser("job", parents=[output_args], help="run a bundled job")
    job.add_argument("name", choices=JOBS, metavar="name")
    job.add_argument("data_dir", help="folder that holds the tables")
    job.add_argument(
        "settings", nargs="*", metavar="parameter=value", help="such as out_dir=..."
    )
    job.set_defaults(run=_run_job)
    commands.add_parser("jobs", help="list the bundled jobs").set_defaults(
        run=_list_jobs
    )
    return parser


def _serve(options: argparse.Namespace) -> None:
    stages = _select_stages(options)
    stop_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    with standing(stages, options.interval, stop_event.is_set) as services:
        await_any(services, until=stop_event.is_set)


def _drain(options: argparse.Namespace) -> None:
    for stage in _select_stages(options):
        stage.drain()


def _show(options: argparse.Namespace) -> None:
    medallion = _open_stored_medallion(options)
    if options.name == "gold" and medallion.gold is None:
        raise SystemExit("the table's description has no summary")
    _write_or_show(_TABLES[options.name](medallion), options.result)


def _export(options: argparse.Namespace) -> None:
    medallion = _open_stored_medallion(options)
    medallion.export(Folder(medallion.bronze.folder.spark, options.data_dir))


def _redrive(options: argparse.Namespace) -> None:
    print(
        f"{_open_stored_medallion(options).bronze.redrive()} events queued for bronze"
    )


def _list_expired(options: argparse.Namespace) -> None:
    for table in find_versioned_folders(
        Folder(build_session("tributary expired"), options.root)
    ):
        for path in table.expired(timedelta(hours=options.hours)):
            print(path)


def _run_job(options: argparse.Namespace) -> None:
    job = JOBS[options.name]
    defaults = job.__kwdefaults__ or {}
    job_kwargs = {}
    for name, _, value in (setting.partition("=") for setting in options.settings):
        if name not in defaults:
            raise SystemExit(
                f"{options.name} takes {', '.join(defaults) or 'no parameters'}"
            )
        job_kwargs[name] = int(value) if isinstance(defaults[name], int) else value
    spark = build_session(f"tributary {options.name}")
    _write_or_show(job(spark, options.data_dir, **job_kwargs), options.result)


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _write_or_show(df: DataFrame, path: str | None) -> None:
    if path:
        df.write.parquet(path)
    else:
        df.show(truncate=40)


def _select_stages(options: argparse.Namespace) -> list[Stage]:
    kafka_settings = KafkaSettings.from_env()
    if not options.archive and kafka_settings is None:
        raise SystemExit("give --archive, or name a broker in TRIBUTARY_KAFKA_SERVERS")

    def read_topic(spark: SparkSession, topic: str) -> DataFrame:
        if options.archive:
            archive = Folder(spark, options.archive)
            root = Folder(spark, options.root)
            return stream_archive(archive, options.max_batch_bytes, reader=root)
        return kafka_settings.stream(spark, topic)

    stage_names = options.stages or _STAGES
    return [
        stage
        for stage in _build_medallion(options, read_topic).stages
        if stage.name in stage_names
    ]


def _open_stored_medallion(options: argparse.Namespace) -> Medallion:
    return _build_medallion(
        options, lambda spark, _: create_empty_df(spark, RECORD_SCHEMA)
    )


def _build_medallion(
    options: argparse.Namespace, read_topic: Callable[[SparkSession, str], DataFrame]
) -> Medallion:
    spec, summary, column_widths = _load_table_config(options.table)
    spec = replace(spec, server=options.server or spec.server)
    spec = replace(spec, topic_name=options.topic or spec.topic)
    spark = build_session(f"tributary {spec.topic}")
    root = Folder(spark, options.root)
    warehouse = None
    if jdbc_settings := JdbcSettings.from_env():
        warehouse = SqlWarehouse(
            Database(spark, jdbc_settings), root / "warehouse", column_widths
        )
    return Medallion(
        read_topic(spark, spec.topic),
        root,
        spec,
        summary,
        warehouse,
        image=options.image,
        guard=not options.last_batch_wins,
    )


def _load_table_config(
    path: Path | None,
) -> tuple[TableSpec, SummarySpec | None, Mapping[str, int]]:
    if path is None:
        return hr.EMPLOYEES, hr.DEPARTMENTS, hr.WAREHOUSE_WIDTHS
    config = json.loads(path.read_text())
    summary = config.pop("summary", None)
    column_widths = config.pop("widths", {})
    return (
        TableSpec(**config),
        SummarySpec(**summary) if summary else None,
        column_widths,
    )
