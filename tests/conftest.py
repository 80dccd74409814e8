from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables, write_tables
from tributary.folders import Folder
from tributary.session import build_session

# Jobs on small test tables finish too quickly to benefit from the JVM's optimizing JIT compiler.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tributary-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            # Fail on codegen compilation errors instead of falling back to slower execution.
            "spark.sql.codegen.fallback": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture(autouse=True)
def no_external_services(monkeypatch):
    """Unset ``TRIBUTARY_*`` environment variables so tests don't use a real broker or database."""
    for name in [name for name in os.environ if name.startswith("TRIBUTARY_")]:
        monkeypatch.delenv(name)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config option for the duration of the test."""
    original_conf = {}

    def set_option(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_option
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> Path:
    return write_tables(
        Folder(spark, str(tmp_path_factory.mktemp("awkward"))),
        generate_edge_case_tables(1),
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> Path:
    tables = {name: [] for name in generate_edge_case_tables(1)}
    return write_tables(Folder(spark, str(tmp_path_factory.mktemp("empty"))), tables)
