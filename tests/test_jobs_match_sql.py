"""Check that each job with a reference SQL query matches it on three datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import EXPECTED_SQL, assert_job_matches_sql
from tributary.operators.timeline import SMALL_TABLE_ROWS_CONF
from tributary.plans.catalog import JOBS

_MAX_CONCURRENT_JOBS = 4


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, awkward_dir, empty_dir):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle.

    The edge-case dataset runs with large-table query plans and a non-UTC time zone.
    """
    large_table_session = spark.newSession()
    large_table_session.conf.set(SMALL_TABLE_ROWS_CONF, "1")
    large_table_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    large_table_session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    setups = {
        "sample": (spark, data_root / "sf0.01"),
        "awkward": (large_table_session, awkward_dir),
        "empty": (spark, empty_dir),
    }
    selected = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = {}
        for item in selected:
            tables, name = item.callspec.params["tables"], item.callspec.params["name"]
            session, data_dir = setups[tables]
            futures[tables, name] = pool.submit(
                assert_job_matches_sql, session, name, data_dir
            )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED_SQL)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_job_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()


@pytest.mark.parametrize("name", [name for name in JOBS if name not in EXPECTED_SQL])
def test_job_without_reference_sql_handles_empty_tables(spark, empty_dir, name):
    rows = JOBS[name](spark, str(empty_dir)).collect()
    assert all(row.asDict().get("is_skipped") for row in rows)
