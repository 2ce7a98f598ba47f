from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from fieldlake.catalogue import discover_queries
from fieldlake.expected import load_expected_sql
from fieldlake.session import build_session
from fieldlake.sources.folders import ScratchFolder
from fieldlake.sources.tables import Warehouse
from tests.awkward import write_edge_case_snapshot
from tests.compare import get_physical_plan, run_sql


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST. Results must not depend on the time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "fieldlake tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m "
                f"-Dderby.stream.error.file={base_dir}/derby.log"
            ),
            "spark.sql.shuffle.partitions": "8",
            # On tiny inputs, zeroing large memory pages and whole-stage codegen dominate runtime.
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.wholeStage": "false",
            "spark.sql.leafNodeDefaultParallelism": "3",
            "spark.sql.session.timeZone": "America/Chicago",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def scratch(spark):
    with ScratchFolder(spark) as folder:
        yield folder


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "warehouse"))


@pytest.fixture
def landing(tmp_path) -> Path:
    folder = tmp_path / "landing"
    folder.mkdir()
    return folder


@pytest.fixture(scope="session")
def query_runs(request, spark, test_data, tmp_path_factory):
    """Map each selected query and dataset to a future of (result, plan, expected result)."""
    session = spark.newSession()
    queries = discover_queries()
    session.conf.set("spark.sql.codegen.wholeStage", "true")
    data_dirs = {
        "sample": str(test_data / "sf0.01"),
        "awkward": write_edge_case_snapshot(tmp_path_factory.mktemp("awkward")),
    }

    def run_query(name: str, data: str):
        result = queries[name](session, data_dirs[data])
        return (
            result.toArrow(),
            get_physical_plan(result),
            run_sql(load_expected_sql(name), data_dirs[data]),
        )

    cases = [
        item.callspec.params for item in request.session.items if _uses_query_runs(item)
    ]
    with ThreadPoolExecutor(3) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session", autouse=True)
def start_queries_early(request):
    """Run the named queries concurrently with other tests, as small jobs leave most cores idle."""
    if any(map(_uses_query_runs, request.session.items)):
        request.getfixturevalue("query_runs")


def pytest_collection_modifyitems(items):
    items.sort(key=_uses_query_runs)


def _uses_query_runs(item) -> bool:
    return "query_runs" in item.fixturenames
