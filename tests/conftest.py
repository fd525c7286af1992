import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from stitchwork.cli import discover_jobs, session_builder
from stitchwork.sources.folders import Location
from tests import odd_tables
from tests.helpers import assert_job_schema
from tests.model.tables import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """SparkSession in a time zone with DST. Results must not depend on the session time zone."""
    session = (
        session_builder("stitchwork-tests")
        .master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Santiago")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    """Sample tables at the smallest scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    """Synthetic tables of edge-case rows."""
    return Tables(odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build()))


@pytest.fixture(scope="session")
def dense(spark, tmp_path_factory):
    """Synthetic tables with many concurrent sessions at all times."""
    return Tables(
        odd_tables.write(
            tmp_path_factory.mktemp("dense"), odd_tables.build_dense_tables()
        )
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return Tables(odd_tables.write(tmp_path_factory.mktemp("empty"), {}))


@pytest.fixture(scope="module")
def job_results(request, spark):
    """Run the jobs for a module's selected tests in a thread pool. Query planning dominates
    on tiny inputs, so this is several times faster than running them sequentially."""

    def run_job(name, tables):
        return discover_jobs()[name](spark, tables.folder).toArrow()

    selected_jobs = [
        (item.callspec.params["name"], item.callspec.params["source"])
        for item in request.session.items
        if item.module is request.module and "job_result" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, source): pool.submit(run_job, name, request.getfixturevalue(source))
        for name, source in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def job_result(job_results, name, source):
    """Schema-validated output of job ``name`` on the tables from the ``source`` fixture."""
    result = job_results[name, source].result()
    assert_job_schema(result, name)
    return result


@pytest.fixture
def tables(request, source):
    return request.getfixturevalue(source)


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, tmp_path)
