import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from headrace import Warehouse, session_builder
from tests.landing import Landing
from tests.odd_rows import EDGE_CASE_ROWS


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR to run the jobs on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use an unusual UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = (
        session_builder("tests").master("local[*,2]").config(map=settings).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def landed(spark, sample_tables, request, tmp_path_factory):
    """Return a landing zone containing the sample tables with handwritten edge-case rows appended."""
    landing = Landing(tmp_path_factory.mktemp("landing"))
    landing.add_all(Landing(sample_tables / request.config.getoption("--tables")))
    for table, rows in EDGE_CASE_ROWS.items():
        landing.add(table, rows)
    return landing


@pytest.fixture(scope="module")
def in_background(request):
    """Yield a helper that submits a function to a thread pool for each ``job`` in the module's selected tests.

    Small Spark jobs spend most of their time waiting, so this is much faster than running them sequentially.
    """
    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield lambda run_job: {job: pool.submit(run_job, job) for job in jobs}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def landing(spark, tmp_path):
    """Return an empty landing zone."""
    return Landing(tmp_path / "landing")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def jobs_begun(spark):
    """Return a callable that reports how many Spark jobs the session has submitted."""
    return spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of a test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
