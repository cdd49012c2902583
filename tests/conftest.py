import os
from functools import cache

import pytest

from beatbook import Warehouse, build_session
from beatbook.jobs.parallel import side_by_side
from tests.awkward_tables import make_edge_case_tables
from tests.support import write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01,awkward,empty",
        help="the inputs of the whole-query tests: 'awkward', 'empty' or folders in TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir", metafunc.config.getoption("--tables").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Allow two attempts per task, which the retry tests require.
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a zone far from UTC with a half-hour offset to expose any dependency on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.log.level": "ERROR",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        spark, tmp_path_factory.mktemp("awkward"), make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def data_dirs(pytestconfig, awkward_dir, empty_dir):
    generated_dirs = {"awkward": awkward_dir, "empty": empty_dir}
    names = pytestconfig.getoption("--tables").split(",")
    return {
        name: generated_dirs.get(name)
        or os.path.join(os.environ["TEST_DATA_DIR"], name)
        for name in names
    }


@pytest.fixture
def data_dir(request, data_dirs):
    return data_dirs[request.param]


@pytest.fixture(scope="session")
def results_by_folder(spark, data_dirs):
    """Return a function that runs a query on all inputs concurrently, since one small input leaves most cores idle."""

    @cache
    def run_on_all_inputs(query):
        with side_by_side(spark) as submit:
            return {
                folder: submit(lambda path: query(spark, path).toArrow(), folder)
                for folder in data_dirs.values()
            }

    return run_on_all_inputs


@pytest.fixture
def result_of(results_by_folder, data_dir):
    """Return a function that gets a query's full result for the test's `data_dir`."""
    return lambda query: results_by_folder(query)[data_dir].result()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
