import os

import pytest

from pitlake.session import start_session
from tests.support import plans_for_huge_inputs, write_exports


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        {
            # Use four cores and retry a failed task once.
            "spark.master": "local[4,2]",
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny jobs, where JIT and codegen cost more than they save.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.codegen.wholeStage": "false",
            "spark.sql.shuffle.partitions": "3",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_exports(samples):
    return os.path.join(samples, "sf0.001")


@pytest.fixture(scope="session")
def medium_exports(samples):
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def empty_exports(spark, tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_huge(spark):
    with plans_for_huge_inputs(spark):
        yield


@pytest.fixture(params=["ordinary", "as_if_huge"])
def either_plan(request):
    """Run a test twice, using the query plans for small inputs and for very large inputs."""
    if request.param == "as_if_huge":
        request.getfixturevalue("as_if_huge")
