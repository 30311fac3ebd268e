import os
import threading
from pathlib import Path

import pytest

from adtally.session import build_session
from adtally.sources.store import Store

pytest.register_assert_rewrite("tests.support")

LOSSES = 20


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR that queries run on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session that retries failed tasks and stages, as a cluster does.

    The session time zone has a half-hour offset (UTC+05:30); results must not depend on it.
    """
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            # The optimizing JIT compiler is not worth its overhead for thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.stage.maxConsecutiveAttempts": "50",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kolkata",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample(request) -> str:
    """Return the directory containing the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], request.config.getoption("--sample")))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def vanishing_shuffle_output(spark):
    """Simulate executor loss by repeatedly unregistering all shuffle output during a test."""
    spark_env = spark.sparkContext._jsc.sc().env()
    executor_id = spark_env.executorId()
    stop_event = threading.Event()

    def drop_shuffle_output():
        for _ in range(LOSSES):
            if not stop_event.wait(0.6):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(executor_id)

    fault_injector = threading.Thread(target=drop_shuffle_output)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()
