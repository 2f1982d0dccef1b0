from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession
from tallyhouse.session import build_session, override_settings


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.driver.memory": "4g",
        # Limit JIT optimisation: thousands of tiny queries each run their generated code only once.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_data_dir() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a session setting for the duration of a test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            override_settings(spark, {name: value})
        )


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(
    request: pytest.FixtureRequest, configure: Callable[[str, object], None]
) -> None:
    """Run a test twice: with default settings and with automatic broadcast joins disabled."""
    if request.param == "shuffle":
        configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def output(tmp_path) -> str:
    """Return an output path that does not exist yet."""
    return str(tmp_path / "output")
