import os
from pathlib import Path

import pytest

from tests.builders import write_edge_case_data_folder
from tidings import build_session


@pytest.fixture(scope="session")
def shared_dir(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def spark(tmp_path_factory, shared_dir):
    session = build_session(
        "tidings-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": shared_dir,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def release_caches(spark):
    yield
    spark.catalog.clearCache()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample data folders sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_data_folder(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample", "awkward"])
def any_dir(request) -> str:
    """Parametrize a test over the sample data and the small edge-case tables."""
    return request.getfixturevalue(
        "data_dir" if request.param == "sample" else "awkward_dir"
    )
