import os
from pathlib import Path

import pytest

from tallyhouse import build_session, open_source
from tests.awkward import generate_edge_case_tables
from tests.shop import SHOP
from tests.support import write_extract


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with task retries and a DST time zone; neither should affect results."""
    return build_session(
        {
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def extracts(data_dir, tmp_path_factory) -> dict[str, str]:
    """Return the paths of the realistic sample, edge-case and empty extracts."""
    return {
        "sample": str(data_dir / "sf0.01"),
        "awkward": write_extract(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
        ),
        "empty": write_extract(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="session")
def shop(spark, tmp_path_factory):
    return open_source(spark, write_extract(tmp_path_factory.mktemp("shop"), SHOP))
