import os
from pathlib import Path

import pytest

from tests.builders import write_source_tables
from tests.messy_tables import MessyTableGenerator
from tierwright.session import build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "2g",
        # Disable the JVM's optimising JIT compiler: its overhead outweighs the benefit for hundreds of tiny queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with a half-hour offset and DST to catch unintended timestamp conversions.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("tierwright-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the root directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_rows() -> dict[str, list[dict]]:
    return MessyTableGenerator(seed=1).build()


@pytest.fixture(scope="session")
def messy_dir(messy_rows, tmp_path_factory) -> str:
    return write_source_tables(tmp_path_factory.mktemp("messy"), **messy_rows)
