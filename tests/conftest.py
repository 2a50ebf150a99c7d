import os
from pathlib import Path

import pytest

from tests import awkward_tables, samples
from tripflow.session import get_or_create_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a fractional UTC offset with DST to catch results that depend on the time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        # The many small test jobs finish before the optimizing JIT compiler would pay off.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
    }
    session = get_or_create_session("tripflow-tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def generated(data_root) -> str:
    """Path to a dataset of several thousand realistic trips."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Path to a dataset of a few hundred rows covering boundary values and invalid input."""
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_tables.build_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Path to a dataset with cluster centres but no trips in any table."""
    return samples.write_tables(tmp_path_factory.mktemp("empty"))
