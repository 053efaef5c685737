import os
import uuid
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_folder
from tests.made_up import write_data_folder
from tripstrata.session import session_builder
from tripstrata.sources.lake import Lake

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with DST, so time-zone-dependent results fail tests.

    Failed tasks are retried, as they would be on a cluster.
    """
    session = (
        session_builder("tripstrata-tests")
        .master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def open_lake(spark, tmp_path):
    """Return a factory that opens the test lake with new database names to mimic an empty catalog."""

    def _open_lake(**options):
        suffix = uuid.uuid4().hex
        db_names = {
            "refined_db": f"refined_{suffix}",
            "trusted_db": f"trusted_{suffix}",
        }
        return Lake.at(spark, tmp_path / "the lake", **{**db_names, **options})

    return _open_lake


@pytest.fixture
def lake(open_lake):
    return open_lake()


@pytest.fixture(scope="session")
def small_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_edge_case_folder(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))
