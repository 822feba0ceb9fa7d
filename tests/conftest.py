import os

import pytest

from editscreen.session import build_session
from tests import invented
from tests.inbox import Inbox
from tests.support import LARGE_SCALE_SETTINGS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session that retries failed tasks, as a cluster would."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the time zone, so test with one that has a half-hour offset and DST.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _recorded_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the tables of {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_tables():
    return _recorded_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return _recorded_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return invented.write_tables(tmp_path_factory.mktemp("odd"), invented.odd_tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    artifact_tables = {
        name: invented.odd_tables()[name] for name in ("stored_filters", "model_trees")
    }
    return invented.write_tables(tmp_path_factory.mktemp("empty"), artifact_tables)


@pytest.fixture
def events(spark, tmp_path):
    return Inbox(spark, tmp_path, "edit_events")


@pytest.fixture
def lines(spark, tmp_path):
    return Inbox(spark, tmp_path, "edit_lines")


@pytest.fixture
def large_scale_plans(spark):
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(params=["small_scale", "large_scale"])
def either_scale(request):
    """Run a test once with the default query plans and once with ``large_scale_plans``."""
    if request.param == "large_scale":
        request.getfixturevalue("large_scale_plans")
