"""Spark session and sample data fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from tallyhouse.lakehouse import Lakehouse
from tallyhouse.session import get_or_create_session
from tallyhouse.sources.filesystem import Location
from tallyhouse.workspace import CHECKPOINT_DIR_KEY
from tests import made_up

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_or_create_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_DIR_KEY, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Return the directories of the sample, synthetic dirty and near-empty datasets."""
    return {
        "sample": str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"),
        "awkward": made_up.write_data_folder(
            tmp_path_factory.mktemp("awkward"), **made_up.make_dirty_tables()
        ),
        "bare": made_up.write_data_folder(
            tmp_path_factory.mktemp("bare"), **made_up.make_empty_tables()
        ),
    }


@pytest.fixture(params=["sample", "awkward", "bare"])
def any_folder(request, folders) -> str:
    return folders[request.param]


@pytest.fixture
def lakehouse(tmp_path) -> Lakehouse:
    return Lakehouse.under(str(tmp_path / "lakehouse"))


@pytest.fixture
def moved(monkeypatch) -> list[str]:
    """Record the names of the files and directories that the library renames during a test."""
    moved_names = []
    original_move_to = Location.move_to

    def spy_move_to(source, target):
        moved_names.append(Path(source.path).name)
        original_move_to(source, target)

    monkeypatch.setattr(Location, "move_to", spy_move_to)
    return moved_names


@pytest.fixture
def last_write_plan(spark):
    """Provide a function that returns the physical plan of Spark's most recent file write."""

    def get_plan() -> str:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        plans = (
            executions.apply(i).physicalPlanDescription()
            for i in reversed(range(executions.size()))
        )
        return (
            next(plan for plan in plans if "WriteFiles" in plan)
            .split("\n\n")[0]
            .split("== Initial Plan ==")[0]
        )

    return get_plan


@pytest.fixture
def configure(spark):
    """Override the session's SQL settings for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
