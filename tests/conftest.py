import os

import pytest

from stockloom.session import build_session
from stockloom.settings import ROWS_PER_GROUP_CONF
from stockloom.sources.extracts import Extracts
from stockloom.sources.tables import TableSet
from tests.chain import write_extracts
from tests.messy_chain import generate_messy_tables
from tests.support import Stop, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Use neither UTC nor the stores' time zone to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the smallest set of sample extracts."""
    return _sample_path("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    """Return the path to sample extracts with enough transactions for training and estimation."""
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory):
    return write_extracts(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture
def extracts(spark, tmp_path_factory):
    """Return a factory that builds `Extracts` for the three-store chain from the given tables."""
    return lambda **tables: Extracts(
        spark, write_extracts(tmp_path_factory.mktemp("extracts"), **tables)
    )


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def reopen(spark, output_dir):
    """Return a factory that opens a fresh `TableSet` on the output directory, as a new job would."""
    return lambda: TableSet(spark, output_dir)


@pytest.fixture
def as_if_large(spark):
    """Force large-scale code paths on small data: no auto-broadcast or partition coalescing, keys split into blocks."""
    large_scale_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        ROWS_PER_GROUP_CONF: "20",
    }
    with settings(spark, large_scale_conf):
        yield


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a function that injects a `Stop` failure before the nth upcoming commit, or after it if `after` is set."""

    def inject_failure(number=1, after=False):
        original_commit, calls = TableSet.commit, []

        def failing_commit(tables):
            calls.append(tables)
            if len(calls) != number or after:
                original_commit(tables)
            if len(calls) == number:
                raise Stop

        monkeypatch.setattr(TableSet, "commit", failing_commit)

    return inject_failure
