"""Shared fixtures for the Spark session and test data directories."""

import logging
import os

import pytest

from riskframe.models import encoding, per_group
from riskframe.operators import lookup
from riskframe.session import session_builder
from tests import made_up
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session in a time zone far from UTC, to expose unintended time zone conversions."""
    session = (
        session_builder("riskframe tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Synthetic multi-file tables with many nulls, extreme values, ties, duplicates and hot keys."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), n_files=3, **made_up.edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """A data directory in which every table except ``saved_models`` is empty."""
    tables = {
        name: rows if name == "saved_models" else []
        for name, rows in made_up.edge_case_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture
def session_settings(spark):
    """Yield a function that sets session configs for the duration of the test."""
    changed_keys = set()

    def set_configs(configs):
        changed_keys.update(configs)
        for name, value in configs.items():
            spark.conf.set(name, value)

    yield set_configs
    for name in changed_keys:
        spark.conf.unset(name)


@pytest.fixture
def nothing_is_small(monkeypatch, session_settings):
    """Lower all size thresholds so that small inputs exercise the code paths for large data."""
    monkeypatch.setattr(lookup, "MAX_SMALL_ROWS", 0)
    monkeypatch.setattr(encoding, "MAX_INLINE_LEVELS", 2)
    monkeypatch.setattr(per_group, "MAX_ROWS_PER_TASK", 60)
    monkeypatch.setattr(per_group, "MAX_GROUPS_PER_PASS", 2)
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def reported(caplog):
    """Return a function that lists the metrics logged so far for a subject."""
    caplog.set_level(logging.INFO, logger="riskframe")
    return lambda subject: [
        record.figures
        for record in caplog.records
        if getattr(record, "subject", None) == subject
    ]
