"""Shared fixtures for Spark sessions, sample databases and synthetic test databases."""

import os
from itertools import count
from pathlib import Path

import pytest

from shiftledger.operators.skew import GROUP_LIMIT_SETTING
from shiftledger.session import build_session
from tests.support.exports import write_export
from tests.support.messy import generate_messy_tables, with_followups


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def scattered_session(spark):
    """Return a factory for sessions that force skew handling and shuffle joins on small data."""

    def create_session():
        session = spark.newSession()
        session.conf.set(GROUP_LIMIT_SETTING, 16)
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        session.conf.set("spark.sql.shuffle.partitions", 3)
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        session.conf.set("spark.sql.session.timeZone", "America/Santiago")
        return session

    return create_session


@pytest.fixture(params=["plain", "scattered"])
def any_session(request, spark, scattered_session):
    return spark if request.param == "plain" else scattered_session()


@pytest.fixture(scope="session")
def samples():
    """The folder that holds the sample databases sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    tables = with_followups(generate_messy_tables(seed=1), seed=1)
    return write_export(tmp_path_factory.mktemp("messy"), tables)


@pytest.fixture
def export(tmp_path):
    """Return a function that exports the given tables to a new directory, leaving the rest empty."""
    export_ids = count()
    return lambda **tables: write_export(
        tmp_path / f"export_{next(export_ids)}", tables
    )


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"
