"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_tables
from tests.support import write_tables
from wearline import schemas as S
from wearline.session import build_session
from wearline.settings import MIN_SEGMENT_ROWS
from wearline.sources.readers import from_records


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        # This zone has a DST transition within the data's time range; results must not depend on the time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to the provided dataset of about 20 units."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def fleet_dir() -> str:
    """Return the path to the provided dataset of about 200 units, large enough to evaluate a model."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    """Write the small dataset with boundary-value and malformed rows added, and return its path."""
    return write_edge_case_tables(Path(small_dir), tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write a dataset in which every table is empty, and return its path."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(S.TABLE_SCHEMAS, ())
    )


@pytest.fixture
def table(spark):
    """Build a DataFrame from records using the named table's declared schema."""
    return lambda name, records: from_records(spark, records, S.TABLE_SCHEMAS[name])


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on tables given as records; all other tables are empty."""
    return lambda job, **tables: job(
        spark,
        write_tables(
            tmp_path / "tables", **dict.fromkeys(S.TABLE_SCHEMAS, ()) | tables
        ),
    )


@pytest.fixture
def configure(spark):
    """Override Spark configs for one test. Keys are unset on teardown, so only override those at their default."""
    overridden_keys = []

    def set_conf(key, value):
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def tiny_segments(configure):
    """Lower the minimum segment size so that even small groups are split into segments."""
    configure(MIN_SEGMENT_ROWS.key, "4")
