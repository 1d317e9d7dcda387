"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from functools import partial
from pathlib import Path

import hypothesis
import pytest

from tallymill import build_session
from tests.support import awkward, rows
from tests.support.scale import as_if_large

# Each example runs Spark jobs, and the fixtures shared between examples are stateless.
hypothesis.settings.register_profile(
    "spark",
    max_examples=10,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(hypothesis.HealthCheck),
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with a large UTC offset and daylight saving to expose time zone bugs.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    # Test queries are too short to benefit from the JVM's optimising compiler.
    jvm_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    os.environ.setdefault("SPARK_SUBMIT_OPTS", jvm_options)
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return rows.write_inputs(
        tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1)
    )


@pytest.fixture
def table(spark):
    """Return a factory that builds an input DataFrame from a table name and a list of rows."""
    return partial(rows.frame, spark)


@pytest.fixture
def ledger(table):
    """Return a factory that builds a transfers DataFrame from the given rows."""
    return lambda *transfers: table("transfers", transfers)


@pytest.fixture
def many_partitions(spark):
    with as_if_large(spark):
        yield
