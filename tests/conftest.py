"""Shared fixtures: a local Spark session and test data directories."""

import uuid
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward import make_edge_case_tables, write_tables
from tests.support import LARGE_DATA_CONF, sample_dir
from wastelens.operators import lookup
from wastelens.session import build_session
from wastelens.sources.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        # The suite runs thousands of tiny jobs, which finish faster without the C2 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Use a time zone with DST to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(tmp_path) -> Lake:
    return Lake(str(tmp_path / "lake"), database=f"test_{uuid.uuid4().hex}")


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides Spark config values, and restore the originals on teardown."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure) -> None:
    for key, value in LARGE_DATA_CONF.items():
        configure(key, value)


@pytest.fixture
def shuffled_by_lookups(configure, monkeypatch) -> list[int]:
    """Lower the broadcast limit so that 100 keys exceed it, and record how many rows each lookup shuffles."""
    configure(lookup.BROADCAST_LIMIT_SETTING, "2000")
    row_counts = []
    original_join = lookup._salted_join

    def salted_join_spy(df, *args):
        row_counts.append(df.count())
        return original_join(df, *args)

    monkeypatch.setattr(lookup, "_salted_join", salted_join_spy)
    return row_counts


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return (
        sample_dir("sf0.01")
        if request.param == "sample"
        else request.getfixturevalue(f"{request.param}_dir")
    )
