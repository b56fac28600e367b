from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial

import pytest
from pyspark.sql import SparkSession

from shelfcast.operators import joins
from shelfcast.session import CHECKPOINT_SETTING, build_session
from shelfcast.sources.warehouse import Warehouse
from tests.support.running import settings
from tests.support.tables import make_edge_case_tables, write_source

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    local_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "2000",
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", local_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_sample_data_path(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_source() -> str:
    return get_sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_source() -> str:
    return get_sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def nothing_is_small(spark, monkeypatch) -> Iterator[None]:
    """Force the join strategies used for very large tables."""
    monkeypatch.setattr(joins, "TASK_BYTES", 0)
    monkeypatch.setattr(joins, "split_join", partial(joins.split_join, hot_rows=1))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
