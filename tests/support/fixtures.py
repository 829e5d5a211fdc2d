"""Shared fixtures for the Spark session and input datasets."""

import os
from functools import cache

import pytest

from pagesheaf.session import build_session
from pagesheaf.sources.tables import InputTables
from tests.support.model import Model
from tests.support.odd_tables import (
    generate_edge_case_tables,
    make_settings_tables,
    write_tables,
)

get_cached_model = cache(Model)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "3",
        # Small test inputs must still span multiple partitions, as large inputs do.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # The test data spans a daylight saving time gap in this zone, which must not affect results.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("pagesheaf-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd tables"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), make_settings_tables())


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request):
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def tables(spark, odd_dir):
    return InputTables(spark, odd_dir)


@pytest.fixture
def model(odd_dir):
    return get_cached_model(odd_dir)
