"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from tests import made_up
from tests.local_session import start_session

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def null_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("null"), **made_up.make_null_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "null", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case, null and empty data directories."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def tokenizer_file(tmp_path_factory) -> str:
    return made_up.write_tokenizer_file(
        tmp_path_factory.mktemp("model") / "tokenizer.json"
    )


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from tuples and a DDL schema."""
    return lambda rows, schema: made_up.create_df(spark, rows, schema)


@pytest.fixture(scope="session")
def edge_records(frame):
    return frame(made_up.EDGE_RECORDS, "seq bigint, id string, text string")


@pytest.fixture
def set_conf(spark):
    """Override Spark session config values and restore them after the test."""
    original_conf = {}

    def override_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
