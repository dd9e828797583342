from __future__ import annotations

import pytest

from kerbline.session import build_session
from tests.awkward import generate_edge_case_rows
from tests.inputs import StreamJobHarness, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "kerbline tests",
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "3",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        dict.fromkeys(generate_edge_case_rows(seed=1), []),
    )


@pytest.fixture
def pipeline(spark, tmp_path):
    """Return a factory for harnesses that feed input to a streaming job incrementally."""
    return lambda job, *tables, **options: StreamJobHarness(
        spark, tmp_path, job, tables, options
    )
