"""Spark session and test data fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firstlook.session import get_session
from tests.support import made_up

UNLOGGED_EVENTS = (
    "SparkListenerTaskStart",
    "SparkListenerTaskEnd",
    "SparkListenerStageSubmitted",
    "SparkListenerStageCompleted",
    "SparkListenerJobStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a session that uses several shuffle partitions even for tiny inputs, like a cluster."""
    session = get_session(
        # Retry failed tasks once, to mimic task retries on a cluster.
        "local[*,2]",
        {
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone far from UTC to verify that no result depends on the time zone.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.driver.memory": "4g",
            # The event log records which query plans were actually executed.
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.excludedPatterns": ",".join(UNLOGGED_EVENTS),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Return the folders of the 'sample', 'awkward' (small edge-case) and 'empty' datasets."""
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    made_up.write_tables(edge_case_dir, **made_up.generate_edge_case_tables())
    made_up.write_tables(empty_dir)
    sample_dir = Path(os.environ["TEST_DATA_DIR"], "sf0.01")
    return {
        "sample": str(sample_dir),
        "awkward": str(edge_case_dir),
        "empty": str(empty_dir),
    }


@pytest.fixture(scope="session")
def table(spark) -> Callable[[str, list[tuple]], DataFrame]:
    """Return a factory that builds a DataFrame from a DDL schema and tuples, preserving NaN."""

    def create_df(ddl: str, rows: list[tuple]) -> DataFrame:
        schema = StructType.fromDDL(ddl)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_df


@pytest.fixture
def setting(spark) -> Iterator[Callable[[str, str], None]]:
    """Override Spark settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
