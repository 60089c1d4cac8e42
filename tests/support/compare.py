"""Helpers for comparing results as multisets of rows, with a small floating-point tolerance."""

import io
import json
import math
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples of Python values."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, including duplicates and ignoring order. NaN never matches."""
    actual_rows = sorted(collect_rows(actual), key=_order)
    expected_rows = sorted(map(tuple, expected), key=_order)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str | Path) -> None:
    """Assert that the column names, types and rows match the result of ``sql`` on ``data_dir``."""
    expected = run_sql(sql, data_dir)
    assert _columns(actual) == _columns(expected)
    assert_same_rows(actual, collect_rows(expected))


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run SQL in an in-process DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(conn.sql(sql))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_executed_plans(spark: SparkSession) -> Iterator[str]:
    """Yield every physical plan run so far, including checkpoints, writes and micro-batches."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    [log_path] = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    with zstandard.open(log_path) as events:
        for line in io.BufferedReader(events):
            if b"SQLExecutionStart" in line[:99] and line.endswith(b"\n"):
                yield json.loads(line)["physicalPlanDescription"]


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _order(row: tuple) -> tuple:
    """Build a sort key with non-numeric values first, so rounding errors do not misalign rows."""
    non_numeric = [
        (index, repr(value)) for index, value in enumerate(row) if not _is_number(value)
    ]
    return non_numeric, [float(f"{value:.11g}") for value in row if _is_number(value)]


def _is_number(value: object) -> bool:
    return isinstance(value, int | float) and not isinstance(value, bool)


def _values_match(a: object, b: object) -> bool:
    if _is_number(a) and _is_number(b) and float in (type(a), type(b)):
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-8)
    return a == b
