"""Inputs that make tasks fail, as losing an executor would."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame


def inject_task_failures(df: DataFrame) -> DataFrame:
    """The same rows, from tasks whose first attempt fails after handing all of them on."""

    def fail_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost by the test")

    return df.mapInArrow(fail_once, df.schema)
