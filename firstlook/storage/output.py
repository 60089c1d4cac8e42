"""Versioned job output: a folder of Parquet tables that are committed together atomically.

A job writes its tables to a new subfolder, then commits a small versioned index of each table's
current paths. Readers use the latest index. A rerun therefore replaces the output, an interrupted
run leaves the previous output intact, and no file is ever deleted::

    <output>/_index/00000002.json
    <output>/00000001-3f9a1c2e/report/part-....parquet
    <output>/00000002-b07d44a9/report/part-....parquet

An output folder supports one writer at a time and any number of concurrent readers.
"""

import copy
import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import chain, count
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from firstlook.concurrency import map_concurrently
from firstlook.functions.sql import quote_all
from firstlook.session import LISTING_PARALLELISM_KEY, task_per_core
from firstlook.storage.files import Folder

# Compaction threshold for appends: this many parts at one level merge into one at the next.
PARTS_TO_MERGE = 8

_PART = "_part"
_SUBFOLDER = re.compile(r"(?P<version>[0-9]{8})-[0-9a-f]{8}")


class Tables:
    """A set of named tables and their job metadata, such as counts and progress."""

    def __init__(self, spark: SparkSession, folder: str, index: dict[str, Any]) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._index = index

    @property
    def names(self) -> list[str]:
        """The sorted table names."""
        return sorted(self._index["tables"])

    @property
    def notes(self) -> dict[str, Any]:
        """JSON-serializable job metadata, committed together with the tables."""
        return self._index["notes"]

    def paths(self, name: str, parts: Collection[str] | None = None) -> list[str]:
        """Return a table's Parquet folders, optionally restricted to ``parts``."""
        return [
            f"{self.folder}/{path}"
            for part, path in self._table(name)["parts"].items()
            if parts is None or part in parts
        ]

    def read(self, name: str, parts: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally restricted to ``parts``."""
        schema = StructType.fromJson(self._table(name)["schema"])
        with task_per_core(self.spark, LISTING_PARALLELISM_KEY):
            return self.spark.read.schema(schema).parquet(*self.paths(name, parts))

    def _subfolders(self, path: str = "") -> list[str]:
        """List the subfolders of ``path``, relative to the output root."""
        names = Folder(self.spark, f"{self.folder}/{path}").subfolders()
        return [str(PurePosixPath(path, name)) for name in names]

    def _table(self, name: str) -> dict[str, Any]:
        if name not in self._index["tables"]:
            raise KeyError(f"no table {name!r} in {self.folder}; it has {self.names}")
        return self._index["tables"][name]


class OutputTransaction(Tables):
    """Staged changes for the next version of an output folder. Each table can be written once.

    A transaction reads its own writes. Other readers cannot see them until it commits.
    """

    def __init__(self, snapshot: Tables, version: int) -> None:
        super().__init__(
            snapshot.spark, snapshot.folder, copy.deepcopy(snapshot._index)
        )
        self._subfolder = f"{version:08d}-{uuid.uuid4().hex[:8]}"

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Overwrite the entire table with ``df``."""
        self._record(name, df.schema, {"all": self._write(name, df, partition_by)})

    def replace_all(self, builders: Mapping[str, Callable[[], DataFrame]]) -> None:
        """Build and overwrite several independent tables concurrently."""
        map_concurrently(
            self.spark, lambda name: self.replace(name, builders[name]()), builders
        )

    def append(
        self,
        name: str,
        df: DataFrame,
        reduce: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Append ``df`` to the table and return the new rows, read back from storage.

        Tiered compaction keeps both the part count and the write amplification logarithmic in the
        number of appends. ``reduce`` is applied during compaction, e.g. to deduplicate rows.
        """
        return self._add(name, df.schema, self._write(name, df), reduce)

    def split(
        self,
        df: DataFrame,
        table_expr: str,
        columns: Mapping[str, Sequence[str]],
        append: bool = False,
    ) -> list[DataFrame]:
        """Write several tables in one pass over ``df`` and return the rows written to each.

        ``table_expr`` evaluates to a row's target table, and ``columns`` maps each table to its
        columns. Every table's files physically contain the union of those columns.
        """
        all_columns = quote_all(dict.fromkeys(chain(*columns.values())))
        path = self._write(
            "-".join(columns),
            df.selectExpr(*all_columns, f"{table_expr} AS {_PART}"),
            _PART,
        )
        written_paths = self._subfolders(path)
        results = []
        for name, table_columns in columns.items():
            schema = df.select(*quote_all(table_columns)).schema
            part_path = f"{path}/{_PART}={name}"
            self._record(name, schema, self._parts(name) if append else {})
            results.append(
                self._add(name, schema, part_path)
                if part_path in written_paths
                else self.read(name, [])
            )
        return results

    def replace_parts(
        self,
        name: str,
        df: DataFrame,
        partition_expr: str,
        parts: Collection[str] | None = None,
    ) -> None:
        """Overwrite only the partitions listed in ``parts`` with ``df``, or all of them if None.

        ``partition_expr`` evaluates to a row's partition name, made of letters, digits and dashes.
        """
        path = self._write(
            name, df.selectExpr("*", f"{partition_expr} AS {_PART}"), _PART
        )
        new_parts = {
            part_path.rpartition("=")[2]: part_path
            for part_path in self._subfolders(path)
        }
        retained_parts = {}
        if parts is not None:
            if unexpected_parts := sorted(new_parts.keys() - set(parts)):
                raise ValueError(
                    f"{name} has rows for the parts {unexpected_parts}, which were not listed"
                )
            retained_parts = {
                key: part_path
                for key, part_path in self._parts(name).items()
                if key not in parts
            }
        self._record(name, df.schema, retained_parts | new_parts)

    def declare(self, name: str, schema: StructType) -> None:
        """Register the table's schema, creating an empty table if needed. No Spark job is run."""
        self._record(name, schema, self._parts(name))

    def _add(
        self,
        name: str,
        schema: StructType,
        path: str,
        reduce: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        new_part = f"0:{self._subfolder}"
        self._record(name, schema, self._parts(name) | {new_part: path})
        appended_df = self.read(name, [new_part])
        for level in count():
            parts = self._parts(name)
            level_parts = [part for part in parts if part.startswith(f"{level}:")]
            if len(level_parts) < PARTS_TO_MERGE:
                return appended_df
            level_df = self.read(name, level_parts)
            compacted_df = reduce(level_df) if reduce else level_df.hint("rebalance")
            retained_parts = {
                part: part_path
                for part, part_path in parts.items()
                if part not in level_parts
            }
            path = self._write(f"{name}.{level + 1}", compacted_df)
            self._record(
                name, schema, retained_parts | {f"{level + 1}:{self._subfolder}": path}
            )

    def _parts(self, name: str) -> dict[str, str]:
        return self._index["tables"].get(name, {}).get("parts", {})

    def _write(self, name: str, df: DataFrame, partition_by: str | None = None) -> str:
        path = f"{self._subfolder}/{name}"
        df.write.parquet(f"{self.folder}/{path}", partitionBy=partition_by)
        return path

    def _record(self, name: str, schema: StructType, parts: dict[str, str]) -> None:
        self._index["tables"][name] = {
            "schema": schema.toNullable().jsonValue(),
            "parts": parts,
        }


class Output(Tables):
    """A snapshot of an output folder at its latest committed version."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, {"tables": {}, "notes": {}})
        self._indexes = Folder(spark, f"{self.folder}/_index")
        self.version = self._newest_version()
        if self.version:
            self._index = json.loads(
                self._indexes.read_text(_index_file_name(self.version))
            )

    @contextmanager
    def draft(self) -> Iterator[OutputTransaction]:
        """Open a transaction that commits atomically if the block exits without an error."""
        draft = OutputTransaction(self, self.version + 1)
        yield draft
        self._indexes.create_text(
            _index_file_name(self.version + 1), json.dumps(draft._index)
        )
        self._index = draft._index
        self.version += 1

    def superseded_folders(self) -> list[str]:
        """List folders from earlier or interrupted runs that no current table references.

        They are safe to delete once all readers of earlier versions have finished.
        """
        if not self.version:
            return []
        referenced_paths = {
            path for name in self.names for path in self._table(name)["parts"].values()
        }
        ancestor_paths = {
            str(parent)
            for path in referenced_paths
            for parent in PurePosixPath(path).parents
        }

        def find_unreferenced(paths: Iterable[str]) -> Iterator[str]:
            for path in paths:
                if path in ancestor_paths:
                    yield from find_unreferenced(self._subfolders(path))
                elif path not in referenced_paths:
                    yield f"{self.folder}/{path}"

        runs = filter(None, map(_SUBFOLDER.fullmatch, self._subfolders()))
        return list(
            find_unreferenced(
                run[0] for run in runs if int(run["version"]) <= self.version
            )
        )

    def _newest_version(self) -> int:
        """Find the latest version by exponential search, or return 0 if there is none.

        Versions are consecutive from 1, so there is no need to list the index folder.
        """

        def is_missing(version: int) -> bool:
            return not self._indexes.has(_index_file_name(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)


def publish(output_folder: str, **tables: DataFrame) -> Output:
    """Overwrite the given tables in an output folder in a single transaction."""
    output = Output(next(iter(tables.values())).sparkSession, output_folder)
    with output.draft() as draft:
        map_concurrently(
            draft.spark, lambda name: draft.replace(name, tables[name]), tables
        )
    return output


def _index_file_name(version: int) -> str:
    return f"{version:08d}.json"
