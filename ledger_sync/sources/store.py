"""Versioned Parquet tables with atomic commits, so a failed job cannot corrupt them.

Spark's ``overwrite`` mode deletes a table before writing the new data. Here a job writes to a hidden directory and
then renames it to ``version=<n>``, so readers see all of its tables or none, and nothing is ever deleted::

    <root>/version=0/table=ledger/...
    <root>/version=0/table=progress/...
    <root>/version=1/table=ledger/...

Like Spark's streaming checkpoints, this requires a single writer per root and a file system with atomic renames.
"""

import json
import re
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_sync.schemas import Schema, to_ddl
from ledger_sync.session import run_concurrently
from ledger_sync.sources import files

# A deferred write: a callback that writes one table's data for a version to the given directory.
Write = Callable[[str], None]

# Row groups are not splittable, and one of the default size would hold gigabytes of JSON for a single task to parse.
PAGE_ROW_GROUP_BYTES = 4 << 20


def version_of(path: str) -> int:
    """Extract the version number from a path."""
    return int(re.findall(r"/version=(\d+)", path)[-1])


@dataclass(frozen=True)
class Store:
    """A directory of tables that are committed together. If ``as_of`` is set, later versions are ignored."""

    spark: SparkSession
    root: str
    as_of: int | None = None

    def versions(self) -> list[int]:
        return [version_of(path) for path in self.find("")]

    def next_version(self) -> int:
        """Return the next version number. Get it before reading and commit with it to fail on a concurrent write."""
        return max(self.versions(), default=-1) + 1

    def find(self, pattern: str) -> list[str]:
        """List the paths matching a glob pattern across versions, oldest first."""
        paths = sorted(
            files.glob(self.spark, f"{self.root}/version=*/{pattern}"), key=version_of
        )
        return [
            path
            for path in paths
            if self.as_of is None or version_of(path) <= self.as_of
        ]

    def newest(self, name: str) -> str | None:
        """Return the path of ``name`` in the latest version that contains it, without checking earlier versions."""
        paths = (f"{version_dir}/{name}" for version_dir in reversed(self.find("")))
        return next((path for path in paths if files.exists(self.spark, path)), None)

    def note(self, name: str) -> dict:
        """Read the latest metadata committed under ``name``, or an empty dict if there is none."""
        path = self.newest(f"_{name}.json")
        return json.loads(files.read_bytes(self.spark, path)) if path else {}

    def noting(self, name: str, metadata: dict) -> Write:
        return lambda out_dir: files.write_bytes(
            self.spark, f"{out_dir}/_{name}.json", json.dumps(metadata).encode()
        )

    def commit(self, *writes: Write, version: int | None = None) -> None:
        """Run the writes concurrently in a hidden directory and publish them as one version (the next by default)."""
        temp_dir = f"{self.root}/_pending-{uuid.uuid4().hex}"
        run_concurrently(self.spark, *(partial(write, temp_dir) for write in writes))
        files.rename(
            self.spark,
            temp_dir,
            f"{self.root}/version={self.next_version() if version is None else version}",
        )


@dataclass(frozen=True)
class Table:
    """A table in a store. ``opening`` is the path of optional Parquet seed data, which is read in place."""

    store: Store
    name: str
    schema: Schema
    opening: str | None = None

    def writing(self, df: DataFrame) -> Write:
        """Return a deferred write of ``df`` that can be committed together with other tables."""
        writer = df.selectExpr(*self.schema).write
        if "response_json" in self.schema:
            writer = writer.option("parquet.block.size", PAGE_ROW_GROUP_BYTES)
        return lambda out_dir: writer.parquet(f"{out_dir}/table={self.name}")

    def exists(self) -> bool:
        return bool(self._newest())

    def _newest(self) -> list[str]:
        path = self.store.newest(f"table={self.name}") or self.opening
        return [path] if path else []


class LogTable(Table):
    """An append-only table in which each version adds rows."""

    def read(self) -> DataFrame:
        paths = ([self.opening] if self.opening else []) + self.store.find(
            f"table={self.name}"
        )
        return files.read_parquet(self.store.spark, self.schema, paths)

    def read_stream(self) -> DataFrame:
        """Read the seed data and appended rows as a stream. An append is never split across micro-batches."""
        reader = self.store.spark.readStream.schema(to_ddl(self.schema))
        appended = reader.parquet(f"{self.store.root}/version=*/table={self.name}")
        if self.opening:
            return appended.union(
                files.read_stream(self.store.spark, self.schema, self.opening)
            )
        return appended

    def append(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Append ``df`` and return the new rows, read back from storage."""
        self.store.commit(self.writing(df), version=version)
        return files.read_parquet(self.store.spark, self.schema, self._newest())


class SnapshotTable(Table):
    """A table that is fully overwritten on each write. Only the latest version is read."""

    def read(self) -> DataFrame:
        return files.read_parquet(self.store.spark, self.schema, self._newest())

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and read it back from storage."""
        self.store.commit(self.writing(df))
        return self.read()


class PartitionedTable:
    """A table partitioned by ``column``, derived from the SQL expression ``expr``, with files sorted by ``key``.

    Each version overwrites only the affected partitions and writes a manifest of the versions that hold the rest.
    Reads therefore open one directory per partition, regardless of history length. The expression must produce a
    bounded number of path-safe values.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: Schema,
        key: Sequence[str],
        column: str,
        expr: str,
    ):
        self.store = store
        self.name = name
        self.schema = schema
        self.key = key
        self.column = column
        self.part = F.expr(expr).cast("string")
        self._scanned_folders: list[str] | None = None
        self._scan: DataFrame | None = None

    def exists(self) -> bool:
        return self.store.newest(f"table={self.name}") is not None

    def folders(self) -> dict[str, str]:
        """Map each partition value to its current directory."""
        latest_dir = self.store.newest(f"table={self.name}")
        if latest_dir is None:
            return {}
        version = version_of(latest_dir)
        root = self.store.root
        written = {
            path.rpartition("=")[2]: version
            for path in files.glob(self.store.spark, f"{latest_dir}/*=*")
        }
        versions = (
            Store(self.store.spark, root, version).note(f"{self.name}_parts") | written
        )
        return {
            value: f"{root}/version={v}/table={self.name}/{self.column}={value}"
            for value, v in versions.items()
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        df = self.read_with_layout()
        return (
            df
            if partitions is None
            else df.filter(F.col(self.column).isin(list(partitions)))
        ).selectExpr(*self.schema)

    def read_with_layout(self) -> DataFrame:
        """Read the table with its partition column and the ``version`` that last wrote each partition."""
        partition_dirs = sorted(self.folders().values())
        # Committed directories are immutable, so the cached file listing can be reused.
        if partition_dirs != self._scanned_folders:
            schema = {
                **self.schema,
                "version": "bigint",
                "table": "string",
                self.column: "string",
            }
            self._scan = files.read_parquet(
                self.store.spark, schema, partition_dirs, basePath=self.store.root
            ).drop("table")
            self._scanned_folders = partition_dirs
        return self._scan

    def parts_of(self, df: DataFrame) -> list[str]:
        return [partition for (partition,) in df.select(self.part).distinct().collect()]

    def writing(
        self, df: DataFrame, partitions: Collection[str] | None = None
    ) -> Write:
        """Return a deferred write that overwrites ``partitions`` (all by default) with ``df``."""
        current_dirs = {} if partitions is None else self.folders()
        unchanged_versions = {
            value: version_of(path)
            for value, path in current_dirs.items()
            if value not in partitions
        }
        # Unlike a repartition, a rebalance splits a skewed partition across multiple tasks.
        rebalanced = (
            df.selectExpr(*self.schema)
            .withColumn(self.column, self.part)
            .hint("rebalance", self.column)
        )
        writer = rebalanced.sortWithinPartitions(
            self.column, *self.key
        ).write.partitionBy(self.column)

        def write_partitions(out_dir: str) -> None:
            writer.parquet(f"{out_dir}/table={self.name}")
            self.store.noting(f"{self.name}_parts", unchanged_versions)(out_dir)

        return write_partitions
