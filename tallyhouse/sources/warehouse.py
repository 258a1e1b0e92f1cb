"""A directory of Parquet tables with atomic multi-table commits.

Jobs write new folders and then publish one small JSON commit that lists the folders of every table.
Readers use the latest commit, so they never see a partially written batch, and a failed job leaves
the previous state intact. Nothing is overwritten or deleted: replacing a table only drops the
references to its old folders.
"""

from __future__ import annotations

import copy
import json
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from itertools import chain
from posixpath import basename

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, when
from pyspark.sql.types import StructType

from tallyhouse.schemas import SORT_KEYS, WAREHOUSE_TABLES
from tallyhouse.sources.files import HadoopFileSystem
from tallyhouse.sources.scratch import new_folder
from tallyhouse.sources.sizes import (
    SPLIT_BYTES,
    get_max_batch_bytes,
    estimate_size_bytes,
)

# Number of small folders in a table that are compacted into one.
FOLD_AFTER = 32


class ReconciliationError(RuntimeError):
    """A job's output does not reconcile with its input, so it was not committed."""


@dataclass
class Commit:
    """The manifest for one version of the warehouse.

    `marks` carry over between commits and track progress, such as a stream's last batch.
    `action`, `written` and `metrics` describe this commit only. `generation` counts full reloads.
    """

    version: int = 0
    generation: int = 0
    action: str = ""
    folders: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)
    marks: dict[str, int | str | list[int]] = field(default_factory=dict)
    written: list[str] = field(default_factory=list)
    metrics: dict[str, int] = field(default_factory=dict)


class Snapshot:
    """A view of the tables as of one commit. A declared table that was never written reads as empty."""

    def __init__(self, warehouse: Warehouse, commit: Commit):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.commit = commit

    def __contains__(self, table: str) -> bool:
        return table in self.commit.folders

    def __getitem__(self, table: str) -> DataFrame:
        return self.read(table, self.folders(table))

    def folders(self, table: str) -> list[str]:
        """Return a table's Parquet folders as warehouse-relative paths, or full URIs for external data."""
        return self.commit.folders.get(table, [])

    def partitions(self, table: str, column: str, values: Collection[int]) -> DataFrame:
        """Read a table, pruning partitions whose `column` value is not in `values`."""
        pruned = set(self._other_partitions(table, column, values))
        return self.read(
            table, [folder for folder in self.folders(table) if folder not in pruned]
        )

    def added(self, table: str) -> DataFrame:
        """Return the rows that this commit wrote to a table."""
        return self.read(
            table,
            [folder for folder in self.folders(table) if folder in self.commit.written],
        )

    def folders_since(self, table: str, version: int) -> list[str]:
        """Return the folders written after `version`. They contain all newer rows and any rewritten older ones."""
        return [
            folder
            for folder in self.folders(table)
            if not version or _get_folder_version(folder) > version
        ]

    def _other_partitions(
        self, table: str, column: str, values: Collection[int]
    ) -> list[str]:
        selected = {f"{column}={value}" for value in values}
        partition_folders = [
            folder
            for folder in self.folders(table)
            if basename(folder).startswith(f"{column}=")
        ]
        return [
            folder for folder in partition_folders if basename(folder) not in selected
        ]

    def read(self, table: str, folders: list[str]) -> DataFrame:
        """Read the given folders of a table."""
        schema = WAREHOUSE_TABLES.get(table) or StructType.fromJson(
            self.commit.schemas[table]
        )
        if folders:
            return self.spark.read.schema(schema).parquet(
                *map(self.warehouse.path, folders)
            )
        return (
            self.spark.range(0)
            .select(lit(None).cast(schema).alias("row"))
            .select("row.*")
            .limit(0)
        )


class Transaction(Snapshot):
    """An in-progress commit with read-your-writes semantics."""

    def clear(self, *tables: str) -> None:
        """Truncate the given tables, creating any that don't exist."""
        self.commit.folders.update({table: [] for table in tables})

    def reset(self, *tables: str) -> None:
        """Start a new generation with only these empty tables. Streams restart from their first file."""
        self.commit = Commit(
            self.commit.version, self.commit.generation + 1, self.commit.action
        )
        self.clear(*tables)

    def adopt(self, table: str, path: str) -> None:
        """Register external Parquet data as a new table's initial contents, without copying or modifying it."""
        self.commit.folders.setdefault(
            table, [HadoopFileSystem(self.spark, path).absolute(path)]
        )

    def append(self, **tables: DataFrame) -> None:
        """Append rows to tables. The writes run concurrently as independent Spark jobs."""
        with ThreadPoolExecutor() as pool:
            futures = {
                table: pool.submit(
                    inheritable_thread_target(self.spark)(self._write), table, rows
                )
                for table, rows in tables.items()
            }
        for table, future in futures.items():
            self._list(table, [future.result()])
            if table not in WAREHOUSE_TABLES:
                self.commit.schemas[table] = tables[table].schema.jsonValue()

    def replace(self, **tables: DataFrame) -> None:
        """Replace the contents of tables. The new rows may be computed from the old ones."""
        self.clear(*tables)
        self.append(**tables)

    def append_split(
        self, rows: DataFrame, *partition_by: str, **conditions: Column
    ) -> DataFrame:
        """Route each row to the first declared table whose condition it matches, in a single pass.

        `rows` has the columns of all target tables, and each table reads only its own. `partition_by`
        may name one partition column. Returns the written rows, read back from storage.
        """
        table_index = coalesce(
            *(
                when(condition, index)
                for index, condition in enumerate(conditions.values())
            )
        )
        folder = self._write(
            "lines", rows.withColumn("part", table_index), "part", *partition_by
        )
        tables = {f"part={index}": table for index, table in enumerate(conditions)}
        for subfolder in self._parts(folder):
            self._list(
                tables[basename(subfolder)],
                self._parts(subfolder) if partition_by else [subfolder],
            )
        return self.spark.read.schema(rows.schema).parquet(self.warehouse.path(folder))

    def append_partitions(self, table: str, rows: DataFrame, column: str) -> None:
        """Append rows to a declared table, partitioned by `column`, without modifying existing folders."""
        self._list(
            table,
            self._parts(self._write(table, rows.hint("rebalance", column), column)),
        )

    def fold(
        self, table: str, combine: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> None:
        """Compact each partition's small folders so that a long-running stream doesn't accumulate small files.

        Only folders at the same compaction level are merged, which limits write amplification.
        `combine` may reduce the rows to an equivalent smaller set, for example by summing them.
        """
        if len(self.folders(table)) < FOLD_AFTER:
            return
        groups = defaultdict(list)
        max_bytes = max(get_max_batch_bytes(self.spark), SPLIT_BYTES)
        for folder in filter(_get_folder_version, self.folders(table)):
            partition = basename(folder) if "=" in basename(folder) else ""
            groups[folder.count(".folded"), partition].append(folder)
        for (level, partition), folders in groups.items():
            latest = folders[-FOLD_AFTER:]
            if (
                len(latest) == FOLD_AFTER
                and estimate_size_bytes(self.read(table, latest)) <= max_bytes
            ):
                compacted = f"{self.new_folder(table + '.folded' * (level + 1))}/{partition}".rstrip(
                    "/"
                )
                self._write_to(
                    compacted,
                    table,
                    combine(self.read(table, latest)).hint("rebalance"),
                )
                self.commit.folders[table] = [
                    *(other for other in self.folders(table) if other not in latest),
                    compacted,
                ]

    def replace_partitions(
        self,
        table: str,
        rows: DataFrame,
        column: str,
        values: Collection[int] | None = None,
    ) -> DataFrame:
        """Overwrite the given partitions of a declared table, or the whole table if `values` is None.

        The partition column appears only in folder names and is not part of the table schema.
        Returns the written rows, read back with that column included.
        """
        folder = self._write(table, rows, column)
        self.commit.folders[table] = (
            [] if values is None else self._other_partitions(table, column, values)
        )
        self._list(table, self._parts(folder))
        return self.spark.read.schema(rows.schema).parquet(self.warehouse.path(folder))

    def new_folder(self, name: str) -> str:
        """Return a unique warehouse-relative folder path that includes this commit's version."""
        return f"data/{name}/{self.commit.version:08d}-{uuid.uuid4().hex}"

    def _write(self, name: str, rows: DataFrame, *partition_by: str) -> str:
        folder = self.new_folder(name)
        self._write_to(folder, name, rows, *partition_by)
        return folder

    def _write_to(
        self, folder: str, table: str, rows: DataFrame, *partition_by: str
    ) -> None:
        if table in SORT_KEYS:
            rows = rows.sortWithinPartitions(*partition_by, SORT_KEYS[table])
        rows.write.parquet(
            self.warehouse.path(folder), partitionBy=list(partition_by) or None
        )

    def _parts(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in self.warehouse.files.names(self.warehouse.path(folder))
        ]

    def _list(self, table: str, folders: list[str]) -> None:
        self.commit.folders[table] = self.folders(table) + folders
        self.commit.written += folders


class Warehouse:
    """The warehouse at `root`, or a new one in the shared scratch directory if no root is given.

    Transactions from streams that share this instance are serialized by a lock. If another writer
    commits concurrently, the later transaction fails instead of overwriting the earlier one.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        root = root or new_folder(spark, "warehouse")
        self.spark = spark
        self.files = HadoopFileSystem(spark, root)
        self.root = self.files.absolute(root)
        self._turn = threading.Lock()
        commit_files = self.files.names(f"{self.root}/commits")
        self._seen = max(
            (int(name.removesuffix(".json")) for name in commit_files), default=0
        )

    @property
    def version(self) -> int:
        """The latest commit version, or 0 if there are no commits."""
        version = self._seen
        while self.files.exists(self._commit_path(version + 1)):
            version += 1
        self._seen = version
        return version

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version`, defaulting to the latest."""
        version = self.version if version is None else version
        manifest = (
            json.loads(self.files.read_text(self._commit_path(version)))
            if version
            else {}
        )
        return Snapshot(self, Commit(**manifest))

    def __getitem__(self, table: str) -> DataFrame:
        return self.snapshot()[table]

    @contextmanager
    def transaction(self, action: str) -> Iterator[Transaction]:
        """Open a transaction that commits on exit, unless the block raises or makes no changes."""
        with self._turn:
            last = self.snapshot().commit
            baseline = Commit(
                last.version + 1,
                last.generation,
                action,
                last.folders,
                last.schemas,
                last.marks,
            )
            transaction = Transaction(self, copy.deepcopy(baseline))
            yield transaction
            if transaction.commit != baseline:
                self.publish(transaction.commit)

    def publish(self, commit: Commit) -> None:
        """Publish a commit atomically with a single rename."""
        temp_path = f"{self.root}/commits/_{uuid.uuid4().hex}"
        self.files.write_text(temp_path, json.dumps(asdict(commit)))
        self.files.move(temp_path, self._commit_path(commit.version))

    def history(self) -> DataFrame:
        """Return the audit trail: one row per commit with its action and metrics."""
        schema = "version bigint, generation bigint, action string, metrics map<string, bigint>"
        return (
            self.spark.read.schema(schema)
            .json(f"{self.root}/commits")
            .orderBy("version")
        )

    def unused_folders(self, keep: int = 10) -> list[str]:
        """List replaced or orphaned folders that none of the last `keep` commits references.

        The warehouse never deletes data itself; this list is intended for external cleanup.
        """
        if keep < 1:
            raise ValueError("the latest commit must be kept")
        latest_version = self.version
        retained = set()
        for version in range(max(latest_version - keep, 0) + 1, latest_version + 1):
            commit = self.snapshot(version).commit
            referenced = [
                *chain.from_iterable(commit.folders.values()),
                *map(str, commit.marks.values()),
            ]
            retained.update("/".join(folder.split("/")[:3]) for folder in referenced)
        return [
            self.path(f"data/{table}/{name}")
            for table in self.files.names(self.path("data"))
            for name in self.files.names(self.path(f"data/{table}"))
            if f"data/{table}/{name}" not in retained
            and int(name.partition("-")[0]) <= latest_version
        ]

    def path(self, folder: str) -> str:
        """Resolve a folder listed in a commit to its full path."""
        return folder if ":" in folder else f"{self.root}/{folder}"

    def stream_folder(self, name: str) -> str:
        """Return a stream's checkpoint directory. A full reload switches to new directories."""
        return f"{self.root}/streams/{self.snapshot().commit.generation}/{name}"

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/commits/{version:08d}.json"


def _get_folder_version(folder: str) -> int:
    """Return the commit version that a folder was written for, or 0 for an external folder."""
    return 0 if ":" in folder else int(folder.split("/")[2].partition("-")[0])
