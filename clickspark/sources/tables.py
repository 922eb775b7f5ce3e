"""Versioned result tables with atomic commits.

Spark's `overwrite` mode deletes before writing, so an interrupted job leaves no readable data and
a job cannot overwrite its own input. Instead, each write goes to a new directory, and a small
commit file, written last, lists the directories that make up the table:

    <table>/data/write=<random>/[<partition column>=<value>/]part-*
    <table>/commits/0000000001.json
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from clickspark.session import (
    MAX_BROADCAST_ROWS,
    bind_to_session,
    session_with_conf,
    get_setting,
)
from clickspark.sources.files import Folder, OwnedFolder
from clickspark.sources.literals import literal_table
from clickspark.sources.scratch import unique_path, materialized

# Superseded files from this run are retained for this many commits so slow readers can finish.
RETAINED_VERSIONS = 3

# Accumulated writes are compacted once this many of them contain the same number of batches.
COMPACTED_TOGETHER = 8

# Rebalance merges affecting more partitions than this, or every task would write to all of them.
_MAX_FILES_PER_TASK = 64
# Concurrent writers let a task write a few partitions without buffering and sorting its rows.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class MissingTableError(FileNotFoundError):
    """Raised when a table was never written or its first write was not committed."""


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    write_id: str = ""
    folders: list[str] = field(default_factory=list)
    schema: dict[str, Any] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    # Number of batches in each accumulated write, keyed by write ID.
    batches: dict[str, int] = field(default_factory=dict)


class StoredTable:
    """A versioned table that supports a single writer and concurrent readers.

    Extra keyword arguments to the write methods are committed atomically with the data as
    metadata (`notes`), which jobs use to track their progress.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self._folder = Folder(spark, self.path)
        self._known = _Commit()
        self._own_writes: dict[OwnedFolder, int] = {}

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version > 0

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._latest().version

    @property
    def write_id(self) -> str:
        """The globally unique ID of the latest write, which identifies the current contents."""
        return self._latest().write_id

    @property
    def notes(self) -> dict[str, Any]:
        """The latest commit metadata. `replace` and `clear` reset it; other writes update it."""
        return dict(self._latest().notes)

    def folders(self, partitions: Collection | None = None) -> list[str]:
        """Return the current data directories, for tools that read the files directly."""
        return [f"{self.path}/data/{folder}" for folder in self._folders_of(partitions)]

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the latest version, optionally limited to the given partition values."""
        return self._scan(self.folders(partitions))

    def read_last_write(self) -> DataFrame:
        """Read the rows added by the latest write."""
        prefix = f"{self.path}/data/{self.write_id}"
        return self._scan(
            [folder for folder in self.folders() if folder.startswith(prefix)]
        )

    def replace(self, rows: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite the table with `rows` and return a DataFrame that reads the new version."""
        if self.partition_by:
            rows = bind_to_session(
                session_with_conf(rows.sparkSession, _CONCURRENT_WRITERS_CONF), rows
            )
        self._write(rows, [], notes)
        return self.read()

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append `rows` to the table."""
        self.replace_partitions(rows, [], **notes)

    def replace_except(
        self, rows: DataFrame, partitions: Collection, **notes: Any
    ) -> None:
        """Retain the given partitions and replace all other data with `rows`."""
        self._write(rows, self._folders_of(partitions), self.notes | notes)

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection | None, **notes: Any
    ) -> None:
        """Replace the given partitions with `rows`, leaving all other files unchanged."""
        replaced = set(self._folders_of(partitions))
        retained = [
            folder for folder in self._latest().folders if folder not in replaced
        ]
        self._write(rows, retained, self.notes | notes)

    def merge(
        self,
        changes: DataFrame,
        on: Sequence[str],
        merge_fn: Callable[
            [DataFrame, DataFrame], DataFrame
        ] = lambda existing, changes: changes,
        **notes: Any,
    ) -> None:
        """Replace existing rows that match `changes` with `merge_fn(matched_rows, changes)`.

        The default is an upsert. Only partitions present in `changes` are read and rewritten, so
        `merge_fn` must not move rows between partitions. The join keys in `on` must not be null.
        """
        if not self.folders():
            # Skip the joins on the initial load: it may be the entire log and has nothing to match.
            empty = self.read()
            self.append(merge_fn(empty, changes).select(*empty.columns), **notes)
            return
        with materialized(changes) as changes:
            affected_partitions = self.partitions_of(changes)
            existing, keys = self.read(affected_partitions), changes.select(*on)
            if changes.count() <= get_setting(self.spark, MAX_BROADCAST_ROWS):
                keys = broadcast(keys)
            merged = existing.join(keys, list(on), "left_anti").unionByName(
                merge_fn(existing.join(keys, list(on), "left_semi"), changes)
            )
            if len(affected_partitions or ()) > _MAX_FILES_PER_TASK:
                merged = merged.hint("rebalance", self.partition_by)
            self.replace_partitions(
                merged.select(*existing.columns), affected_partitions, **notes
            )

    def accumulate(
        self,
        changes: DataFrame,
        reduce_fn: Callable[[DataFrame], DataFrame],
        **notes: Any,
    ) -> None:
        """Append changes to a merge-on-read table that is queried as `reduce_fn(read())`.

        `reduce_fn` must give the same result whether or not some rows were already reduced.
        Write cost scales with the size of `changes`. Size-tiered compaction periodically merges
        recent writes, so each row is rewritten only a logarithmic number of times.
        """
        latest, n_batches, to_compact = self._latest(), 1, set()
        while True:
            tier = {
                write_id
                for write_id, size in latest.batches.items()
                if size == n_batches
            }
            if len(tier) + 1 < COMPACTED_TOGETHER:
                break
            to_compact, n_batches = to_compact | tier, n_batches * COMPACTED_TOGETHER
        retained = [
            folder
            for folder in latest.folders
            if _parse_write_id(folder) not in to_compact
        ]
        if paths := [
            f"{self.path}/data/{name}"
            for name in latest.folders
            if name not in retained
        ]:
            changes = changes.unionByName(self._scan(paths))
        self._write(reduce_fn(changes), retained, self.notes | notes, n_batches)

    def create_if_missing(self, schema: str | StructType) -> StoredTable:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self.clear(schema)
        return self

    def clear(self, schema: str | StructType, **notes: Any) -> None:
        """Truncate the table by committing an empty version with the given schema."""
        struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._publish(_Commit(self.version + 1, schema=struct.jsonValue(), notes=notes))

    def partitions_of(self, rows: DataFrame) -> list | None:
        """Return the distinct partition values in `rows`, or None (all data) if unpartitioned."""
        if self.partition_by is None:
            return None
        return [
            value for (value,) in rows.select(self.partition_by).distinct().collect()
        ]

    def _scan(self, folders: list[str]) -> DataFrame:
        if not self.exists():
            raise MissingTableError(f"{self.path} holds no finished table")
        schema = StructType.fromJson(self._latest().schema)
        if not folders:
            return literal_table(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(*folders).select(*schema.names)

    def _folders_of(self, partitions: Collection | None) -> list[str]:
        folders = self._latest().folders
        if partitions is None:
            return folders
        requested = {
            _NULL_PARTITION if value is None else str(value) for value in partitions
        }
        return [
            folder
            for folder in folders
            if unquote(folder.rpartition("=")[2]) in requested
        ]

    def _write(
        self,
        rows: DataFrame,
        retained: list[str],
        notes: dict[str, Any],
        n_batches: int = 0,
    ) -> None:
        version = self.version + 1
        target = OwnedFolder(self.spark, f"{self.path}/data", "write=w")
        rows.write.parquet(target.path, partitionBy=self.partition_by)
        new_folders = [target.name]
        if self.partition_by:
            partition_dirs = self._folder.names_in(f"data/{target.name}")
            new_folders = [
                f"{target.name}/{partition_dir}" for partition_dir in partition_dirs
            ]
        folders = retained + new_folders
        sizes = self._latest().batches | {target.name: n_batches}
        batches = {
            write: sizes[write]
            for write in map(_parse_write_id, folders)
            if sizes.get(write)
        }
        schema = rows.schema.jsonValue()
        self._publish(_Commit(version, target.name, folders, schema, notes, batches))
        self._own_writes[target] = version
        self._remove_own_replaced_writes()

    def _publish(self, commit: _Commit) -> None:
        self._folder.create_text(
            _commit_file(commit.version), json.dumps(asdict(commit))
        )
        self._known = commit

    def _remove_own_replaced_writes(self) -> None:
        active_write_ids = set(map(_parse_write_id, self._known.folders))
        for folder, last_used_version in list(self._own_writes.items()):
            if folder.name in active_write_ids:
                self._own_writes[folder] = self._known.version
            elif self._known.version - last_used_version > RETAINED_VERSIONS:
                folder.remove()
                del self._own_writes[folder]

    def _latest(self) -> _Commit:
        if self._folder.exists(_commit_file(self._known.version + 1)):
            latest = max(
                name
                for name in self._folder.names_in("commits")
                if name.endswith(".json")
            )
            self._known = _Commit(
                **json.loads(self._folder.read_text(f"commits/{latest}"))
            )
        return self._known


class Workspace:
    """The working directory for a job's tables.

    Reuse a path to resume or overwrite an earlier run. If no path is given, the job uses a new
    directory under `spark.checkpoint.dir`.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/") if path else unique_path(spark, "work")

    def table(self, name: str, partition_by: str | None = None) -> StoredTable:
        """Return a handle to the named table, which may not exist yet."""
        return StoredTable(self.spark, f"{self.path}/{name}", partition_by)

    def child(self, name: str) -> Workspace:
        """Return a nested workspace for one part of the job."""
        return Workspace(self.spark, f"{self.path}/{name}")


def _parse_write_id(folder: str) -> str:
    return folder.partition("/")[0]


def _commit_file(version: int) -> str:
    return f"commits/{version:010d}.json"
