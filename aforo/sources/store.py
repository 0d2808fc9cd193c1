"""A directory of Parquet tables with atomic multi-table commits.

Data files are immutable, and each write goes to a new directory. A release is a small versioned
JSON manifest that lists the directories of each table. Readers use the highest version::

    <root>/data/00000002-<uuid>/dim_tiempo-<uuid>/part-*.parquet
    <root>/releases/00000002.json

Changes are invisible until the manifest is written, and readers keep a consistent snapshot while
later releases are published. The store assumes a single writer; if two writers start from the
same release, the second commit is rejected.
"""

import json
import re
import uuid
from bisect import bisect_left
from collections import deque
from collections.abc import Callable, Collection, Iterator, Mapping
from copy import deepcopy
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import StructType

from aforo.operators.checkpoints import Measured, size_aggregates, sized
from aforo.runtime import run_concurrently
from aforo.sources.files import Files, OwnFolder

# Streams append on every micro-batch, so small directories are compacted every this many appends.
COMPACT_EVERY = 30
SMALL_FOLDER_BYTES = 64 * 2**20

_DRAFT_NAME = re.compile(r"(\d{8,})-[0-9a-f]{32}")
_DISCARDED = "_DISCARDED"

# DataFrames that contain this column are partitioned by it on write.
PARTITION_COLUMN = "part"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Directories of drafts that this process has started but not yet published or abandoned.
_pending_dirs: dict[str, OwnFolder] = {}


class StaleDraftError(RuntimeError):
    """The draft was discarded, or another writer published first."""


def repartition_for_write(df: DataFrame, partition_expr: Column) -> DataFrame:
    """Add `PARTITION_COLUMN` and rebalance on it to avoid one file per task in each partition."""
    return df.withColumn(PARTITION_COLUMN, partition_expr).hint(
        "rebalance", PARTITION_COLUMN
    )


class Store:
    """A versioned table store located at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.files = Files(spark, self.root)

    def latest(self) -> "Release":
        """Return the latest published release, or release 0 (no tables) if the store is empty."""

        def is_unpublished(version: int) -> bool:
            return not self.files.exists(self.release_path(version))

        # Release numbers are contiguous, so an exponential search avoids listing every manifest.
        upper_bound = 1
        while not is_unpublished(upper_bound):
            upper_bound *= 2
        return self.release(
            bisect_left(range(1, upper_bound), True, key=is_unpublished)
        )

    def release(self, version: int) -> "Release":
        if version == 0:
            return Release(self, 0, {}, {})
        manifest = json.loads(self.files.read_text(self.release_path(version)))
        return Release(self, version, manifest["tables"], manifest["marks"])

    def release_path(self, version: int) -> str:
        return f"{self.root}/releases/{version:08d}.json"

    def data_path(self, folder: str = "") -> str:
        return f"{self.root}/data/{folder}".rstrip("/")

    def publish_copy(self, tables: Mapping[str, DataFrame]) -> "Release":
        """Publish a release that contains only unmodified copies of ``tables``."""
        with self.latest().supersede() as draft:
            run_concurrently(
                self.spark, *[partial(draft.write, *item) for item in tables.items()]
            )
        return self.latest()

    def discard_unpublished(self) -> list[str]:
        """Mark drafts left by interrupted writers as discarded, so they cannot be published.

        Data is deleted only for drafts started by this process, because the library never deletes
        files it did not create. Drafts from other processes are listed by `unused_folders`.
        """
        next_version = self.latest().number + 1
        orphaned_drafts = [
            name
            for name, version in self._drafts().items()
            if version == next_version and not self.is_discarded(name)
        ]
        for name in orphaned_drafts:
            self.files.write_text(f"{self.data_path(name)}/{_DISCARDED}", "")
            if owned_dir := _pending_dirs.pop(name, None):
                owned_dir.empty(but=_DISCARDED)
        return list(map(self.data_path, orphaned_drafts))

    def is_discarded(self, folder: str) -> bool:
        return self.files.exists(f"{self.data_path(folder)}/{_DISCARDED}")

    def unused_folders(self) -> list[str]:
        """List the directories that neither the latest release nor an active writer uses."""
        latest = self.latest()
        referenced_dirs = latest.homes()
        return [
            self.data_path(name)
            for name, version in self._drafts().items()
            if name not in referenced_dirs
            and (version <= latest.number or self.is_discarded(name))
        ]

    def _drafts(self) -> dict[str, int]:
        """Map every draft directory, published or not, to its target release number."""
        matches = map(_DRAFT_NAME.fullmatch, self.files.names(self.data_path()))
        return {match[0]: int(match[1]) for match in matches if match}


class Release(Mapping[str, DataFrame]):
    """A consistent snapshot of tables keyed by name, with commit metadata in ``marks``."""

    def __init__(self, store: Store, number: int, tables: dict, marks: dict):
        self.store = store
        self.spark = store.spark
        self.number = number
        self.marks = marks
        self._tables = tables

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self:
            raise KeyError(
                f"release {self.number} of {self.store.root} has no table {table}"
            )
        return self._read(table, self.folders(table))

    def __contains__(self, table: object) -> bool:
        return table in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def folders(self, table: str) -> list[str]:
        return self._tables[table]["folders"] if table in self else []

    def homes(self) -> set[str]:
        """Return the draft directories that contain this release's data files."""
        return {
            folder.split("/")[0] for table in self for folder in self.folders(table)
        }

    def measured(self, table: str) -> Measured:
        """Return ``table`` with its recorded size statistics, computing them if missing."""
        df = self[table]
        size = self._tables[table].get("size")
        return Measured(df, *size) if size else sized(df)

    def parts(self, table: str, partitions: Collection[str]) -> DataFrame:
        """Read ``partitions`` plus unpartitioned and null-partition rows, pruning other files."""
        selected = {None, _NULL_PARTITION, *partitions}
        return self._read(
            table,
            [
                folder
                for folder in self.folders(table)
                if _parse_partition_value(folder) in selected
            ],
        )

    def with_writers(self, table: str) -> DataFrame:
        """Return ``table`` with ``written_by``, the release number that wrote each row's file."""
        version = regexp_extract(
            "_metadata.file_path", f".*/data/{_DRAFT_NAME.pattern}/", 1
        )
        return self[table].withColumn("written_by", version.cast("int"))

    def amend(self) -> "Draft":
        """Start a draft of the next release from this release's tables."""
        return Draft(
            self.store, self.number + 1, deepcopy(self._tables), deepcopy(self.marks)
        )

    def supersede(self) -> "Draft":
        """Start an empty draft of the next release."""
        return Draft(self.store, self.number + 1, {}, {})

    def _read(self, table: str, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._tables[table]["schema"])
        return self.spark.read.schema(schema).parquet(
            *map(self.store.data_path, folders)
        )


class Draft(Release):
    """An uncommitted release, visible only to its writer until `publish` is called.

    As a context manager, it publishes on success and rolls back on error.
    """

    def __init__(self, store: Store, number: int, tables: dict, marks: dict):
        super().__init__(store, number, tables, marks)
        self.home = OwnFolder(store.spark, store.data_path(), f"{number:08d}")
        self._unchanged = self._record()
        _pending_dirs[self.home.name] = self.home

    def __enter__(self) -> "Draft":
        return self

    def __exit__(self, exc_type, *exc_details) -> None:
        if exc_type is None:
            self.publish()
        else:
            self.abandon()

    def write(self, table: str, df: DataFrame) -> Measured:
        """Overwrite ``table`` with ``df`` and return the written rows."""
        self.drop(table)
        return self.append(table, df)

    def append(self, table: str, df: DataFrame, replacing: bool = False) -> Measured:
        """Append ``df`` to ``table`` and return the written rows.

        ``replacing`` overwrites the partitions in ``df``. Empty input changes no existing table.
        """
        data_df = df.drop(PARTITION_COLUMN)
        folders, size = self._save(table, df)
        if size[0] or table not in self:
            replaced_partitions = (
                set(map(_parse_partition_value, folders)) if replacing else set()
            )
            retained_folders = [
                folder
                for folder in self.folders(table)
                if _parse_partition_value(folder) not in replaced_partitions
            ]
            previous_size = self._tables[table].get("size") if table in self else [0, 0]
            self._tables[table] = {
                "schema": data_df.schema.jsonValue(),
                "folders": retained_folders + folders,
                "size": (
                    list(map(sum, zip(previous_size, size)))
                    if previous_size and not replacing
                    else None
                ),
            }
            append_dirs = {
                folder.partition(f"/{PARTITION_COLUMN}=")[0]
                for folder in self.folders(table)
            }
            if len(append_dirs) % COMPACT_EVERY == 0:
                self._compact(table)
        return Measured(self._read(table, folders), *size)

    def split(self, table: str, partition_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite unpartitioned data into the partitions assigned by ``partition_fn``."""
        if unpartitioned := [
            folder
            for folder in self.folders(table)
            if _parse_partition_value(folder) is None
        ]:
            self._rewrite(table, unpartitioned, partition_fn)

    def drop(self, table: str) -> None:
        """Drop ``table`` from this release if it exists."""
        self._tables.pop(table, None)

    def publish(self) -> None:
        """Commit all changes atomically. A draft with no changes is abandoned instead."""
        if self._record() == self._unchanged:
            self.abandon()
            return
        if self.store.is_discarded(self.home.name):
            raise StaleDraftError(f"{self.home.path} was discarded by a restart")
        _pending_dirs.pop(self.home.name, None)
        try:
            self.store.files.write_text(
                self.store.release_path(self.number), self._record()
            )
        except FileExistsError as error:
            raise StaleDraftError(
                f"another writer published release {self.number}"
            ) from error

    def abandon(self) -> None:
        """Roll back the draft by deleting the files it wrote."""
        _pending_dirs.pop(self.home.name, None)
        self.home.remove()

    def _compact(self, table: str) -> None:
        unpartitioned, partitioned = [], []
        for folder in self.folders(table):
            if self.store.files.size(self.store.data_path(folder)) < SMALL_FOLDER_BYTES:
                (
                    unpartitioned
                    if _parse_partition_value(folder) is None
                    else partitioned
                ).append(folder)
        if len(unpartitioned) > 1:
            self._rewrite(table, unpartitioned, lambda df: df.hint("rebalance"))
        if len(partitioned) > len(set(map(_parse_partition_value, partitioned))):
            partition_expr = regexp_extract(
                "_metadata.file_path", f"/{PARTITION_COLUMN}=([^/]*)/[^/]*$", 1
            )
            self._rewrite(
                table, partitioned, lambda df: repartition_for_write(df, partition_expr)
            )

    def _rewrite(
        self,
        table: str,
        folders: list[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        new_folders, _ = self._save(table, transform(self._read(table, folders)))
        self._tables[table]["folders"] = sorted(
            {*self.folders(table), *new_folders} - set(folders)
        )

    def _save(self, table: str, df: DataFrame) -> tuple[list[str], list[int]]:
        """Write ``df`` and return its output directories and its size in rows and bytes."""
        folder = f"{self.home.name}/{table}-{uuid.uuid4().hex[:8]}"
        observation = Observation()
        path = self.store.data_path(folder)
        writer = df.observe(observation, *size_aggregates(df)).write
        if PARTITION_COLUMN not in df.columns:
            writer.parquet(path)
            folders = [folder]
        else:
            writer.partitionBy(PARTITION_COLUMN).parquet(path)
            folders = [
                f"{folder}/{name}"
                for name in self.store.files.names(path)
                if _parse_partition_value(name)
            ]
        return folders, [observation.get["rows"], observation.get["bytes"]]

    def _record(self) -> str:
        return json.dumps({"tables": self._tables, "marks": self.marks}, sort_keys=True)


class RetentionPolicy:
    """Limits a long-running writer's disk usage by deleting its own superseded directories.

    The latest release and the previous ``retained_releases`` stay readable. Directories not
    registered through `published`, such as those from an earlier run, are never deleted.
    """

    def __init__(self, retained_releases: int):
        self._keep = retained_releases
        self._in_use: dict[str, OwnFolder] = {}
        self._superseded: deque[tuple[int, OwnFolder]] = deque()

    def published(self, draft: Draft) -> None:
        self._in_use[draft.home.name] = draft.home
        for name in self._in_use.keys() - draft.homes():
            self._superseded.append((draft.number, self._in_use.pop(name)))
        while self._superseded and self._superseded[0][0] + self._keep <= draft.number:
            _, expired_dir = self._superseded.popleft()
            expired_dir.remove()


def _parse_partition_value(folder: str) -> str | None:
    return folder.partition(f"{PARTITION_COLUMN}=")[2] or None
