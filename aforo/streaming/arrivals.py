"""Streaming sources for the staging feeds.

A feed is a single Parquet file or a directory of them. Each run compares its files with the paths,
sizes and modification times recorded by earlier runs. New files are ingested. A modified file
fails the run, because its new rows cannot be distinguished from those already processed.

Spark cannot split a file across micro-batches. New files are therefore split into chunks, each
processed by a query that resumes from the previous checkpoint. A feed is read in place, without
splitting, only if it has enough files for several batches when the stream first starts.
"""

import json
import math
import re
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from aforo.runtime import run_concurrently
from aforo.sources.files import Files, OwnFolder
from aforo.sources.store import Release, Store
from aforo.sources.tables import INPUT_SCHEMAS
from aforo.streaming.sink import Flow

# A backlog is processed in about this many batches, or more if they would exceed the file limit.
TARGET_BATCH_COUNT = 3
MAX_FILES_PER_BATCH = 10_000

_SOURCE_MANIFEST = "_sources.json"


class ChangedSourceError(RuntimeError):
    """A source file was modified after it was ingested."""


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    table: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream existing and new Parquet files from ``input_dir`` using the schema of ``table``."""
    return (
        spark.readStream.schema(INPUT_SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        # By default, Spark ignores files with a timestamp over a week older than the newest file.
        .option("maxFileAge", "36500d")
        .parquet(input_dir)
    )


def process_available(
    store: Store,
    data_dir: str,
    feeds: Mapping[str, Sequence[str]],
    build_pipeline: Callable[..., Flow],
) -> Release:
    """Build a pipeline from ``feeds`` and run it until all available input is processed.

    ``feeds`` maps each input table to the columns that the pipeline uses.
    """
    staging_dir = f"{store.root}/arrivals/{build_pipeline.__name__}"
    source_factories = [
        partial(_Inbox, store, staging_dir, data_dir, *feed) for feed in feeds.items()
    ]
    sources = run_concurrently(store.spark, *source_factories)
    pipeline = build_pipeline(*[source.stream for source in sources])
    while True:
        pending_count = sum(source.receive() for source in sources)
        pipeline.start(store).awaitTermination()
        if not pending_count:
            break
    pipeline.create_tables(store)
    return store.latest()


class _Inbox:
    """A feed's ``stream`` and the chunks waiting to be moved into its input directory.

    Each intake is a numbered directory that holds chunks and a manifest of their source files,
    committed atomically.
    """

    def __init__(
        self,
        store: Store,
        staging_dir: str,
        data_dir: str,
        table: str,
        columns: Sequence[str],
    ):
        self._spark = store.spark
        self._files = store.files
        self._table, self._columns = table, columns
        self._intakes = f"{staging_dir}/{table}/intakes"
        self._folder = f"{staging_dir}/{table}/inbox"
        self._files.make_folder(self._folder)
        in_place_dir, backlog_size = self._take_in(f"{data_dir}/{table}.parquet")

        self._waiting = sorted(self._files.versions(self._intakes))
        self._per_batch = _files_per_batch(len(self._waiting))
        self.stream = read_parquet_stream(
            self._spark, self._folder, table, self._per_batch
        )
        if in_place_dir:
            self.stream = self.stream.union(
                read_parquet_stream(
                    self._spark, in_place_dir, table, _files_per_batch(backlog_size)
                )
            )

    def receive(self) -> int:
        """Move the next batch of files into the input directory and return how many remain."""
        for path in self._waiting[: self._per_batch]:
            self._files.move(path, f"{self._folder}/{path.rpartition('/')[2]}")
        del self._waiting[: self._per_batch]
        return len(self._waiting)

    def _take_in(self, feed_path: str) -> tuple[str | None, int]:
        """Record and split new files; return any directory read in place and the new file count."""
        source_fs = Files(self._spark, feed_path)
        current_files = source_fs.versions(feed_path)
        intake_ids = [
            name for name in self._files.names(self._intakes) if name.isdigit()
        ]
        raw_manifests = [
            self._files.read_text(f"{self._intakes}/{intake_id}/{_SOURCE_MANIFEST}")
            for intake_id in intake_ids
        ]
        manifests = list(map(json.loads, raw_manifests))
        known_files = {
            path: version
            for manifest in manifests
            for path, version in manifest["files"].items()
        }
        if changed_paths := [
            path
            for path in current_files
            if known_files.get(path, current_files[path]) != current_files[path]
        ]:
            raise ChangedSourceError(
                f"{changed_paths[0]} has changed since it was read; deliver new rows in new files"
            )

        new_files = {
            path: version
            for path, version in current_files.items()
            if path not in known_files
        }
        if manifests:
            in_place_dir = manifests[0]["in_place"]
        else:
            in_place_dir = (
                source_fs.qualified(feed_path)
                if len(current_files) >= TARGET_BATCH_COUNT
                else None
            )
        if new_files or not manifests:
            with OwnFolder(self._spark, self._intakes, "_cutting") as temp_dir:
                intake_dir = f"{temp_dir}/intake"
                new_manifest = {"files": new_files, "in_place": in_place_dir}
                self._cut(
                    [
                        path
                        for path in new_files
                        if path.rpartition("/")[0] != in_place_dir
                    ],
                    intake_dir,
                )
                self._files.write_text(
                    f"{intake_dir}/{_SOURCE_MANIFEST}", json.dumps(new_manifest)
                )
                self._files.move(intake_dir, f"{self._intakes}/{len(manifests):08d}")
        return in_place_dir, len(new_files)

    def _cut(self, paths: list[str], output_dir: str) -> None:
        """Copy the rows in ``paths`` into `TARGET_BATCH_COUNT` files, or more for large inputs."""
        if paths:
            escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
            df = self._spark.read.schema(INPUT_SCHEMAS[self._table]).parquet(
                *escaped_paths
            )
            rows_per_file = math.ceil(df.count() / TARGET_BATCH_COUNT)
            df.select(*self._columns).write.option(
                "maxRecordsPerFile", rows_per_file
            ).parquet(output_dir)


def _files_per_batch(backlog_size: int) -> int:
    return min(max(backlog_size // TARGET_BATCH_COUNT, 1), MAX_FILES_PER_BATCH)
