"""An exactly-once streaming sink that writes to a store.

Spark replays a micro-batch if the query stopped before checkpointing it. To make writes
idempotent, each batch's changes are published in one release together with the batch ID, and a
batch whose ID is already committed is skipped.
"""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from aforo.runtime import (
    SHUFFLE_PARTITIONS,
    get_retained_releases,
    clone_session,
    get_state_partitions,
)
from aforo.sources.store import Draft, RetentionPolicy, Store


class ProgressMismatchError(RuntimeError):
    """The tables or the checkpoint were replaced, so resuming would lose or duplicate rows."""


class Flow(NamedTuple):
    """A streaming DataFrame and the ``apply`` callback that writes each batch to stored tables.

    ``mode`` is the output mode; any mode other than ``append`` implies a stateful aggregation.
    """

    name: str
    stream: DataFrame
    apply: Callable[[Draft, DataFrame], object]
    mode: str = "append"

    @property
    def mark(self) -> str:
        """The release metadata key for this pipeline's last committed batch ID."""
        return f"last_batch_of_{self.name}"

    def create_tables(self, store: Store) -> None:
        """Publish empty output tables if the pipeline has not committed a batch yet."""
        release = store.latest()
        if self.mark not in release.marks:
            with release.amend() as draft:
                self.apply(
                    draft, store.spark.createDataFrame([], self.stream.schema).limit(0)
                )

    def commit(
        self,
        store: Store,
        batch_df: DataFrame,
        batch_id: int,
        retention: RetentionPolicy | None = None,
    ) -> None:
        """Apply and publish one batch, unless it is a replay."""
        release = store.latest()
        last_batch_id = release.marks.get(self.mark, -1)
        if batch_id == last_batch_id:
            # Spark commits aggregation state only if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        if batch_id != last_batch_id + 1:
            raise ProgressMismatchError(
                f"{store.root} holds {self.name} up to batch {last_batch_id}, but batch {batch_id} is next"
            )
        with release.amend() as draft:
            self.apply(draft, batch_df)
            draft.marks[self.mark] = batch_id
        if retention:
            retention.published(draft)

    def start(self, store: Store, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"1 minute"``) or available-now.

        The checkpoint is kept inside the store, and later runs resume from it. The query deletes
        its own superseded table data, subject to the retention set by `get_retained_releases`.
        """
        checkpoint_dir = f"{store.root}/progress/{self.name}"
        if self.mark in store.latest().marks and not store.files.exists(checkpoint_dir):
            raise ProgressMismatchError(
                f"{store.root} holds batches, but {checkpoint_dir} is gone"
            )
        stream_df = (
            self.stream
            if self.mode == "append"
            else _with_state_partitions(self.stream)
        )
        retention = RetentionPolicy(get_retained_releases(store.spark))
        return (
            stream_df.writeStream.outputMode(self.mode)
            .foreachBatch(
                lambda batch_df, batch_id: self.commit(
                    store, batch_df, batch_id, retention
                )
            )
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .start()
        )


def _with_state_partitions(stream_df: DataFrame) -> DataFrame:
    """Move the stream to a cloned session so it can use its own shuffle partition count.

    The state is small and each state partition writes files on every batch, so fewer is cheaper.
    """
    session = clone_session(stream_df.sparkSession)
    view_name = f"stream_{uuid.uuid4().hex}"
    session.conf.set(SHUFFLE_PARTITIONS, get_state_partitions(session))
    stream_df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)
