"""Streaming sinks whose write cost scales with the size of the micro-batch."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from amberline.sources.store import Draft, Snapshot, Store
from amberline.sources.tables import Table

# Characters escaped in URIs. Spark's state reader can't find a checkpoint with these in its path.
_ESCAPED_IN_URIS = re.compile(r'[\s"#%<>?\[\\\]^`{|}]')


@dataclass(frozen=True, eq=False, kw_only=True)
class Updates(Table):
    """A changelog of rows emitted by a stream in update mode. The latest row per `key` is current.

    A key is treated as deleted while its latest row does not satisfy the SQL predicate `is_open`.
    """

    key: Sequence[str]
    is_open: str = "true"

    @property
    def stored(self) -> Table:
        return Table(self.name, {**self.types, "batch_id": "bigint"})

    def current(self, state: Snapshot) -> DataFrame:
        return self._newest(state).select(self.columns)

    def compact(self, draft: Draft) -> None:
        """Compact the changelog by dropping superseded rows and deleted keys."""
        if draft.has(self):
            draft.replace(self.stored, self._newest(draft))

    def _newest(self, state: Snapshot) -> DataFrame:
        values = struct(
            *(column for column in self.stored.columns if column not in self.key)
        )
        grouped = state.read(self.stored).groupBy(*self.key)
        latest = grouped.agg(max_by(values, "batch_id").alias("newest"))
        return latest.select(*self.key, "newest.*").filter(self.is_open)


def for_each_batch(
    stream: DataFrame,
    store: Store,
    name: str,
    handle: Callable[[DataFrame, int], None],
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `handle` and checkpoints to the store.

    If `every` is set to a trigger interval such as "1 minute", the query keeps running. Otherwise
    it processes all available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", _checkpoint_path(store, name))
        .trigger(**trigger)
        .foreachBatch(handle)
        .start()
    )


def start_atomic_batch_sink(
    stream: DataFrame,
    store: Store,
    name: str,
    apply_batch: Callable[[Draft, DataFrame], object],
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Run `for_each_batch`, committing each micro-batch's changes atomically.

    Spark may replay the last batch after a restart, so `apply_batch` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.change() as draft:
            apply_batch(draft, batch_df)

    return for_each_batch(stream, store, name, process_batch, every, mode)


def start_changelog_sink(
    stream: DataFrame, store: Store, table: Updates, every: str | None = None
) -> StreamingQuery:
    """Append each micro-batch's updated rows to `table`. A replayed batch appends duplicates."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.change() as draft:
            draft.append(table.stored, batch_df.withColumn("batch_id", lit(batch_id)))

    return for_each_batch(stream, store, table.name, process_batch, every, "update")


def read_state_keys(store: Store, name: str) -> DataFrame | None:
    """Return the state store keys of stream `name`, or None if it has not committed a batch yet.

    Fails fast on a checkpoint path the state reader cannot handle, rather than after a restart.
    """
    checkpoint = _checkpoint_path(store, name)
    if escaped := _ESCAPED_IN_URIS.search(store.files.absolute(checkpoint)):
        raise ValueError(
            f"This stream needs a state folder without {escaped[0]!r} in its path"
        )
    if not store.files.matches(f"{checkpoint}/commits/[0-9]*"):
        return None
    return store.spark.read.format("statestore").load(checkpoint).select("key.*")


def _checkpoint_path(store: Store, name: str) -> str:
    return f"{store.state_dir}/_streams/{name}"
