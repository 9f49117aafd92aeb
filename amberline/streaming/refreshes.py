"""Streaming jobs that consume table refresh events."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct
from pyspark.sql.streaming import StreamingQuery

from amberline.functions import times
from amberline.functions.times import MICROS_PER_HOUR, micros_between, utc_date
from amberline.operators import worklist
from amberline.operators.worklist import REFRESH_NAME_COLUMNS
from amberline.plans import days, quality_run
from amberline.plans.quality_run import MonitoredSessionFactory, RunOptions
from amberline.sources.schemas import (
    MERGED_REFRESH_METADATA,
    REFRESH_EVENTS,
    RUN_SCOPE,
    TABLE_NAME,
)
from amberline.sources.scratch import materialize
from amberline.sources.store import Draft, Snapshot, Store
from amberline.sources.tables import Table
from amberline.streaming.copies import deduplicate_stream
from amberline.streaming.sinks import (
    Updates,
    start_atomic_batch_sink,
    for_each_batch,
    read_state_keys,
    start_changelog_sink,
)

_CLOCK_POLL_SECONDS = 1
_TRIGGER_STREAM_NAME = "refreshed-tables"

# Single-row table holding the first watched day.
_WATCH_START = Table("watch_start", {"day": "date"})

DAILY_REFRESHES = Updates(
    "daily_refresh_updates",
    {
        "dataset_id": "string",
        "table_name": "string",
        "refresh_date": "date",
        "refreshes": "bigint",
        "first_event_id": "bigint",
        "late_notices": "bigint",
    },
    key=[*REFRESH_NAME_COLUMNS, "refresh_date"],
)


def start_triggered_runs(
    events: DataFrame,
    store: Store,
    session_factory: MonitoredSessionFactory,
    run_date: date,
    every: str | None = None,
    options: RunOptions = RunOptions(),
    since: date | None = None,
) -> StreamingQuery:
    """Check each enrolled table once, as soon as its refresh event for `run_date` arrives.

    If `since` is set, late events from that date onward are included: a table is checked for its
    latest known refresh date, unless it has already been checked for that date or a later one.

    Streaming state is keyed by table and refresh date and shared across days, so each event file
    is read only once. Existing state, such as events that arrived ahead of their run date, is
    processed first on startup. A run marks its tables as processed in the same commit as its
    results, so further events and replayed batches are no-ops.
    """

    def run_checks(refreshed: DataFrame, trigger: str) -> None:
        in_range = refreshed.filter(
            col("refresh_date").between(since or run_date, run_date)
        )
        latest = in_range.groupBy(TABLE_NAME).agg(
            F.max("refresh_date").alias("refresh_date")
        )
        latest = materialize(latest, "refreshed-tables")
        for (day,) in sorted(latest.select("refresh_date").distinct().collect()):
            get_pending = partial(_get_unprocessed_tables, latest, day)
            quality_run.check_tables(
                store, session_factory, day, get_pending, trigger, options
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_checks(batch_df, f"notices-{batch_id}")

    if (state_keys := read_state_keys(store, _TRIGGER_STREAM_NAME)) is not None:
        run_checks(state_keys.toDF(*TABLE_NAME, "refresh_date"), "known-notices")
    named = worklist.with_catalog_names(events).dropna(subset=TABLE_NAME)
    # Unlike dropDuplicates, count pre-aggregates bursts of events before the shuffle.
    refreshed = named.groupBy(
        *TABLE_NAME, utc_date("refreshed_at").alias("refresh_date")
    ).count()
    return for_each_batch(
        refreshed, store, _TRIGGER_STREAM_NAME, process_batch, every, "update"
    )


def _get_unprocessed_tables(
    refreshed: DataFrame, day: date, state: Snapshot
) -> DataFrame:
    day_refreshes = refreshed.filter(col("refresh_date") == day)
    return worklist.filter_unprocessed(
        day_refreshes, quality_run.read_execution_state(state, day)
    )


def start_day_watch(
    events: DataFrame,
    store: Store,
    session_factory: MonitoredSessionFactory,
    day: date,
    every: str | None = None,
    options: RunOptions = RunOptions(),
) -> StreamingQuery:
    """Initialize `day` and start its triggered runs, which also cover previously watched days."""
    days.begin_day(store, day)
    if not store.snapshot().has(_WATCH_START):
        with store.change() as draft:
            draft.replace(
                _WATCH_START, store.spark.sql("SELECT :day AS day", args={"day": day})
            )
    since = min(day, store.read(_WATCH_START).first().day)
    return start_triggered_runs(
        events, store, session_factory, day, every, options, since
    )


def run_watch_loop(
    events: DataFrame,
    store: Store,
    session_factory: MonitoredSessionFactory,
    first_day: date,
    every: str,
    options: RunOptions = RunOptions(),
) -> None:
    """Run `start_day_watch` for each consecutive day until the query is stopped."""
    day = first_day
    while True:
        query = start_day_watch(events, store, session_factory, day, every, options)
        try:
            while times.utc_today() <= day:
                if query.awaitTermination(_CLOCK_POLL_SECONDS):
                    return
            query.processAllAvailable()
        finally:
            query.stop()
        day += timedelta(1)


def read_checked_tables(state: Snapshot, run_date: date) -> DataFrame:
    """Return a summary of every table checked by any run for `run_date`."""
    scope = state.read(RUN_SCOPE).filter(col("run_date") == run_date)
    return quality_run.summarize(state, scope.select(TABLE_NAME).distinct(), run_date)


def start_daily_refreshes(
    events: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain `DAILY_REFRESHES`: refreshes and events over an hour late, per table and day."""
    is_late = micros_between("refreshed_at", "received_at") > MICROS_PER_HOUR
    counts = (
        deduplicate_stream(events.dropna(subset=REFRESH_NAME_COLUMNS), ["event_id"])
        .groupBy(*REFRESH_NAME_COLUMNS, utc_date("refreshed_at").alias("refresh_date"))
        .agg(
            count("*").alias("refreshes"),
            F.min(struct("refreshed_at", "event_id"))["event_id"].alias(
                "first_event_id"
            ),
            count_if(is_late).alias("late_notices"),
        )
    )
    return start_changelog_sink(counts, store, DAILY_REFRESHES, every)


def start_metadata_merge(
    events: DataFrame, store: Store, today: date, every: str | None = None
) -> StreamingQuery:
    """Merge refresh events into the stored refresh metadata that scheduled runs rely on.

    Flags from previous days are cleared on startup, without waiting for an event.
    """

    def merge_batch(draft: Draft, batch_df: DataFrame) -> None:
        merged = worklist.merge_refresh_events(
            draft.read(MERGED_REFRESH_METADATA), batch_df, today
        )
        draft.replace(MERGED_REFRESH_METADATA, merged)

    if (
        not store.read(MERGED_REFRESH_METADATA)
        .filter(col("flag_date") < today)
        .isEmpty()
    ):
        with store.change() as draft:
            merge_batch(draft, REFRESH_EVENTS.empty(store.spark))
    return start_atomic_batch_sink(
        events, store, "refresh-metadata", merge_batch, every
    )
