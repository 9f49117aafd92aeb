"""Daily scheduling and day rollover for the monitor."""

from calendar import SUNDAY
from datetime import date, timedelta
from functools import partial
from time import sleep

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from amberline.functions import times
from amberline.operators import summary, worklist
from amberline.plans import quality_run
from amberline.session import run_concurrently
from amberline.sources.schemas import (
    MERGED_REFRESH_METADATA,
    OPEN_DAY,
    REFRESH_EVENTS,
    RULE_RESULTS,
    RULES,
    RUN_SUMMARY,
    TABLE_EXECUTIONS,
)
from amberline.sources.store import Snapshot, Store

_ONE_DAY = timedelta(1)


def open_day(state: Snapshot) -> date:
    """Return the day after the last closed day, or `date.min` if none has been closed."""
    return state.read(OPEN_DAY).first().day if state.has(OPEN_DAY) else date.min


def start_new_day(store: Store, closed_day: date) -> DataFrame:
    """Reset the processed flags, register new tables, and return the new execution state.

    Refresh flags merged from events also expire with their day. Every check keeps its date, so
    closing a day early, late or twice never causes a table to be skipped or reprocessed.
    """
    spark = store.spark
    draft = store.begin()
    next_day = closed_day + _ONE_DAY
    rules = quality_run.read_current_rules(store)
    updates = {
        TABLE_EXECUTIONS: worklist.next_day_executions(
            draft.read(TABLE_EXECUTIONS), rules, closed_day
        ),
        OPEN_DAY: spark.sql(
            "SELECT :day AS day", args={"day": max(next_day, open_day(draft))}
        ),
    }
    if draft.has(MERGED_REFRESH_METADATA):
        updates[MERGED_REFRESH_METADATA] = worklist.merge_refresh_events(
            draft.read(MERGED_REFRESH_METADATA), REFRESH_EVENTS.empty(spark), next_day
        )
    executions, *_ = run_concurrently(
        spark, [partial(draft.replace, *update) for update in updates.items()]
    )
    draft.publish()
    return executions


def begin_day(store: Store, day: date) -> None:
    """Close the day before `day` if it is not already closed."""
    if open_day(store.snapshot()) < day:
        start_new_day(store, day - _ONE_DAY)


def operate(
    store: Store,
    open_monitored: quality_run.MonitoredSessionFactory,
    first_day: date | None = None,
    last_day: date | None = None,
    poll_interval_seconds: float = 600,
    options: quality_run.RunOptions = quality_run.RunOptions(),
) -> DataFrame:
    """Open each day, check the tables refreshed that day, and close it. Return `daily_checks`.

    Starts today by default and runs indefinitely without a `last_day`. Past days are backfilled
    immediately, and the current day is polled until it ends. No checks run on Sundays. After a
    restart, processing resumes from the open day.
    """
    first_day = first_day or times.utc_today()
    last_day = last_day or date.max
    begin_day(store, first_day)
    # A day that was closed early can still receive refresh events.
    day = max(first_day, min(open_day(store.snapshot()), times.utc_today()))
    quality_run.backfill_reports(store, day)
    while day <= last_day:
        is_past_day = day < times.utc_today()
        if day.weekday() != SUNDAY:
            find_tables = partial(_find_due_tables, day)
            quality_run.check_tables(
                store, open_monitored, day, find_tables, "daily", options
            )
            _update_refresh_metadata(store, day)
        if is_past_day:
            start_new_day(store, day)
            day += _ONE_DAY
        else:
            sleep(poll_interval_seconds)
    return daily_checks(store.snapshot(), first_day, last_day)


def daily_checks(state: Snapshot, first_day: date, last_day: date) -> DataFrame:
    """Return one row per day and checked table in the date range."""
    return summary.checks_by_day(
        state.read(RUN_SUMMARY).filter(col("run_date").between(first_day, last_day)),
        state.read(RULES),
        state.read(RULE_RESULTS).filter(
            col("snapshot_date").between(first_day, last_day)
        ),
    )


def _read_refresh_events(day: date, state: Snapshot) -> DataFrame:
    """Return the refresh events that both occurred and were received on `day`."""
    refreshed_on_day, received_on_day = (
        times.is_on_utc_date(col(c), day) for c in ("refreshed_at", "received_at")
    )
    return state.read(REFRESH_EVENTS).filter(refreshed_on_day & received_on_day)


def _find_due_tables(day: date, state: Snapshot) -> DataFrame:
    refreshed_tables = worklist.with_catalog_names(_read_refresh_events(day, state))
    return worklist.filter_unprocessed(
        refreshed_tables, quality_run.read_execution_state(state, day)
    )


def _update_refresh_metadata(store: Store, day: date) -> None:
    """Update the monitor's own refresh metadata, needed because the input's flags have no date."""
    with store.change() as draft:
        table = MERGED_REFRESH_METADATA
        existing = draft.read(table) if draft.has(table) else table.empty(store.spark)
        draft.replace(
            table,
            worklist.merge_refresh_events(
                existing, _read_refresh_events(day, draft), day
            ),
        )
