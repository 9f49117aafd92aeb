"""Streaming jobs that process all currently available input and then stop.

When rerun with the same `state_dir`, a job processes only the files added since its last run.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from amberline.plans.quality_run import RunOptions, read_current_rules
from amberline.queries.data_checks import MISSING_VALUE_THRESHOLDS
from amberline.queries.defaults import resolve_run_date
from amberline.sources.monitored import (
    LEDGER_ENTRIES,
    POSTINGS,
    monitored_session,
    get_table_paths,
)
from amberline.sources.schemas import (
    MERGED_REFRESH_METADATA,
    REFRESH_EVENTS,
    RULE_RESULTS,
)
from amberline.sources.store import Store
from amberline.streaming import postings, refreshes, results

# Limit the micro-batch size so that an interruption does not lose all progress on a backlog.
FILES_PER_BATCH = 1_000


def refresh_triggered_run(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    run_date: date | None = None,
) -> DataFrame:
    """Check each table once when its refresh event arrives, and summarise the checked tables."""
    run_date = resolve_run_date(run_date, state_dir)
    store = Store(spark, data_dir, state_dir)
    events_df = REFRESH_EVENTS.read_stream(spark, data_dir, FILES_PER_BATCH)
    session_factory = partial(monitored_session, spark, data_dir)
    options = RunOptions(get_table_paths(data_dir))
    query = refreshes.start_triggered_runs(
        events_df, store, session_factory, run_date, None, options
    )
    query.awaitTermination()
    return refreshes.read_checked_tables(store.snapshot(), run_date)


def stream_daily_refreshes(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Deduplicate refresh events to one record per table and day, counting the duplicates."""
    store = Store(spark, data_dir, state_dir)
    events_df = REFRESH_EVENTS.read_stream(spark, data_dir, FILES_PER_BATCH)
    refreshes.start_daily_refreshes(events_df, store).awaitTermination()
    return refreshes.DAILY_REFRESHES.current(store.snapshot())


def stream_refresh_metadata_merge(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    run_date: date | None = None,
) -> DataFrame:
    """Merge refresh events into the stored refresh metadata and return the result."""
    run_date = resolve_run_date(run_date, state_dir)
    store = Store(spark, data_dir, state_dir)
    events_df = REFRESH_EVENTS.read_stream(spark, data_dir, FILES_PER_BATCH)
    refreshes.start_metadata_merge(events_df, store, run_date).awaitTermination()
    return store.read(MERGED_REFRESH_METADATA).drop("last_refreshed_at", "flag_date")


def stream_posting_checks(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Grade the completeness of postings per day and channel as they are ingested."""
    store = Store(spark, data_dir, state_dir)
    postings_df = POSTINGS.read_stream(spark, data_dir, FILES_PER_BATCH)
    postings.start_posting_grades(
        postings_df, store, MISSING_VALUE_THRESHOLDS
    ).awaitTermination()
    return store.read(postings.POSTING_GRADES)


def stream_source_target_match(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Reconcile the posting and ledger streams and return postings not booked within a day."""
    store = Store(spark, data_dir, state_dir)
    tables = (POSTINGS, LEDGER_ENTRIES)
    streams = [table.read_stream(spark, data_dir, FILES_PER_BATCH) for table in tables]
    postings.start_ledger_match(*streams, store).awaitTermination()
    return postings.read_unmatched_postings(store.snapshot())


def stream_schema_health(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Maintain a daily health summary per schema from the stream of rule results."""
    store = Store(spark, data_dir, state_dir)
    results_df = RULE_RESULTS.read_stream(spark, data_dir, FILES_PER_BATCH)
    results.start_schema_health(
        results_df, store, read_current_rules(store)
    ).awaitTermination()
    return results.SCHEMA_HEALTH.current(store.snapshot())


def stream_red_alerts(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Track open Red alerts and when each began, based on the stream of rule results."""
    store = Store(spark, data_dir, state_dir)
    results_df = RULE_RESULTS.read_stream(spark, data_dir, FILES_PER_BATCH)
    results.start_red_alerts(results_df, store).awaitTermination()
    return results.RED_ALERTS.current(store.snapshot())
