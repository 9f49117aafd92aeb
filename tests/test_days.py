"""Tests for day rollover."""

from datetime import timedelta
from functools import partial
from itertools import count

import pytest

from amberline.functions import times
from amberline.operators import worklist
from amberline.plans import days
from amberline.queries import runs, streams, upkeep
from amberline.queries.defaults import RUN_DATE
from amberline.sources.monitored import monitored_session
from amberline.sources.schemas import (
    REFRESH_EVENTS,
    RULE_RESULTS,
    RULES,
    RUN_SCOPE,
    RUN_SUMMARY,
    TABLE_EXECUTIONS,
    TABLE_NAME,
)
from amberline.sources.store import Store
from amberline.streaming import refreshes
from tests.support.faults import unreadable
from tests.support.records import (
    days_ago,
    utc_timestamp,
    notice,
    make_rule,
    variance_rule,
    write_input_tables,
)
from tests.support.rows import collect_by_key, append_rows, make_dataframe, sorted_rows

SATURDAY, SUNDAY, MONDAY = map(days_ago, (3, 2, 1))
NEXT_DAY = RUN_DATE + timedelta(1)


class SimulatedCrash(BaseException):
    """Raised to simulate process termination."""


class CrashOnSummaryStore(Store):
    def write(self, table, df, path, partition_by):
        if table is RUN_SUMMARY:
            raise SimulatedCrash
        super().write(table, df, path, partition_by)


@pytest.fixture
def store(spark, tmp_path):
    rules = [
        variance_rule("a", "SELECT day(:run_date) - 26", days=1),
        make_rule("b", data_table="b"),
    ]
    return Store(
        spark, write_input_tables(tmp_path / "in", rules), str(tmp_path / "state")
    )


@pytest.fixture
def folders(store):
    return store.spark, store.input_dir, store.state_dir


@pytest.fixture
def monitored(store):
    return partial(monitored_session, store.spark, store.input_dir)


def read_run_scope(store):
    return sorted_rows(store.read(RUN_SCOPE).select("run_date", "data_table"))


def test_processed_flags_are_dated_and_expire_next_day(spark):
    states = {
        "in run": ("N", None),
        "undated": ("Y", None),
        "unknown": (None, None),
        "yesterday": ("Y", MONDAY),
        "ahead": ("Y", NEXT_DAY),
    }
    rows = [
        dict(zip(TABLE_EXECUTIONS.types, ("main", name, *states[name])))
        for name in states
    ]
    executions = make_dataframe(spark, TABLE_EXECUTIONS, rows)
    tables = executions.filter("data_table IN ('in run', 'ahead')").select(TABLE_NAME)
    updated_df = worklist.mark_processed(executions, tables, RUN_DATE)
    assert collect_by_key(
        updated_df, "data_table", "table_processed_today", "last_processed_date"
    ) == {
        "in run": ("Y", RUN_DATE),
        "undated": ("Y", RUN_DATE),
        "unknown": (None, None),
        "yesterday": ("N", MONDAY),
        "ahead": ("Y", NEXT_DAY),
    }
    processed_df = worklist.processed_tables(
        worklist.executions_as_of(updated_df, NEXT_DAY)
    )
    assert sorted_rows(processed_df) == [("main", "ahead")]


def test_scheduled_runs_do_not_require_day_close(store, folders):
    for day in (MONDAY, RUN_DATE, RUN_DATE, MONDAY):
        runs.scheduled_quality_run(*folders, run_date=day)
    assert read_run_scope(store) == [
        (day, table) for day in (MONDAY, RUN_DATE) for table in "ab"
    ]
    assert runs.execution_summary(*folders, run_date=RUN_DATE).count() == 2
    assert runs.execution_summary(*folders, run_date=NEXT_DAY).isEmpty()


def test_day_close_before_first_run_does_not_skip_a_day(store, folders):
    upkeep.start_new_day(*folders)
    runs.scheduled_quality_run(*folders)
    reset_df = upkeep.start_new_day(*folders)
    assert sorted_rows(reset_df) == [
        ("main", table, "N", RUN_DATE, "reset") for table in "ab"
    ]
    assert runs.pending_tables(*folders).isEmpty()
    assert runs.pending_tables(*folders, run_date=NEXT_DAY).count() == 2


def test_operate_skips_tables_already_processed_that_day(store, folders, monitored):
    append_rows(
        store.input_dir, REFRESH_EVENTS, [notice(1, "a", utc_timestamp(MONDAY))]
    )
    runs.scheduled_quality_run(*folders, run_date=MONDAY)
    assert days.operate(store, monitored, MONDAY, MONDAY).count() == 2
    assert read_run_scope(store) == [(MONDAY, "a"), (MONDAY, "b")]


def test_operate_processes_day_that_was_closed_early(
    store, folders, monitored, monkeypatch
):
    def crash_on_sleep(seconds):
        raise SimulatedCrash

    append_rows(store.input_dir, REFRESH_EVENTS, [notice(1, "a")])
    upkeep.start_new_day(*folders)
    monkeypatch.setattr(days, "sleep", crash_on_sleep)
    with pytest.raises(SimulatedCrash):
        days.operate(store, monitored)
    assert read_run_scope(store) == [(RUN_DATE, "a")]


def test_no_tables_are_pending_before_first_refresh_event_of_day(store, folders):
    append_rows(store.input_dir, REFRESH_EVENTS, [notice(1, "a")])
    streams.stream_refresh_metadata_merge(*folders)
    assert runs.scheduled_quality_run(*folders, run_date=NEXT_DAY).isEmpty()
    upkeep.start_new_day(*folders)
    for day in (RUN_DATE, NEXT_DAY):
        assert runs.pending_tables(*folders, run_date=day).isEmpty()
    # A stream still using the closed day as its run date must not revert the flags.
    append_rows(
        store.input_dir,
        REFRESH_EVENTS,
        [notice(2, "a"), notice(3, "b", utc_timestamp(NEXT_DAY))],
    )
    streams.stream_refresh_metadata_merge(*folders)
    assert sorted_rows(runs.pending_tables(*folders, run_date=NEXT_DAY)) == [
        ("main", "b")
    ]
    streams.stream_refresh_metadata_merge(*folders, run_date=NEXT_DAY + timedelta(1))
    for day in (NEXT_DAY, NEXT_DAY + timedelta(1)):
        assert runs.pending_tables(*folders, run_date=day).isEmpty()


def test_stateful_jobs_use_current_date_and_day_close_is_idempotent(
    store, folders, monkeypatch
):
    upkeep.start_new_day(*folders)
    monkeypatch.setattr(times, "utc_today", lambda: NEXT_DAY)
    runs.scheduled_quality_run(*folders)
    assert set(
        collect_by_key(store.read(RULE_RESULTS), "rule_id", "snapshot_date").values()
    ) == {NEXT_DAY}
    upkeep.start_new_day(*folders, run_date=RUN_DATE)
    assert runs.pending_tables(*folders).isEmpty()
    for job in (runs.replay_recent_days, upkeep.archive_old_history):
        with pytest.raises(ValueError, match="needs its"):
            job(*folders)


def test_multi_day_operate_resumes_after_crash_without_reprocessing(
    store, folders, monitored
):
    on_time = [
        (SATURDAY, "a"),
        (SATURDAY, "a"),
        (SATURDAY, "b"),
        (SUNDAY, "b"),
        (MONDAY, "a"),
    ]
    events = [
        notice(n, table, utc_timestamp(day, hours=n))
        for n, (day, table) in enumerate(on_time)
    ]
    late_event = {
        **notice(9, "b", utc_timestamp(MONDAY)),
        "received_at": utc_timestamp(RUN_DATE),
    }
    append_rows(store.input_dir, REFRESH_EVENTS, [*events, late_event])
    with pytest.raises(SimulatedCrash):
        days.operate(CrashOnSummaryStore(*folders), monitored, SATURDAY, MONDAY)
    assert sorted_rows(days.operate(store, monitored, SATURDAY, MONDAY)) == [
        (SATURDAY, "main", "a", 1, 1, 0, 1, "Green", 0, 0),
        (SATURDAY, "main", "b", 1, 1, 0, 1, "Green", 0, 1),
        (MONDAY, "main", "a", 1, 1, 0, 1, "Red", 1, 1),
    ]
    assert store.read(RULE_RESULTS).count() == 3
    assert store.read(TABLE_EXECUTIONS).filter("table_processed_today <> 'N'").isEmpty()
    assert runs.pending_tables(*folders).isEmpty()
    version = store.version()
    days.operate(store, monitored, SATURDAY, MONDAY)
    assert store.version() == version


def test_watch_loop_continues_after_midnight(store, monitored, monkeypatch):
    append_rows(
        store.input_dir,
        REFRESH_EVENTS,
        [notice(1, "a"), notice(2, "a", utc_timestamp(NEXT_DAY))],
    )
    remaining_dates = [NEXT_DAY, RUN_DATE]

    def fake_utc_today():
        if not remaining_dates:
            raise SimulatedCrash
        return remaining_dates.pop()

    monkeypatch.setattr(times, "utc_today", fake_utc_today)
    event_stream = REFRESH_EVENTS.read_stream(store.spark, store.input_dir)
    with pytest.raises(SimulatedCrash):
        refreshes.run_watch_loop(event_stream, store, monitored, RUN_DATE, "1 second")
    assert collect_by_key(store.read(RUN_SCOPE), "run_date", "data_table") == {
        RUN_DATE: "a",
        NEXT_DAY: "a",
    }


def test_watcher_restarted_after_midnight_checks_each_refreshed_table_once(
    spark, tmp_path
):
    tables = ["both", "early", "late", "missed", "unwatched"]
    input_dir = write_input_tables(
        tmp_path / "in", [make_rule(table, data_table=table) for table in tables]
    )
    store = Store(spark, input_dir, str(tmp_path / "state"))
    event_ids = count()

    def run_watcher(day, *table_refreshes):
        events = [
            notice(next(event_ids), table, utc_timestamp(event_date))
            for table, event_date in table_refreshes
        ]
        append_rows(input_dir, REFRESH_EVENTS, events)
        event_stream = REFRESH_EVENTS.read_stream(spark, input_dir)
        refreshes.start_day_watch(
            event_stream, store, lambda: spark, day
        ).awaitTermination()

    run_watcher(MONDAY, ("both", MONDAY), ("early", RUN_DATE), ("unwatched", SATURDAY))
    append_rows(input_dir, RULES, [make_rule("new", data_table="new")])
    late_refreshes = [(table, MONDAY) for table in ("both", "late", "missed")]
    with unreadable((tmp_path / "in").glob("refresh_events.parquet/*")):
        run_watcher(
            RUN_DATE,
            *late_refreshes,
            *((table, RUN_DATE) for table in ("both", "missed", "new"))
        )
    run_watcher(RUN_DATE, *late_refreshes, ("both", RUN_DATE))
    assert read_run_scope(store) == [
        *((MONDAY, table) for table in ("both", "late")),
        *((RUN_DATE, table) for table in ("both", "early", "missed", "new")),
    ]
