import math
import re

import pytest
from pyspark.errors import StreamingQueryException

from amberline.operators import metrics
from amberline.queries import runs, streams
from amberline.queries.defaults import RUN_DATE
from amberline.sources.monitored import LEDGER_ENTRIES, POSTINGS
from amberline.sources.schemas import (
    REFRESH_EVENTS,
    REFRESH_METADATA,
    RULE_RESULTS,
    RULES,
    RUN_SCOPE,
    TABLE_EXECUTIONS,
    TABLE_HEALTH,
)
from amberline.sources.store import Store
from amberline.streaming import postings, refreshes, results, sinks
from tests.support.duck import Duck
from tests.support.faults import FailingStore, unreadable
from tests.support.messy import generate_messy_rows
from tests.support.records import (
    days_ago,
    utc_timestamp,
    notice,
    posting,
    result,
    make_rule,
    write_input_tables,
)
from tests.support.rows import (
    assert_same_rows,
    collect_by_key,
    append_rows,
    sorted_rows,
)

# Maps each job to its streaming source tables and one of its output tables.
JOBS = {
    streams.refresh_triggered_run: ([REFRESH_EVENTS], TABLE_HEALTH),
    streams.stream_daily_refreshes: ([REFRESH_EVENTS], refreshes.DAILY_REFRESHES),
    streams.stream_refresh_metadata_merge: ([REFRESH_EVENTS], REFRESH_METADATA),
    streams.stream_posting_checks: ([POSTINGS], postings.POSTING_GRADES),
    streams.stream_source_target_match: (
        [POSTINGS, LEDGER_ENTRIES],
        postings.UNMATCHED_POSTINGS,
    ),
    streams.stream_schema_health: ([RULE_RESULTS], results.SCHEMA_HEALTH),
    streams.stream_red_alerts: ([RULE_RESULTS], results.RED_ALERTS),
}


def fail_before_batch_commit(monkeypatch):
    """Fail streams after a batch is written but before Spark commits it, forcing a replay."""
    original_for_each_batch = sinks.for_each_batch

    def start_failing_stream(stream, store, name, handler, *args):
        def process_then_fail(batch, batch_id):
            handler(batch, batch_id)
            raise OSError("stop made up for the test")

        return original_for_each_batch(stream, store, name, process_then_fail, *args)

    for module in (sinks, refreshes):
        monkeypatch.setattr(module, "for_each_batch", start_failing_stream)


@pytest.mark.parametrize("job", JOBS)
def test_output_is_unaffected_by_event_order_batching_and_restarts(
    spark, tmp_path, monkeypatch, job
):
    source_tables, output_table = JOBS[job]
    input_dir = str(tmp_path / "in")
    state_dir = str(tmp_path / "state")
    rows_by_table = generate_messy_rows(seed=2)
    for table, rows in rows_by_table.items():
        append_rows(input_dir, table, rows[0::3] if table in source_tables else rows)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        fail_before_batch_commit(patch)
        job(spark, input_dir, state_dir)
    job(spark, input_dir, state_dir)

    for table in source_tables:
        append_rows(input_dir, table, rows_by_table[table][1::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="WriteFail"
    ):
        patch.setattr(streams, "Store", lambda *args: FailingStore(*args, output_table))
        job(spark, input_dir, state_dir)

    for table in source_tables:
        append_rows(input_dir, table, rows_by_table[table][2::3])
    assert_same_rows(
        job(spark, input_dir, state_dir), Duck(input_dir).expected(job.__name__)
    )


def test_table_is_checked_once_despite_multiple_refresh_events(spark, tmp_path):
    rules = [make_rule(table, data_table=table) for table in "abc"]
    input_dir = write_input_tables(tmp_path / "in", rules)
    state_dir = str(tmp_path / "state")
    append_rows(
        input_dir,
        REFRESH_EVENTS,
        [notice(1, "a"), notice(2, "c", utc_timestamp(microseconds=-1))],
    )
    assert streams.refresh_triggered_run(spark, input_dir, state_dir).count() == 1
    append_rows(input_dir, REFRESH_EVENTS, map(notice, [1, 3, 4, 5], "aabz"))
    summary = streams.refresh_triggered_run(spark, input_dir, state_dir)
    assert collect_by_key(summary, "data_table", "successful_rules") == {"a": 1, "b": 1}
    store = Store(spark, input_dir, state_dir)
    assert store.read(RUN_SCOPE).count() == store.read(RULE_RESULTS).count() == 2


def test_merged_refresh_events_mark_tables_pending_for_event_date_only(spark, tmp_path):
    input_dir = str(tmp_path / "in")
    state_dir = str(tmp_path / "state")
    append_rows(input_dir, REFRESH_METADATA, [])
    execution_rows = [
        dict(zip(TABLE_EXECUTIONS.types, ("main", table, "N"))) for table in "ab"
    ]
    append_rows(input_dir, TABLE_EXECUTIONS, execution_rows)
    for event_id, table, day in [(1, "a", days_ago(1)), (2, "b", RUN_DATE)]:
        append_rows(
            input_dir, REFRESH_EVENTS, [notice(event_id, table, utc_timestamp(day))]
        )
        streams.stream_refresh_metadata_merge(spark, input_dir, state_dir, run_date=day)
        pending = runs.pending_tables(spark, input_dir, state_dir, run_date=day)
        assert sorted_rows(pending) == [("main", table)]


def test_late_results_extend_shorten_and_close_alert(spark, tmp_path):
    input_dir = str(tmp_path / "in")
    state_dir = str(tmp_path / "state")

    def ingest_and_get_alerts(age_days, rag):
        append_rows(
            input_dir, RULE_RESULTS, [result("r", days_ago(age_days), age_days, rag)]
        )
        return sorted_rows(streams.stream_red_alerts(spark, input_dir, state_dir))

    assert ingest_and_get_alerts(1, "Red") == [("r", days_ago(1), days_ago(1), 1, 1.0)]
    assert ingest_and_get_alerts(5, "Red") == [("r", days_ago(5), days_ago(1), 2, 1.0)]
    assert ingest_and_get_alerts(3, "Green") == [
        ("r", days_ago(1), days_ago(1), 1, 1.0)
    ]
    assert ingest_and_get_alerts(0, "Amber") == []


def test_alert_state_function_receives_results_in_single_column(
    spark, tmp_path, capsys
):
    store = Store(spark, str(tmp_path / "in"), str(tmp_path / "state"))
    append_rows(store.input_dir, RULE_RESULTS, [result("r", rag="Red")])
    query = results.start_red_alerts(
        RULE_RESULTS.read_stream(spark, store.input_dir), store
    )
    query.awaitTermination()
    query.explain()
    [columns] = re.findall(r"_update_alert\((.*?)\)", capsys.readouterr().out)
    assert re.findall(r"(\w+)#", columns) == ["rule_id", "line"]


def test_alerts_preserve_unusual_ids_nulls_and_float_precision(spark, tmp_path):
    input_dir = str(tmp_path / "in")
    state_dir = str(tmp_path / "state")
    values = {
        "": 0.0,
        "a,b": 0.1 + 0.2,
        "tiny": -5e-324,
        "endless": math.inf,
        "no value": None,
    }
    initial_rows = [
        result(rule_id, value=value, rag="Red") for rule_id, value in values.items()
    ]
    initial_rows += [
        result(None, rag="Red"),
        result("nan", value=math.nan, rag="Red"),
        result("no grade", rag=None),
        result("no id", rag="Red", execution_id=None),
        result("no start", rag="Red", execution_start=None),
        result("no date", rag="Red", snapshot_date=None),
        result("tie", value=1, rag="Red", execution_id="a,2"),
        result("tie", value=2, rag="Red", execution_id=""),
    ]
    late_rows = [
        *initial_rows[:3],
        result("no grade", days_ago(1), rag="Red"),
        result("no id", days_ago(1), rag="Red"),
        result("tie", execution_id="a,1"),
        result("tie", value=3, rag="Red", execution_id="a,2\n"),
    ]
    for rows in (initial_rows * 2, late_rows):
        append_rows(input_dir, RULE_RESULTS, rows)
        alerts = streams.stream_red_alerts(spark, input_dir, state_dir)
    assert collect_by_key(
        alerts, "rule_id", "red_since", "red_results", "last_result"
    ) == {
        **{rule_id: (RUN_DATE, 1, value) for rule_id, value in values.items()},
        "nan": (RUN_DATE, 1, None),
        "no id": (days_ago(1), 2, 0),
        "no start": (RUN_DATE, 1, 0),
        "no date": (None, 1, 0),
        "tie": (RUN_DATE, 2, 3),
    }


def test_posting_matches_ledger_entry_regardless_of_arrival_order(spark, tmp_path):
    input_dir = str(tmp_path / "in")
    state_dir = str(tmp_path / "state")

    def make_entry(posting_id, **offset):
        return {
            "entry_id": 0,
            "posting_id": posting_id,
            "booked_at": utc_timestamp(**offset),
        }

    def ingest_and_get_unmatched(posting_ids, entries):
        append_rows(
            input_dir,
            POSTINGS,
            [posting(n, posted_at=utc_timestamp(hours=12)) for n in posting_ids],
        )
        append_rows(input_dir, LEDGER_ENTRIES, entries)
        unmatched = streams.stream_source_target_match(spark, input_dir, state_dir)
        return sorted(row.posting_id for row in unmatched.collect())

    out_of_window = [
        make_entry(3, hours=12, microseconds=-1),
        make_entry(3, hours=36, microseconds=1),
    ]
    assert ingest_and_get_unmatched(
        [1, 3], [make_entry(2, hours=12), *out_of_window]
    ) == [1, 3]
    assert ingest_and_get_unmatched([], [make_entry(1, hours=36)]) == [3]
    assert ingest_and_get_unmatched([1, 2, 3], []) == [3]


def test_backlog_can_be_processed_one_file_per_batch(spark, folder_of, tmp_path):
    store = Store(spark, folder_of("messy"), str(tmp_path))
    events = REFRESH_EVENTS.read_stream(spark, store.input_dir, files_per_batch=1)
    refreshes.start_daily_refreshes(events, store).awaitTermination()
    expected = Duck(store.input_dir).expected("stream_daily_refreshes")
    assert_same_rows(refreshes.DAILY_REFRESHES.current(store.snapshot()), expected)
    assert store.version() == 2


def make_stream_records(record_id, day):
    entry = {
        "entry_id": record_id,
        "posting_id": -record_id,
        "booked_at": utc_timestamp(day),
    }
    return {
        REFRESH_EVENTS: notice(record_id, "a", utc_timestamp(day)),
        RULE_RESULTS: result(f"rule {record_id}", day, 10, "Red"),
        POSTINGS: posting(record_id, posted_at=utc_timestamp(day)),
        LEDGER_ENTRIES: entry,
    }


@pytest.mark.parametrize(
    "job", [job for job, (_, table) in JOBS.items() if isinstance(table, sinks.Updates)]
)
def test_incremental_batch_writes_only_changes_without_reading_stored_rows(
    spark, tmp_path, job
):
    input_dir = str(tmp_path / "in")
    state_dir = tmp_path / "state"
    append_rows(input_dir, RULES, [])
    first_batch = [
        make_stream_records(record_id, days_ago(10 + record_id))
        for record_id in range(10, 50)
    ]
    second_batch = [
        make_stream_records(2, days_ago(99)),
        make_stream_records(3, RUN_DATE),
    ]
    for table in first_batch[0]:
        append_rows(input_dir, table, [records[table] for records in first_batch])
    job(spark, input_dir, str(state_dir))

    with unreadable(state_dir.rglob("*.parquet")):
        for table in second_batch[0]:
            append_rows(input_dir, table, [records[table] for records in second_batch])
        output_df = job(spark, input_dir, str(state_dir))
    assert output_df.count() == 42
    store = Store(spark, input_dir, str(state_dir))
    changelog = JOBS[job][1]
    batch_counts = store.read(changelog.stored).groupBy("batch_id").count()
    assert collect_by_key(batch_counts, "batch_id", "count") == {0: 40, 1: 2}


@pytest.mark.parametrize(
    "table", [REFRESH_EVENTS, RULE_RESULTS], ids=lambda table: table.name
)
def test_stream_is_partially_deduplicated_before_shuffle(spark, tmp_path, table):
    input_dir = str(tmp_path / "in")
    store = Store(spark, input_dir, str(tmp_path / "state"))
    append_rows(
        input_dir,
        table,
        [make_stream_records(record_id, RUN_DATE)[table] for record_id in (1, 2)]
        * 15_000,
    )
    stream = table.read_stream(spark, input_dir)
    if table is REFRESH_EVENTS:
        query = refreshes.start_daily_refreshes(stream, store)
    else:
        query = results.start_schema_health(stream, store, RULES.empty(spark))
    query.awaitTermination()
    [dedup_state] = [
        op
        for op in query.recentProgress[0].stateOperators
        if op.operatorName == "dedupe"
    ]
    assert dedup_state.numRowsTotal == 2
    assert dedup_state.customMetrics["numDroppedDuplicateRows"] < 10


def test_changelog_compaction_keeps_only_latest_open_rows(spark, tmp_path):
    store = Store(spark, str(tmp_path), str(tmp_path / "state"))
    table = sinks.Updates(
        "levels", {"id": "int", "level": "int"}, key=["id"], is_open="level > 0"
    )
    updates_sql = "VALUES (1, 5, 0), (2, 5, 0), (1, 7, 1), (1, 7, 1), (2, 0, 1)"
    with store.change() as txn:
        txn.append(table.stored, spark.sql(updates_sql).toDF(*table.stored.columns))
        table.compact(txn)
    assert sorted_rows(store.read(table.stored)) == [(1, 7, 1)]
    assert sorted_rows(table.current(store.snapshot())) == [(1, 7)]


def test_smaller_time_buckets_match_same_postings(spark, folder_of, tmp_path):
    store = Store(spark, folder_of("messy"), str(tmp_path))
    input_streams = [
        table.read_stream(spark, store.input_dir)
        for table in (POSTINGS, LEDGER_ENTRIES)
    ]
    postings.start_ledger_match(
        *input_streams, store, slots_per_day=7
    ).awaitTermination()
    expected = Duck(store.input_dir).expected("stream_source_target_match")
    assert_same_rows(postings.read_unmatched_postings(store.snapshot()), expected)


def test_metric_is_cached_across_batches_until_source_table_changes(
    spark, tmp_path, monkeypatch
):
    postings_sql = "SELECT count(DISTINCT posting_id) FROM postings"
    accounts_sql = "SELECT count(DISTINCT account_id) FROM accounts"
    time_dependent_sql = f"{accounts_sql} WHERE opened_on > now()"
    rule_queries = [accounts_sql, time_dependent_sql, postings_sql]
    rules = [
        make_rule(f"{t}{n}", sql, data_table=t)
        for t in "abc"
        for n, sql in enumerate(rule_queries)
    ]
    input_dir = write_input_tables(tmp_path / "in", rules)
    state_dir = str(tmp_path / "state")
    original_run_texts = metrics.run_texts
    executed_sql = []

    def spy_run_texts(session, sql_texts, run_dates):
        executed_sql.append(sql_texts)
        return original_run_texts(session, sql_texts, run_dates)

    monkeypatch.setattr(metrics, "run_texts", spy_run_texts)
    for event_id, table in enumerate("abc"):
        if table == "c":
            append_rows(input_dir, POSTINGS, [posting(4)])
        append_rows(input_dir, REFRESH_EVENTS, [notice(event_id, table)])
        streams.refresh_triggered_run(spark, input_dir, state_dir)
    assert executed_sql == [
        rule_queries,
        [time_dependent_sql],
        [time_dependent_sql, postings_sql],
    ]
    stored = Store(spark, input_dir, state_dir).read(RULE_RESULTS)
    results_by_rule = collect_by_key(
        stored, "rule_id", "rule_result", "execution_start"
    )
    values, start_times = zip(*(results_by_rule[f"{table}2"] for table in "abc"))
    assert values == (3, 3, 4)
    assert start_times[0] < start_times[1] < start_times[2]


def test_running_stream_updates_stored_grades_after_each_batch(spark, tmp_path):
    input_dir = str(tmp_path / "in")
    store = Store(spark, input_dir, str(tmp_path / "state"))
    append_rows(input_dir, POSTINGS, [])
    stream = POSTINGS.read_stream(spark, input_dir, files_per_batch=1)
    query = postings.start_posting_grades(
        stream, store, streams.MISSING_VALUE_THRESHOLDS, "0 seconds"
    )
    try:
        for row_count in (1, 2):
            append_rows(input_dir, POSTINGS, [posting(row_count, channel="WEB")])
            query.processAllAvailable()
            grades = store.read(postings.POSTING_GRADES)
            assert collect_by_key(grades, "channel", "row_count", "result_rag") == {
                "WEB": (row_count, "Red")
            }
    finally:
        query.stop()
