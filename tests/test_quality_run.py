from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest

from amberline.operators import health
from amberline.plans import archive, days, quality_run, replay
from amberline.queries import audits, runs
from amberline.queries.defaults import FIRST_REPLAY_DATE, RUN_DATE
from amberline.queries.plain_sql import plain_sql
from amberline.sources.monitored import POSTINGS, monitored_session
from amberline.sources.schemas import (
    ELEMENT_HEALTH,
    EXECUTION_STATUS,
    HISTORIES,
    RULE_RESULTS,
    RULES,
    RUN_SUMMARY,
    RUN_TOTALS,
    TABLE_EXECUTIONS,
    TABLE_HEALTH,
)
from amberline.sources.store import Store
from tests.support.duck import Duck
from tests.support.faults import FailingStore, InjectedWriteError
from tests.support.records import (
    days_ago,
    posting,
    result,
    make_rule,
    make_result_series,
    variance_rule,
    write_input_tables,
)
from tests.support.rows import (
    assert_same_rows,
    collect_by_key,
    append_rows,
    make_dataframe,
    sorted_rows,
)

NEXT_DAY = RUN_DATE + timedelta(1)
ROW_COUNT_SQL = "SELECT count(*) FROM postings"


def run(store, run_date=RUN_DATE):
    session_factory = partial(monitored_session, store.spark, store.input_dir)
    return quality_run.scheduled_run(store, session_factory, run_date)


def stable_columns(history):
    """Return the columns that don't depend on execution time."""
    return [c for c in history.columns if not c.startswith(("execution_", "error_"))]


def list_files(directory):
    return sorted(Path(directory).rglob("*"))


def test_history_tables_match_update_and_insert_reference(spark, folder_of, tmp_path):
    store = Store(spark, folder_of("messy"), str(tmp_path))
    run(store)

    reference = Duck(folder_of("messy"))
    reference.apply_run()
    for history in HISTORIES:
        columns = stable_columns(history)
        expected = reference.query(f"FROM {history.name}").select(columns)
        assert_same_rows(store.read(history).select(columns), expected)
    assert_same_rows(store.read(RULES), reference.expected("normalize_rules"))


def test_first_run_reconciles_and_rerun_is_noop(spark, tmp_path):
    rules = [
        make_rule("green", 0),
        make_rule("red", 10),
        make_rule("failing", "SELECT nonsense"),
        make_rule("load", 5, data_column=None, asset_id="T1"),
        make_rule("only load", 5, data_table="b", data_column=None),
    ]
    store = Store(
        spark, write_input_tables(tmp_path / "in", rules), str(tmp_path / "state")
    )
    assert sorted_rows(run(store)) == [
        (1, RUN_DATE, "main", "a", 4, 3, 1, 1, "Red", "Y"),
        (1, RUN_DATE, "main", "b", 1, 1, 0, 0, "Amber", "Y"),
    ]
    assert sorted_rows(store.read(RUN_TOTALS)) == [(1, RUN_DATE, 2, 5, 4, 1)]
    audit_args = (spark, store.input_dir, store.state_dir)
    assert all(
        row.is_match for row in audits.daily_reconciliation(*audit_args).collect()
    )
    assert all(
        row.passed for row in audits.grade_invariant_audit(*audit_args).collect()
    )
    assert audits.status_result_mismatches(*audit_args).isEmpty()

    files_before = list_files(store.state_dir)
    assert run(store).isEmpty()
    assert list_files(store.state_dir) == files_before


def test_expiry_is_scoped_to_schema_and_table(spark, tmp_path):
    state_dir = str(tmp_path / "state")
    initial_rules = [
        make_rule("a1"),
        make_rule("a2"),
        make_rule("a3"),
        make_rule("b1", data_schema="other"),
    ]
    first_store = Store(
        spark, write_input_tables(tmp_path / "monday", initial_rules), state_dir
    )
    run(first_store)
    days.start_new_day(first_store, RUN_DATE)
    updated_rules = [
        make_rule("a1"),
        make_rule("a2", "SELECT nonsense"),
        make_rule("a3", status="Retired"),
    ]
    second_store = Store(
        spark, write_input_tables(tmp_path / "tuesday", updated_rules), state_dir
    )
    run(second_store, NEXT_DAY)

    snapshot = second_store.snapshot()
    assert collect_by_key(
        snapshot.unexpired(RULE_RESULTS), "rule_id", "snapshot_date"
    ) == {
        "a1": NEXT_DAY,
        "b1": RUN_DATE,
    }
    statuses = snapshot.unexpired(EXECUTION_STATUS)
    assert collect_by_key(statuses, "rule_id", "snapshot_date", "is_successful") == {
        "a1": (NEXT_DAY, "Y"),
        "a2": (NEXT_DAY, "N"),
        "b1": (RUN_DATE, "Y"),
    }
    for history in (ELEMENT_HEALTH, TABLE_HEALTH):
        dates = collect_by_key(
            snapshot.unexpired(history), "data_schema", "snapshot_date"
        )
        assert dates == {"main": NEXT_DAY, "other": RUN_DATE}
    assert snapshot.read(RULE_RESULTS).count() == 5


def test_run_reads_new_data_and_uses_previous_result_as_baseline(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path / "in", [variance_rule("volume", ROW_COUNT_SQL, days=1)]
    )
    store = Store(spark, input_dir, str(tmp_path / "state"))
    run(store)
    days.start_new_day(store, RUN_DATE)
    append_rows(input_dir, POSTINGS, map(posting, range(3, 6)))
    run(store, NEXT_DAY)
    assert collect_by_key(
        store.read(RULE_RESULTS), "snapshot_date", "rule_result", "result_rag"
    ) == {
        RUN_DATE: (None, "Green"),
        NEXT_DAY: (100.0, "Red"),
    }


@pytest.fixture(scope="module")
def unbroken(spark, tmp_path_factory):
    """Return a store after one uninterrupted run.

    Its Variance rule would be Green if its own new result were used as the baseline.
    """
    rules = [
        variance_rule("volume", ROW_COUNT_SQL, days=1),
        make_rule("load", data_column=None),
    ]
    input_dir = write_input_tables(tmp_path_factory.mktemp("in"), rules)
    append_rows(
        input_dir,
        RULE_RESULTS,
        [result("volume", value=2, is_latest_snapshot_flag="Y")],
    )
    store = Store(spark, input_dir, str(tmp_path_factory.mktemp("state")))
    run(store)
    return store


@pytest.mark.parametrize(
    "failing",
    [EXECUTION_STATUS, ELEMENT_HEALTH, TABLE_EXECUTIONS],
    ids=lambda table: table.name,
)
def test_interrupted_run_publishes_nothing_and_recovers_on_rerun(
    spark, tmp_path, unbroken, failing
):
    with pytest.raises(InjectedWriteError):
        run(FailingStore(spark, unbroken.input_dir, str(tmp_path), failing))
    store = Store(spark, unbroken.input_dir, str(tmp_path))
    assert_same_rows(
        store.read(RULE_RESULTS), RULE_RESULTS.read(spark, store.input_dir)
    )
    assert quality_run.pending_tables(store.snapshot()).count() == 1

    assert_same_rows(run(store), unbroken.read(RUN_SUMMARY))
    for history in HISTORIES:
        columns = stable_columns(history)
        assert_same_rows(
            *(source.read(history).select(columns) for source in (store, unbroken))
        )


def test_resumed_run_does_not_reevaluate_rules(spark, tmp_path, unbroken):
    with pytest.raises(InjectedWriteError):
        run(FailingStore(spark, unbroken.input_dir, str(tmp_path), TABLE_HEALTH))
    store = Store(spark, unbroken.input_dir, str(tmp_path))
    summary = quality_run.scheduled_run(
        store, partial(pytest.fail, "rules ran twice"), RUN_DATE
    )
    assert_same_rows(summary, unbroken.read(RUN_SUMMARY))


def test_report_write_failure_does_not_fail_run(spark, tmp_path, unbroken, caplog):
    store = FailingStore(spark, unbroken.input_dir, str(tmp_path), RUN_SUMMARY)
    assert sorted_rows(run(store)) == sorted_rows(unbroken.read(RUN_SUMMARY))
    assert "report could not be stored" in caplog.text
    assert quality_run.pending_tables(store.snapshot()).isEmpty()
    assert store.read(TABLE_HEALTH).count() == 1


def test_tables_with_only_table_level_rules_can_be_excluded(spark):
    rules = make_dataframe(spark, RULES, [make_rule("load", data_column=None)])
    latest = result("load", rag="Red", rule_level="Table", is_latest_snapshot_flag="Y")
    results = make_dataframe(spark, RULE_RESULTS, [latest])
    empty_element_health = health.worst_element_health(ELEMENT_HEALTH.empty(spark))
    roll_up = partial(health.table_health, empty_element_health, results, rules)
    assert collect_by_key(roll_up(), "data_table", "overall_table_health") == {
        "a": "Red"
    }
    assert roll_up(include_load_only=False).isEmpty()


def test_replay_matches_sequential_daily_runs(spark, data_dir, tmp_path):
    replayed = runs.replay_recent_days(
        spark, data_dir, str(tmp_path), first_date=FIRST_REPLAY_DATE
    )

    reference = Duck(data_dir)
    reference.db.register(
        "later",
        reference.query(f"FROM rule_results WHERE snapshot_date > '{RUN_DATE}'"),
    )
    reference.replace(
        "rule_results", f"FROM rule_results WHERE snapshot_date < '{FIRST_REPLAY_DATE}'"
    )
    for day in (FIRST_REPLAY_DATE, RUN_DATE - timedelta(1), RUN_DATE):
        reference.measure(day)
        new_rows_sql = (
            f"SELECT rule_id, DATE '{day}' AS snapshot_date, COLUMNS('_result$'), result_rag"
            f" FROM ({plain_sql('rule_outcomes')}) WHERE error_code IS NULL"
        )
        reference.replace(
            "rule_results", f"FROM rule_results UNION ALL BY NAME {new_rows_sql}"
        )
    columns = ", ".join(replayed.columns)
    catalog_sql = plain_sql("normalize_rules")
    tables_sql = (
        f"(SELECT rule_id, [data_schema, data_table]::TEXT AS t FROM ({catalog_sql}))"
    )
    later_tables_sql = f"SELECT t FROM {tables_sql} JOIN later USING (rule_id)"
    superseded_sql = f"SELECT rule_id FROM {tables_sql} WHERE t IN ({later_tables_sql}) AND rule_id IS NOT NULL"
    is_latest = f"snapshot_date = '{RUN_DATE}' AND rule_id NOT IN ({superseded_sql})"
    history_sql = f"SELECT {columns}, {is_latest} AS is_latest FROM rule_results"
    expected = reference.query(
        f"{history_sql} WHERE snapshot_date >= '{FIRST_REPLAY_DATE}'"
    )
    assert_same_rows(replayed, expected.drop_columns("is_latest"))
    stored = Store(spark, data_dir, str(tmp_path)).read(RULE_RESULTS)
    flagged = stored.selectExpr(
        *replayed.columns, "is_latest_snapshot_flag <> 'N' AS is_latest"
    )
    unchanged_sql = f"SELECT {columns}, is_latest_snapshot_flag <> 'N' FROM later"
    assert_same_rows(
        flagged, reference.query(f"{history_sql} UNION ALL {unchanged_sql}")
    )


def test_replay_is_idempotent(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path / "in", [variance_rule("day", "SELECT day(:run_date)", days=2)]
    )
    append_rows(
        input_dir, RULE_RESULTS, make_result_series("day", [10, 20, 30, 40, 50])
    )
    state_dir = str(tmp_path / "state")
    run_replay = partial(
        runs.replay_recent_days,
        spark,
        input_dir,
        state_dir,
        first_date=FIRST_REPLAY_DATE,
    )
    first_results = run_replay()
    assert [row[3] for row in sorted_rows(first_results)] == [15, 23.5, 28]
    assert_same_rows(run_replay(), first_results)
    assert Store(spark, input_dir, state_dir).read(RULE_RESULTS).count() == 5


def test_replay_rejects_sunday_only_date_range(spark, tmp_path):
    sunday = RUN_DATE - timedelta(2)
    with pytest.raises(ValueError, match="no run date"):
        replay.replay(Store(spark, str(tmp_path)), spark, sunday, sunday)


def test_replay_preserves_later_results_and_excludes_them_from_baseline(
    spark, tmp_path
):
    rules = [
        variance_rule("later", 8, days=1),
        make_rule("beside"),
        make_rule("apart", data_table="b"),
    ]
    store = Store(
        spark, write_input_tables(tmp_path / "in", rules), str(tmp_path / "state")
    )
    existing_results = [
        result("later", days_ago(n), n + 2, is_latest_snapshot_flag="Y")
        for n in range(3)
    ]
    append_rows(store.input_dir, RULE_RESULTS, existing_results)
    replay.replay(store, spark, days_ago(1), days_ago(1))
    columns = ["snapshot_date", "rule_id", "rule_result", "is_latest_snapshot_flag"]
    assert sorted_rows(store.read(RULE_RESULTS).select(columns)) == [
        (days_ago(2), "later", 4, "N"),
        (days_ago(1), "apart", 0, "Y"),
        (days_ago(1), "beside", 0, "N"),
        (days_ago(1), "later", 100, "N"),
        (days_ago(0), "later", 2, "Y"),
    ]
    archive.archive_before(store, RUN_DATE)
    with pytest.raises(ValueError, match="archived"):
        replay.replay(store, spark, days_ago(1), days_ago(1))
