"""Tests for same-day retries of failed rules."""

from functools import partial

from amberline.operators import metrics
from amberline.plans import quality_run, reruns
from amberline.plans.reconciliation import run_daily_reconciliation
from amberline.queries.defaults import RUN_DATE
from amberline.sources.monitored import monitored_session
from amberline.sources.schemas import EXECUTION_STATUS, TABLE_EXECUTIONS, TABLE_HEALTH
from amberline.sources.store import Store
from tests.support.records import days_ago, make_rule, write_input_tables
from tests.support.rows import collect_by_key, sorted_rows

OUTAGE = "SELECT 4 * count(*) FROM postings"
BROKEN = "SELECT nonsense"


def test_retry_runs_only_failed_rules_and_updates_only_recovered_tables(
    spark, tmp_path, monkeypatch
):
    rules = [
        make_rule("sound", 1),
        make_rule("outage", OUTAGE),
        make_rule("broken", BROKEN, data_table="b"),
    ]
    rules.append(make_rule("beside", 5, data_table="b"))
    store = Store(
        spark, write_input_tables(tmp_path / "in", rules), str(tmp_path / "state")
    )
    session_factory = partial(monitored_session, spark, store.input_dir)
    quality_run.scheduled_run(store, partial(session_factory, []), RUN_DATE)
    snapshot_before = store.snapshot()
    original_run_texts = metrics.run_texts
    executed_sql = []

    def spy_run_texts(session, sql_texts, run_dates):
        executed_sql.extend(sql_texts)
        return original_run_texts(session, sql_texts, run_dates)

    monkeypatch.setattr(metrics, "run_texts", spy_run_texts)
    retried = reruns.retry_failed(store, session_factory, RUN_DATE)
    assert collect_by_key(
        retried, "rule_id", "error_code", "rule_result", "overall_table_health"
    ) == {
        "outage": (None, 12, "Red"),
        "broken": ("SQL_ERROR", None, None),
    }
    assert executed_sql == [OUTAGE, BROKEN]
    snapshot = store.snapshot()
    health = snapshot.read(TABLE_HEALTH)
    assert sorted_rows(
        health.select("data_table", "is_latest_snapshot", TABLE_HEALTH.outcome)
    ) == [
        ("a", "N", "Green"),
        ("a", "Y", "Red"),
        ("b", "Y", "Amber"),
    ]
    assert snapshot.read(EXECUTION_STATUS).count() == 6
    assert snapshot.folders(TABLE_EXECUTIONS) == snapshot_before.folders(
        TABLE_EXECUTIONS
    )
    assert all(
        row.is_match for row in run_daily_reconciliation(snapshot, RUN_DATE).collect()
    )
    remaining_failures = reruns.failed_rules(
        snapshot, quality_run.read_current_rules(store), RUN_DATE
    )
    assert sorted_rows(remaining_failures) == [("broken", "main", "b")]

    assert reruns.retry_failed(store, session_factory, days_ago(-1)).isEmpty()
    assert store.version() == snapshot.version
