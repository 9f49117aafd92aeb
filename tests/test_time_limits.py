"""Tests for rule timeouts and per-rule execution timing."""

import math
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from amberline.operators import catalog, checks, metrics
from amberline.operators.baselines import with_baselines
from amberline.operators.time_limits import QueryBudgets, RuleBudget, cancelled_after
from amberline.plans import quality_run
from amberline.queries.defaults import RUN_DATE
from amberline.sources.schemas import RULES_WITH_OPTIONS
from amberline.sources.store import Store
from tests.support.records import utc_timestamp, make_rule, write_input_tables
from tests.support.rows import collect_by_key, make_dataframe

LONG_RUNNING_SQL = "SELECT max(xxhash64(id)) FROM range(0, 1000000000000000, 1, 2)"


def make_sleep_sql(seconds):
    sleep_expr = f"java_method('java.lang.Thread', 'sleep', id + {int(1000 * seconds)})"
    return f"SELECT length({sleep_expr}) FROM range(0, 1, 1, 1)"


def count_running_tasks(spark):
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    return sum(executor.numRunningTasks() for executor in executors)


def test_run_cancels_timed_out_rule_and_publishes_other_results(spark, tmp_path):
    rules = [
        make_rule("runaway", LONG_RUNNING_SQL, time_limit_seconds=2),
        make_rule("free", 7),
    ]
    store = Store(
        spark, write_input_tables(tmp_path / "in", rules), str(tmp_path / "state")
    )
    report_df = quality_run.scheduled_run(store, lambda: spark, RUN_DATE)
    columns = ["failed_rules", "overall_table_health", "table_processed_today"]
    assert collect_by_key(report_df, "data_table", *columns) == {"a": (1, "Amber", "Y")}
    attempts_df = quality_run.read_run_attempts(store.snapshot(), report_df)
    assert collect_by_key(attempts_df, "rule_id", "error_message", "rule_result") == {
        "runaway": (f"{checks.ERROR_MESSAGES['TIMEOUT']}: 2 seconds", None),
        "free": (None, 7),
    }
    deadline = time.monotonic() + 30
    while count_running_tasks(spark):
        assert time.monotonic() < deadline
        time.sleep(0.1)


def test_cancellation_does_not_affect_other_threads_or_later_jobs(spark):
    with ThreadPoolExecutor(1) as pool:
        concurrent_job = pool.submit(spark.sql(make_sleep_sql(3)).collect)
        with pytest.raises(Exception, match="cancelled"), cancelled_after(
            spark, 1
        ) as expired:
            spark.sql(f"SELECT ({LONG_RUNNING_SQL})").collect()
        assert expired.is_set()
        assert len(concurrent_job.result()) == spark.range(1).count()


def test_time_limited_queries_are_deduplicated_and_run_sequentially(spark):
    queries = [
        make_sleep_sql(0.5),
        "SELECT 1",
        "SELECT 2",
        "SELECT 1",
        "SELECT nonsense",
    ]
    rules = [
        make_rule(str(i), sql, time_limit_seconds=600) for i, sql in enumerate(queries)
    ]
    rules += [
        make_rule("untimed", 3),
        make_rule("no time", LONG_RUNNING_SQL, time_limit_seconds=0),
    ]
    results = metrics.measure(
        make_dataframe(spark, RULES_WITH_OPTIONS, rules), spark, RUN_DATE
    ).collect()
    results.sort(key=lambda metric: metric.start)
    assert len(results) == 6
    assert all(
        previous.end <= current.start for previous, current in zip(results, results[1:])
    )
    assert (results[0].sql, results[-1].outcome) == ("SELECT 3", metrics.TIMEOUT)


def test_rule_duration_includes_only_its_own_queries(spark):
    query_intervals = {"SELECT 1": (0, 2), "SELECT 2": (50, 53), "SELECT 3": (1, 3)}
    query_metrics = [
        metrics.Metric(
            sql,
            RUN_DATE,
            utc_timestamp(seconds=start),
            utc_timestamp(seconds=end),
            metrics.OK,
            1,
        )
        for sql, (start, end) in query_intervals.items()
    ]
    rules = [
        make_rule("apart", 1, 2, time_limit_seconds=5),
        make_rule("too slow", 1, 2, time_limit_seconds=4),
        make_rule("twice", 2, 2, time_limit_seconds=3),
        make_rule("overlapping", 1, 3),
        make_rule("unused", 1, 2, threshold_type="Count", time_limit_seconds=2),
    ]
    validated_df = checks.clear_unused_sql(
        catalog.validate(make_dataframe(spark, RULES_WITH_OPTIONS, rules))
    )
    graded_df = checks.grade_rules(
        with_baselines(validated_df, None),
        metrics.metrics_to_dataframe(spark, query_metrics),
    )
    records = checks.to_history_records(graded_df, RUN_DATE, 1).collect()
    actual = {
        row.rule_id: row.error_code or row.execution_duration_seconds for row in records
    }
    assert actual == {
        "apart": 5,
        "too slow": "TIMEOUT",
        "twice": 3,
        "overlapping": 3,
        "unused": 2,
    }
    for row in records:
        duration = timedelta(seconds=row.execution_duration_seconds)
        assert row.execution_end - row.execution_start == duration


def test_query_budget_is_max_remaining_budget_of_its_rules():
    time_limits = {"ab": 10, "b": 3, "ac": 5, "d": 1, "de": math.inf}
    budgets = QueryBudgets(
        RuleBudget(frozenset(queries), limit) for queries, limit in time_limits.items()
    )
    assert list(map(budgets.left_for, "abcd")) == [10, 10, 5, math.inf]
    budgets.charge("a", 8)
    assert list(map(budgets.left_for, "bc")) == [3, -3]
