"""Tests for reports, using small inputs and manually calculated expected results."""

from amberline.operators import health_reports, monitor_reports
from amberline.queries.defaults import RUN_DATE
from amberline.sources.schemas import (
    EXECUTION_STATUS,
    REFRESH_EVENTS,
    RULE_RESULTS,
    RULES,
    TABLE_HEALTH,
)
from tests.support.records import (
    days_ago,
    utc_timestamp,
    notice,
    result,
    make_rule,
    variance_rule,
)
from tests.support.rows import collect_by_key, make_dataframe, sorted_rows


def test_freshness_uses_per_table_refresh_interval(spark):
    refresh_ages = {
        "daily": [1, 2, 3, 4],
        "daily, stopped": [5, 6, 7, 8],
        "weekdays, a little late": [2, 3, 4, 7, 8],
        "weekly": [5, 12, 19],
        "new": [9],
    }
    events = [
        notice(0, t, utc_timestamp(days_ago(n)))
        for t, ages in refresh_ages.items()
        for n in ages
    ]
    freshness = monitor_reports.refresh_freshness(
        make_dataframe(spark, REFRESH_EVENTS, events),
        TABLE_HEALTH.empty(spark),
        RUN_DATE,
    )
    expected = dict(zip(refresh_ages, ["Green", "Red", "Amber", "Green", None]))
    assert collect_by_key(freshness, "data_table", "freshness") == expected


def test_rules_are_redundant_only_if_they_compute_same_metric(spark):
    rules = [
        make_rule("R1"),
        make_rule("R2", red_threshold="20"),
        make_rule("R3", denominator=7, threshold_type="COUNT"),
        make_rule("R4", data_column="y"),
        make_rule("R5", status="Retired"),
        variance_rule("R6", days=3),
        variance_rule("R7", days=30),
    ]
    redundant = monitor_reports.redundant_rules(make_dataframe(spark, RULES, rules))
    assert collect_by_key(
        redundant, "rule_id", "repeats_rule_id", "thresholds_differ"
    ) == {
        "R2": ("R1", True),
        "R3": ("R1", False),
    }


def test_latency_is_measured_from_refresh_to_next_same_day_check(spark):
    start_times = [
        utc_timestamp(seconds=10.2),
        utc_timestamp(seconds=10.8),
        utc_timestamp(seconds=20.1),
        utc_timestamp(days=1),
    ]
    results = make_dataframe(
        spark, RULE_RESULTS, [result("r", execution_start=ts) for ts in start_times]
    )
    expected = {0.3: 9, 10.2: 0, 10.5: 0, 10.9: 9, 19.9: 0, 20.2: None, -0.1: None}
    events = [
        notice(n, "a", utc_timestamp(seconds=seconds))
        for n, seconds in enumerate(expected)
    ]
    latencies = monitor_reports.check_latency(
        make_dataframe(spark, REFRESH_EVENTS, events * 2),
        make_dataframe(spark, RULES, [make_rule("r")]),
        results,
    )
    assert collect_by_key(latencies, "event_id", "wait_seconds") == dict(
        enumerate(expected.values())
    )


def test_incidents_span_date_gaps_and_use_latest_run_per_day(spark):
    history = [
        result("r", days_ago(9), 12, "Red"),
        result(
            "r",
            days_ago(6),
            0,
            "Green",
            execution_start=utc_timestamp(days_ago(6), hours=1),
        ),
        result("r", days_ago(6), 15, "Red"),
        result("r", days_ago(4), 7, "Amber"),
        result("r", days_ago(1), 11, "Red"),
    ]
    assert sorted_rows(
        health_reports.red_incidents(make_dataframe(spark, RULE_RESULTS, history))
    ) == [
        ("r", days_ago(9), days_ago(6), 2, 15, days_ago(4), 5),
        ("r", days_ago(1), days_ago(1), 1, 11, None, None),
    ]


def test_latest_outcomes_include_every_active_rule_id(spark):
    rules = [
        make_rule("sound"),
        make_rule("twice"),
        make_rule("twice", status="Retired"),
        make_rule(None),
    ]
    failure = {
        "is_latest_snapshot_flag": "Y",
        "is_successful": "N",
        "error_message": "No id",
    }
    outcomes = health_reports.latest_outcomes(
        make_dataframe(spark, RULES, rules),
        RULE_RESULTS.empty(spark),
        make_dataframe(spark, EXECUTION_STATUS, [failure]),
    )
    assert collect_by_key(
        outcomes, "rule_id", "data_table", "config_error", "error_message"
    ) == {
        "sound": ("a", None, None),
        "twice": (None, "DUPLICATE_RULE_ID", None),
        None: ("a", "NULL_RULE_ID", "No id"),
    }
