import pytest

from amberline.operators import catalog, checks
from amberline.queries import rules as rule_queries
from amberline.queries.defaults import RUN_DATE
from amberline.sources.schemas import RULE_RESULTS, RULES_WITH_OPTIONS
from tests.support.records import (
    days_ago,
    utc_timestamp,
    result,
    make_rule,
    make_result_series,
    variance_rule,
)
from tests.support.rows import collect_by_key, make_dataframe

BROKEN = "SELECT nonsense"
NO_ROW = "SELECT 1 WHERE false"
NULL = "SELECT NULL"

# Each case pairs a rule with its expected (numerator, denominator, result, grade) or error code.
CASES = [
    (make_rule("count", 4.996), (4.996, None, 4.996, "Green")),
    (make_rule("no time at all", 123, time_limit_seconds=0), "TIMEOUT"),
    (
        make_rule("count in capitals", 10, BROKEN, threshold_type=" COUNT\t"),
        (10, None, 10, "Red"),
    ),
    (make_rule("rounded before graded", 4996, 100000), (4996, 100000, 5.0, "Amber")),
    (
        make_rule("any other type is percent", 1, 160, threshold_type="ratio"),
        (1, 160, 0.62, "Green"),
    ),
    (
        make_rule("p2p is inverted", 200, 10, rule_behavior="P2P"),
        (200, 10, 5.0, "Amber"),
    ),
    (
        make_rule("p2p without faults", 200, 0, rule_behavior=None),
        (200, 0, 0.0, "Green"),
    ),
    (
        make_rule("unknown behaviour is p2p", 200, 20, rule_behavior="standard"),
        (200, 20, 10.0, "Red"),
    ),
    (
        make_rule("gap", 5, BROKEN, rule_behavior="P2P", threshold_type="count"),
        (5, None, 5, "Amber"),
    ),
    (variance_rule("warming up", 500), (500, None, None, "Green")),
    (variance_rule("no history", 500, threshold_type=None), (500, None, None, "Green")),
    (variance_rule("newest three", 90), (90, 100, 10.0, "Red")),
    (variance_rule("rounded baseline", 1), (1, 0.67, 49.25, "Red")),
    (variance_rule("negative baseline", -150), (-150, -100, -50.0, "Green")),
    (variance_rule("several runs a day", 20), (20, 20, 0.0, "Green")),
    (make_rule(None), "NULL_RULE_ID"),
    (make_rule("twice"), "DUPLICATE_RULE_ID"),
    (
        make_rule("no threshold", amber_threshold=None, red_threshold="x"),
        "NULL_THRESHOLD",
    ),
    (make_rule("fraction", amber_threshold="2.5"), "BAD_THRESHOLD"),
    (make_rule("reversed", amber_threshold="10", red_threshold="9"), "AMBER_GT_RED"),
    (variance_rule("no window", days=None), "NULL_PROCESS_DAYS"),
    (
        make_rule("p2p count without denominator", rule_behavior="P2P"),
        "NULL_DENOMINATOR_SQL",
    ),
    (
        make_rule("percent without denominator", threshold_type="Percent"),
        "NULL_DENOMINATOR_SQL",
    ),
    (make_rule("no type", threshold_type=None), "NULL_THRESHOLD_TYPE"),
    (make_rule("no sql", None), "SQL_ERROR"),
    (make_rule("numerator first", BROKEN, NO_ROW), "SQL_ERROR"),
    (make_rule("no row", NO_ROW, BROKEN), "EMPTY_RESULT"),
    (variance_rule("null while warming up", NULL), "NULL_NUMERATOR"),
    (make_rule("empty source", 0, BROKEN, rule_behavior="P2P"), "ZERO_NUMERATOR"),
    (make_rule("broken denominator", 0, BROKEN), "SQL_ERROR"),
    (make_rule("null denominator", 1, NULL), "NULL_DENOMINATOR"),
    (make_rule("zero denominator", 1, 0), "ZERO_DENOMINATOR"),
    (variance_rule("empty window", days=0), "NULL_BASELINE"),
    (variance_rule("zero baseline"), "ZERO_BASELINE"),
]

LAST_RUN = result(
    "several runs a day", days_ago(0), 25, execution_start=utc_timestamp(hours=11)
)
HISTORY = [
    *make_result_series("warming up", [1, 1]),
    *make_result_series("newest three", [999, 90, 100, 110]),
    *make_result_series("rounded baseline", [0, 1, 1]),
    *make_result_series("negative baseline", [-100] * 3),
    *make_result_series("zero baseline", [0.004] * 3),
    result(
        "several runs a day", days_ago(1), 999, execution_start=utc_timestamp(hours=23)
    ),
    result("several runs a day", days_ago(0), 999, execution_id="a"),
    result(
        "several runs a day",
        days_ago(0),
        10,
        execution_id="b",
        is_latest_snapshot_flag="Y",
    ),
    LAST_RUN,
    LAST_RUN,
]


@pytest.fixture(scope="module")
def records(spark):
    rows = [rule for rule, _ in CASES] + [
        make_rule("twice ", status="Retired", data_table="b")
    ]
    raw_rules_df = make_dataframe(spark, RULES_WITH_OPTIONS, rows)
    rules_df = catalog.validate(catalog.normalize(raw_rules_df), catalog.is_active())
    outcomes_df = checks.evaluate(
        rules_df, spark, RUN_DATE, make_dataframe(spark, RULE_RESULTS, HISTORY)
    )
    return {
        row.rule_id: row
        for row in checks.to_history_records(outcomes_df, RUN_DATE, run_id=1).collect()
    }


@pytest.mark.parametrize(
    ("rule_id", "expected"), [(rule["rule_id"], e) for rule, e in CASES]
)
def test_outcome(records, rule_id, expected):
    record = records[rule_id]
    values = tuple(record[column] for column in checks.CHECK_COLUMNS)
    if isinstance(expected, str):
        assert (record.error_code, record.is_successful, values) == (
            expected,
            "N",
            (None,) * 4,
        )
        assert record.error_message.startswith(checks.ERROR_MESSAGES[expected])
    else:
        assert (values, record.is_successful, record.error_message) == (
            expected,
            "Y",
            None,
        )


def test_cases_cover_every_error_code():
    assert {code for _, code in CASES if isinstance(code, str)} == set(
        checks.ERROR_MESSAGES
    )


def test_sql_error_includes_spark_error_message(records):
    assert "nonsense" in records["broken denominator"].error_message


def test_records_have_unique_execution_id_and_positive_duration(records):
    assert len({record.execution_id for record in records.values()}) == len(CASES)
    record = records["rounded before graded"]
    elapsed = (record.execution_end - record.execution_start).total_seconds()
    assert 0 < record.execution_duration_seconds == pytest.approx(elapsed)


def test_order_book_checks_return_expected_grades(spark, folder_of):
    results_df = rule_queries.order_book_checks(spark, folder_of("sf0.01"))
    assert collect_by_key(
        results_df, "rule_id", "faulty_rows", "rule_result", "result_rag"
    ) == {
        "Q01": (0, 0, "Green"),
        "Q02": (1493, 9.95, "Amber"),
        "Q03": (257, 1.71, "Amber"),
        "Q04": (8839, 14.73, "Green"),
        "Q05": (29157, 48.6, "Red"),
        "Q06": (0, 0, "Green"),
        "Q07": (0, 0, "Green"),
        "Q08": (122, 8.13, "Green"),
        "Q11": (6, 6, "Red"),
    }
