"""Convert metrics into graded results and execution statuses.

Given numerator n, denominator d and baseline b, the graded value is:

    Standard or P2P, count    n
    Standard, percent         100 * (n / d)
    P2P, percent              100 * (d / n)       n counts source rows, d counts failing rows
    Variance                  100 * |n - b| / b   Green with a null value during warm-up

All check kinds are graded in a single projection over all rules.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    isnull,
    least,
    lit,
    regexp_replace,
    sha2,
    substring,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from amberline.functions.grades import GREEN, grade
from amberline.functions.numbers import percent, percent_change
from amberline.functions.text import constant_map, yes_no_flag
from amberline.functions.times import MICROS_PER_SECOND, micros_between
from amberline.operators import catalog
from amberline.operators.baselines import get_recent_results, with_baselines_from_recent
from amberline.operators.catalog import COUNT, P2P, PERCENT, STANDARD, VARIANCE
from amberline.operators.metrics import (
    NULL_VALUE,
    OK,
    SIDES,
    SQL_ERROR,
    TIMEOUT,
    Measurement,
    QueryRunner,
    with_metrics,
)
from amberline.operators.time_limits import TIME_LIMIT, time_limit_column
from amberline.session import run_concurrently
from amberline.sources.schemas import EXECUTION_STATUS, RULE_RESULTS, TABLE_NAME
from amberline.sources.scratch import materialize

CHECK_COLUMNS = ["numerator_result", "denominator_result", "rule_result", "result_rag"]

# Columns of a validated rule that are retained in its outcome.
_RULE_CONFIG_COLUMNS = [
    *("rule_id", *TABLE_NAME, "rule_level", "cde_flag", "check_kind", "check_mode"),
    *("threshold_type", "amber_threshold", "red_threshold", "process_days"),
    *("numerator_sql", "denominator_sql", "error_code"),
]

ERROR_MESSAGES = {
    "NULL_RULE_ID": "The rule has no id",
    "DUPLICATE_RULE_ID": "The rule id is on more than one catalog row",
    "NULL_THRESHOLD": "The amber or the red threshold is missing",
    "BAD_THRESHOLD": "The amber or the red threshold is not a whole number",
    "AMBER_GT_RED": "The amber threshold is above the red one",
    "NULL_PROCESS_DAYS": "A Variance rule needs process_days",
    "NULL_DENOMINATOR_SQL": "This kind of rule needs denominator SQL",
    "NULL_THRESHOLD_TYPE": "The threshold type is missing",
    "TIMEOUT": "The SQL did not finish within the rule's time limit",
    "SQL_ERROR": "The SQL is missing or could not be run",
    "EMPTY_RESULT": "The SQL gave no row",
    "NULL_NUMERATOR": "The numerator is null",
    "ZERO_NUMERATOR": "The numerator, which a P2P percent rule divides by, is 0",
    "NULL_DENOMINATOR": "The denominator is null",
    "ZERO_DENOMINATOR": "The denominator is 0",
    "NULL_BASELINE": "There are no results to average, as process_days is below 1",
    "ZERO_BASELINE": "The baseline is 0",
}


def evaluate(
    rules: DataFrame,
    monitored: SparkSession,
    run_date: date,
    results: DataFrame | Callable[[], DataFrame] | None = None,
    query_runner: QueryRunner | None = None,
) -> DataFrame:
    """Run the SQL of the validated `rules` and grade them; see `grade_rules`.

    `results` is the history for variance baselines, or a callable that returns the output of
    `get_recent_results`. Baselines are computed concurrently with the SQL. Without a history, every
    Variance rule is in warm-up. `query_runner` overrides the default runner in `metrics`. Reusing
    the returned outcomes does not rescan any large table.
    """
    spark, rules = rules.sparkSession, clear_unused_sql(rules)

    def add_baselines() -> DataFrame:
        if results is None:
            return with_baselines_from_recent(rules, None)
        rule_configs = rules.select(
            *_RULE_CONFIG_COLUMNS, time_limit_column(rules).alias(TIME_LIMIT)
        )
        recent_results = (
            results()
            if callable(results)
            else get_recent_results(rule_configs, results)
        )
        return materialize(
            with_baselines_from_recent(rule_configs, recent_results), "baselines"
        )

    measurement = Measurement(rules, monitored, run_date)
    rules_with_baselines, _ = run_concurrently(
        spark, [add_baselines, partial(measurement.run_untimed, query_runner)]
    )
    return grade_rules(rules_with_baselines, measurement.finish())


def check_catalog(
    rules: DataFrame, monitored: SparkSession, run_date: date
) -> DataFrame:
    """Evaluate the active rules of a raw catalog, whether defined by queries or expressions.

    No results are stored and no history is used, so this is suitable for dry runs.
    """
    prepared_rules = catalog.with_expression_queries(catalog.normalize(rules))
    outcomes = evaluate(
        catalog.validate(prepared_rules, catalog.is_active()), monitored, run_date
    )
    return outcomes.select("rule_id", *CHECK_COLUMNS, "error_code")


def clear_unused_sql(rules: DataFrame) -> DataFrame:
    """Null out the SQL of misconfigured rules and the denominator SQL of non-percent rules."""
    is_valid = isnull("error_code")
    is_ratio = is_valid & (col("check_mode") == PERCENT)
    return rules.withColumns(
        {
            "numerator_sql": when(is_valid, col("numerator_sql")),
            "denominator_sql": when(is_ratio, col("denominator_sql")),
        }
    )


def grade_rules(rules: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return each rule's outcome: its row plus `CHECK_COLUMNS` and a final `error_code`.

    `rules` must be validated and include baselines. A rule with an error has nulls in
    `CHECK_COLUMNS`, so a failure is never reported as Green.
    """
    n = col("numerator.value")
    d = col("denominator.value")
    b = col("baseline")
    kind = col("check_kind")
    is_percent = col("check_mode") == PERCENT
    needs_baseline = (kind == VARIANCE) & ~col("warming_up")
    error_code = coalesce(
        "error_code",
        when(
            _sql_duration_micros() > time_limit_column(rules) * MICROS_PER_SECOND,
            TIMEOUT,
        ),
        _metric_error("numerator"),
        when((kind == P2P) & is_percent & (n == 0), "ZERO_NUMERATOR"),
        when(is_percent, _metric_error("denominator")),
        when((kind == STANDARD) & is_percent & (d == 0), "ZERO_DENOMINATOR"),
        when(needs_baseline & b.isNull(), "NULL_BASELINE"),
        when(needs_baseline & (b == 0), "ZERO_BASELINE"),
    )
    result = (
        when(kind == VARIANCE, percent_change(n, b))
        .when(col("check_mode") == COUNT, n)
        .when(kind == STANDARD, percent(n, d))
        .otherwise(percent(d, n))
    )
    result_columns = {
        "numerator_result": n,
        "denominator_result": when(is_percent, d).otherwise(b),
        "rule_result": result,
    }
    succeeded = isnull("error_code")
    rag = when(succeeded & col("warming_up"), GREEN).otherwise(
        grade(col("rule_result"), col("amber_threshold"), col("red_threshold"))
    )
    return (
        with_metrics(rules, metrics)
        .withColumn("error_code", error_code)
        .withColumns(
            {name: when(succeeded, value) for name, value in result_columns.items()}
        )
        .withColumn("result_rag", rag)
    )


def _metric_error(side: str) -> Column:
    """Return the error code for the numerator or denominator, or null if it has a value."""
    outcome = coalesce(f"{side}.outcome", lit(SQL_ERROR))
    return when(outcome == NULL_VALUE, f"NULL_{side.upper()}").when(
        outcome != OK, outcome
    )


def _sql_duration_micros() -> Column:
    """Return the wall-clock duration of a rule's queries, excluding any gap between them."""
    numerator_micros, denominator_micros = (
        zeroifnull(micros_between(f"{s}.start", f"{s}.end")) for s in SIDES
    )
    start = least("numerator.start", "denominator.start")
    end = greatest("numerator.end", "denominator.end")
    return least(numerator_micros + denominator_micros, micros_between(start, end))


def execution_id(run_date: date, run_id: int) -> Column:
    """Build a deterministic execution id per rule and run, so it is stable across task retries."""
    execution_key = concat_ws("/", lit(f"{run_date}/{run_id}"), "rule_id")
    return substring(sha2(execution_key, 256), 1, 16)


def to_history_records(outcomes: DataFrame, run_date: date, run_id: int) -> DataFrame:
    """Convert outcomes to records with all result history and status history columns.

    Timings come from the rule's SQL, which may be shared with other rules unless the rule has a
    time limit. The end time is the start time plus the duration.
    """
    start = least("numerator.start", "denominator.start")
    duration_micros = _sql_duration_micros()
    messages = constant_map(ERROR_MESSAGES, "string")
    code = col("error_code")
    detail = when(
        code == SQL_ERROR, coalesce("numerator.message", "denominator.message")
    )
    time_limit = regexp_replace(time_limit_column(outcomes).cast("string"), r"\.0$", "")
    detail = detail.when(code == TIMEOUT, concat(time_limit, lit(" seconds")))
    records = outcomes.withColumns(
        {
            "execution_id": execution_id(run_date, run_id),
            "snapshot_date": lit(run_date),
            "is_latest_snapshot_flag": lit("Y"),
            "execution_start": start,
            "execution_end": timestamp_micros(unix_micros(start) + duration_micros),
            "execution_duration_seconds": duration_micros / MICROS_PER_SECOND,
            "is_successful": yes_no_flag(code.isNull()),
            "error_message": when(
                code.isNotNull(), concat_ws(": ", messages[code], detail)
            ),
        }
    )
    return records.select(list({**RULE_RESULTS.types, **EXECUTION_STATUS.types}))


def to_result_records(records: DataFrame) -> DataFrame:
    """Return one result history row per successfully evaluated rule."""
    return records.filter("error_code IS NULL").select(RULE_RESULTS.columns)


def to_status_records(records: DataFrame) -> DataFrame:
    """Return one status history row per attempted rule. A Red result is a successful execution."""
    return records.select(EXECUTION_STATUS.columns)


def join_statuses_with_results(results: DataFrame, statuses: DataFrame) -> DataFrame:
    """Left join the `statuses` of one run to their results on `execution_id`."""
    result_only_columns = [
        column
        for column in RULE_RESULTS.columns
        if column not in EXECUTION_STATUS.types
    ]
    return statuses.join(
        results.select("execution_id", *result_only_columns), "execution_id", "left"
    )
