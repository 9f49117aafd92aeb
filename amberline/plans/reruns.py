"""Runs beside the daily one: all rules after each load, and a second try for those that failed.

Neither changes which tables count as processed.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from amberline.functions.grades import severity_to_grade, severity
from amberline.operators import catalog, checks, worklist
from amberline.operators.relational import lookup
from amberline.plans import quality_run
from amberline.plans.quality_run import (
    MonitoredSessionFactory,
    RunOptions,
    Stages,
    read_current_rules,
)
from amberline.sources.schemas import (
    EXECUTION_STATUS,
    RULE_RESULTS,
    TABLE_HEALTH,
    TABLE_NAME,
)
from amberline.sources.scratch import materialize, materialize_counting
from amberline.sources.store import Draft, Snapshot, Store


def check_all_rules(
    store: Store,
    open_monitored: MonitoredSessionFactory,
    run_date: date,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Evaluate every active rule, pending or not, renew all health, and return `checks.attempts`.

    This is for tables that are checked after every load. With the folders or names in
    `options` it finds the new deliveries itself, and counts, sums and extremes read nothing else.
    """
    with store.change() as draft:
        rules = materialize(read_current_rules(store), "rules")
        stored = quality_run.evaluate_rules(
            draft, rules, None, open_monitored, run_date, options
        )
        _recompute_health(draft, rules, rules.select(TABLE_NAME).dropna().distinct())
    return checks.join_statuses_with_results(*stored)


def failed_rules(state: Snapshot, rules: DataFrame, run_date: date) -> DataFrame:
    """The id and table of each active rule of a processed table that has only failed that day."""
    outcome = col("is_successful")
    failed = (
        state.read(EXECUTION_STATUS)
        .filter(col("snapshot_date") == run_date)
        .groupBy("rule_id")
        .agg(
            count_if(outcome == "N").alias("failed"),
            count_if(outcome == "Y").alias("passed"),
        )
        .filter("failed > 0 AND passed = 0")
    )
    processed = worklist.processed_tables(
        quality_run.read_execution_state(state, run_date)
    )
    active = worklist.filter_by_tables(
        catalog.filter_unique_rules(rules).filter(catalog.is_active()), processed
    )
    return active.join(failed, "rule_id", "left_semi").select("rule_id", *TABLE_NAME)


def retry_failed(
    store: Store,
    open_monitored: MonitoredSessionFactory,
    run_date: date,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Evaluate the `failed_rules` again, and renew the health of the tables where one succeeds.

    No run picks a processed table again that day, so a passing fault would leave its health without
    those rules until tomorrow. The rows of other rules stay as they are, and with nothing to retry
    nothing is stored. Returns `checks.attempts` with each rule's table and its new overall health.
    """
    spark = store.spark
    draft = store.begin()
    rules = materialize(read_current_rules(store), "rules")
    retried, n_retried = materialize_counting(
        failed_rules(draft, rules, run_date), "failed-rules"
    )
    results = RULE_RESULTS.empty(spark)
    statuses = EXECUTION_STATUS.empty(spark)
    health = TABLE_HEALTH.empty(spark)
    if n_retried:
        results, statuses = quality_run.evaluate_rules(
            draft, rules, retried.select("rule_id"), open_monitored, run_date, options
        )
        if not results.isEmpty():
            mended = (
                retried.join(results, "rule_id", "left_semi")
                .select(TABLE_NAME)
                .distinct()
            )
            health = _recompute_health(draft, rules, mended)
        draft.publish()
    worst = severity_to_grade(F.max(severity(col("overall_table_health"))))
    grades = health.groupBy(TABLE_NAME).agg(worst.alias("overall_table_health"))
    attempts = retried.join(
        checks.join_statuses_with_results(results, statuses), "rule_id"
    )
    return lookup(attempts, grades, TABLE_NAME, "left")


def _recompute_health(draft: Draft, rules: DataFrame, tables: DataFrame) -> DataFrame:
    stages = Stages(draft, rules, materialize(tables, "tables"))
    stages.roll_up_elements()
    return stages.roll_up_tables()
