"""Audits of the monitor's persisted state: cross-stage reconciliations and grade invariants."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from amberline.operators import invariants, reconcile
from amberline.plans.quality_run import read_current_rules, read_execution_state
from amberline.plans.reconciliation import (
    read_current_histories,
    current,
    run_daily_reconciliation,
    run_invariant_audit,
)
from amberline.queries.defaults import resolve_run_date
from amberline.sources.schemas import (
    ELEMENT_HEALTH,
    EXECUTION_STATUS,
    HISTORIES,
    REFRESH_METADATA,
    RULE_RESULTS,
    TABLE_HEALTH,
    TABLE_KEY,
    TABLE_NAME,
)
from amberline.sources.store import Store

_COVERAGE_RENAMES = {"found_rows": "health_rows", "is_expected": "is_executed"}


def daily_reconciliation(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    run_date: date | None = None,
) -> DataFrame:
    """Run the six daily reconciliations, covering the stages from table refresh to health."""
    run_date = resolve_run_date(run_date, state_dir)
    return run_daily_reconciliation(
        Store(spark, data_dir, state_dir).snapshot(), run_date
    )


def refresh_mismatch_listing(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    run_date: date | None = None,
) -> DataFrame:
    """List the tables that were refreshed but not processed, or processed without a refresh."""
    run_date = resolve_run_date(run_date, state_dir)
    snapshot = Store(spark, data_dir, state_dir).snapshot()
    executions = read_execution_state(snapshot, run_date)
    coverage = reconcile.refresh_coverage(snapshot.read(REFRESH_METADATA), executions)
    return reconcile.filter_mismatches(coverage).selectExpr(
        *TABLE_NAME, "found_rows > 0 AS is_refreshed", "is_expected AS is_processed"
    )


def element_coverage_listing(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    run_date: date | None = None,
) -> DataFrame:
    """List the columns whose health rows do not match the rules executed on the run date."""
    run_date = resolve_run_date(run_date, state_dir)
    snapshot = Store(spark, data_dir, state_dir).snapshot()
    coverage = reconcile.element_coverage(
        read_current_rules(snapshot.store),
        current(snapshot, EXECUTION_STATUS, run_date),
        current(snapshot, ELEMENT_HEALTH, run_date),
    )
    return reconcile.filter_mismatches(coverage).withColumnsRenamed(_COVERAGE_RENAMES)


def table_coverage_listing(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    run_date: date | None = None,
) -> DataFrame:
    """List the tables whose health rows do not match the rules executed on the run date."""
    run_date = resolve_run_date(run_date, state_dir)
    snapshot = Store(spark, data_dir, state_dir).snapshot()
    coverage = reconcile.table_coverage(
        read_current_rules(snapshot.store),
        current(snapshot, EXECUTION_STATUS, run_date),
        current(snapshot, TABLE_HEALTH, run_date),
    )
    return reconcile.filter_mismatches(coverage).withColumnsRenamed(_COVERAGE_RENAMES)


def reconciliation_by_table(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    run_date: date | None = None,
) -> DataFrame:
    """Reconcile a day's counts across all stages per processed table, to locate mismatches."""
    run_date = resolve_run_date(run_date, state_dir)
    snapshot = Store(spark, data_dir, state_dir).snapshot()
    return reconcile.reconcile_by_table(
        read_execution_state(snapshot, run_date),
        read_current_rules(snapshot.store),
        read_current_histories(snapshot, run_date),
    )


def reconciliation_by_day(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Reconcile daily counts over the full history to find when records were lost or duplicated."""
    snapshot = Store(spark, data_dir, state_dir).snapshot()
    return reconcile.reconcile_history(
        reconcile.Histories(*map(snapshot.with_archive, HISTORIES))
    )


def status_result_mismatches(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """List the executions with a missing, orphaned or duplicate status or result."""
    snapshot = Store(spark, data_dir, state_dir).snapshot()
    statuses, results = map(snapshot.with_archive, (EXECUTION_STATUS, RULE_RESULTS))
    return reconcile.mismatched_executions(statuses, results)


def grade_invariant_audit(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Count the stored rows that violate each of the fourteen grade invariants."""
    return run_invariant_audit(Store(spark, data_dir, state_dir).snapshot())


def result_grade_violations(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """List the results whose grade is inconsistent with their value and thresholds."""
    results = Store(spark, data_dir, state_dir).read(RULE_RESULTS)
    value_columns = ["rule_result", "amber_threshold", "red_threshold"]
    return invariants.find_violations(results, invariants.RESULT_VIOLATIONS).select(
        "check_name", "rule_id", "execution_id", "snapshot_date", *value_columns
    )


def element_grade_violations(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """List the column health rows whose grade is inconsistent with their rule counts."""
    element_health = Store(spark, data_dir, state_dir).read(ELEMENT_HEALTH)
    count_columns = ["green_rules", "amber_rules", "red_rules", "total_rules"]
    return invariants.find_violations(
        element_health, invariants.ELEMENT_VIOLATIONS
    ).select("check_name", "snapshot_date", *TABLE_NAME, "data_column", *count_columns)


def table_grade_violations(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """List the table health rows whose grades are inconsistent with their counts or each other."""
    table_health = Store(spark, data_dir, state_dir).read(TABLE_HEALTH)
    return invariants.find_violations(table_health, invariants.TABLE_VIOLATIONS).select(
        "check_name", *TABLE_KEY, "snapshot_date"
    )


def stored_percent_audit(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Recompute every stored percentage from its stored inputs and list the mismatches."""
    store = Store(spark, data_dir, state_dir)
    return invariants.find_miscalculated_percentages(
        store.read(RULE_RESULTS), read_current_rules(store)
    )
