"""Reports on data health and on the monitor itself."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from amberline.operators import health_reports, monitor_reports
from amberline.plans.quality_run import read_current_rules
from amberline.queries.defaults import RUN_DATE, resolve_run_date
from amberline.sources.schemas import (
    ELEMENT_HEALTH,
    EXECUTION_STATUS,
    REFRESH_EVENTS,
    REFRESH_METADATA,
    RULE_RESULTS,
    TABLE_EXECUTIONS,
    TABLE_HEALTH,
)
from amberline.sources.store import Store


def latest_rule_outcomes(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the latest grade or failure reason of each rule underlying the current health."""
    snapshot = Store(spark, data_dir, state_dir).snapshot()
    return health_reports.latest_outcomes(
        read_current_rules(snapshot.store),
        snapshot.unexpired(RULE_RESULTS),
        snapshot.unexpired(EXECUTION_STATUS),
    )


def health_hierarchy_rollup(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Roll up the latest column health by schema, by source system and overall."""
    snapshot = Store(spark, data_dir, state_dir).snapshot()
    return health_reports.hierarchy_rollup(snapshot.unexpired(ELEMENT_HEALTH))


def dimension_scorecard(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Track the weekly share of Green results per source system and quality dimension."""
    store = Store(spark, data_dir, state_dir)
    return health_reports.dimension_scorecard(
        store.read(RULE_RESULTS), read_current_rules(store)
    )


def critical_element_report(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Report the current status of each critical data element across all its tables."""
    store = Store(spark, data_dir, state_dir)
    results = store.snapshot().unexpired(RULE_RESULTS)
    return health_reports.critical_elements(results, read_current_rules(store))


def table_health_as_of(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    first_date: date = RUN_DATE.replace(day=1),
    last_date: date = RUN_DATE,
) -> DataFrame:
    """Return each table's last known health and its staleness as of each day in a date range."""
    table_health = Store(spark, data_dir, state_dir).read(TABLE_HEALTH)
    return health_reports.health_as_of(table_health, first_date, last_date)


def table_grade_changes(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """List the dates on which a table's overall health improved or degraded."""
    return health_reports.grade_changes(
        Store(spark, data_dir, state_dir).read(TABLE_HEALTH)
    )


def red_incidents(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Group each rule's Red results into incidents, with duration and recovery details."""
    return health_reports.red_incidents(
        Store(spark, data_dir, state_dir).read(RULE_RESULTS)
    )


def worst_tables(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    places: int = 10,
) -> DataFrame:
    """Return the top tables in each source system, ranked by number of Red days."""
    return health_reports.worst_tables(
        Store(spark, data_dir, state_dir).read(TABLE_HEALTH), places
    )


def failure_reasons(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Group failed executions by error message pattern to identify common causes."""
    return monitor_reports.failure_reasons(
        Store(spark, data_dir, state_dir).read(EXECUTION_STATUS)
    )


def hidden_failures(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Find active rules with repeated execution failures, which health grades do not reflect."""
    snapshot = Store(spark, data_dir, state_dir).snapshot()
    return monitor_reports.hidden_failures(
        read_current_rules(snapshot.store),
        snapshot.read(EXECUTION_STATUS),
        snapshot.unexpired(TABLE_HEALTH),
    )


def rule_coverage_gaps(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Report each known table's active rule coverage and any reason it might never be checked."""
    snapshot = Store(spark, data_dir, state_dir).snapshot()
    return monitor_reports.coverage_gaps(
        read_current_rules(snapshot.store),
        snapshot.read(REFRESH_METADATA),
        snapshot.read(TABLE_EXECUTIONS),
    )


def redundant_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rules that duplicate another rule's check on the same column or table."""
    return monitor_reports.redundant_rules(read_current_rules(Store(spark, data_dir)))


def refresh_freshness(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    run_date: date | None = None,
) -> DataFrame:
    """Grade each table's freshness against its usual refresh interval to find overdue tables."""
    run_date = resolve_run_date(run_date, state_dir)
    snapshot = Store(spark, data_dir, state_dir).snapshot()
    return monitor_reports.refresh_freshness(
        snapshot.read(REFRESH_EVENTS), snapshot.unexpired(TABLE_HEALTH), run_date
    )


def refresh_check_latency(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Measure the latency from each refresh to its check; null if no check followed that day."""
    snapshot = Store(spark, data_dir, state_dir).snapshot()
    return monitor_reports.check_latency(
        snapshot.read(REFRESH_EVENTS),
        read_current_rules(snapshot.store),
        snapshot.read(RULE_RESULTS),
    )


def rule_sql_cost(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Show which SQL queries take the most execution time, across all rules that share them."""
    store = Store(spark, data_dir, state_dir)
    return monitor_reports.sql_cost(store.read(RULE_RESULTS), read_current_rules(store))


def approx_duration_percentiles(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Compute approximate percentiles of rule execution time per day and rule level."""
    results = Store(spark, data_dir, state_dir).read(RULE_RESULTS)
    return monitor_reports.duration_percentiles(results)
