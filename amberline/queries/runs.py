"""Entry points for the data quality run, its individual stages and its summary report."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from amberline.operators import checks, summary, worklist
from amberline.plans import quality_run, replay, reruns
from amberline.plans.quality_run import RunOptions, Stages, read_current_rules
from amberline.queries.defaults import FIRST_REPLAY_DATE, resolve_run_date, required
from amberline.sources.monitored import monitored_session, get_table_paths
from amberline.sources.schemas import EXECUTION_STATUS, TABLE_NAME
from amberline.sources.store import Store


def pending_tables(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    run_date: date | None = None,
) -> DataFrame:
    """Find the tables that were refreshed on the run date and have not been checked yet."""
    run_date = resolve_run_date(run_date, state_dir)
    return quality_run.pending_tables(
        Store(spark, data_dir, state_dir).snapshot(), run_date
    )


def scheduled_quality_run(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    run_date: date | None = None,
    time_limit: float | None = None,
) -> DataFrame:
    """Run the full hourly pipeline on the pending tables and return its summary."""
    run_date = resolve_run_date(run_date, state_dir)
    store = Store(spark, data_dir, state_dir)
    session_factory = partial(monitored_session, spark, data_dir)
    # Skip incremental metrics in a dry run, since no later run can reuse them.
    options = RunOptions(get_table_paths(data_dir) if state_dir else {}, time_limit)
    report = quality_run.scheduled_run(store, session_factory, run_date, options)
    return report.drop("run_id", "run_date")


def retry_failed_rules(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    run_date: date | None = None,
    time_limit: float | None = None,
) -> DataFrame:
    """Retry the run date's failed rules on processed tables and recompute those tables' health."""
    attempts = reruns.retry_failed(
        Store(spark, data_dir, state_dir),
        partial(monitored_session, spark, data_dir),
        resolve_run_date(run_date, state_dir),
        RunOptions(time_limit=time_limit),
    )
    outcome_columns = ["is_successful", "error_code", "rule_result", "result_rag"]
    return attempts.select(
        "rule_id", *TABLE_NAME, *outcome_columns, "overall_table_health"
    )


def _evaluate_pending(store: Store, run_date: date) -> list[DataFrame]:
    session_factory = partial(monitored_session, store.spark, store.input_dir)
    with store.change() as draft:
        return Stages.for_pending_tables(draft, run_date).evaluate_rules(
            session_factory, run_date
        )


def run_rules(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    run_date: date | None = None,
) -> DataFrame:
    """Evaluate the rules on pending tables, store results and statuses, and return the results."""
    run_date = resolve_run_date(run_date, state_dir)
    results, _ = _evaluate_pending(Store(spark, data_dir, state_dir), run_date)
    return results.drop(
        *(column for column in results.columns if column.startswith("execution_"))
    )


def log_rule_statuses(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    run_date: date | None = None,
) -> DataFrame:
    """Like `run_rules`, but return each rule's execution status and any failure reason."""
    run_date = resolve_run_date(run_date, state_dir)
    _, statuses = _evaluate_pending(Store(spark, data_dir, state_dir), run_date)
    return statuses.drop("execution_id")


def element_health_rollup(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    run_date: date | None = None,
) -> DataFrame:
    """Roll up the pending tables' latest results into a new column health snapshot."""
    run_date = resolve_run_date(run_date, state_dir)
    with Store(spark, data_dir, state_dir).change() as draft:
        return Stages.for_pending_tables(draft, run_date).roll_up_elements()


def table_health_rollup(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    run_date: date | None = None,
) -> DataFrame:
    """Roll up pending tables' column health and table-level results into a new health snapshot."""
    run_date = resolve_run_date(run_date, state_dir)
    with Store(spark, data_dir, state_dir).change() as draft:
        return Stages.for_pending_tables(draft, run_date).roll_up_tables()


def mark_tables_processed(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    run_date: date | None = None,
) -> DataFrame:
    """Mark the pending tables as processed and return the stored execution state."""
    run_date = resolve_run_date(run_date, state_dir)
    with Store(spark, data_dir, state_dir).change() as draft:
        executions = Stages.for_pending_tables(draft, run_date).mark_processed(run_date)
    return executions.select(*TABLE_NAME, "table_processed_today")


def execution_summary(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    run_date: date | None = None,
) -> DataFrame:
    """Count the attempted, successful and failed rules for each processed table."""
    run_date = resolve_run_date(run_date, state_dir)
    store = Store(spark, data_dir, state_dir)
    snapshot = store.snapshot()
    tables = worklist.processed_tables(
        quality_run.read_execution_state(snapshot, run_date)
    )
    statuses = snapshot.unexpired(EXECUTION_STATUS)
    return summary.execution_summary(tables, read_current_rules(store), statuses)


def execution_totals(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    run_date: date | None = None,
) -> DataFrame:
    """Aggregate `execution_summary`: tables processed, and rules executed, passed and failed."""
    table_summary = execution_summary(spark, data_dir, state_dir, run_date=run_date)
    return summary.execution_totals(table_summary)


def replay_recent_days(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Backfill all active rules over a date range in order, overwriting the stored results."""
    results = replay.replay(
        Store(spark, data_dir, state_dir),
        monitored_session(spark, data_dir),
        required("first_date", first_date, state_dir, FIRST_REPLAY_DATE),
        resolve_run_date(last_date, state_dir),
    )
    return results.select("rule_id", "snapshot_date", *checks.CHECK_COLUMNS)
