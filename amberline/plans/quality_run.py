"""The data quality run: evaluate the rules for a set of tables, roll up their health and report.

All stages write to a single draft of the store, which is published once the tables are marked as
processed. A run is therefore atomic, and its tables stay pending until it is published.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from amberline.functions import times
from amberline.operators import catalog, checks, health, history, summary, worklist
from amberline.operators.relational import with_match_flag
from amberline.operators.time_limits import with_default_limit
from amberline.plans import carried_results
from amberline.plans.carried_metrics import IncrementalMetrics
from amberline.session import run_concurrently
from amberline.sources.schemas import (
    ELEMENT_HEALTH,
    EXECUTION_STATUS,
    MERGED_REFRESH_METADATA,
    RULE_RESULTS,
    RULES,
    RULES_WITH_OPTIONS,
    RUN_SCOPE,
    RUN_SUMMARY,
    RUN_TOTALS,
    TABLE_EXECUTIONS,
    TABLE_HEALTH,
    TABLE_NAME,
)
from amberline.sources.scratch import materialize
from amberline.sources.store import Draft, Snapshot, Store
from amberline.sources.tables import HistoryTable

log = logging.getLogger(__name__)

# Creates the session in which rule SQL runs. It is called once per run, so that each run sees
# the current files of the monitored tables.
MonitoredSessionFactory = Callable[[], SparkSession]


@dataclass(frozen=True)
class RunOptions:
    """Options that control how a run computes metrics.

    Setting `folders` (for `monitored_session` tables) or `names` (for `named_session` tables)
    enables incremental metrics, which scan only changed files. `time_limit` is the default timeout
    in seconds for rules without their own. A rule with a timeout, even an infinite one, bypasses
    the cache and runs separately, so its duration is measured individually.
    """

    folders: Mapping[str, str] = field(default_factory=dict)
    time_limit: float | None = None
    names: Mapping[str, str] = field(default_factory=dict)


def read_execution_state(state: Snapshot, day: date) -> DataFrame:
    """Return the execution state with the processed flags as of `day`."""
    return worklist.executions_as_of(state.read(TABLE_EXECUTIONS), day)


def pending_tables(state: Snapshot, run_date: date | None = None) -> DataFrame:
    """Return the tables that a scheduled run would check for `run_date` (default: today).

    Refresh flags merged from another day's events are ignored.
    """
    run_date = run_date or times.utc_today()
    is_current = isnull("flag_date") | (col("flag_date") == run_date)
    metadata = state.read(MERGED_REFRESH_METADATA).filter(is_current)
    return worklist.pending_tables(metadata, read_execution_state(state, run_date))


def read_current_rules(store: Store) -> DataFrame:
    """Read and prepare the rule catalog from the input, since data stewards edit it there."""
    return catalog.with_expression_queries(
        catalog.normalize(store.read_input(RULES_WITH_OPTIONS))
    )


def supersede(
    draft: Draft, stored: HistoryTable, keys: DataFrame, new: DataFrame | None = None
) -> DataFrame:
    """Expire the history rows matching `keys`, append `new` and return the appended rows."""
    return draft.supersede(
        stored, history.expire(draft.unexpired(stored), stored, keys), new
    )


def evaluate_rules(
    draft: Draft,
    rules: DataFrame,
    scope: DataFrame | None,
    open_monitored: MonitoredSessionFactory,
    run_date: date,
    options: RunOptions = RunOptions(),
) -> list[DataFrame]:
    """Evaluate the active rules in `scope`, and return the new results and statuses.

    `scope` holds distinct values of some columns of the catalog `rules`, such as table names; None
    selects all rules. Previous rows of all rules in scope are expired, and all count as variance
    history. A rule that now fails or was deactivated is left without a latest result.
    """
    if scope is None:
        flagged_rules = rules.withColumn("in_run", lit(True))
    else:
        flagged_rules = with_match_flag(rules, scope, "in_run")
    sources = (options.folders, options.names)
    run_metrics = IncrementalMetrics(draft, *sources).run if any(sources) else None
    rules_with_timeouts = with_default_limit(flagged_rules, options.time_limit)
    due_rules = catalog.validate(
        rules_with_timeouts, catalog.is_active() & col("in_run")
    )
    load_recent_results = partial(carried_results.refresh, draft, rules)
    outcomes = checks.evaluate(
        due_rules, open_monitored(), run_date, load_recent_results, run_metrics
    )
    records = checks.to_history_records(outcomes, run_date, draft.version)
    rule_keys = catalog.get_rule_mappings(flagged_rules.filter("in_run"))
    store_results = partial(
        supersede, draft, RULE_RESULTS, rule_keys, checks.to_result_records(records)
    )
    writes = [
        partial(carried_results.extend, draft, store_results),
        partial(
            supersede,
            draft,
            EXECUTION_STATUS,
            rule_keys,
            checks.to_status_records(records),
        ),
    ]
    return run_concurrently(draft.spark, writes)


class Stages:
    """The stages of a run over the distinct `tables`. Each stage writes to `draft`."""

    def __init__(self, draft: Draft, rules: DataFrame, tables: DataFrame) -> None:
        self.draft = draft
        self.rules = rules
        self.tables = tables.select(TABLE_NAME)
        self.table_rules = worklist.filter_by_tables(rules, tables)

    @classmethod
    def for_pending_tables(cls, draft: Draft, run_date: date | None) -> "Stages":
        """Create stages from materialized rules and pending tables, since every write uses both."""
        inputs = {
            "rules": read_current_rules(draft.store),
            "pending": pending_tables(draft, run_date),
        }
        tasks = [partial(materialize, df, name) for name, df in inputs.items()]
        return cls(draft, *run_concurrently(draft.spark, tasks))

    def supersede(
        self, stored: HistoryTable, new: DataFrame | None = None
    ) -> DataFrame:
        """Expire the tables' history rows, append `new` and return the appended rows."""
        keys = (
            catalog.get_rule_mappings(self.table_rules)
            if "rule_id" in stored.types
            else self.tables
        )
        return supersede(self.draft, stored, keys, new)

    def evaluate_rules(
        self,
        open_monitored: MonitoredSessionFactory,
        run_date: date,
        options: RunOptions = RunOptions(),
    ) -> list[DataFrame]:
        """Evaluate the tables' active rules, and return the new results and statuses."""
        return evaluate_rules(
            self.draft, self.rules, self.tables, open_monitored, run_date, options
        )

    def roll_up_elements(self) -> DataFrame:
        """Store and return the tables' column health, computed from their latest results."""
        results = self.draft.unexpired(RULE_RESULTS)
        return self.supersede(
            ELEMENT_HEALTH, health.element_health(results, self.table_rules)
        )

    def roll_up_tables(self) -> DataFrame:
        """Store and return table health, computed from the latest column health and results."""
        worst_column_health = health.worst_element_health(
            self.draft.unexpired(ELEMENT_HEALTH)
        )
        table_health = health.table_health(
            worklist.filter_by_tables(worst_column_health, self.tables),
            self.draft.unexpired(RULE_RESULTS),
            self.table_rules,
        )
        return self.supersede(TABLE_HEALTH, table_health)

    def mark_processed(self, run_date: date) -> DataFrame:
        """Mark the tables so they are not reprocessed that day, and return the full execution state."""
        executions = worklist.mark_processed(
            self.draft.read(TABLE_EXECUTIONS), self.tables, run_date
        )
        return self.draft.replace(TABLE_EXECUTIONS, executions)


def scheduled_run(
    store: Store,
    open_monitored: MonitoredSessionFactory,
    run_date: date,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Check the tables that were refreshed today and are still pending; see `check_tables`."""
    find_tables = partial(pending_tables, run_date=run_date)
    return check_tables(store, open_monitored, run_date, find_tables, "hourly", options)


def check_tables(
    store: Store,
    open_monitored: MonitoredSessionFactory,
    run_date: date,
    find_tables: Callable[[Snapshot], DataFrame],
    trigger: str,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Run all stages for the tables that `find_tables` selects, and return a summary row for each.

    Nothing is written if there are no tables. Rule evaluation is the expensive stage, so it is
    checkpointed: if the run stops afterwards, the next run for the same date and `trigger` resumes
    it instead of rescanning the monitored tables.
    """
    checkpoint_name = f"{trigger}-{run_date}"
    if draft := store.resume(checkpoint_name):
        log.info("Resuming run %d after its rules were evaluated", draft.version)
        scope = draft.read(RUN_SCOPE).filter(col("run_id") == draft.version)
        stages = Stages(draft, draft.read(RULES), scope)
    else:
        draft = store.begin()
        tables = find_tables(draft)
        if tables.isEmpty():
            log.info("No table is waiting to be checked")
            return RUN_SUMMARY.empty(store.spark)
        setup_writes = [
            partial(draft.replace, RULES_WITH_OPTIONS, read_current_rules(store)),
            partial(
                draft.append,
                RUN_SCOPE,
                _with_run_metadata(tables, draft.version, run_date),
            ),
        ]
        stages = Stages(draft, *run_concurrently(store.spark, setup_writes))
        stages.evaluate_rules(open_monitored, run_date, options)
        draft.save(checkpoint_name)
    stages.roll_up_elements()
    stages.roll_up_tables()
    stages.mark_processed(run_date)
    draft.publish()
    log.info("Published run %d in %s", draft.version, store.state_dir)
    return _write_report(
        store, summarize(draft, stages.tables, run_date), draft.version, run_date
    )


def summarize(state: Snapshot, tables: DataFrame, run_date: date) -> DataFrame:
    """Summarize the stored output of the latest run for each table; see `summary.run_summary`."""
    return summary.run_summary(
        tables,
        state.read(RULES),
        state.unexpired(EXECUTION_STATUS),
        state.unexpired(ELEMENT_HEALTH),
        state.unexpired(TABLE_HEALTH),
        read_execution_state(state, run_date),
    )


def read_run_attempts(state: Snapshot, report: DataFrame) -> DataFrame:
    """Return `checks.join_statuses_with_results` for the run that just produced `report`."""
    report_row = report.first()
    execution_id = (
        checks.execution_id(report_row.run_date, report_row.run_id)
        if report_row
        else lit(None)
    )
    statuses = state.unexpired(EXECUTION_STATUS).filter(
        col("execution_id") == execution_id
    )
    return checks.join_statuses_with_results(state.unexpired(RULE_RESULTS), statuses)


def backfill_reports(store: Store, run_date: date) -> None:
    """Write the missing reports for runs of the open day that stopped right after publishing."""
    state = store.snapshot()
    scope = state.read(RUN_SCOPE).filter(col("run_date") == run_date)
    unreported_runs = scope.select("run_id").subtract(
        state.read(RUN_SUMMARY).select("run_id")
    )
    for (run_id,) in unreported_runs.collect():
        tables = scope.filter(col("run_id") == run_id)
        _write_report(store, summarize(state, tables, run_date), run_id, run_date)


def _with_run_metadata(df: DataFrame, run_id: int, run_date: date) -> DataFrame:
    return df.withColumns({"run_id": lit(run_id), "run_date": lit(run_date)})


def _write_report(
    store: Store, table_summary: DataFrame, run_id: int, run_date: date
) -> DataFrame:
    """Write the summary and its totals. A failure does not affect the already published run."""
    report = RUN_SUMMARY.conform(_with_run_metadata(table_summary, run_id, run_date))
    try:
        with store.change() as draft:
            report = draft.append(RUN_SUMMARY, report)
            draft.append(
                RUN_TOTALS,
                _with_run_metadata(summary.execution_totals(report), run_id, run_date),
            )
    except Exception:
        log.exception("Run %d is complete, but its report could not be stored", run_id)
    return report
