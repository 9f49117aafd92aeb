"""Reconciliation checks and invariant audits that validate a day's output in any store."""

from datetime import date

from pyspark.sql import DataFrame

from amberline.operators import history, invariants, reconcile
from amberline.plans.quality_run import read_current_rules, read_execution_state
from amberline.sources.schemas import (
    ELEMENT_HEALTH,
    HISTORIES,
    REFRESH_METADATA,
    RULE_RESULTS,
    TABLE_HEALTH,
)
from amberline.sources.store import Snapshot
from amberline.sources.tables import HistoryTable


def current(state: Snapshot, table: HistoryTable, day: date) -> DataFrame:
    """Return the latest rows of a history table that are dated `day`."""
    return history.filter_latest(state.unexpired(table), table, day)


def read_current_histories(state: Snapshot, day: date) -> reconcile.Histories:
    return reconcile.Histories(*(current(state, table, day) for table in HISTORIES))


def run_daily_reconciliation(state: Snapshot, day: date) -> DataFrame:
    """Run the six reconciliation checks for `day`."""
    return reconcile.reconcile_day(
        state.read(REFRESH_METADATA),
        read_execution_state(state, day),
        read_current_rules(state.store),
        read_current_histories(state, day),
    )


def run_invariant_audit(state: Snapshot) -> DataFrame:
    """Count violations of the fourteen grade invariants in the live history tables."""
    return invariants.count_violations(
        *map(state.read, (RULE_RESULTS, ELEMENT_HEALTH, TABLE_HEALTH))
    )
