"""Archive old rows from the history tables to prevent unbounded growth."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from amberline.operators import baselines, catalog
from amberline.operators.history import RESULT_ORDER
from amberline.operators.relational import with_match_flag, one, sum_by_key
from amberline.plans import carried_results
from amberline.plans.quality_run import read_current_rules
from amberline.session import run_concurrently
from amberline.sources.schemas import EXECUTION_STATUS, HISTORIES, RULE_RESULTS
from amberline.sources.scratch import materialize
from amberline.sources.store import Draft, Snapshot, Store
from amberline.sources.tables import HistoryTable

ARCHIVES = {history: history.archive for history in HISTORIES}

_STATUS_KEY = ["execution_id", "rule_id", "snapshot_date"]


def archive_before(store: Store, cutoff: date, archive_dir: str | None = None) -> None:
    """Move expired rows dated before `cutoff` to the `ARCHIVES`, partitioned by snapshot date.

    Results needed for the next variance baselines are retained, as is the status of every retained
    result. Archives are written to `archive_dir`, which defaults to the state directory. All eight
    tables are committed atomically, so an interruption cannot lose or duplicate rows.
    """
    with store.change() as draft, carried_results.unaffected(draft):
        rules = catalog.filter_runnable(read_current_rules(store), catalog.VARIANCE)
        is_before_cutoff = col("snapshot_date") < cutoff
        baseline_results = baselines.get_recent_results(
            rules, draft.read(RULE_RESULTS)
        ).filter(is_before_cutoff)
        result_keys = materialize(
            baseline_results.select("rule_id", *RESULT_ORDER).distinct(),
            "needed-results",
        )
        unexpired = draft.unexpired(RULE_RESULTS).filter(is_before_cutoff)
        status_keys = (
            result_keys.select(_STATUS_KEY)
            .union(unexpired.select(_STATUS_KEY))
            .distinct()
        )
        retained_keys = {
            RULE_RESULTS: result_keys,
            EXECUTION_STATUS: materialize(status_keys, "needed-statuses"),
        }
        tasks = [
            partial(
                _archive_history, draft, h, retained_keys.get(h), cutoff, archive_dir
            )
            for h in HISTORIES
        ]
        run_concurrently(store.spark, tasks)


def count_live_and_archived(snapshot: Snapshot) -> DataFrame:
    """Count live and archived rows per history table and snapshot date."""
    dfs = [
        snapshot.read(table).select(
            lit(history.name).alias("history_table"), "snapshot_date", count_col
        )
        for history, archive in ARCHIVES.items()
        for table, count_col in (
            (history, one("live_rows")),
            (archive, one("archived_rows")),
        )
    ]
    return sum_by_key(["history_table", "snapshot_date"], *dfs)


def _archive_history(
    draft: Draft,
    history: HistoryTable,
    needed: DataFrame | None,
    cutoff: date,
    archive_dir: str | None,
) -> None:
    df = draft.read(history)
    should_archive = (col("snapshot_date") < cutoff) & expr(history.is_expired)
    if needed is not None:
        df = with_match_flag(df, needed, "needed", salted=True)
        should_archive = should_archive & ~col("needed")
    archived_df = draft.append(
        history.archive, df.filter(should_archive), "snapshot_date", archive_dir
    )
    if not archived_df.isEmpty():
        draft.replace(
            history, df.filter(~should_archive.eqNullSafe(True)), by="snapshot_date"
        )
