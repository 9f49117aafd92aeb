"""Maintenance jobs for the stored state between runs. Each job publishes its changes atomically."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, lit

from amberline.functions.times import micros_between
from amberline.operators import catalog, health, history
from amberline.operators.relational import one, union_by_name, sum_by_key
from amberline.plans import carried_results
from amberline.plans.quality_run import Stages, read_current_rules
from amberline.session import run_concurrently
from amberline.sources.schemas import (
    ELEMENT_HEALTH,
    EXECUTION_STATUS,
    HISTORIES,
    RULE_RESULTS,
    RULES,
    RULES_WITH_OPTIONS,
    RUN_SCOPE,
    RUN_SUMMARY,
    RUN_TOTALS,
    TABLE_HEALTH,
)
from amberline.sources.store import Snapshot, Store
from amberline.sources.tables import HistoryTable, Table


def store_normalized_rules(store: Store) -> DataFrame:
    """Overwrite the stored catalog with normalized rules, and return them without option columns."""
    with store.change() as draft:
        normalized = catalog.normalize(store.read_input(RULES_WITH_OPTIONS))
        return draft.replace(RULES_WITH_OPTIONS, normalized).select(RULES.columns)


def expire_pending_tables(store: Store, run_date: date | None = None) -> DataFrame:
    """Expire the latest rows of the pending tables in all four history tables.

    Return the total, newly expired and remaining latest row counts per history table and date.
    """
    before = store.snapshot()
    with store.change() as draft, carried_results.unaffected(draft):
        stages = Stages.for_pending_tables(draft, run_date)
        run_concurrently(
            store.spark, [partial(stages.supersede, table) for table in HISTORIES]
        )
    counts = []
    for table in HISTORIES:
        key_exprs = [f"'{table.name}' AS history_table", "snapshot_date"]
        counts += [
            draft.read(table).selectExpr(
                *key_exprs,
                "1 AS total_rows",
                f"if({table.is_expired}, 0, -1) AS expired_rows",
                f"int({table.latest_flag} = 'Y') AS latest_rows",
            ),
            before.unexpired(table).selectExpr(*key_exprs, "1 AS expired_rows"),
        ]
    return sum_by_key(["history_table", "snapshot_date"], *counts)


def load_results(store: Store, records: DataFrame) -> DataFrame:
    """Append incoming result records to the history and return control totals for the loaded rows.

    If reading any record fails, nothing is appended.
    """
    with store.change() as draft:
        loaded = carried_results.extend(
            draft, partial(draft.append, RULE_RESULTS, records)
        )
    return loaded.groupBy("snapshot_date", "rule_level").agg(
        count("*").alias("row_count"),
        count_distinct("execution_id").alias("execution_ids"),
        count_if(isnull("rule_result")).alias("null_results"),
        F.sum(F.abs("numerator_result")).alias("numerator_total"),
        F.sum(micros_between("execution_start", "execution_end")).alias(
            "elapsed_micros"
        ),
    )


def repair_latest_flags(store: Store) -> DataFrame:
    """Rewrite the result history with corrected latest flags, and return the changed rows."""
    flag_col = RULE_RESULTS.latest_flag
    with store.change() as draft, carried_results.unaffected(draft):
        flagged_results = history.repair_flags(
            draft.read(RULE_RESULTS),
            draft.read(EXECUTION_STATUS),
            read_current_rules(store),
        )
        repaired = flagged_results.withColumn(flag_col, col("new_flag"))
        draft.replace(RULE_RESULTS, repaired, by="snapshot_date")
    return flagged_results.filter(f"NOT {flag_col} <=> new_flag").select(
        "rule_id",
        "execution_id",
        "snapshot_date",
        col(flag_col).alias("old_flag"),
        "new_flag",
    )


def compact_results(store: Store) -> DataFrame:
    """Deduplicate the result history, rewrite it partitioned by date, and return counts per date."""
    with store.change() as draft:
        before = draft.read(RULE_RESULTS)
        after = draft.replace(RULE_RESULTS, before.distinct(), by="snapshot_date")
    is_latest = (col(RULE_RESULTS.latest_flag) == "Y").cast("int")
    return sum_by_key(
        ["snapshot_date"],
        before.select("snapshot_date", one("rows_before")),
        after.select(
            "snapshot_date", one("rows_after"), is_latest.alias("latest_rows")
        ),
    )


def compact_tables(store: Store) -> None:
    """Compact the folders that runs appended to each table into one, partitioned by date.

    All rows are preserved. The cost scales with the live tables, which archiving keeps small.
    """
    partition_cols = dict.fromkeys(HISTORIES, "snapshot_date")
    partition_cols |= dict.fromkeys((RUN_SCOPE, RUN_SUMMARY, RUN_TOTALS), "run_date")
    with store.change() as draft, carried_results.unaffected(draft):
        tables = [table for table in partition_cols if _needs_compaction(draft, table)]
        writes = [
            partial(draft.replace, table, draft.read(table), partition_cols[table])
            for table in tables
        ]
        run_concurrently(store.spark, writes)


def _needs_compaction(state: Snapshot, table: Table) -> bool:
    """Return whether `table` spans multiple folders or is still read from the input folder."""
    n_folders = len(set().union(*state.folders(table).values()))
    return n_folders > 1 or (n_folders == 1 and state.reads_input(table))


def backfill_element_health(store: Store) -> DataFrame:
    """Insert and return the missing column health rows for dates that have results."""
    return _backfill(store, ELEMENT_HEALTH, health.missing_element_health)


def backfill_table_health(store: Store) -> DataFrame:
    """Insert and return the missing table health rows for dates that have results."""
    return _backfill(store, TABLE_HEALTH, health.missing_table_health)


def _backfill(
    store: Store, health_table: HistoryTable, find_missing: Callable[..., DataFrame]
) -> DataFrame:
    """Append health rows absent from both table and archive, graded on live and archived results."""
    with store.change() as draft:
        results = draft.with_archive(RULE_RESULTS)
        existing_health = draft.with_archive(health_table)
        return draft.append(
            health_table,
            find_missing(results, read_current_rules(store), existing_health),
        )


def count_history_rows(state: Snapshot) -> DataFrame:
    """Count the rows of each history table by date, latest flag and outcome, for comparing states."""
    history_dfs = [
        state.read(table).select(
            lit(table.name).alias("history_table"),
            "snapshot_date",
            col(table.latest_flag).alias("latest_flag"),
            col(table.outcome).alias("outcome"),
        )
        for table in HISTORIES
    ]
    return (
        union_by_name(*history_dfs)
        .groupBy(history_dfs[0].columns)
        .agg(count("*").alias("row_count"))
    )
