"""Jobs that maintain the stored state between runs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from amberline.plans import archive, days, maintenance
from amberline.queries.defaults import ARCHIVE_CUTOFF, resolve_run_date, required
from amberline.sources.schemas import TABLE_KEY
from amberline.sources.store import Store


def expire_snapshots(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    run_date: date | None = None,
) -> DataFrame:
    """Expire the pending tables' latest rows in all four history tables, and count the changes."""
    run_date = resolve_run_date(run_date, state_dir)
    return maintenance.expire_pending_tables(
        Store(spark, data_dir, state_dir), run_date
    )


def start_new_day(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    run_date: date | None = None,
) -> DataFrame:
    """Close a day: reset the processed flags and register tables that have rules but no state."""
    run_date = resolve_run_date(run_date, state_dir)
    return days.start_new_day(Store(spark, data_dir, state_dir), run_date)


def repair_latest_flags(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Repair the results' latest flags after missed or interrupted expiries; return the changes."""
    return maintenance.repair_latest_flags(Store(spark, data_dir, state_dir))


def compact_result_history(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Deduplicate and compact the result history by day, and return daily row counts."""
    return maintenance.compact_results(Store(spark, data_dir, state_dir))


def archive_old_history(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    cutoff: date | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Archive expired history rows older than `cutoff`, and return daily row counts."""
    store = Store(spark, data_dir, state_dir)
    cutoff = required("cutoff", cutoff, state_dir, ARCHIVE_CUTOFF)
    archive.archive_before(store, cutoff, archive_dir)
    return archive.count_live_and_archived(store.snapshot())


def backfill_element_health(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Backfill column health for past days whose load is missing."""
    backfilled_df = maintenance.backfill_element_health(
        Store(spark, data_dir, state_dir)
    )
    return backfilled_df.drop("is_latest_snapshot")


def backfill_table_health(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Backfill table health for past days whose load is missing."""
    return maintenance.backfill_table_health(Store(spark, data_dir, state_dir)).select(
        *TABLE_KEY,
        "snapshot_date",
        "data_element_table_health",
        "table_load_health",
        "tl_total_rules",
        "overall_table_health",
    )
