"""Track which tables are refreshed, processed or pending."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    greatest,
    lit,
    nvl2,
    struct,
    when,
)

from amberline.functions.text import strip, yes_no_flag
from amberline.functions.times import utc_date
from amberline.operators.catalog import is_active
from amberline.operators.relational import (
    lookup,
    with_match_flag,
    one,
    union_by_name,
    sum_by_key,
)
from amberline.sources.schemas import TABLE_NAME

REFRESH_NAME_COLUMNS = ["dataset_id", "table_name"]

_FLAG = "table_processed_today"
_LAST_DATE = "last_processed_date"


def with_catalog_names(refreshes: DataFrame) -> DataFrame:
    """Rename the schema and table columns of refresh records to match the catalog."""
    return refreshes.withColumnsRenamed(
        {"dataset_id": "data_schema", "table_name": "data_table"}
    )


def with_clean_names(df: DataFrame) -> DataFrame:
    """Drop rows with a null schema or table name, and trim both names."""
    return df.dropna(subset=TABLE_NAME).withColumns(
        {name: strip(name) for name in TABLE_NAME}
    )


def filter_by_tables(df: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the rows that match one of `tables` on both schema and table name."""
    return lookup(df, tables.select(TABLE_NAME), TABLE_NAME, "left_semi")


def _filter_refreshed(refresh_metadata: DataFrame) -> DataFrame:
    return with_catalog_names(refresh_metadata).filter("refreshed_today_flag = 'Y'")


def refreshed_tables(refresh_metadata: DataFrame) -> DataFrame:
    """Return the distinct trimmed names of the tables refreshed today."""
    return (
        with_clean_names(_filter_refreshed(refresh_metadata))
        .select(TABLE_NAME)
        .distinct()
    )


def executions_as_of(executions: DataFrame, as_of_date: date) -> DataFrame:
    """Recompute the processed flags as of `as_of_date`, whether or not earlier days were closed.

    A table counts as processed if its last processed date is on or after `as_of_date`. Rows with a
    null date, which another system may have written, keep their existing flag.
    """
    derived_flag = yes_no_flag(col(_LAST_DATE) >= as_of_date)
    return executions.withColumn(_FLAG, nvl2(col(_LAST_DATE), derived_flag, col(_FLAG)))


def processed_tables(executions: DataFrame) -> DataFrame:
    """Return the distinct trimmed names of the tables processed today."""
    processed = executions.filter("table_processed_today = 'Y'")
    return with_clean_names(processed).select(TABLE_NAME).distinct()


def filter_unprocessed(candidates: DataFrame, executions: DataFrame) -> DataFrame:
    """Return the distinct tables in `candidates` that are enrolled but not yet processed today.

    Names are compared without trimming. A table is enrolled only if it has a row in `executions`.
    """
    unprocessed = executions.filter("table_processed_today = 'N'")
    counts = sum_by_key(
        TABLE_NAME,
        candidates.select(*TABLE_NAME, one("proposed")),
        unprocessed.select(*TABLE_NAME, one("waiting")),
    )
    return counts.filter("proposed > 0 AND waiting > 0").select(TABLE_NAME).dropna()


def pending_tables(refresh_metadata: DataFrame, executions: DataFrame) -> DataFrame:
    """Return the tables that were refreshed today but have not been processed yet."""
    return filter_unprocessed(_filter_refreshed(refresh_metadata), executions)


def mark_processed(
    executions: DataFrame, tables: DataFrame, run_date: date
) -> DataFrame:
    """Mark all `executions` rows for `tables` as processed on `run_date`.

    The run treats undated 'Y' flags as belonging to `run_date`, so they are backfilled with that
    date and expire with it.
    """
    flagged = with_match_flag(_fill_last_date(executions, run_date), tables, "in_run")
    last_date = greatest(_LAST_DATE, when(col("in_run"), lit(run_date)))
    return executions_as_of(flagged.withColumn(_LAST_DATE, last_date), run_date).drop(
        "in_run"
    )


def next_day_executions(
    executions: DataFrame, rules: DataFrame, closed_date: date
) -> DataFrame:
    """Return the execution state after `closed_date`, with one row per table.

    Tables are reset to unprocessed unless already processed for a later date. Tables with active
    rules but no execution state are enrolled, since no run would otherwise select them.
    """
    combined = union_by_name(
        with_clean_names(_fill_last_date(executions, closed_date)).withColumn(
            "is_enrolled", lit(True)
        ),
        rules.filter(is_active()).select(TABLE_NAME).dropna(),
    )
    tables = combined.groupBy(TABLE_NAME).agg(
        bool_or("is_enrolled").alias("is_enrolled"),
        bool_or(col(_FLAG) == "Y").alias("was_flagged"),
        F.max(_LAST_DATE).alias(_LAST_DATE),
    )
    is_processed_later = col(_LAST_DATE) > closed_date
    action = (
        when(col("was_flagged") & ~is_processed_later, "reset")
        .when(col("is_enrolled"), "kept")
        .otherwise("inserted")
    )
    return tables.select(
        *TABLE_NAME,
        yes_no_flag(is_processed_later).alias(_FLAG),
        _LAST_DATE,
        action.alias("merge_action"),
    )


def _fill_last_date(executions: DataFrame, default_date: date) -> DataFrame:
    inferred_date = when(col(_FLAG) == "Y", lit(default_date))
    return executions.withColumn(_LAST_DATE, coalesce(_LAST_DATE, inferred_date))


def merge_refresh_events(
    metadata: DataFrame, events: DataFrame, today: date
) -> DataFrame:
    """Upsert refresh `events` into `metadata`, returning one row per trimmed table name.

    Every aggregate is a maximum or minimum, so the merge is idempotent and independent of event
    order. Flags apply to `today`, unless that day is closed and they have already advanced to a
    later date.
    """
    [today] = metadata.agg(greatest(F.max("flag_date"), lit(today))).first()
    flag_is_current = coalesce("flag_date", lit(today)) == today
    existing = metadata.select(
        *REFRESH_NAME_COLUMNS,
        (flag_is_current & (col("refreshed_today_flag") == "Y")).alias("is_flagged"),
        col("last_refreshed_at").alias("refreshed_at"),
        col("last_event_id").alias("event_id"),
        coalesce("is_new", lit(False)).alias("is_new"),
    )
    incoming = events.selectExpr(
        *REFRESH_NAME_COLUMNS, "refreshed_at", "event_id", "true AS is_new"
    )
    is_refreshed_today = col("is_flagged") | (utc_date("refreshed_at") == today)
    latest_event = F.max(struct("refreshed_at", "event_id"))
    return (
        union_by_name(existing, incoming)
        .dropna(subset=REFRESH_NAME_COLUMNS)
        .groupBy([strip(name).alias(name) for name in REFRESH_NAME_COLUMNS])
        .agg(
            yes_no_flag(bool_or(is_refreshed_today)).alias("refreshed_today_flag"),
            latest_event["event_id"].alias("last_event_id"),
            utc_date(latest_event["refreshed_at"]).alias("last_refresh_date"),
            bool_and("is_new").alias("is_new"),
            latest_event["refreshed_at"].alias("last_refreshed_at"),
            lit(today).alias("flag_date"),
        )
    )
