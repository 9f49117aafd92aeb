"""Streaming data quality checks on postings during ingestion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from amberline.functions.grades import Thresholds
from amberline.functions.numbers import percent
from amberline.functions.times import MICROS_PER_DAY, utc_date
from amberline.operators.relational import union_by_name
from amberline.sources.store import Draft, Snapshot, Store
from amberline.sources.tables import Table
from amberline.streaming.sinks import (
    Updates,
    start_atomic_batch_sink,
    start_changelog_sink,
)

_REQUIRED_COLUMNS = ("account_id", "business_date", "amount", "currency")

POSTING_GRADES = Table(
    "posting_grades",
    {
        "posted_date": "date",
        "channel": "string",
        "row_count": "bigint",
        "incomplete_rows": "bigint",
        "rule_result": "double",
        "result_rag": "string",
    },
)

# Unmatched posting timestamps per posting ID and time slot. All times are in microseconds.
UNMATCHED_POSTINGS = Updates(
    "unmatched_posting_updates",
    {"posting_id": "bigint", "slot": "bigint", "times": "array<bigint>"},
    key=["posting_id", "slot"],
    is_open="size(times) > 0",
)


def start_posting_grades(
    postings: DataFrame, store: Store, thresholds: Thresholds, every: str | None = None
) -> StreamingQuery:
    """Maintain `POSTING_GRADES`: percent of rows missing a required value, per day and channel."""
    is_incomplete = expr(
        " OR ".join(f"{column} IS NULL" for column in _REQUIRED_COLUMNS)
    )
    grades = (
        postings.groupBy(utc_date("posted_at").alias("posted_date"), "channel")
        .agg(
            count("*").alias("row_count"),
            count_if(is_incomplete).alias("incomplete_rows"),
        )
        .withColumns(thresholds.verdict(percent("incomplete_rows", "row_count")))
    )

    def overwrite_grades(draft: Draft, batch_df: DataFrame) -> None:
        draft.replace(POSTING_GRADES, batch_df)

    return start_atomic_batch_sink(
        grades, store, "posting-grades", overwrite_grades, every, mode="complete"
    )


def start_ledger_match(
    postings: DataFrame,
    entries: DataFrame,
    store: Store,
    every: str | None = None,
    slots_per_day: int = 1,
) -> StreamingQuery:
    """Maintain `UNMATCHED_POSTINGS`: postings with no ledger entry booked in the next 24 hours.

    A stream-stream outer join would require a watermark and so drop late rows. Instead, both sides
    are aggregated by posting ID and time slot. An entry matches the preceding 24 hours, a window
    that always reaches one end of a slot, so any number of entries reduces to two bounds.

    Each state key stores the distinct posting timestamps in its slot. Raising `slots_per_day`
    splits a hot posting ID, at the cost of that many keys per entry. The value must not change for
    an existing store.
    """
    width = MICROS_PER_DAY // slots_per_day

    def to_slot(micros: Column) -> Column:
        return micros - pmod(micros, lit(width))

    posted_at = unix_micros("posted_at")
    latest = unix_micros("booked_at")
    earliest = latest - MICROS_PER_DAY
    posted = postings.select(
        "posting_id", to_slot(posted_at).alias("slot"), posted_at.alias("at")
    )
    slots = explode(
        sequence(to_slot(earliest), to_slot(latest), lit(width).cast("bigint"))
    )
    booked = entries.filter("posting_id IS NOT NULL").select(
        "posting_id",
        slots.alias("slot"),
        earliest.alias("earliest"),
        latest.alias("latest"),
    )
    starts_in_slot = col("earliest") >= col("slot")
    state = union_by_name(posted, booked).groupBy("posting_id", "slot")
    state = state.agg(
        collect_set("at").alias("posted"),
        F.max(when(~starts_in_slot, col("latest"))).alias("matched_until"),
        F.min(when(starts_in_slot, col("earliest"))).alias("matched_from"),
    )

    def is_unmatched(ts: Column) -> Column:
        return ~((ts <= col("matched_until")) | (ts >= col("matched_from"))).eqNullSafe(
            True
        )

    updates = state.filter("size(posted) > 0").withColumn(
        "times", F.filter("posted", is_unmatched)
    )
    return start_changelog_sink(updates, store, UNMATCHED_POSTINGS, every)


def read_unmatched_postings(state: Snapshot) -> DataFrame:
    """Return the `posting_id` and `posted_at` of postings with no on-time ledger entry so far."""
    exploded = UNMATCHED_POSTINGS.current(state).select(
        "posting_id", explode("times").alias("at")
    )
    return exploded.select("posting_id", timestamp_micros("at").alias("posted_at"))
