"""Row factories with sensible defaults, so tests only specify the relevant fields."""

from datetime import date, datetime, time, timedelta, timezone
from itertools import count
from pathlib import Path

from amberline.queries.defaults import RUN_DATE
from amberline.sources.monitored import BANK_TABLES, POSTINGS
from amberline.sources.schemas import (
    REFRESH_EVENTS,
    REFRESH_METADATA,
    RULES_WITH_OPTIONS,
    TABLE_EXECUTIONS,
)
from tests.support.rows import append_rows

_numbers = count()


def days_ago(days: int) -> date:
    return RUN_DATE - timedelta(days)


def utc_timestamp(day: date = RUN_DATE, **offset: float) -> datetime:
    """Return midnight UTC on `day` plus an offset given as `timedelta` keyword arguments."""
    return datetime.combine(day, time(), timezone.utc) + timedelta(**offset)


def make_rule(
    rule_id: str | None, numerator: object = 0, denominator: object = None, **changes
) -> dict:
    """Build a rule, by default an active column-level Standard count rule with thresholds 5 and 10.

    A numeric `numerator` or `denominator` is converted to a query that selects that value.
    """

    def to_sql(metric: object) -> object:
        return f"SELECT {metric}" if isinstance(metric, (int, float)) else metric

    return {
        "rule_id": rule_id,
        "status": "Active",
        "data_source": "core",
        "data_schema": "main",
        "data_table": "a",
        "data_column": "x",
        "rule_behavior": "Standard",
        "threshold_type": "Count" if denominator is None else "Percent",
        "amber_threshold": "5",
        "red_threshold": "10",
        "numerator_sql": to_sql(numerator),
        "denominator_sql": to_sql(denominator),
        **changes,
    }


def variance_rule(
    rule_id: str, numerator: object = 0, days: int | None = 3, **changes
) -> dict:
    return make_rule(
        rule_id, numerator, rule_behavior="Variance", process_days=days, **changes
    )


def result(
    rule_id: str, day: date = RUN_DATE, value: float = 0, rag: str = "Green", **changes
) -> dict:
    """Build an expired result row for a count rule."""
    return {
        "rule_id": rule_id,
        "rule_level": "Data Element",
        "execution_id": f"{next(_numbers):08x}",
        "snapshot_date": day,
        "is_latest_snapshot_flag": "N",
        "execution_start": utc_timestamp(day, hours=9),
        "execution_end": utc_timestamp(day, hours=9, seconds=1),
        "execution_duration_seconds": 1.0,
        "numerator_result": value,
        "rule_result": value,
        "amber_threshold": 5,
        "red_threshold": 10,
        "result_rag": rag,
        **changes,
    }


def make_result_series(rule_id: str, values: list[float]) -> list[dict]:
    """Build one daily result per value, in chronological order, ending the day before RUN_DATE."""
    return [
        result(rule_id, days_ago(len(values) - i), value)
        for i, value in enumerate(values)
    ]


def posting(posting_id: int, **changes) -> dict:
    return {
        "posting_id": posting_id,
        "posted_at": utc_timestamp(),
        "loaded_at": utc_timestamp(),
        **changes,
    }


def notice(event_id: int, table: str, at: datetime = utc_timestamp(hours=6)) -> dict:
    return dict(zip(REFRESH_EVENTS.types, (event_id, "main", table, at, at)))


def write_input_tables(input_dir: Path, rules: list[dict]) -> str:
    """Write input tables with three postings, marking every table in `rules` as pending."""
    tables = {(rule["data_schema"], rule["data_table"]) for rule in rules}
    append_rows(input_dir, RULES_WITH_OPTIONS, rules)
    for state, flag in ((REFRESH_METADATA, "Y"), (TABLE_EXECUTIONS, "N")):
        append_rows(
            input_dir, state, [dict(zip(state.types, (*key, flag))) for key in tables]
        )
    for table in BANK_TABLES.values():
        append_rows(
            input_dir, table, map(posting, range(3)) if table is POSTINGS else []
        )
    return str(input_dir)
