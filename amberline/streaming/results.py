"""Continuously updated views over the stream of rule results."""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    date_from_unix_date,
    explode,
    lit,
    pmod,
    sequence,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from amberline.functions.grades import RED, count_grades, worst_grade
from amberline.operators import catalog
from amberline.operators.history import RESULT_ORDER
from amberline.sources.scratch import materialize
from amberline.sources.shipping import distribute_package
from amberline.sources.store import Store
from amberline.streaming.copies import deduplicate_stream
from amberline.streaming.sinks import Updates, start_changelog_sink

# Hot keys can't be detected up front in a stream, so every rule is salted into this many buckets.
_RULE_SALT_BUCKETS = 8

SCHEMA_HEALTH = Updates(
    "schema_health_updates",
    {
        "data_schema": "string",
        "snapshot_date": "date",
        **dict.fromkeys(["results", "amber_results", "red_results"], "bigint"),
        "health": "string",
    },
    key=["data_schema", "snapshot_date"],
)

RED_ALERTS = Updates(
    "red_alert_updates",
    {
        "rule_id": "string",
        "red_since": "date",
        "last_date": "date",
        "red_results": "bigint",
        "last_result": "double",
    },
    key=["rule_id"],
    is_open="red_results > 0",
)


class _Result(NamedTuple):
    """A result stored in a rule's state. Dates and timestamps are offsets from the Unix epoch."""

    day: int
    started: int
    execution_id: str
    is_red: bool
    value: float


_ORDER_COLUMNS = ["day", "started", "execution_id"]
_TAIL_STATE_SCHEMA = (
    "tail array<struct<day: int, started: bigint, execution_id: string, is_red: boolean,"
    " value: double>>"
)
_ALERT_SCHEMA = "rule_id string, red_since int, last_date int, red_results bigint, last_result double"
_ALERT_COLUMNS = pd.Index(RED_ALERTS.columns)


def start_schema_health(
    results: DataFrame, store: Store, rules: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain `SCHEMA_HEALTH`: running grade counts of distinct results, per schema and day.

    Each result is attributed to the schemas its rule maps to in `rules` at query start, or to a
    null schema if there are none.
    """
    all_salts = explode(sequence(lit(0), lit(_RULE_SALT_BUCKETS - 1)))
    schemas = catalog.get_rule_mappings(rules, "data_schema").withColumn(
        "salt", all_salts
    )
    dedup_key = ["rule_id", *RESULT_ORDER]
    schema_health = (
        deduplicate_stream(results.select(*dedup_key, "result_rag"), dedup_key)
        .withColumn("salt", pmod(F.hash(*RESULT_ORDER), lit(_RULE_SALT_BUCKETS)))
        .join(materialize(schemas, "rule-schemas"), ["rule_id", "salt"], "left")
        .groupBy(*SCHEMA_HEALTH.key)
        .agg(count("*").alias("results"), *count_grades("result_rag", "{}_results"))
        .withColumn("health", worst_grade("{}_results"))
    )
    return start_changelog_sink(schema_health, store, SCHEMA_HEALTH, every)


def start_red_alerts(
    results: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain `RED_ALERTS`: rules whose latest result is Red, and when their Red streak began.

    Results are ordered by event time, so a late result can extend or break a streak. A rule's state
    is its tail: the latest non-Red result and the distinct Red results after it. Older results can
    never affect the alert, so incoming rows are also trimmed to their tails before the shuffle.
    """
    distribute_package(results.sparkSession)
    projected = results.select(
        "rule_id",
        unix_date("snapshot_date").alias("day"),
        unix_micros("execution_start").alias("started"),
        "execution_id",
        col("result_rag").eqNullSafe(RED).alias("is_red"),
        col("rule_result").alias("value"),
    )
    tails = projected.mapInPandas(_trim_to_tails, projected.schema)
    by_rule = tails.select("rule_id", _serialize_result().alias("line")).groupBy(
        "rule_id"
    )
    alerts = by_rule.applyInPandasWithState(
        _update_alert,
        _ALERT_SCHEMA,
        _TAIL_STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    date_columns = {
        name: date_from_unix_date(name) for name in ("red_since", "last_date")
    }
    return start_changelog_sink(
        alerts.withColumns(date_columns), store, RED_ALERTS, every
    )


def _trim_to_tails(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        pdf = pdf.drop_duplicates(["rule_id", *_ORDER_COLUMNS]).sort_values(
            _ORDER_COLUMNS, ascending=False
        )
        is_non_red = ~pdf["is_red"]
        newer_non_red_count = is_non_red.groupby(pdf["rule_id"]).cumsum() - is_non_red
        yield pdf[newer_non_red_count == 0]


def _serialize_result() -> Column:
    """Serialize a result to a comma-separated string for `_deserialize_result`.

    Spark converts each column to pandas separately for every rule, and that overhead far exceeds
    the cost of the rule's few rows. Only Red results include a value. The execution ID comes last
    because it may contain commas.
    """
    value = when(col("is_red"), coalesce("value", lit(math.nan)))
    numeric_columns = (col("day"), col("started"), value)
    fields = (coalesce(column.cast("string"), lit("")) for column in numeric_columns)
    return concat_ws(",", *fields, "execution_id")


def _deserialize_result(line: str) -> _Result:
    """Parse a serialized result. Missing numeric fields become NaN, as in pandas."""
    day, started, value, *execution_id = line.split(",", 3)
    return _Result(
        day=int(day) if day else math.nan,
        started=int(started) if started else math.nan,
        execution_id=execution_id[0] if execution_id else None,
        is_red=bool(value),
        value=float(value) if value else math.nan,
    )


def _update_alert(
    key: tuple[str], batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    tail = [_Result(*stored) for stored in state.get[0]] if state.exists else []
    for pdf in batches:
        tail = _get_tail(
            [*tail, *(_deserialize_result(line) for _, line in pdf.to_numpy().tolist())]
        )
    state.update((list(map(tuple, tail)),))
    streak = [result for result in tail if result.is_red]
    latest = tail[0]
    red_since = streak[-1].day if streak else latest.day
    alert = (*key, red_since, latest.day, len(streak), latest.value)
    # Emit closed alerts too: Spark buffers state updates until it has a batch of output rows.
    yield pd.DataFrame([alert], columns=_ALERT_COLUMNS, dtype=object)


def _get_tail(results: Iterable[_Result]) -> list[_Result]:
    """Return a rule's distinct results, latest first, up to and including the first non-Red one."""
    by_sort_key = {result[: len(_ORDER_COLUMNS)]: result for result in results}
    tail = []
    for sort_key in sorted(by_sort_key, reverse=True):
        tail.append(by_sort_key[sort_key])
        if not tail[-1].is_red:
            break
    return tail
