"""Execute rule SQL. A metric is the value in the first column of a query's first row.

Cost scales with the number of distinct queries rather than the number of rules: each query runs
once, aggregates over the same table share a single scan, and all queries are submitted
concurrently. Only the SQL texts and their scalar results are collected to the driver.

Queries of rules with a time limit are the exception. They run sequentially afterwards, so that each
is timed in isolation.
"""

import logging
import math
import re
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from functools import partial
from itertools import batched, chain
from typing import NamedTuple

import pyarrow as pa
from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.types import DataType, NumericType

from amberline.operators.aggregates import (
    uses_run_date,
    resolve_table_names,
    shared_scan_sql,
    group_by_scan,
    build_validation_sql,
)
from amberline.operators.relational import lookup
from amberline.operators.time_limits import (
    QueryBudgets,
    RuleBudget,
    cancelled_after,
    time_limit_column,
)
from amberline.session import run_concurrently

log = logging.getLogger(__name__)

OK = "OK"
NO_SQL = "NO_SQL"
SQL_ERROR = "SQL_ERROR"
EMPTY_RESULT = "EMPTY_RESULT"
NULL_VALUE = "NULL_VALUE"
TIMEOUT = "TIMEOUT"

SIDES = ("numerator", "denominator")

# Matches Spark errors that may be caused by the cluster rather than the query.
_TRANSIENT_ERROR = re.compile(
    "ExecutorLostFailure|FetchFailed|OutOfMemory|Not enough memory"
)
_MAX_ATTEMPTS = 3


class Metric(NamedTuple):
    """The result of one query for one run date. `value` is set if `outcome` is OK."""

    sql: str
    run_date: date
    start: datetime
    end: datetime
    outcome: str
    value: float | None = None
    message: str | None = None
    input_version: str | None = None


_METRIC_SCHEMA = pa.schema(
    {
        "sql": pa.string(),
        "run_date": pa.date32(),
        "start": pa.timestamp("us", "UTC"),
        "end": pa.timestamp("us", "UTC"),
        "outcome": pa.string(),
        "value": pa.float64(),
        "message": pa.string(),
        "input_version": pa.string(),
    }
)


# Computes metrics for distinct queries and the given run dates, like `run_texts`.
QueryRunner = Callable[[SparkSession, Sequence[str], Sequence[date]], list[Metric]]


class Measurement:
    """Two-phase form of `measure`, for callers that run other jobs alongside the first phase."""

    def __init__(
        self, rules: DataFrame, session: SparkSession, *run_dates: date
    ) -> None:
        self._rules = rules
        self._monitored = session
        self._run_dates = run_dates
        self._demands: list[RuleBudget] = []
        self._timed: set[str] = set()
        self._metrics: list[Metric] = []

    def run_untimed(self, runner: QueryRunner | None = None) -> None:
        """Run the queries that are not used by any rule with a time limit."""
        rule_queries = self._rules.select(
            time_limit_column(self._rules), *(f"{side}_sql" for side in SIDES)
        )
        for limit, *texts in rule_queries.distinct().collect():
            budget = RuleBudget(
                frozenset(texts) - {None}, math.inf if limit is None else limit
            )
            self._demands.append(budget)
            if limit is not None:
                self._timed |= budget.texts
        untimed = {
            text for budget in self._demands for text in budget.texts
        } - self._timed
        self._metrics += (runner or run_texts)(
            self._monitored, sorted(untimed), self._run_dates
        )

    def finish(self) -> DataFrame:
        """Run the time-limited queries, largest time budget first, and return all metrics."""
        resolved_sql = resolve_table_names(self._monitored, sorted(self._timed))
        for run_date in self._run_dates:
            budgets = QueryBudgets(self._demands)
            for text in sorted(resolved_sql, key=budgets.left_for, reverse=True):
                seconds = budgets.left_for(text)
                metric = _run_with_timeout(
                    self._monitored, resolved_sql[text], run_date, seconds
                )
                budgets.charge(text, (metric.end - metric.start).total_seconds())
                self._metrics.append(metric._replace(sql=text))
        return metrics_to_dataframe(self._rules.sparkSession, self._metrics)


def measure(rules: DataFrame, session: SparkSession, *run_dates: date) -> DataFrame:
    """Return one `Metric` row for each distinct query in `rules` and each run date.

    Queries run in `session`, using its tables and functions, with `:run_date` bound to the date.
    A query with no `:run_date` parameter and no time limit runs once for all dates.
    """
    measurement = Measurement(rules, session, *run_dates)
    measurement.run_untimed()
    return measurement.finish()


def metrics_to_dataframe(spark: SparkSession, metrics: Sequence[Metric]) -> DataFrame:
    records = [metric._asdict() for metric in metrics]
    return spark.createDataFrame(pa.Table.from_pylist(records, _METRIC_SCHEMA))


def with_metrics(rules: DataFrame, metrics: DataFrame) -> DataFrame:
    """Add the metrics of one run date as the structs `numerator` and `denominator`.

    A struct is null if the rule has no SQL for that side.
    """
    for side in SIDES:
        metric = struct("value", "outcome", "message", "start", "end").alias(side)
        metrics_by_sql = metrics.select(col("sql").alias(f"{side}_sql"), metric)
        rules = lookup(rules, metrics_by_sql, [f"{side}_sql"], "left")
    return rules


def raw_metrics(rules: DataFrame, session: SparkSession, run_date: date) -> DataFrame:
    """Return each rule's ungraded numerator and denominator with their query outcomes."""
    columns = []
    for side in SIDES:
        columns.append(col(f"{side}.value").alias(side))
        columns.append(
            coalesce(f"{side}.outcome", lit(NO_SQL)).alias(f"{side}_outcome")
        )
    return with_metrics(rules, measure(rules, session, run_date)).select(
        "rule_id", *columns
    )


def run_texts(
    session: SparkSession, texts: Sequence[str], run_dates: Sequence[date]
) -> list[Metric]:
    """Run distinct queries for each date. A failing query does not affect the others."""
    resolved_sql = resolve_table_names(session, texts)
    jobs = [
        partial(_validate_and_run, session, group, run_date)
        for group in group_by_scan(
            dict.fromkeys(resolved_sql.values()), several_dates=len(run_dates) > 1
        )
        for run_date in (run_dates if uses_run_date(group[0]) else run_dates[:1])
    ]
    metrics = {
        (m.sql, m.run_date): m
        for m in chain.from_iterable(run_concurrently(session, jobs))
    }
    return [
        metrics[sql, day if uses_run_date(sql) else run_dates[0]]._replace(
            sql=text, run_date=day
        )
        for text, sql in resolved_sql.items()
        for day in run_dates
    ]


def validate_query(session: SparkSession, text: str, run_date: date) -> Metric | None:
    """Validate a query without executing it. Return an error metric if invalid, otherwise None."""
    start = utc_now()
    try:
        # `session.sql` executes commands eagerly; DESCRIBE QUERY accepts only a single query.
        session.sql(
            f"DESCRIBE QUERY\n{build_validation_sql(text)}", args={"run_date": run_date}
        )
    except Exception as error:
        return _error_metric(text, run_date, start, error)
    return None


def _validate_and_run(
    session: SparkSession, texts: Sequence[str], run_date: date
) -> list[Metric]:
    """Reject invalid queries and run the rest as a single batch."""
    validation_errors = {
        text: validate_query(session, text, run_date) for text in texts
    }
    valid_queries = [text for text in texts if not validation_errors[text]]
    metrics = _run_queries(session, valid_queries, run_date) if valid_queries else []
    return [*filter(None, validation_errors.values()), *metrics]


def _run_with_timeout(
    session: SparkSession, text: str, run_date: date, seconds: float
) -> Metric:
    if validation_error := validate_query(session, text, run_date):
        return validation_error
    start = utc_now()
    if seconds > 0:
        with cancelled_after(session, seconds) as timed_out:
            try:
                [metric] = _run_queries(session, [text], run_date)
            except Exception:
                if not timed_out.is_set():
                    raise
            if not timed_out.is_set():
                return metric
    log.info("Rule SQL %r ran out of time", text)
    return Metric(text, run_date, start, utc_now(), TIMEOUT)


def _run_queries(
    session: SparkSession, texts: Sequence[str], run_date: date
) -> list[Metric]:
    """Run queries in one scan, recursively splitting the batch to isolate errors or empty results."""
    start = utc_now()
    try:
        result = session.sql(shared_scan_sql(texts), args={"run_date": run_date})
        row = _first_row_with_retry(_select_leading_columns(result, len(texts)))
    except Exception as error:
        if was_cancelled(session, error):
            raise
        if len(texts) == 1:
            return [_error_metric(texts[0], run_date, start, error)]
        return [
            m
            for batch in split_failed_batch(texts, error)
            for m in _run_queries(session, batch, run_date)
        ]
    end = utc_now()
    if row is not None:
        return [
            Metric(text, run_date, start, end, *_parse_cell(cell, field.dataType))
            for text, cell, field in zip(texts, row, result.schema)
        ]
    if len(texts) == 1:
        return [Metric(texts[0], run_date, start, end, EMPTY_RESULT)]
    return [
        m
        for batch in split_failed_batch(texts)
        for m in _run_queries(session, batch, run_date)
    ]


def split_failed_batch(
    texts: Sequence[str], error: Exception | None = None
) -> list[tuple[str, ...]]:
    """Separate queries containing a SQL fragment reported by `error`, or else bisect the batch.

    This usually lets a table's remaining queries share one scan instead of one per bisection.
    """
    contexts = error.getQueryContext() if isinstance(error, PySparkException) else []
    fragments = [context.fragment() for context in contexts]
    matching_queries = tuple(
        text for text in texts if any(fragment in text for fragment in fragments)
    )
    if 0 < len(matching_queries) < len(texts):
        return [
            matching_queries,
            tuple(text for text in texts if text not in matching_queries),
        ]
    return list(batched(texts, math.ceil(len(texts) / 2)))


def _select_leading_columns(df: DataFrame, num_columns: int) -> DataFrame:
    """Select the first `num_columns` columns. Non-numeric columns are reduced to 0 or null, since
    Python can't represent every Spark value.
    """
    renamed = df.toDF(*(f"cell{position}" for position in range(len(df.columns))))
    select_exprs = [
        (
            field.name
            if isinstance(field.dataType, NumericType)
            else f"nvl2({field.name}, 0, NULL)"
        )
        for field in renamed.schema[:num_columns]
    ]
    return renamed.selectExpr(*select_exprs)


def was_cancelled(session: SparkSession, error: Exception) -> bool:
    """Return whether the job was cancelled. Ignores the error message, which may quote the data."""
    context = session.sparkContext._jsc
    is_stopped = context is None or context.sc().isStopped()
    return is_stopped or _get_error_class(session, error) == "SPARK_JOB_CANCELLED"


def _get_error_class(session: SparkSession, error: Exception) -> str | None:
    """Return the Spark error class of `error`, if any."""
    if isinstance(error, PySparkException):
        return error.getCondition()
    if isinstance(error, Py4JJavaError):
        cause = error.java_exception
        gateway = session.sparkContext._gateway
        if is_instance_of(gateway, cause, "org.apache.spark.SparkThrowable"):
            return cause.getCondition()
    return None


def _first_row_with_retry(df: DataFrame) -> Row | None:
    """Return the first row, retrying on transient errors such as executor loss or low memory."""
    for _ in range(_MAX_ATTEMPTS - 1):
        try:
            return df.first()
        except Exception as error:
            if not _TRANSIENT_ERROR.search(str(error)):
                raise
            log.warning("Running rule SQL again after trouble on the cluster")
    return df.first()


def _parse_cell(cell: object, kind: DataType) -> tuple[str, float | None, str | None]:
    """Return the outcome, value and message for a query's first cell."""
    if cell is None:
        return NULL_VALUE, None, None
    if not isinstance(kind, NumericType):
        return SQL_ERROR, None, f"it gives a {kind.simpleString()} instead of a number"
    if not math.isfinite(cell):
        return SQL_ERROR, None, f"it gives {cell} instead of a finite number"
    return OK, float(cell), None


def _error_metric(
    text: str, run_date: date, start: datetime, error: Exception
) -> Metric:
    # Strip the query plan or stack trace that Spark appends to the error message.
    error_summary = re.split(r" SQLSTATE: |\n\s+at ", str(error), maxsplit=1)[0]
    message = " ".join(error_summary.split()) or type(error).__name__
    log.info("Rule SQL %r failed: %s", text, message)
    return Metric(text, run_date, start, utc_now(), SQL_ERROR, message=message)


def utc_now() -> datetime:
    return datetime.now(timezone.utc)
