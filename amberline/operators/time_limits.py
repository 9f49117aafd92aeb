"""Timeouts that cancel a rule's SQL queries without affecting other Spark jobs."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from threading import TIMEOUT_MAX, Event, Thread
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

TIME_LIMIT = "time_limit_seconds"

# Cancel repeatedly because a query may be between Spark jobs when the timeout expires.
_CANCEL_INTERVAL_SECONDS = 0.1


class RuleBudget(NamedTuple):
    """A rule's SQL queries and their combined time limit in seconds."""

    texts: frozenset[str]
    seconds: float


class QueryBudgets:
    """Track time budgets per query. A query may run while any rule that uses it has time left."""

    def __init__(self, budgets: Iterable[RuleBudget]) -> None:
        self._demands = defaultdict(list)
        self._spent = defaultdict(float)
        for budget in budgets:
            for query in budget.texts:
                self._demands[query].append(budget)

    def left_for(self, query: str) -> float:
        return max(
            budget.seconds
            - sum(self._spent[other_query] for other_query in budget.texts - {query})
            for budget in self._demands[query]
        )

    def charge(self, query: str, seconds: float) -> None:
        self._spent[query] = seconds


def time_limit_column(rules: DataFrame) -> Column:
    """Return each rule's time limit in seconds, or null if the catalog lacks the column."""
    return (col(TIME_LIMIT) if TIME_LIMIT in rules.columns else lit(None)).cast(
        "double"
    )


def with_default_limit(rules: DataFrame, seconds: float | None) -> DataFrame:
    """Default the time limit to `seconds` for rules that don't define one."""
    return rules.withColumn(
        TIME_LIMIT, coalesce(time_limit_column(rules), lit(seconds).cast("double"))
    )


@contextmanager
def cancelled_after(spark: SparkSession, seconds: float) -> Iterator[Event]:
    """Tag the Spark jobs this thread starts within the context, and cancel them after `seconds`.

    Yields an event that is set when the timeout expires.
    """
    sc = spark.sparkContext
    job_tag = f"time-limit-{uuid4().hex}"
    finished, timed_out = Event(), Event()

    def cancel_on_timeout() -> None:
        wait_seconds = min(seconds, TIMEOUT_MAX)
        while not finished.wait(wait_seconds):
            timed_out.set()
            sc.cancelJobsWithTag(job_tag)
            wait_seconds = _CANCEL_INTERVAL_SECONDS

    watchdog = Thread(target=cancel_on_timeout, daemon=True)
    sc.addJobTag(job_tag)
    watchdog.start()
    try:
        yield timed_out
    finally:
        finished.set()
        watchdog.join()
        sc.removeJobTag(job_tag)
