"""Numeric expressions for data-quality checks.

Results are rounded before grading, so the order of floating-point operations affects grades at
threshold boundaries. Do not reorder these operations.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    lit,
    percentile_approx,
    rint,
    try_divide,
    when,
)


def round2(value: Column) -> Column:
    """Round to two decimal places like `numpy.round`: scale, round half to even, scale back.

    Spark's `round` and `bround` convert via decimal strings and break some ties differently.
    """
    return rint(value * 100) / 100


def percent(part: Column | str, whole: Column | str) -> Column:
    """Return `part` as a rounded percentage of `whole`, or null if `whole` is 0."""
    return round2(100 * try_divide(part, whole))


def percent_change(value: Column, baseline: Column) -> Column:
    """Return the absolute difference from `baseline` as a rounded percentage of its signed value."""
    return round2(try_divide(100 * F.abs(value - baseline), baseline))


def whole_number(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint; return null on overflow or other input."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))


def next_integer(value: Column) -> Column:
    """Return the smallest integer greater than `value`, or null if outside the bigint range."""
    return when((value >= -(2.0**63)) & (value < 2.0**63), floor(value) + 1)


def sum_or_zero(values: Column | str) -> Column:
    """Sum `values`, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(values), lit(0))


def approx_quantiles(values: Column | str, quantiles: float | list[float]) -> Column:
    """Compute approximate `quantiles` using a mergeable sketch with at most 0.1% rank error."""
    return percentile_approx(values, quantiles, accuracy=1_000)
