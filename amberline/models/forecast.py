"""Detect gradual degradation by extrapolating a linear trend from each rule's results."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    lit,
    max_by,
    regr_intercept,
    regr_slope,
)

from amberline.functions.grades import grade
from amberline.operators.history import daily_results

# Prevents floating-point error from grading a forecast that equals a threshold as just below it.
_EPSILON = 1e-6


def forecast_grades(
    results: DataFrame, target_date: date, min_points: int = 5
) -> DataFrame:
    """Return each rule's daily least-squares slope, and its forecast and grade on `target_date`."""
    daily = daily_results(results, "rule_result", "amber_threshold", "red_threshold")
    # Days are measured relative to the target date, so the intercept is the forecast.
    day_offset = datediff("snapshot_date", lit(target_date))
    amber, red = (
        max_by(f"{level}_threshold", "snapshot_date") for level in ("amber", "red")
    )
    forecast = regr_intercept("rule_result", day_offset)
    return (
        daily.filter("rule_result IS NOT NULL")
        .groupBy("rule_id")
        .agg(
            count("*").alias("points"),
            regr_slope("rule_result", day_offset).alias("slope"),
            forecast.alias("forecast"),
            grade(forecast + _EPSILON, amber, red).alias("forecast_rag"),
        )
        .filter(col("points") >= min_points)
    )
