"""A baseline for Variance rules that accounts for weekly seasonality.

Rules with the same SQL measure the same metric, so they share one seasonal factor per weekday. A
prediction deseasonalizes a rule's recent values, takes their median as the level, and multiplies it
by the target day's factor. Medians make both steps robust to incidents.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from amberline.functions.numbers import approx_quantiles
from amberline.operators.history import (
    rule_day_window,
    daily_results,
    join_results_with_rules,
)
from amberline.operators.relational import lookup
from amberline.sources.scratch import materialize

_LOOKBACK_RESULTS = 7
_LEVEL_WINDOW_SIZE = 5


def build_examples(rules: DataFrame, results: DataFrame) -> DataFrame:
    """Return the daily results of `rules` that have a full lookback window, added as `earlier`."""
    metrics = rules.select("rule_id", xxhash64("numerator_sql").alias("metric"))
    daily = daily_results(
        join_results_with_rules(metrics, results), "metric", "numerator_result"
    )
    point = struct(col("actual").alias("value"), "weekday")
    return (
        daily.withColumnRenamed("numerator_result", "actual")
        .withColumn("weekday", F.weekday("snapshot_date"))
        .withColumn(
            "earlier",
            collect_list(point).over(
                rule_day_window().rowsBetween(-_LOOKBACK_RESULTS, -1)
            ),
        )
        .filter(size("earlier") == _LOOKBACK_RESULTS)
    )


def fit(training: DataFrame) -> DataFrame:
    """Fit each metric's `rhythm` map: weekday to median ratio of a value to its lookback median."""
    ratio = try_divide("actual", _array_median(col("earlier.value")))
    return (
        training.groupBy("metric", "weekday")
        .agg(approx_quantiles(ratio, 0.5).alias("factor"))
        .groupBy("metric")
        .agg(
            map_from_entries(collect_list(struct("weekday", "factor"))).alias("rhythm")
        )
    )


def predict(examples: DataFrame, seasonal_factors: DataFrame) -> DataFrame:
    """Add `predicted` to rows from `build_examples`. Missing weekday factors default to 1."""

    def get_factor(weekday: Column) -> Column:
        return coalesce(try_element_at("rhythm", weekday), lit(1.0))

    recent_points = F.slice("earlier", -_LEVEL_WINDOW_SIZE, _LEVEL_WINDOW_SIZE)
    levels = transform(
        recent_points,
        lambda point: try_divide(point["value"], get_factor(point["weekday"])),
    )
    estimate = col("predicted")
    finite_estimate = when(F.abs(estimate) < float("inf"), estimate)
    return (
        lookup(examples, seasonal_factors, ["metric"], "left")
        .withColumn("levels", array_compact(levels))
        .withColumn(
            "predicted", _array_median(col("levels")) * get_factor(col("weekday"))
        )
        .withColumn(
            "predicted", coalesce(finite_estimate, _array_median(col("earlier.value")))
        )
        .drop("rhythm", "levels")
    )


def backtest(rules: DataFrame, results: DataFrame, cutoff: date) -> DataFrame:
    """Fit on the results before `cutoff` and make one-step-ahead predictions for the rest."""
    examples = materialize(build_examples(rules, results), "seasonal-examples")
    is_training = col("snapshot_date") < cutoff
    predictions = predict(
        examples.filter(~is_training), fit(examples.filter(is_training))
    )
    return predictions.select("rule_id", "snapshot_date", "actual", "predicted")


def _array_median(values: Column) -> Column:
    """Return the upper median of an array, or null if it is empty."""
    return get(sort_array(values), (size(values) / 2).cast("int"))
