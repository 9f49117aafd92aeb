"""What-if analyses over the result history, for tuning thresholds and window sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from amberline.functions.grades import GREEN, count_grades, grade
from amberline.functions.numbers import (
    approx_quantiles,
    next_integer,
    percent_change,
    round2,
)
from amberline.operators import catalog
from amberline.operators.history import (
    rule_day_window,
    daily_results,
    deduplicate_results,
    join_results_with_rules,
)

_THRESHOLD_COLUMNS = ["amber_threshold", "red_threshold"]


def _grade_by_thresholds(value: Column) -> Column:
    return grade(value, col("amber_threshold"), col("red_threshold"))


def regrade(results: DataFrame, rules: DataFrame) -> DataFrame:
    """Summarize, per rule, past results whose grade would change under the current thresholds."""
    thresholds = (
        catalog.validate(rules)
        .filter("error_code IS NULL")
        .select("rule_id", *_THRESHOLD_COLUMNS)
    )
    changed_results = (
        join_results_with_rules(thresholds, results.drop(*_THRESHOLD_COLUMNS))
        .withColumn(
            "new_rag", coalesce(_grade_by_thresholds(col("rule_result")), lit(GREEN))
        )
        .filter("new_rag <> result_rag")
    )
    return (
        deduplicate_results(changed_results, "result_rag", "new_rag")
        .groupBy("rule_id", col("result_rag").alias("stored_rag"), "new_rag")
        .agg(
            count("*").alias("results"),
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
        )
    )


def backtest_windows(
    rules: DataFrame, results: DataFrame, window_sizes: Sequence[int]
) -> DataFrame:
    """Count the alerts each validated Variance rule would have raised with each window size."""

    def build_baseline(size: int) -> Column:
        moving_avg = avg("numerator_result").over(
            rule_day_window().rowsBetween(-size, -1)
        )
        baseline = when(row_number().over(rule_day_window()) > size, round2(moving_avg))
        return struct(
            lit(size).cast("bigint").alias("window_size"), baseline.alias("baseline")
        )

    thresholds = rules.select("rule_id", *_THRESHOLD_COLUMNS)
    rule_results = join_results_with_rules(rules.select("rule_id"), results)
    daily_values = thresholds.join(
        daily_results(rule_results, "numerator_result"), "rule_id", "left"
    )
    pct_change = percent_change(col("numerator_result"), col("baseline"))
    return (
        daily_values.withColumn(
            "trials", array(*map(build_baseline, sorted(set(window_sizes))))
        )
        .select("rule_id", "numerator_result", *_THRESHOLD_COLUMNS, inline("trials"))
        .withColumn("rag", _grade_by_thresholds(pct_change))
        .groupBy("rule_id", "window_size")
        .agg(count("rag").alias("tested"), *count_grades("rag", "{}_results"))
        .drop("green_results")
    )


def suggest_thresholds(results: DataFrame, min_results: int = 10) -> DataFrame:
    """Suggest thresholds just above p90 and p99 for rules with at least `min_results` results."""
    quantiles = approx_quantiles("rule_result", [0.90, 0.99])
    return (
        deduplicate_results(results.filter("rule_result IS NOT NULL"), "rule_result")
        .groupBy("rule_id")
        .agg(
            count("*").alias("results"),
            quantiles[0].alias("p90"),
            quantiles[1].alias("p99"),
        )
        .filter(col("results") >= min_results)
        .withColumn("suggested_amber", next_integer(col("p90")))
        .withColumn("suggested_red", next_integer(col("p99")))
    )
