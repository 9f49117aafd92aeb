"""Compute each Variance rule's baseline as the mean of its recent results."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, isnull, when, zeroifnull

from amberline.functions.numbers import round2
from amberline.operators.catalog import VARIANCE
from amberline.operators.history import RESULT_ORDER, join_results_with_rules
from amberline.operators.relational import top_n_per_key


def get_window_sizes(rules: DataFrame) -> DataFrame:
    """Return `rule_id` and `process_days` for error-free Variance rules in validated `rules`."""
    is_valid_variance = (col("check_kind") == VARIANCE) & isnull("error_code")
    return rules.filter(is_valid_variance).select("rule_id", "process_days")


def get_recent_results(rules: DataFrame, results: DataFrame) -> DataFrame:
    """Return the latest `process_days` results for each Variance rule in the validated `rules`.

    Despite its name, `process_days` counts records (including duplicates), not calendar days.
    """
    window_sizes = get_window_sizes(rules)
    history = join_results_with_rules(
        window_sizes, results.select("rule_id", *RESULT_ORDER, "numerator_result")
    )
    newest_first = [desc(column) for column in RESULT_ORDER]
    [max_window_size] = window_sizes.agg(F.max("process_days")).first()
    return top_n_per_key(
        history, "rule_id", newest_first, col("process_days"), max_window_size or 0
    )


def get_baseline_inputs(rules: DataFrame, results: DataFrame) -> DataFrame:
    """Return recent results, flagged `warming_up` where a rule has too few for a baseline."""
    result_count = count("*").over(Window.partitionBy("rule_id"))
    return get_recent_results(rules, results).withColumn(
        "warming_up", result_count < col("process_days")
    )


def with_baselines(rules: DataFrame, results: DataFrame | None) -> DataFrame:
    """Add `warming_up` and `baseline` to the validated `rules`, using `results` if provided.

    A Variance rule is in warm-up, with no baseline, until it has `process_days` results.
    """
    return with_baselines_from_recent(
        rules, None if results is None else get_recent_results(rules, results)
    )


def with_baselines_from_recent(
    rules: DataFrame, recent_results: DataFrame | None
) -> DataFrame:
    """Like `with_baselines`, but take the precomputed output of `get_recent_results`."""
    if recent_results is None:
        with_stats = rules.selectExpr("*", "0 AS averaged", "double(NULL) AS mean")
    else:
        aggregates = [
            count("*").alias("averaged"),
            avg("numerator_result").alias("mean"),
        ]
        with_stats = rules.join(
            recent_results.groupBy("rule_id").agg(*aggregates), "rule_id", "left"
        )
    has_too_few_results = zeroifnull("averaged") < col("process_days")
    warming_up = (col("check_kind") == VARIANCE) & has_too_few_results
    baseline_columns = {
        "warming_up": warming_up,
        "baseline": when(~warming_up, round2(col("mean"))),
    }
    return with_stats.withColumns(baseline_columns).drop("averaged", "mean")


def baseline_report(rules: DataFrame, results: DataFrame) -> DataFrame:
    """Report each Variance rule's history row count and the baseline for its next run."""
    history_counts = results.groupBy("rule_id").count()
    return (
        with_baselines(rules, results)
        .join(history_counts, "rule_id", "left")
        .withColumn("history_rows", zeroifnull("count"))
        .select("rule_id", "process_days", "history_rows", "warming_up", "baseline")
    )
