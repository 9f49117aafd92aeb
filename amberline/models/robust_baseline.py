"""Compute a baseline that is robust to past incidents: the mean after removing outliers.

Values more than two standard deviations from the mean are removed iteratively until none remain
(sigma clipping). Clipping only removes values from the tails, so each pass summarizes a rule as one
row holding a bounded number of its lowest and highest values and the moments of the core between
them. Clipping rounds then run on that row for as long as the core stays intact. Only rules whose
core was clipped need another pass, and a history of any length stays distributed across the cluster.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    asc,
    col,
    desc,
    expr,
    greatest,
    least,
    lit,
    nanvl,
    sequence,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from amberline.operators.history import deduplicate_results, join_results_with_rules
from amberline.operators.relational import top_n_per_key, lookup, union_by_name
from amberline.sources.scratch import materialize, materialize_counting

_CLIP_SIGMAS = 2
# Prevents values that differ only by floating-point error from being treated as outliers.
_EPSILON = 0.001

_SUMMARY_EXPRS = (
    "coalesce(max(results), count(*)) AS results",
    "max(rounds) AS rounds",
    "min(value) AS low",
    "max(value) AS high",
    "sort_array(collect_list(value) FILTER (WHERE core IS NULL)) AS ends",
    "count(core) AS core_size",
    "coalesce(avg(core), 0) AS core_mean",
    "coalesce(var_pop(core), 0) AS core_variance",
    "min(core) AS core_low",
    "max(core) AS core_high",
)
_INITIAL_CLIP_STATE_EXPR = (
    "struct(low, high, rounds, 0L AS kept, 0D AS baseline, true AS is_moving)"
)


def robust_baselines(
    rules: DataFrame, results: DataFrame, *, end_size: int = 256
) -> DataFrame:
    """Return the retained count and sigma-clipped mean numerator for each rule that has results.

    Each pass collects at most `end_size` values per tail. This setting does not affect the output.
    """
    rule_results = join_results_with_rules(rules.select("rule_id"), results)
    values = deduplicate_results(
        rule_results.withColumnRenamed("numerator_result", "value"), "value"
    )
    remaining = values.selectExpr(
        "rule_id", "value", "bigint(NULL) AS results", "0L AS rounds"
    )
    is_pending, converged = col("is_moving"), []
    while True:
        remaining = materialize(remaining, "values")
        states = _clip_outliers(_summarize_values(remaining, end_size))
        states, pending_count = materialize_counting(states, "clipping", is_pending)
        converged.append(states.filter(~is_pending))
        if not pending_count:
            return union_by_name(*converged).select(
                "rule_id", "results", "kept", "rounds", "baseline"
            )
        values = remaining.select("rule_id", "value")
        joined = lookup(values, states.filter(is_pending), ["rule_id"], salted=True)
        remaining = joined.filter("value BETWEEN low AND high").select(
            remaining.columns
        )


def _summarize_values(values: DataFrame, end_size: int) -> DataFrame:
    tails = [
        top_n_per_key(values, "rule_id", [order], lit(end_size), end_size).select(
            "rule_id", col("value").alias(name)
        )
        for name, order in (("first", asc("value")), ("last", desc("value")))
    ]
    core_bounds = [F.max("first").alias("first"), F.min("last").alias("last")]
    joined = lookup(
        values,
        union_by_name(*tails).groupBy("rule_id").agg(*core_bounds),
        ["rule_id"],
        salted=True,
    )
    core = when(col("value").between(col("first"), col("last")), col("value"))
    return (
        joined.withColumn("core", core)
        .groupBy("rule_id")
        .agg(*map(expr, _SUMMARY_EXPRS))
    )


def _clip_outliers(summaries: DataFrame) -> DataFrame:
    """Return each rule's clipping state once it converges or a round clips into its core."""

    def update_state(state: Column, _: Column) -> Column:
        is_core_clipped = (state["low"] > col("core_low")) | (
            state["high"] < col("core_high")
        )
        return when(~state["is_moving"] | is_core_clipped, state).otherwise(
            _next_clipping_state(state)
        )

    # Every round except the last removes at least one tail value, which bounds the round count.
    state = aggregate(
        sequence(lit(0), size("ends")), expr(_INITIAL_CLIP_STATE_EXPR), update_state
    )
    states = summaries.select("rule_id", "results", state.alias("state"))
    return states.select("rule_id", "results", "state.*")


def _next_clipping_state(state: Column) -> Column:
    tail_values = F.filter(
        "ends", lambda value: value.between(state["low"], state["high"])
    )
    core_size = col("core_size")
    core_mean = col("core_mean")
    retained_count = core_size + size(tail_values)
    min_value = least("core_low", array_min(tail_values))
    max_value = greatest("core_high", array_max(tail_values))

    def build_state(total: Column) -> Column:
        mean = try_divide(total, retained_count)
        core_squared_deviations = core_size * (
            col("core_variance") + (core_mean - mean) ** 2
        )
        squared_deviations = aggregate(
            tail_values,
            core_squared_deviations,
            lambda acc, value: acc + (value - mean) ** 2,
        )
        max_deviation = (
            _CLIP_SIGMAS * sqrt(try_divide(squared_deviations, retained_count))
            + _EPSILON
        )
        low = greatest(min_value, nanvl(mean - max_deviation, min_value))
        high = least(max_value, mean + max_deviation)
        has_outliers = (
            (min_value < max_value) & ((min_value < low) | (max_value > high))
        ).eqNullSafe(True)
        return struct(
            low.alias("low"),
            high.alias("high"),
            (state["rounds"] + has_outliers.cast("int")).alias("rounds"),
            retained_count.alias("kept"),
            mean.alias("baseline"),
            has_outliers.alias("is_moving"),
        )

    return aggregate(
        tail_values, core_size * core_mean, lambda acc, value: acc + value, build_state
    )
