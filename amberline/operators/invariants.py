"""Invariants that check stored grades against the values stored in the same row.

Each is a SQL predicate that matches violating rows. Grades are compared exactly, and a predicate
that evaluates to null is not a violation.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    explode,
    expr,
    when,
)

from amberline.functions.numbers import percent, percent_change
from amberline.operators import catalog
from amberline.operators.history import join_results_with_rules
from amberline.operators.relational import aggregate_as_rows, union_by_name

RESULT_VIOLATIONS = {
    "rule_green": "result_rag = 'Green' AND rule_result >= least(amber_threshold, red_threshold)",
    "rule_amber": (
        "result_rag = 'Amber' AND (rule_result < amber_threshold OR rule_result >= red_threshold)"
    ),
    "rule_red": "result_rag = 'Red' AND rule_result < red_threshold",
}

ELEMENT_VIOLATIONS = {
    "element_green": "data_element_rag = 'Green' AND green_rules <> total_rules",
    "element_amber": "data_element_rag = 'Amber' AND (red_rules <> 0 OR amber_rules = 0)",
    "element_red": "data_element_rag = 'Red' AND red_rules = 0",
}

# A table without column rules has no column grade, which counts as Green.
_COLUMN_HEALTH = "coalesce(data_element_table_health, 'Green')"
_LOAD_HEALTH = "table_load_health"
_OVERALL_HEALTH = "overall_table_health"

TABLE_VIOLATIONS = {
    "table_no_load": f"{_LOAD_HEALTH} IS NULL AND {_COLUMN_HEALTH} <> {_OVERALL_HEALTH}",
    "load_green": f"{_LOAD_HEALTH} = 'Green' AND tl_green_rules <> tl_total_rules",
    "load_amber": f"{_LOAD_HEALTH} = 'Amber' AND (tl_red_rules <> 0 OR tl_amber_rules = 0)",
    "load_red": f"{_LOAD_HEALTH} = 'Red' AND tl_red_rules = 0",
    "overall_green": (
        f"{_OVERALL_HEALTH} = 'Green' AND {_LOAD_HEALTH} IS NOT NULL"
        f" AND ({_COLUMN_HEALTH} <> 'Green' OR {_LOAD_HEALTH} <> 'Green')"
    ),
    "overall_amber_source": f"{_OVERALL_HEALTH} = 'Amber' AND 'Amber' NOT IN ({_COLUMN_HEALTH}, {_LOAD_HEALTH})",
    "overall_amber_no_red": f"{_OVERALL_HEALTH} = 'Amber' AND 'Red' IN ({_COLUMN_HEALTH}, {_LOAD_HEALTH})",
    "overall_red": f"{_OVERALL_HEALTH} = 'Red' AND 'Red' NOT IN ({_COLUMN_HEALTH}, {_LOAD_HEALTH})",
}

_PERCENT_TOLERANCE = 0.001


def find_violations(df: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    """Return each row once per invariant it violates, with the invariant's name in `check_name`."""
    check_names = [
        when(expr(condition), name) for name, condition in conditions.items()
    ]
    has_violation = " OR ".join(f"({condition})" for condition in conditions.values())
    failed_check = explode(array_compact(array(*check_names))).alias("check_name")
    return df.filter(has_violation).select(failed_check, "*")


def count_violations(
    results: DataFrame, elements: DataFrame, tables: DataFrame
) -> DataFrame:
    """Count violations of each of the fourteen invariants, scanning each history table once."""

    def count_by_check(df: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
        aggregations = {
            name: [count_if(expr(condition)).alias("violations")]
            for name, condition in conditions.items()
        }
        return aggregate_as_rows(df, "check_name", aggregations)

    return union_by_name(
        count_by_check(results, RESULT_VIOLATIONS),
        count_by_check(elements, ELEMENT_VIOLATIONS),
        count_by_check(tables, TABLE_VIOLATIONS),
    ).withColumn("passed", col("violations") == 0)


def find_miscalculated_percentages(results: DataFrame, rules: DataFrame) -> DataFrame:
    """Return results whose percentage is inconsistent with their numerator and denominator."""
    numerator = col("numerator_result")
    denominator = col("denominator_result")
    behavior = col("rule_behavior")
    expected = (
        when(behavior == catalog.STANDARD, percent(numerator, denominator))
        .when(behavior == catalog.VARIANCE, percent_change(numerator, denominator))
        .otherwise(percent(denominator, numerator))
    )
    within_tolerance = (
        F.abs(col("expected_result") - col("rule_result")) <= _PERCENT_TOLERANCE
    )
    behaviors = catalog.filter_unique_rules(rules).select("rule_id", "rule_behavior")
    return (
        join_results_with_rules(behaviors, results.filter(denominator.isNotNull()))
        .withColumn("expected_result", expected)
        .filter(~within_tolerance.eqNullSafe(True))
        .select(
            "rule_id", "execution_id", "snapshot_date", "rule_result", "expected_result"
        )
    )
