"""Reconcile refresh, execution, result and health data to detect missing or duplicate records.

Single-day operators expect *current* rows: the rows for that date that are flagged as latest.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, isnotnull, lit, when

from amberline.functions.numbers import sum_or_zero
from amberline.operators import catalog, worklist
from amberline.operators.relational import (
    aggregate_as_rows,
    lookup,
    one,
    union_by_name,
    sum_by_key,
)
from amberline.sources.schemas import COLUMN_KEY, TABLE_KEY, TABLE_NAME


class Histories(NamedTuple):
    """DataFrames for the four history tables."""

    results: DataFrame
    statuses: DataFrame
    elements: DataFrame
    tables: DataFrame


def compare_keys(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Return `found_rows`, `is_expected` and `agrees` for each key in either DataFrame.

    The columns of `expected` form the key. `agrees` is true if the key is expected and occurs
    exactly once in `actual`, so all keys agree if and only if the key sets are equal and `actual`
    has no duplicate keys.
    """
    keys = expected.columns
    counts = sum_by_key(
        keys, actual.select(*keys, one("found_rows")), expected.select(*keys, one("n"))
    )
    is_expected = col("n") > 0
    is_match = is_expected & (col("found_rows") == 1)
    return counts.withColumns({"is_expected": is_expected, "agrees": is_match}).drop(
        "n"
    )


def executed_rules(rules: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return the catalog rows whose rule ID appears in `statuses`, successful or not."""
    return lookup(rules, catalog.get_rule_mappings(statuses), ["rule_id"], "left_semi")


def refresh_coverage(refresh_metadata: DataFrame, executions: DataFrame) -> DataFrame:
    """Compare refreshed tables with processed tables using `compare_keys`."""
    return compare_keys(
        worklist.refreshed_tables(refresh_metadata),
        worklist.processed_tables(executions),
    )


def element_coverage(
    rules: DataFrame, statuses: DataFrame, elements: DataFrame
) -> DataFrame:
    """Run `compare_keys` on a day's column health and the columns of its executed active rules."""
    column_rules = rules.filter(catalog.is_active() & isnotnull("data_column"))
    return compare_keys(
        elements, executed_rules(column_rules, statuses).select(COLUMN_KEY)
    )


def table_coverage(
    rules: DataFrame, statuses: DataFrame, table_health: DataFrame
) -> DataFrame:
    """Run `compare_keys` on a day's table health and the tables of its executed rules."""
    return compare_keys(table_health, executed_rules(rules, statuses).select(TABLE_KEY))


def filter_mismatches(comparison: DataFrame) -> DataFrame:
    """Return the mismatched keys from a `compare_keys` result."""
    return comparison.filter("NOT agrees").drop("agrees")


def _success_indicator() -> Column:
    return (col("is_successful") == "Y").cast("int").alias("successes")


def _health_rule_counts(histories: Histories, *keys: str) -> list[DataFrame]:
    """Return the number of results covered by each column health and table health row."""
    return [
        histories.elements.select(*keys, col("total_rules").alias("health_rules")),
        histories.tables.select(*keys, col("tl_total_rules").alias("health_rules")),
    ]


def reconcile_day(
    refresh_metadata: DataFrame,
    executions: DataFrame,
    rules: DataFrame,
    current: Histories,
) -> DataFrame:
    """Run a day's six reconciliation checks: three on key sets and three on counts."""
    comparisons = {
        "refreshed_processed": refresh_coverage(refresh_metadata, executions),
        "element_coverage": element_coverage(rules, current.statuses, current.elements),
        "table_coverage": table_coverage(rules, current.statuses, current.tables),
    }
    key_aggs = [
        sum_or_zero("found_rows").alias("left_count"),
        count_if("is_expected").alias("right_count"),
        (count_if(~col("agrees")) == 0).alias("is_match"),
    ]
    key_checks = [
        df.agg(lit(name).alias("check_name"), *key_aggs)
        for name, df in comparisons.items()
    ]

    active_rules = rules.filter(catalog.is_active())
    counts = union_by_name(
        worklist.filter_by_tables(
            active_rules, worklist.processed_tables(executions)
        ).select(one("defined")),
        current.statuses.select(one("statuses"), _success_indicator()),
        current.results.select(one("results")),
        *_health_rule_counts(current),
    )
    column_pairs = {
        "defined_executed": ("defined", "statuses"),
        "successful_logged": ("successes", "results"),
        "rule_totals": ("health_rules", "results"),
    }
    count_aggs = {
        name: [
            sum_or_zero(left).alias("left_count"),
            sum_or_zero(right).alias("right_count"),
        ]
        for name, (left, right) in column_pairs.items()
    }
    count_checks = aggregate_as_rows(counts, "check_name", count_aggs)
    return union_by_name(
        *key_checks,
        count_checks.selectExpr("*", "left_count = right_count AS is_match"),
    )


def reconcile_by_table(
    executions: DataFrame, rules: DataFrame, current: Histories
) -> DataFrame:
    """Reconcile each processed table's rule count with a day's status, result and health counts."""
    rule_counts = sum_by_key(
        ["rule_id"],
        current.statuses.select("rule_id", one("statuses"), _success_indicator()),
        current.results.select("rule_id", one("results")),
    )
    table_counts = sum_by_key(
        TABLE_NAME,
        worklist.processed_tables(executions).select(*TABLE_NAME, one("processed")),
        rules.filter(catalog.is_active()).select(*TABLE_NAME, one("active_rules")),
        lookup(
            catalog.get_rule_mappings(rules, *TABLE_NAME), rule_counts, ["rule_id"]
        ).drop("rule_id"),
        *_health_rule_counts(current, *TABLE_NAME),
    )
    is_match = expr(
        "active_rules = statuses AND successes = results AND results = health_rules"
    )
    return (
        table_counts.filter("processed > 0")
        .drop("processed")
        .withColumn("is_match", is_match)
    )


def reconcile_history(histories: Histories) -> DataFrame:
    """Compare success, result and health counts for every snapshot date in the history."""
    daily_counts = sum_by_key(
        ["snapshot_date"],
        histories.statuses.select("snapshot_date", _success_indicator()),
        histories.results.select("snapshot_date", one("results")),
        *_health_rule_counts(histories, "snapshot_date"),
    )
    return daily_counts.selectExpr(
        "*", "results - successes AS logged_gap", "health_rules - results AS health_gap"
    )


def mismatched_executions(statuses: DataFrame, results: DataFrame) -> DataFrame:
    """Return executions with inconsistent statuses and results, with the reason in `problem`."""
    execution_key = ["execution_id", "rule_id", "snapshot_date"]
    counts = sum_by_key(
        execution_key,
        statuses.select(*execution_key, one("statuses"), _success_indicator()),
        results.select(*execution_key, one("results")),
    )
    status_count = col("statuses")
    success_count = col("successes")
    result_count = col("results")
    reason = (
        when(status_count == 0, "no_status")
        .when((success_count > 0) & (result_count == 0), "no_result")
        .when((result_count > 0) & (success_count == 0), "result_of_failure")
        .when((status_count > 1) | (result_count > 1), "logged_twice")
    )
    failure_count = (status_count - success_count).alias("failures")
    classified = counts.select(
        *execution_key,
        success_count,
        failure_count,
        result_count,
        reason.alias("problem"),
    )
    return classified.filter("problem IS NOT NULL")
