"""Summary metrics for run reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from amberline.functions.grades import RED, severity_to_grade, severity
from amberline.functions.numbers import sum_or_zero
from amberline.operators import catalog
from amberline.operators.history import filter_latest
from amberline.operators.relational import lookup, with_match_flag, one, union_by_name
from amberline.operators.worklist import filter_by_tables
from amberline.sources.schemas import (
    ELEMENT_HEALTH,
    EXECUTION_STATUS,
    TABLE_HEALTH,
    TABLE_NAME,
)


def execution_summary(
    tables: DataFrame, rules: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Count successful and failed rule executions for each of `tables` that has latest statuses."""
    count_aggs = {
        "total_rules": count("*"),
        "successful_rules": count_if(col("is_successful") == "Y"),
        "failed_rules": count_if(col("is_successful") == "N"),
    }
    rule_counts = (
        filter_latest(statuses, EXECUTION_STATUS)
        .groupBy("rule_id")
        .agg(*(expr.alias(name) for name, expr in count_aggs.items()))
    )
    return (
        lookup(
            catalog.get_rule_mappings(filter_by_tables(rules, tables), *TABLE_NAME),
            rule_counts,
            ["rule_id"],
        )
        .groupBy(TABLE_NAME)
        .agg(*(F.sum(name).alias(name) for name in count_aggs))
    )


def execution_totals(summary: DataFrame) -> DataFrame:
    """Return one row of totals across the tables that had rules.

    A rule counts as passed if it executed successfully, regardless of its grade.
    """
    return summary.filter("total_rules > 0").agg(
        count("*").alias("tables_processed"),
        sum_or_zero("total_rules").alias("rules_executed"),
        sum_or_zero("successful_rules").alias("rules_passed"),
        sum_or_zero("failed_rules").alias("rules_failed"),
    )


def run_summary(
    tables: DataFrame,
    rules: DataFrame,
    statuses: DataFrame,
    elements: DataFrame,
    table_health: DataFrame,
    executions: DataFrame,
) -> DataFrame:
    """Return one summary row per checked table, based on the state after its latest run.

    Failures are counted as active rule IDs with no successful status. Failure statuses can't be
    counted directly, because an ID that is null or shared across tables can't be attributed to
    a single table.
    """
    successes = filter_latest(statuses, EXECUTION_STATUS).filter("is_successful = 'Y'")
    active_rules = filter_by_tables(rules.filter(catalog.is_active()), tables).select(
        "rule_id", *TABLE_NAME
    )
    health_severity = severity(col("overall_table_health")).alias("badness")
    combined = union_by_name(
        tables.select(*TABLE_NAME, one("in_run")),
        with_match_flag(
            active_rules.distinct(), catalog.get_rule_mappings(successes), "succeeded"
        ).drop("rule_id"),
        filter_latest(elements, ELEMENT_HEALTH).select(*TABLE_NAME, one("element")),
        filter_latest(table_health, TABLE_HEALTH).select(*TABLE_NAME, health_severity),
        executions.select(*TABLE_NAME, "table_processed_today"),
    )
    summary = combined.groupBy(TABLE_NAME).agg(
        count("in_run").alias("in_run"),
        count("succeeded").alias("total_rules"),
        count_if("succeeded").alias("successful_rules"),
        count_if(~col("succeeded")).alias("failed_rules"),
        count("element").alias("elements"),
        severity_to_grade(F.max("badness")).alias("overall_table_health"),
        F.min("table_processed_today").alias("table_processed_today"),
    )
    return summary.filter("in_run > 0").drop("in_run")


def checks_by_day(
    summaries: DataFrame, rules: DataFrame, results: DataFrame
) -> DataFrame:
    """Add counts of Red results and of results still flagged latest to stored run `summaries`."""
    count_aggs = {
        "red_rules": count_if(col("result_rag") == RED),
        "latest_results": count_if(col("is_latest_snapshot_flag") == "Y"),
    }
    join_keys = ["snapshot_date", *TABLE_NAME]
    table_counts = (
        results.groupBy("rule_id", "snapshot_date")
        .agg(*(expr.alias(name) for name, expr in count_aggs.items()))
        .join(
            catalog.filter_unique_rules(rules).select("rule_id", *TABLE_NAME), "rule_id"
        )
        .groupBy(join_keys)
        .agg(*(F.sum(name).alias(name) for name in count_aggs))
    )
    checks = summaries.withColumnRenamed("run_date", "snapshot_date")
    joined = checks.drop("run_id", "table_processed_today").join(
        table_counts, join_keys, "left"
    )
    return joined.fillna(0, list(count_aggs))
