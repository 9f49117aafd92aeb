"""Operational reports on the monitor itself: rule failures, coverage gaps, latency and cost."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    expr,
    floor,
    isnull,
    lag,
    lit,
    regexp_replace,
    struct,
    substring_index,
    to_json,
    try_divide,
    unix_seconds,
    when,
)

from amberline.functions.grades import GREEN, grade, severity_to_grade, severity
from amberline.functions.numbers import approx_quantiles
from amberline.functions.times import (
    SECONDS_PER_DAY,
    micros_between,
    utc_date,
    whole_seconds,
)
from amberline.operators import catalog
from amberline.operators.checks import clear_unused_sql
from amberline.operators.history import (
    rule_day_window,
    deduplicate_results,
    filter_latest,
    join_results_with_rules,
)
from amberline.operators.relational import null_safe_join, lookup, one, union_by_name
from amberline.operators.worklist import with_catalog_names, with_clean_names
from amberline.sources.schemas import COLUMN_KEY, TABLE_HEALTH, TABLE_NAME
from amberline.sources.scratch import materialize

_MAX_TABLES_PER_RESULT = 4


def failure_reasons(statuses: DataFrame) -> DataFrame:
    """Group failed executions by the first line of their error message, with numbers masked."""
    first_line = substring_index(coalesce("error_message", lit("")), "\n", 1)
    return (
        statuses.filter("is_successful = 'N'")
        .distinct()
        .groupBy(regexp_replace(first_line, "[0-9]+", "#").alias("reason"))
        .agg(
            count("*").alias("failures"),
            count_distinct("rule_id").alias("rule_count"),
            count_if(col("is_latest_snapshot_flag") == "Y").alias("latest_failures"),
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
        )
    )


def hidden_failures(
    rules: DataFrame, statuses: DataFrame, table_health: DataFrame
) -> DataFrame:
    """Return active rules failing since their last success, and whether their table shows Green."""
    day = col("snapshot_date")
    outcome = col("is_successful")
    unbounded_window = rule_day_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    failing_rules = (
        statuses.groupBy("rule_id", "snapshot_date")
        .agg(
            bool_or(outcome == "Y").alias("succeeded"),
            bool_or(outcome == "N").alias("failed"),
        )
        .withColumn(
            "last_success", F.max(when(col("succeeded"), day)).over(unbounded_window)
        )
        .filter("failed AND (last_success IS NULL OR snapshot_date > last_success)")
        .groupBy("rule_id", "last_success")
        .agg(F.min(day).alias("failing_since"), count("*").alias("failed_days"))
    )
    active_rules = (
        catalog.filter_unique_rules(rules)
        .filter(catalog.is_active())
        .select("rule_id", *TABLE_NAME)
    )
    latest_health = (
        filter_latest(table_health, TABLE_HEALTH)
        .groupBy(TABLE_NAME)
        .agg(bool_and(col("overall_table_health") == GREEN).alias("looks_green"))
    )
    joined = lookup(
        active_rules.join(failing_rules, "rule_id"), latest_health, TABLE_NAME, "left"
    )
    return joined.fillna({"looks_green": False})


def coverage_gaps(
    rules: DataFrame, refresh_metadata: DataFrame, executions: DataFrame
) -> DataFrame:
    """Return active rule counts and the first coverage gap, if any, for every known table."""
    active_id = when(catalog.is_active(), col("rule_id"))
    table_references = union_by_name(
        rules.dropna(subset=TABLE_NAME).select(
            *TABLE_NAME,
            active_id.alias("active_id"),
            when(isnull("data_column"), active_id).alias("table_rule_id"),
            when(catalog.is_active(), col("data_column")).alias("covered_column"),
        ),
        with_clean_names(with_catalog_names(refresh_metadata)).select(
            *TABLE_NAME, one("refresh")
        ),
        with_clean_names(executions).select(*TABLE_NAME, one("execution")),
    )
    gap = (
        when(count("refresh") == 0, "no_refresh_row")
        .when(count("execution") == 0, "no_execution_row")
        .when(count("active_id") == 0, "no_active_rules")
        .when(count("table_rule_id") == 0, "no_table_rules")
        .when(count("covered_column") == 0, "no_column_rules")
    )
    return table_references.groupBy(TABLE_NAME).agg(
        count_distinct("active_id").alias("active_rules"),
        count_distinct("table_rule_id").alias("table_rules"),
        count_distinct("covered_column").alias("covered_columns"),
        gap.alias("gap"),
    )


def redundant_rules(rules: DataFrame) -> DataFrame:
    """Return valid active rules that duplicate the check of a lower-id rule on the same asset.

    Such rules count the same issue more than once in health results, and may grade it differently
    if their thresholds differ.
    """
    check_key = [
        *COLUMN_KEY,
        "check_kind",
        "check_mode",
        "window",
        "numerator_sql",
        "denominator_sql",
    ]
    is_variance = col("check_kind") == catalog.VARIANCE
    valid_rules = catalog.validate(rules, catalog.is_active()).filter(
        "error_code IS NULL"
    )
    normalized_rules = clear_unused_sql(valid_rules).withColumns(
        {
            "window": when(is_variance, col("process_days")),
            "thresholds": struct("amber_threshold", "red_threshold"),
        }
    )
    original_rules = (
        normalized_rules.groupBy(check_key)
        .agg(
            F.min(struct("rule_id", "thresholds")).alias("original"),
            count("*").alias("n"),
        )
        .filter("n > 1")
    )
    return (
        null_safe_join(normalized_rules, original_rules, check_key)
        .filter("rule_id <> original.rule_id")
        .selectExpr(
            "rule_id",
            *TABLE_NAME,
            "data_column",
            "original.rule_id AS repeats_rule_id",
            "thresholds <> original.thresholds AS thresholds_differ",
        )
    )


def refresh_freshness(
    events: DataFrame, table_health: DataFrame, as_of_date: date, min_gaps: int = 2
) -> DataFrame:
    """Grade the time since each table's last refresh against its historical gaps between refreshes.

    Freshness is Amber above the median gap, Red above the 90th percentile, and ungraded with fewer
    than `min_gaps` gaps. Tables are only checked when refreshed, so `shown_health` may be stale.
    """

    def gap_quantile(quantile: float) -> Column:
        return expr(f"bigint(percentile_disc({quantile}) WITHIN GROUP (ORDER BY gap))")

    table_window = Window.partitionBy(TABLE_NAME).orderBy("day")
    refresh_stats = (
        with_clean_names(with_catalog_names(events))
        .select(*TABLE_NAME, utc_date("refreshed_at").alias("day"))
        .filter(col("day") <= as_of_date)
        .distinct()
        .withColumn("gap", datediff("day", lag("day").over(table_window)))
        .groupBy(TABLE_NAME)
        .agg(
            count("*").alias("refresh_days"),
            F.max("day").alias("last_refresh_date"),
            datediff(lit(as_of_date), F.max("day")).cast("bigint").alias("silent_days"),
            gap_quantile(0.5).alias("usual_gap_days"),
            gap_quantile(0.9).alias("long_gap_days"),
        )
    )
    freshness = grade(
        col("silent_days"), col("usual_gap_days") + 1, col("long_gap_days") + 1
    )
    graded = refresh_stats.withColumn(
        "freshness", when(col("refresh_days") > min_gaps, freshness)
    )
    worst_health = severity_to_grade(
        F.max(severity(col("overall_table_health")))
    ).alias("shown_health")
    latest_health = (
        filter_latest(table_health, TABLE_HEALTH).groupBy(TABLE_NAME).agg(worst_health)
    )
    return graded.join(latest_health, TABLE_NAME, "left")


def check_latency(events: DataFrame, rules: DataFrame, results: DataFrame) -> DataFrame:
    """Return the whole seconds from each refresh to its table's next result on the same UTC day."""
    timelines = _assign_timelines(rules)
    checks = join_results_with_rules(
        timelines.select("rule_id", "timeline").distinct(),
        results.select("rule_id", "execution_start"),
    )
    unique_events = with_catalog_names(events).drop("received_at").distinct()
    refreshes = lookup(
        unique_events.withColumn("second", unix_seconds("refreshed_at")),
        timelines.select(*TABLE_NAME, "timeline").distinct(),
        TABLE_NAME,
        "left",
        salted=True,
    )
    # One row per timeline and second caps each window partition at 86,400 rows, even for hot tables.
    timeline_events = union_by_name(
        checks.withColumn("second", unix_seconds("execution_start")),
        refreshes.select("timeline", "second").dropna(),
    )
    rest_of_day_window = (
        Window.partitionBy("timeline", floor(col("second") / SECONDS_PER_DAY))
        .orderBy(desc("second"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    checks_by_second = (
        timeline_events.groupBy("timeline", "second")
        .agg(
            F.min("execution_start").alias("first_check"),
            F.max("execution_start").alias("last_check"),
            bool_or(isnull("execution_start")).alias("has_refresh"),
        )
        .withColumn("later_check", F.min("first_check").over(rest_of_day_window))
        .filter("has_refresh")
    )
    # A check that follows the refresh within the same second has a latency of 0 whole seconds.
    latency = when(col("last_check") >= col("refreshed_at"), 0).otherwise(
        whole_seconds(micros_between("refreshed_at", "later_check"))
    )
    return (
        lookup(refreshes, checks_by_second, ["timeline", "second"], "left")
        .groupBy(
            "event_id",
            col("data_schema").alias("dataset_id"),
            col("data_table").alias("table_name"),
            utc_date("refreshed_at").alias("refresh_date"),
        )
        .agg(F.min(latency).alias("wait_seconds"))
    )


def _assign_timelines(rules: DataFrame) -> DataFrame:
    """Assign each (rule id, table) pair the `timeline` key used to group its results.

    The key is usually the table name. A rule id duplicated across many tables gets its own key,
    shared by those tables, so that its results do not fan out to each of them.
    """
    rule_tables = catalog.get_rule_mappings(
        rules.dropna(subset=TABLE_NAME), *TABLE_NAME
    )
    high_fanout_rules = (
        rule_tables.groupBy("rule_id")
        .count()
        .filter(col("count") > _MAX_TABLES_PER_RESULT)
    )
    timeline_key = when(isnull("count"), array(*TABLE_NAME)).otherwise(array("rule_id"))
    joined = lookup(rule_tables, high_fanout_rules, ["rule_id"], "left")
    timelines = joined.withColumn("timeline", to_json(timeline_key))
    return materialize(timelines.drop("count"), "timelines")


def sql_cost(results: DataFrame, rules: DataFrame) -> DataFrame:
    """Aggregate execution time for each pair of numerator and denominator queries."""
    sql_cols = ["numerator_sql", "denominator_sql"]
    by_rule = (
        deduplicate_results(results, "execution_duration_seconds")
        .groupBy("rule_id")
        .agg(
            count("*").alias("executions"),
            F.sum("execution_duration_seconds").alias("total_seconds"),
            F.max("execution_duration_seconds").alias("max_seconds"),
        )
    )
    by_sql = (
        by_rule.join(
            catalog.filter_unique_rules(rules).select("rule_id", *sql_cols), "rule_id"
        )
        .groupBy(sql_cols)
        .agg(
            count("*").alias("rule_count"),
            F.sum("executions").alias("executions"),
            F.sum("total_seconds").alias("total_seconds"),
            F.max("max_seconds").alias("max_seconds"),
        )
    )
    by_sql = materialize(by_sql, "sql-cost")
    grand_total_seconds = by_sql.agg(F.sum("total_seconds")).scalar()
    return by_sql.withColumn(
        "time_share", try_divide("total_seconds", grand_total_seconds)
    )


def duration_percentiles(results: DataFrame) -> DataFrame:
    """Return approximate p50, p95 and p99 execution times per day and rule level."""
    percentiles = (50, 95, 99)
    duration = col("execution_duration_seconds")
    quantiles = approx_quantiles(duration, [p / 100 for p in percentiles])
    return results.groupBy("snapshot_date", "rule_level").agg(
        count("*").alias("executions"),
        *(quantiles[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)),
        F.max(duration).alias("max_seconds"),
    )
