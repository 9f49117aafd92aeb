"""Reports on current and historical data quality health."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    desc,
    explode,
    greatest,
    grouping,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    lower,
    max_by,
    row_number,
    sequence,
    struct,
    trunc,
    when,
)

from amberline.functions.grades import (
    GRADES,
    RED,
    count_grades,
    severity_to_grade,
    worst_grade,
    lenient_severity,
    severity,
)
from amberline.operators import catalog
from amberline.operators.history import (
    RESULT_ORDER,
    rule_day_window,
    daily_results,
    filter_latest,
)
from amberline.operators.relational import null_safe_join
from amberline.sources.schemas import (
    COLUMN_KEY,
    ELEMENT_HEALTH,
    EXECUTION_STATUS,
    RULE_RESULTS,
    TABLE_KEY,
    TABLE_NAME,
)


def hierarchy_rollup(elements: DataFrame) -> DataFrame:
    """Roll up the latest column grade counts by schema, by source system and overall."""
    depth = grouping("data_source") + grouping("data_schema")
    level = when(depth == 0, "schema").when(depth == 1, "source").otherwise("all")
    return (
        filter_latest(elements, ELEMENT_HEALTH)
        .withColumn("rag", severity_to_grade(lenient_severity("data_element_rag")))
        .rollup("data_source", "data_schema")
        .agg(level.alias("rollup_level"), *count_grades("rag", "{}_elements"))
        .select(
            "rollup_level",
            "data_source",
            "data_schema",
            "red_elements",
            "amber_elements",
            "green_elements",
            worst_grade("{}_elements").alias("health"),
        )
    )


def dimension_scorecard(results: DataFrame, rules: DataFrame) -> DataFrame:
    """Count daily rule results by grade for each week, source system and quality dimension."""
    rule_dimensions = catalog.filter_unique_rules(rules).select(
        "rule_id", "data_source", lower("dq_dimension").alias("dq_dimension")
    )
    week_start = trunc("snapshot_date", "week").alias("week_start")
    return (
        daily_results(results, "result_rag")
        .join(rule_dimensions, "rule_id")
        .groupBy(week_start, "data_source", "dq_dimension")
        .agg(count("*").alias("results"), *count_grades("result_rag", "{}_results"))
        .withColumn("green_share", col("green_results") / col("results"))
    )


def _latest_result_per_rule(results: DataFrame) -> DataFrame:
    """Return each rule's most recent result among those flagged latest, as a `result` struct."""
    result_struct = struct("snapshot_date", "rule_result", "result_rag")
    latest_result = max_by(result_struct, struct(*RESULT_ORDER)).alias("result")
    return filter_latest(results, RULE_RESULTS).groupBy("rule_id").agg(latest_result)


def latest_outcomes(
    rules: DataFrame, results: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Return each active rule id with its target asset, latest result and latest failure, if any.

    `config_error` explains why a rule can't run. An id that is duplicated in the catalog (including
    null) still yields a single row, with null asset columns and description.
    """
    failures = (
        filter_latest(statuses, EXECUTION_STATUS)
        .filter("is_successful = 'N'")
        .groupBy("rule_id")
        .agg(F.max(struct("snapshot_date", "error_message")).alias("failure"))
    )
    active_rules = catalog.validate(rules, catalog.is_active())
    graded = active_rules.join(_latest_result_per_rule(results), "rule_id", "left")
    return null_safe_join(graded, failures, ["rule_id"], "left").selectExpr(
        "rule_id",
        *(
            f"if(definitions = 1, {c}, NULL) AS {c}"
            for c in (*COLUMN_KEY, "rule_description")
        ),
        "result.snapshot_date AS graded_on",
        "result.rule_result",
        "result.result_rag",
        "failure.snapshot_date AS failed_on",
        "failure.error_message",
        "error_code AS config_error",
    )


def critical_elements(results: DataFrame, rules: DataFrame) -> DataFrame:
    """Summarize the current grades of each critical data element across all of its tables."""
    critical_rules = catalog.filter_unique_rules(rules).filter(
        catalog.is_active() & (col("cde_flag") == "Y") & isnotnull("cde_id")
    )
    return (
        critical_rules.join(_latest_result_per_rule(results), "rule_id", "left")
        .withColumn("rag", col("result.result_rag"))
        .groupBy("cde_id")
        .agg(
            count_distinct(struct(*TABLE_NAME)).alias("table_count"),
            count("*").alias("rule_count"),
            *reversed(count_grades("rag", "{}_rules")),
            count_if(severity(col("rag")).isNull()).alias("ungraded_rules"),
        )
        .withColumn("health", worst_grade("{}_rules", needs_green=True))
    )


def _daily_severity(table_health: DataFrame) -> DataFrame:
    """Return the `severity` of each table's worst overall grade for each date it was graded."""
    overall_health = col("overall_table_health")
    return (
        table_health.filter(overall_health.isin(*GRADES))
        .groupBy(*TABLE_NAME, "snapshot_date")
        .agg(F.max(severity(overall_health)).alias("severity"))
    )


def health_as_of(
    table_health: DataFrame, first_date: date, last_date: date
) -> DataFrame:
    """Return each table's latest grade and the age of that grade as of each day in a date range.

    Each snapshot is forward-filled until the next one, which avoids joining a calendar table.
    """
    table_window = Window.partitionBy(TABLE_NAME).orderBy("snapshot_date")
    next_date = lead("snapshot_date").over(table_window)
    date_ranges = _daily_severity(table_health).withColumns(
        {
            "first_day": greatest("snapshot_date", lit(first_date)),
            "last_day": least(date_sub(next_date, 1), lit(last_date)),
        }
    )
    return (
        date_ranges.filter("first_day <= last_day")
        .withColumn("as_of_date", explode(sequence("first_day", "last_day")))
        .select(
            *TABLE_NAME,
            "as_of_date",
            "snapshot_date",
            severity_to_grade(col("severity")).alias("overall_table_health"),
            datediff("as_of_date", "snapshot_date").cast("bigint").alias("age_days"),
        )
    )


def grade_changes(table_health: DataFrame) -> DataFrame:
    """Return the dates on which a table's overall grade differs from its previous one."""
    table_window = Window.partitionBy(TABLE_NAME).orderBy("snapshot_date")
    previous = col("previous_severity")
    current = col("severity")
    return (
        _daily_severity(table_health)
        .withColumns(
            {
                "previous_date": lag("snapshot_date").over(table_window),
                "previous_severity": lag("severity").over(table_window),
            }
        )
        .filter(current != previous)
        .select(
            *TABLE_NAME,
            "snapshot_date",
            "previous_date",
            severity_to_grade(previous).alias("previous_health"),
            severity_to_grade(current).alias("health"),
            when(current > previous, "worse").otherwise("better").alias("direction"),
        )
    )


def red_incidents(results: DataFrame) -> DataFrame:
    """Group each rule's consecutive Red daily results into incidents, with any recovery date."""
    is_red = col("result_rag") == RED
    daily = daily_results(results, "result_rag", "rule_result").withColumns(
        {
            # Gaps and islands: the running count of non-Red days is constant within an incident.
            "incident": count_if(~is_red).over(rule_day_window()),
            "next_date": lead("snapshot_date").over(rule_day_window()),
        }
    )
    return (
        daily.filter(is_red)
        .groupBy("rule_id", "incident")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            count("*").alias("red_results"),
            F.max("rule_result").alias("peak_result"),
            max_by("next_date", "snapshot_date").alias("recovered_on"),
        )
        .drop("incident")
        .withColumn(
            "days_to_recover", datediff("recovered_on", "first_date").cast("bigint")
        )
    )


def worst_tables(table_health: DataFrame, places: int) -> DataFrame:
    """Return the top `places` tables per source, by most Red days and then fewest checked days."""
    was_red = bool_or(col("overall_table_health") == RED).alias("was_red")
    rank_window = Window.partitionBy("data_source").orderBy(
        desc("red_days"), "checked_days", *TABLE_NAME
    )
    return (
        table_health.groupBy(*TABLE_KEY, "snapshot_date")
        .agg(was_red)
        .groupBy(TABLE_KEY)
        .agg(
            count_if("was_red").alias("red_days"),
            count("*").alias("checked_days"),
            F.max(when(col("was_red"), col("snapshot_date"))).alias("last_red_date"),
        )
        .filter("red_days > 0")
        # A constant bound on the rank lets Spark apply the per-source limit before the shuffle.
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .withColumn("place", col("place").cast("bigint"))
        .select(
            "data_source",
            "place",
            *TABLE_NAME,
            "red_days",
            "checked_days",
            "last_red_date",
        )
    )
