"""Roll up rule grades to column ("data element") and table health.

Each level takes its worst grade. Rules that failed to execute have no result and don't affect it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    when,
    zeroifnull,
)

from amberline.functions.grades import (
    count_grades,
    severity_to_grade,
    worst_grade,
    lenient_severity,
    severity,
)
from amberline.operators import catalog
from amberline.operators.catalog import ELEMENT_LEVEL, TABLE_LEVEL
from amberline.operators.history import daily_results, filter_latest
from amberline.operators.relational import null_safe_join, one, union_by_name
from amberline.sources.schemas import (
    COLUMN_KEY,
    ELEMENT_HEALTH,
    RULE_RESULTS,
    TABLE_HEALTH,
    TABLE_KEY,
    TABLE_NAME,
)

_COUNT_COLUMNS = ["green_rules", "amber_rules", "red_rules", "total_rules"]


def _count_results(results: DataFrame, *keys: str) -> DataFrame:
    counts = [*count_grades("result_rag", "{}_rules"), count("*").alias("total_rules")]
    return results.groupBy("snapshot_date", *keys).agg(*counts)


def _count_latest_results(
    results: DataFrame, rules: DataFrame, level: str, keys: list[str]
) -> DataFrame:
    """Count the grades of the latest results at `level`, grouped by date and catalog `keys`."""
    level_results = filter_latest(results, RULE_RESULTS).filter(
        col("rule_level") == level
    )
    # Pre-aggregate by rule to avoid join fan-out when an id is duplicated on both sides.
    rule_counts = _count_results(level_results, "rule_id").join(
        catalog.get_rule_mappings(rules, *keys), "rule_id"
    )
    return rule_counts.groupBy("snapshot_date", *keys).agg(
        *(F.sum(c).alias(c) for c in _COUNT_COLUMNS)
    )


def _to_element_health(counts: DataFrame, latest_flag: str) -> DataFrame:
    graded = counts.withColumns(
        {
            "pde_id": col("asset_id"),
            "is_latest_snapshot": lit(latest_flag),
            "data_element_rag": worst_grade("{}_rules"),
        }
    )
    return graded.select(ELEMENT_HEALTH.columns)


def element_health(results: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute the health of each column covered by `rules` from the latest column-level results."""
    counts = _count_latest_results(
        results, rules, ELEMENT_LEVEL, ["asset_id", *COLUMN_KEY]
    )
    return _to_element_health(counts, "Y")


def worst_element_health(elements: DataFrame) -> DataFrame:
    """Return each table's worst grade and most recent date from its latest column health rows."""
    worst_rag = severity_to_grade(F.max(lenient_severity("data_element_rag")))
    return (
        filter_latest(elements, ELEMENT_HEALTH)
        .groupBy(TABLE_KEY)
        .agg(
            F.max("snapshot_date").alias("element_date"),
            worst_rag.alias("data_element_table_health"),
        )
    )


def load_health(results: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute counts and the worst grade per table and date from the latest table-level results."""
    return (
        _count_latest_results(results, rules, TABLE_LEVEL, TABLE_KEY)
        .withColumn("table_load_health", worst_grade("{}_rules"))
        .withColumnsRenamed({column: f"tl_{column}" for column in _COUNT_COLUMNS})
    )


def get_table_ids(rules: DataFrame) -> DataFrame:
    """Return each table's external id: the minimum asset id among its table-level rules."""
    table_rules = rules.filter("data_column IS NULL")
    return table_rules.groupBy(TABLE_KEY).agg(F.min("asset_id").alias("table_id"))


def table_health(
    by_columns: DataFrame,
    results: DataFrame,
    rules: DataFrame,
    *,
    include_load_only: bool = True,
) -> DataFrame:
    """Compute overall table health as the worse of `worst_element_health` and `load_health`.

    Tables with only table-level rules are excluded when `include_load_only` is False.
    """
    join_type = "full" if include_load_only else "left"
    joined = null_safe_join(
        by_columns, load_health(results, rules), TABLE_KEY, join_type
    )
    max_severity = greatest(
        severity(col("data_element_table_health")), severity(col("table_load_health"))
    )
    graded = null_safe_join(
        joined, get_table_ids(rules), TABLE_KEY, "left"
    ).withColumns(
        {
            "snapshot_date": coalesce("element_date", "snapshot_date"),
            "is_latest_snapshot": lit("Y"),
            "overall_table_health": severity_to_grade(max_severity),
        }
    )
    return graded.select(TABLE_HEALTH.columns)


def _results_without_health(
    results: DataFrame, rules: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return each rule's last result per day for the (table, date) pairs missing from `stored`."""
    assets = catalog.filter_unique_rules(rules).select(
        "rule_id", "asset_id", *COLUMN_KEY
    )
    asset_results = daily_results(results, "rule_level", "result_rag").join(
        assets, "rule_id"
    )
    join_keys = [*TABLE_NAME, "snapshot_date"]
    return null_safe_join(
        asset_results, stored.select(join_keys).distinct(), join_keys, "left_anti"
    )


def missing_element_health(
    results: DataFrame, rules: DataFrame, stored: DataFrame
) -> DataFrame:
    """Compute column health to backfill dates where a table has results but no `stored` health.

    The rows are historical, so they are not flagged as latest.
    """
    backfill_results = _results_without_health(results, rules, stored)
    element_results = backfill_results.filter(col("rule_level") == ELEMENT_LEVEL)
    return _to_element_health(
        _count_results(element_results, "asset_id", *COLUMN_KEY), "N"
    )


def missing_table_health(
    results: DataFrame, rules: DataFrame, stored: DataFrame
) -> DataFrame:
    """Compute table health directly from results to backfill dates missing from `stored`.

    The rows are historical, so they are not flagged as latest.
    """
    level = col("rule_level")
    rag = col("result_rag")
    is_table_level = level == TABLE_LEVEL
    rag_severity = zeroifnull(severity(rag))
    daily_health = (
        _results_without_health(results, rules, stored)
        .filter(level.isin(ELEMENT_LEVEL, TABLE_LEVEL))
        .withColumn("load_rag", when(is_table_level, rag))
        .groupBy(*TABLE_KEY, "snapshot_date")
        .agg(
            severity_to_grade(F.max(when(~is_table_level, rag_severity))).alias(
                "data_element_table_health"
            ),
            severity_to_grade(F.max(when(is_table_level, rag_severity))).alias(
                "table_load_health"
            ),
            severity_to_grade(F.max(rag_severity)).alias("overall_table_health"),
            *count_grades("load_rag", "{}_rules"),
            count_if(is_table_level).alias("total_rules"),
        )
    )
    load_counts = {
        f"tl_{c}": when(col("total_rules") > 0, col(c)) for c in _COUNT_COLUMNS
    }
    return (
        null_safe_join(daily_health, get_table_ids(rules), TABLE_KEY, "left")
        .withColumns({**load_counts, "is_latest_snapshot": lit("N")})
        .select(TABLE_HEALTH.columns)
    )


def health_from_outcomes(outcomes: DataFrame, attempted_rules: DataFrame) -> DataFrame:
    """Compute grade counts, failure count and overall health per table in `attempted_rules`."""
    attempts_and_results = union_by_name(
        attempted_rules.select("rule_id", *TABLE_NAME)
        .distinct()
        .select(*TABLE_NAME, one("attempt")),
        outcomes.filter("error_code IS NULL").select(*TABLE_NAME, "result_rag"),
    )
    counts = attempts_and_results.groupBy(TABLE_NAME).agg(
        *reversed(count_grades("result_rag", "{}_rules")),
        (count("attempt") - count("result_rag")).alias("failed_rules"),
    )
    return counts.withColumn(
        "overall_table_health", worst_grade("{}_rules", needs_green=True)
    )
