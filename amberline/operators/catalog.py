"""Normalize, classify and validate the manually maintained rule catalog.

Apart from `normalize`, every operator that takes `rules` expects a normalized catalog.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, count, first, isnull, when

from amberline.functions.numbers import whole_number
from amberline.functions.text import ascii_lower, strip
from amberline.operators.aggregates import build_query_column
from amberline.sources.schemas import RULES

STANDARD = "Standard"
VARIANCE = "Variance"
P2P = "P2P"
COUNT, PERCENT = "count", "percent"
TABLE_LEVEL = "Table"
ELEMENT_LEVEL = "Data Element"

_UNTRIMMED_COLUMNS = ("process_days", "numerator_sql", "denominator_sql")


def normalize(rules: DataFrame) -> DataFrame:
    """Trim whitespace from all string columns except the SQL queries."""
    columns_to_trim = [
        column for column in RULES.columns if column not in _UNTRIMMED_COLUMNS
    ]
    return rules.withColumns({column: strip(column) for column in columns_to_trim})


def with_expression_queries(rules: DataFrame) -> DataFrame:
    """Fill missing SQL from `numerator_expr` and `denominator_expr`.

    Each is an aggregate expression over the rule's table. An explicit query takes precedence.
    """
    sides = ("numerator", "denominator")
    return rules.withColumns(
        {
            f"{s}_sql": coalesce(f"{s}_sql", build_query_column(col(f"{s}_expr")))
            for s in sides
        }
    )


def is_active() -> Column:
    """Return a predicate that matches active catalog rows."""
    return col("status") == "Active"


def classify(rules: DataFrame) -> DataFrame:
    """Add `rule_level`, `check_kind` and `check_mode`.

    Any behaviour other than exactly Standard or Variance is point-to-point (P2P), and any threshold
    type other than "count" means percent. Variance rules have no mode.
    """
    behavior = col("rule_behavior")
    threshold_type = col("threshold_type")
    level = when(col("data_column").isNull(), TABLE_LEVEL).otherwise(ELEMENT_LEVEL)
    kind = when(behavior.isin(STANDARD, VARIANCE), behavior).otherwise(P2P)
    has_mode = threshold_type.isNotNull() & ~behavior.eqNullSafe(VARIANCE)
    mode = when(ascii_lower(threshold_type) == COUNT, COUNT).otherwise(PERCENT)
    return rules.withColumns(
        {"rule_level": level, "check_kind": kind, "check_mode": when(has_mode, mode)}
    )


def _collapse_by_rule_id(rules: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per rule id. Config columns are only reliable if `definitions` is 1."""
    config_columns = [
        first(column).alias(column) for column in rules.columns if column != "rule_id"
    ]
    return rules.groupBy("rule_id").agg(
        count("*").alias("definitions"), *config_columns, *aggregates
    )


def filter_unique_rules(rules: DataFrame) -> DataFrame:
    """Keep rules with a unique, non-null id, so results join to them unambiguously."""
    by_id = _collapse_by_rule_id(rules.filter("rule_id IS NOT NULL"))
    return by_id.filter("definitions = 1").drop("definitions")


def get_rule_mappings(rules: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct combinations of non-null rule id and `columns`."""
    return rules.filter("rule_id IS NOT NULL").select("rule_id", *columns).distinct()


def validate(rules: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Return one classified row per id, with integer thresholds and its first `error_code`, if any.

    If `predicate` is given, return only ids with at least one matching row. Duplicates are still
    detected across the whole catalog, because results reference rules by id alone.
    """
    if predicate is None:
        by_id = _collapse_by_rule_id(rules)
    else:
        by_id = _collapse_by_rule_id(rules, bool_or(predicate).alias("_wanted"))
        by_id = by_id.filter("_wanted").drop("_wanted")
    raw_amber = col("amber_threshold")
    raw_red = col("red_threshold")
    amber = whole_number(raw_amber)
    red = whole_number(raw_red)
    is_variance = col("check_kind") == VARIANCE
    needs_denominator = (col("check_kind") == P2P) | (col("check_mode") == PERCENT)
    error_code = (
        when(isnull("rule_id"), "NULL_RULE_ID")
        .when(col("definitions") > 1, "DUPLICATE_RULE_ID")
        .when(raw_amber.isNull() | raw_red.isNull(), "NULL_THRESHOLD")
        .when(amber.isNull() | red.isNull(), "BAD_THRESHOLD")
        .when(amber > red, "AMBER_GT_RED")
        .when(is_variance & isnull("process_days"), "NULL_PROCESS_DAYS")
        .when(needs_denominator & isnull("denominator_sql"), "NULL_DENOMINATOR_SQL")
        .when(~is_variance & isnull("threshold_type"), "NULL_THRESHOLD_TYPE")
    )
    return classify(by_id).withColumns(
        {"amber_threshold": amber, "red_threshold": red, "error_code": error_code}
    )


def filter_runnable(rules: DataFrame, kind: str, mode: str | None = None) -> DataFrame:
    """Validate the catalog and return the active, error-free rules of the given kind and mode."""
    valid_rules = validate(rules, is_active()).filter("error_code IS NULL")
    return valid_rules.filter(
        (col("check_kind") == kind) & col("check_mode").eqNullSafe(mode)
    )
