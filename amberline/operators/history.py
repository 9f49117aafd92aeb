"""Query the history tables and maintain their latest-snapshot flags."""

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, struct, when

from amberline.functions.text import yes_no_flag
from amberline.operators import catalog
from amberline.operators.relational import null_safe_join, lookup, with_match_flag
from amberline.sources.schemas import TABLE_NAME
from amberline.sources.scratch import materialize
from amberline.sources.tables import HistoryTable

# Chronological sort key for results. Rows that match on these columns and rule_id are duplicates.
RESULT_ORDER = ["snapshot_date", "execution_start", "execution_id"]


def filter_latest(
    df: DataFrame, history: HistoryTable, day: date | None = None
) -> DataFrame:
    """Return the rows flagged as latest, optionally restricted to the snapshot date `day`."""
    latest = df.filter(f"{history.latest_flag} = 'Y'")
    return latest if day is None else latest.filter(col("snapshot_date") == day)


def expire(df: DataFrame, history: HistoryTable, keys: DataFrame) -> DataFrame:
    """Set the latest flag to 'N' on rows matching the distinct `keys`; leave others unchanged."""
    flag = when(col("in_run"), "N").otherwise(col(history.latest_flag))
    flagged = with_match_flag(df, keys, "in_run", salted=True)
    return flagged.withColumn(history.latest_flag, flag).drop("in_run")


def join_results_with_rules(rules: DataFrame, results: DataFrame) -> DataFrame:
    """Inner join `results` to `rules`, which must have one row per rule id."""
    return lookup(results, rules, ["rule_id"], salted=True)


def deduplicate_results(results: DataFrame, *columns: str) -> DataFrame:
    """Select the result key and `columns`, dropping duplicates left by repeated loads."""
    return results.select("rule_id", *RESULT_ORDER, *columns).distinct()


def daily_results(results: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` from the latest result for each rule and day.

    At most one row per calendar day remains however often a rule ran. This bounds the partition
    size of `rule_day_window`, even when the history is heavily skewed toward one rule.
    """
    last_result = F.max(struct("execution_start", "execution_id", *columns)).alias(
        "last"
    )
    daily = results.groupBy("rule_id", "snapshot_date").agg(last_result)
    return daily.select(
        "rule_id", "snapshot_date", *(f"last.{column}" for column in columns)
    )


def rule_day_window() -> WindowSpec:
    """Return a window over `daily_results`, partitioned by rule and ordered by ascending date."""
    return Window.partitionBy("rule_id").orderBy("snapshot_date")


def repair_flags(
    results: DataFrame, statuses: DataFrame, rules: DataFrame
) -> DataFrame:
    """Add a `new_flag` column that is 'Y' only for results from their table's latest run.

    A rule that failed or was disabled on that day has no latest result. Results that do not match
    exactly one catalog row keep their existing flag.
    """
    sort_key = struct("snapshot_date", "execution_start")
    last_results = results.groupBy("rule_id").agg(F.max(sort_key).alias("newest"))
    last_attempts = statuses.groupBy("rule_id").agg(
        F.max("snapshot_date").alias("attempted")
    )
    rule_tables = catalog.filter_unique_rules(rules).select("rule_id", *TABLE_NAME)
    by_rule = rule_tables.join(last_results, "rule_id", "left").join(
        last_attempts, "rule_id", "left"
    )
    by_rule = materialize(by_rule, "last-runs")
    last_run_date = F.max(greatest("newest.snapshot_date", "attempted")).alias(
        "table_day"
    )
    last_runs = null_safe_join(
        by_rule, by_rule.groupBy(TABLE_NAME).agg(last_run_date), TABLE_NAME
    )
    last_runs = materialize(
        last_runs.select("rule_id", "newest", "table_day"), "last-runs"
    )
    is_latest = (col("snapshot_date") == col("table_day")) & (sort_key == col("newest"))
    new_flag = when(isnull("table_day"), col("is_latest_snapshot_flag")).otherwise(
        yes_no_flag(is_latest)
    )
    joined = lookup(results, last_runs, ["rule_id"], "left", salted=True)
    return joined.select(*results.columns, new_flag.alias("new_flag"))
