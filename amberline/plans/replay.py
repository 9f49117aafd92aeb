"""Backfill rule results for past dates after the monitored data has been corrected."""

from calendar import SUNDAY
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from amberline.functions.text import yes_no_flag
from amberline.operators import baselines, catalog, checks, metrics
from amberline.operators.relational import (
    null_safe_join,
    with_match_flag,
    union_by_name,
)
from amberline.plans.quality_run import read_current_rules
from amberline.session import run_concurrently
from amberline.sources.schemas import RULE_RESULTS, TABLE_NAME
from amberline.sources.scratch import materialize
from amberline.sources.store import Store


def run_dates(first_date: date, last_date: date) -> list[date]:
    """Return the scheduled run dates in an inclusive date range: every day except Sunday."""
    dates = (
        first_date + timedelta(n) for n in range((last_date - first_date).days + 1)
    )
    return [day for day in dates if day.weekday() != SUNDAY]


def replay(
    store: Store, monitored_spark: SparkSession, first_date: date, last_date: date
) -> DataFrame:
    """Re-evaluate all active rules for each run date, overwrite the range's results and return them.

    Each day's results feed the next day's variance baselines. Results after the range are left
    unchanged and excluded from the baselines. Among results up to `last_date`, only those of the
    final run date are flagged as latest, and only for tables with no later results. Execution
    statuses and health are not updated. Raises ValueError if the range has no run dates or
    overlaps archived results.
    """
    dates = run_dates(first_date, last_date)
    if not dates:
        raise ValueError(f"There is no run date from {first_date} to {last_date}")
    draft = store.begin()
    snapshot_date = col("snapshot_date")
    latest_flag = RULE_RESULTS.latest_flag
    in_period = snapshot_date.between(first_date, last_date)
    if not draft.read(RULE_RESULTS.archive).filter(in_period).isEmpty():
        raise ValueError(f"Results from {first_date} to {last_date} have been archived")
    all_rules = read_current_rules(store)
    stored_results = draft.read(RULE_RESULTS)
    valid_rules = catalog.validate(all_rules, catalog.is_active()).filter(
        "error_code IS NULL"
    )
    rules = materialize(checks.clear_unused_sql(valid_rules), "replay-rules")
    retained_results = stored_results.filter(~in_period.eqNullSafe(True))
    retained_results = retained_results.withColumn(
        latest_flag, when(snapshot_date > last_date, col(latest_flag)).otherwise("N")
    )
    # No replayed baseline looks back further than the first day's, so the history is scanned
    # only once, regardless of the number of run dates.
    prior_results = draft.with_archive(RULE_RESULTS).filter(snapshot_date < first_date)
    measurement = metrics.Measurement(rules, monitored_spark, *dates)
    baseline_history, *_ = run_concurrently(
        store.spark,
        [
            lambda: materialize(
                baselines.get_recent_results(rules, prior_results), "replay-history"
            ),
            lambda: draft.replace(RULE_RESULTS, retained_results, by="snapshot_date"),
            measurement.run_untimed,
        ],
    )
    rule_metrics = measurement.finish()
    daily_results = []
    for run_date in dates:
        rules_with_baselines = baselines.with_baselines(
            rules, union_by_name(baseline_history, *daily_results)
        )
        outcomes = checks.grade_rules(
            rules_with_baselines, rule_metrics.filter(col("run_date") == run_date)
        )
        results = checks.to_result_records(
            checks.to_history_records(outcomes, run_date, draft.version)
        )
        daily_results.append(materialize(results, "replay-day"))
    superseded_rule_ids = _affected_rule_ids(
        all_rules, stored_results.filter(snapshot_date > last_date)
    )
    new_results = with_match_flag(
        union_by_name(*daily_results), superseded_rule_ids, "is_overtaken"
    )
    is_latest = (snapshot_date == dates[-1]) & ~col("is_overtaken")
    new_results = draft.append(
        RULE_RESULTS, new_results.withColumn(latest_flag, yes_no_flag(is_latest))
    )
    draft.publish()
    return new_results


def _affected_rule_ids(rules: DataFrame, results: DataFrame) -> DataFrame:
    """Return the IDs of all rules on tables that have at least one result in `results`."""
    rule_tables = catalog.get_rule_mappings(rules, *TABLE_NAME)
    tables = (
        rule_tables.join(catalog.get_rule_mappings(results), "rule_id")
        .select(TABLE_NAME)
        .distinct()
    )
    return catalog.get_rule_mappings(
        null_safe_join(rule_tables, tables, TABLE_NAME, "left_semi")
    )
