"""Rule catalog queries and on-demand rule evaluation that does not persist results."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from amberline.operators import baselines, catalog, checks, health, metrics, worklist
from amberline.operators.catalog import COUNT, P2P, PERCENT, STANDARD, VARIANCE
from amberline.plans import maintenance, order_book, quality_run
from amberline.plans.carried_results import read_baseline_history, recent_results
from amberline.plans.quality_run import read_current_rules
from amberline.queries.defaults import RUN_DATE, resolve_run_date
from amberline.sources.monitored import monitored_session
from amberline.sources.schemas import RULE_RESULTS, TABLE_NAME
from amberline.sources.store import Store


def normalize_rules(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Strip extra whitespace from the manually maintained catalog, then store and return it."""
    return maintenance.store_normalized_rules(Store(spark, data_dir, state_dir))


def validate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first configuration error, if any, for each rule ID without running its SQL."""
    rules = read_current_rules(Store(spark, data_dir))
    return catalog.validate(rules).select("rule_id", "definitions", "error_code")


def due_rules(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    run_date: date | None = None,
) -> DataFrame:
    """List the active rules on pending tables, which the next run will evaluate."""
    run_date = resolve_run_date(run_date, state_dir)
    store = Store(spark, data_dir, state_dir)
    active_rules = read_current_rules(store).filter(catalog.is_active())
    pending_rules = worklist.filter_by_tables(
        active_rules, quality_run.pending_tables(store.snapshot(), run_date)
    )
    return catalog.classify(pending_rules).select(
        "rule_id", *TABLE_NAME, "data_column", "rule_level", "check_kind", "check_mode"
    )


def rule_metrics(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the numerator and denominator SQL of every active rule and return the raw metrics."""
    rules = catalog.filter_unique_rules(
        read_current_rules(Store(spark, data_dir))
    ).filter(catalog.is_active())
    return metrics.raw_metrics(rules, monitored_session(spark, data_dir), run_date)


def _run_checks(
    store: Store, run_date: date, kind: str, mode: str | None = None
) -> DataFrame:
    rules = catalog.filter_runnable(read_current_rules(store), kind, mode)
    monitored_spark = monitored_session(store.spark, store.input_dir)
    load_history = (
        partial(recent_results, store.snapshot(), rules) if kind == VARIANCE else None
    )
    outcomes = checks.evaluate(rules, monitored_spark, run_date, load_history)
    return outcomes.select("rule_id", *checks.CHECK_COLUMNS, "error_code")


def standard_count_check(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Grade each Standard count rule by the value that its SQL returns."""
    return _run_checks(Store(spark, data_dir), run_date, STANDARD, COUNT)


def standard_percent_check(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Grade each Standard percent rule by its numerator as a percentage of its denominator."""
    return _run_checks(Store(spark, data_dir), run_date, STANDARD, PERCENT)


def p2p_count_check(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Grade each point-to-point count rule by the difference between source and target."""
    return _run_checks(Store(spark, data_dir), run_date, P2P, COUNT)


def p2p_percent_check(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Grade each point-to-point percent rule by its denominator as a percentage of its numerator."""
    return _run_checks(Store(spark, data_dir), run_date, P2P, PERCENT)


def variance_check(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    run_date: date | None = None,
) -> DataFrame:
    """Grade each Variance rule by its metric's deviation from the mean of its recent results."""
    run_date = resolve_run_date(run_date, state_dir)
    return _run_checks(Store(spark, data_dir, state_dir), run_date, VARIANCE)


def variance_baseline(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Report the baseline for each Variance rule's next run, or its warm-up status."""
    store = Store(spark, data_dir, state_dir)
    rules = catalog.filter_runnable(read_current_rules(store), VARIANCE)
    return baselines.baseline_report(rules, store.snapshot().with_archive(RULE_RESULTS))


def recent_history(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """List the results averaged into each Variance rule's next baseline once warm-up is complete."""
    store = Store(spark, data_dir, state_dir)
    rules = catalog.filter_runnable(read_current_rules(store), VARIANCE)
    return baselines.get_baseline_inputs(
        rules, read_baseline_history(store.snapshot(), rules)
    )


def preview_table_health(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    run_date: date | None = None,
) -> DataFrame:
    """Preview current table health by evaluating all active rules without persisting results."""
    run_date = resolve_run_date(run_date, state_dir)
    store = Store(spark, data_dir, state_dir)
    rules = read_current_rules(store)
    active_rules = catalog.validate(rules, catalog.is_active())
    load_history = partial(recent_results, store.snapshot(), active_rules)
    outcomes = checks.evaluate(
        active_rules, monitored_session(spark, data_dir), run_date, load_history
    )
    return health.health_from_outcomes(outcomes, rules.filter(catalog.is_active()))


def order_book_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade a suite of count, percent and cross-table rules on the order tables."""
    return order_book.check_order_book(spark, data_dir, RUN_DATE)
