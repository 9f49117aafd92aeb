"""What-if analyses and models for rule catalog tuning and forecasting."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from amberline.models import (
    anomalies,
    behaviour,
    forecast,
    red_risk,
    robust_baseline,
    rule_suggestions,
    seasonal,
)
from amberline.operators import catalog, tuning
from amberline.plans.quality_run import read_current_rules
from amberline.queries.defaults import RUN_DATE, TRAINING_CUTOFF, resolve_run_date
from amberline.sources.monitored import (
    ACCOUNTS,
    BANK_TABLES,
    POSTINGS,
    monitored_session,
)
from amberline.sources.schemas import RULE_RESULTS
from amberline.sources.store import Store

BACKTEST_WINDOWS = (3, 7, 14, 30)


def _variance_rules_and_results(store: Store) -> tuple[DataFrame, DataFrame]:
    return catalog.filter_runnable(
        read_current_rules(store), catalog.VARIANCE
    ), store.read(RULE_RESULTS)


def regrade_history(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Show which historical results would be graded differently under the current thresholds."""
    store = Store(spark, data_dir, state_dir)
    return tuning.regrade(store.read(RULE_RESULTS), read_current_rules(store))


def variance_window_backtest(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Count the alerts that each Variance rule would have raised with different window sizes."""
    rules, results = _variance_rules_and_results(Store(spark, data_dir, state_dir))
    return tuning.backtest_windows(rules, results, BACKTEST_WINDOWS)


def suggest_thresholds(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Suggest amber and red thresholds from the upper quantiles of each rule's own results."""
    return tuning.suggest_thresholds(
        Store(spark, data_dir, state_dir).read(RULE_RESULTS)
    )


def robust_variance_baseline(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Compute each Variance rule's baseline, iteratively removing outliers until none remain."""
    rules, results = _variance_rules_and_results(Store(spark, data_dir, state_dir))
    return robust_baseline.robust_baselines(rules, results)


def seasonal_baseline_model(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Fit weekly seasonality to Variance results before `cutoff` and predict subsequent results."""
    rules, results = _variance_rules_and_results(Store(spark, data_dir, state_dir))
    return seasonal.backtest(rules, results, cutoff)


def red_risk_model(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on results before `cutoff` and predict the probability of Red for subsequent results."""
    return red_risk.backtest(
        Store(spark, data_dir, state_dir).read(RULE_RESULTS), cutoff
    )


def threshold_breach_forecast(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    run_date: date | None = None,
    days_ahead: int = 14,
) -> DataFrame:
    """Fit a trend to each rule's results and forecast its grade to detect gradual degradation."""
    run_date = resolve_run_date(run_date, state_dir)
    results = Store(spark, data_dir, state_dir).read(RULE_RESULTS)
    return forecast.forecast_grades(results, run_date + timedelta(days_ahead))


def rule_behaviour_clusters(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Cluster rules by grade history to separate stable, flapping and persistently alerting rules."""
    results = Store(spark, data_dir, state_dir).read(RULE_RESULTS)
    return behaviour.assign_clusters(behaviour.behaviour_shares(results))


def posting_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's anomaly score relative to its account and channel, with the reason."""
    postings = POSTINGS.read(spark, data_dir)
    return anomalies.score(
        postings, anomalies.fit(postings, ACCOUNTS.read(spark, data_dir))
    )


def suggest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest catalog rules, with SQL and thresholds, to fill gaps in active rule coverage."""
    return rule_suggestions.suggest_rules(
        read_current_rules(Store(spark, data_dir)),
        monitored_session(spark, data_dir),
        list(BANK_TABLES),
        RUN_DATE,
    )
