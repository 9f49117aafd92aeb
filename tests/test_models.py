from collections import defaultdict
from datetime import timedelta
from decimal import Decimal
from random import Random
from statistics import fmean, median, pstdev

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, when

from amberline.models import anomalies, behaviour, red_risk, robust_baseline, seasonal
from amberline.operators import catalog
from amberline.queries import learning
from amberline.queries.defaults import TRAINING_CUTOFF
from amberline.queries.plain_sql import plain_sql
from amberline.sources.monitored import ACCOUNTS, POSTINGS
from amberline.sources.schemas import RULE_RESULTS, RULES
from tests.support.records import (
    days_ago,
    posting,
    result,
    make_result_series,
    variance_rule,
)
from tests.support.rows import assert_same_rows, collect_by_key, make_dataframe

DAILY_RESULTS_SQL = f"({plain_sql('daily_results')})"
VARIANCE_RULES_SQL = f"({plain_sql('variance_rules')})"
RULE_WINDOW_SPEC = "PARTITION BY rule_id ORDER BY snapshot_date"


def reference_clipped_stats(values):
    """Apply sigma clipping; return (count, inlier count, rounds that removed outliers, mean)."""
    inliers, rounds = values, 0
    while True:
        mean, max_deviation = fmean(inliers), 2 * pstdev(inliers) + 0.001
        next_inliers = [
            value for value in inliers if abs(value - mean) <= max_deviation
        ]
        if len(next_inliers) == len(inliers):
            return len(values), len(inliers), rounds, pytest.approx(mean)
        inliers, rounds = next_inliers, rounds + 1


def collect_robust_stats(df):
    return collect_by_key(df, "rule_id", "results", "kept", "rounds", "baseline")


def test_robust_baselines(spark, data_dir, duck):
    histories = duck.db.sql(
        "SELECT rule_id, list(numerator_result) FROM (SELECT DISTINCT * FROM rule_results)"
        f" SEMI JOIN {VARIANCE_RULES_SQL} USING (rule_id) GROUP BY rule_id"
    )
    expected = {
        rule_id: reference_clipped_stats(values)
        for rule_id, values in histories.fetchall()
    }
    assert (
        collect_robust_stats(learning.robust_variance_baseline(spark, data_dir))
        == expected
    )


@pytest.mark.parametrize("end_size", [5, 256], ids=["several passes", "one pass"])
def test_sigma_clipping_converges_for_varied_distributions(spark, end_size):
    rng = Random(5)
    histories = {
        "single": [7.0],
        "equal": [1e17] * 9,
        "one spike": [10.0] * 9 + [500.0],
        "ever larger": [3.0**n for n in range(14)],
        "tied ends": [1.0] * 7 + [50.0] * 70 + [99.0] * 6 + [1e6],
        "heavy tails": [rng.gauss(0, 1) ** 3 for _ in range(60)],
    }
    rules = make_dataframe(spark, RULES, map(variance_rule, [*histories, "no results"]))
    results = make_dataframe(
        spark,
        RULE_RESULTS,
        [row for h in histories.items() for row in make_result_series(*h) * 2],
    )
    baselines = robust_baseline.robust_baselines(rules, results, end_size=end_size)
    assert collect_robust_stats(baselines) == {
        name: reference_clipped_stats(values) for name, values in histories.items()
    }


def split_at_cutoff(examples):
    rows = examples.to_pylist()
    train_rows = [row for row in rows if row["snapshot_date"] < TRAINING_CUTOFF]
    return train_rows, [row for row in rows if row["snapshot_date"] >= TRAINING_CUTOFF]


def test_red_risk_outperforms_previous_grade_baseline_on_holdout(spark, data_dir, duck):
    train_rows, holdout_rows = split_at_cutoff(
        duck.query(
            "SELECT rule_id, snapshot_date, result_rag = 'Red' AS is_red,"
            f" lag(result_rag) OVER ({RULE_WINDOW_SPEC}) AS previous FROM {DAILY_RESULTS_SQL} QUALIFY previous NOT NULL"
        )
    )
    predictions = learning.red_risk_model(spark, data_dir).collect()
    assert sorted(row[:3] for row in predictions) == sorted(
        tuple(row.values())[:3] for row in holdout_rows
    )
    assert all(0 <= row.red_probability <= 1 for row in predictions)
    if len(holdout_rows) >= 1_000:
        labels_by_previous_grade = defaultdict(list)
        for row in train_rows:
            labels_by_previous_grade[row["previous"]].append(row["is_red"])
        red_rates = {
            previous: fmean(labels)
            for previous, labels in labels_by_previous_grade.items()
        }
        baseline_brier = fmean(
            (red_rates.get(row["previous"], 0.5) - row["is_red"]) ** 2
            for row in holdout_rows
        )
        assert (
            fmean((row.red_probability - row.is_red) ** 2 for row in predictions)
            < baseline_brier
        )


def test_red_risk_defaults_to_one_half_without_training_data(spark):
    predictions = red_risk.backtest(
        make_dataframe(spark, RULE_RESULTS, make_result_series("r", [1, 2])),
        TRAINING_CUTOFF,
    )
    assert collect_by_key(predictions, "rule_id", "red_probability") == {"r": 0.5}


def test_seasonal_baseline_outperforms_scaled_weekly_mean_on_holdout(
    spark, data_dir, duck
):
    train_rows, holdout_rows = split_at_cutoff(
        duck.query(
            "SELECT rule_id, snapshot_date, numerator_result AS actual,"
            " avg(actual) OVER week AS mean, concat(isodow(snapshot_date), numerator_sql) AS kind"
            f" FROM {DAILY_RESULTS_SQL} JOIN {VARIANCE_RULES_SQL} USING (rule_id)"
            f" WINDOW week AS ({RULE_WINDOW_SPEC} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)"
            " QUALIFY count(*) OVER week = 7"
        )
    )
    predictions = learning.seasonal_baseline_model(spark, data_dir).collect()
    assert sorted(row[:3] for row in predictions) == sorted(
        tuple(r.values())[:3] for r in holdout_rows
    )
    assert all(np.isfinite(row.predicted) for row in predictions)
    if len(holdout_rows) >= 100:
        ratios = defaultdict(list)
        for row in train_rows:
            ratios[row["kind"]] += [row["actual"] / row["mean"]] if row["mean"] else []

        def relative_error(estimate, actual):
            return abs(estimate - actual) / (abs(actual) + 1)

        weekly_mean_error = fmean(
            relative_error(
                row["mean"] * median(ratios[row["kind"]] or [1]), row["actual"]
            )
            for row in holdout_rows
        )
        assert (
            fmean(relative_error(row.predicted, row.actual) for row in predictions)
            < weekly_mean_error
        )


def test_seasonal_baseline_predicts_low_and_zero_volume_days(spark):
    weekly_pattern = [100, 100, 100, 100, 100, 40, 0]
    history = [
        result("r", days_ago(n), weekly_pattern[days_ago(n).weekday()])
        for n in range(60)
    ]
    rules = make_dataframe(spark, RULES, [variance_rule("r")])
    results = make_dataframe(spark, RULE_RESULTS, history)
    predictions = seasonal.backtest(rules, results, TRAINING_CUTOFF).collect()
    assert len(predictions) == 15
    assert [row.predicted for row in predictions] == pytest.approx(
        [row.actual for row in predictions]
    )


def test_predictions_have_no_leakage_from_same_day_or_future_results(spark, folder_of):
    input_dir = folder_of("sf0.01")
    day = TRAINING_CUTOFF + timedelta(2)
    rules = catalog.filter_runnable(
        catalog.normalize(RULES.read(spark, input_dir)), catalog.VARIANCE
    )
    results = RULE_RESULTS.read(spark, input_dir)
    overrides = {
        "result_rag": "Red",
        "rule_result": 1e6,
        "numerator_result": 1e6,
        "red_threshold": 1,
    }
    is_past = col("snapshot_date") < day
    perturbed_df = results.withColumns(
        {
            name: when(is_past, col(name)).otherwise(value)
            for name, value in overrides.items()
        }
    )
    for predict in (
        lambda history: red_risk.backtest(history, TRAINING_CUTOFF).drop("is_red"),
        lambda history: seasonal.backtest(rules, history, TRAINING_CUTOFF).drop(
            "actual"
        ),
    ):
        date_filter = col("snapshot_date") <= day
        assert_same_rows(
            predict(perturbed_df).where(date_filter),
            predict(results).where(date_filter),
        )


def test_behaviour_cluster_inertia_is_no_worse_than_mean_split(spark, data_dir, duck):
    clustered_df = learning.rule_behaviour_clusters(spark, data_dir)
    expected_shares = duck.query(
        "SELECT rule_id, avg((result_rag = 'Amber')::INT) AS amber_share,"
        " avg((result_rag = 'Red')::INT) AS red_share,"
        " count_if(changed) / (count(*) - 1) AS change_share"
        f" FROM (SELECT *, result_rag <> lag(result_rag) OVER ({RULE_WINDOW_SPEC}) AS changed FROM {DAILY_RESULTS_SQL})"
        " GROUP BY rule_id HAVING count(*) >= 5"
    )
    assert_same_rows(clustered_df.drop("cluster_id"), expected_shares)
    rules = clustered_df.toArrow().to_pandas()
    features = rules[list(behaviour.SHARE_COLUMNS)]

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert set(rules.cluster_id) <= {0, 1, 2, 3}
    assert (
        rules.groupby(list(behaviour.SHARE_COLUMNS)).cluster_id.nunique() == 1
    ).all()
    mean_split = [
        features[name] > features[name].mean() for name in ("amber_share", "red_share")
    ]
    assert compute_inertia(rules.cluster_id) <= compute_inertia(mean_split)


def test_distinct_grade_patterns_are_assigned_to_different_clusters(spark):
    grade_patterns = {
        "quiet": ["Green"],
        "amber": ["Amber"],
        "flap": ["Amber", "Red"],
        "stuck": ["Red"],
    }
    history = [
        result(f"{name} {replica}", days_ago(n), rag=grades[n % len(grades)])
        for name, grades in grade_patterns.items()
        for replica in (1, 2)
        for n in range(8 + replica)
    ]
    clustered_df = behaviour.assign_clusters(
        behaviour.behaviour_shares(make_dataframe(spark, RULE_RESULTS, history))
    )
    assignments = {
        (row.rule_id.split()[0], row.cluster_id) for row in clustered_df.collect()
    }
    assert len(assignments) == len({cluster for _, cluster in assignments}) == 4


def test_every_posting_has_finite_anomaly_score(spark, data_dir, duck):
    scores = learning.posting_anomaly_scores(spark, data_dir).toArrow()
    expected = duck.query(
        "SELECT posting_id, account_id, channel, amount, currency FROM postings"
    )
    assert_same_rows(scores.select(expected.column_names), expected)
    assert all(0 <= score < np.inf for score in scores["anomaly_score"].to_pylist())


def test_injected_anomalies_score_highest_with_expected_reasons(spark):
    rng = Random(7)

    def make_posting(posting_id, account_id, **overrides):
        # Even accounts pay about 20 dollars by card; odd ones wire about 20,000 euros.
        base_amount, channel, currency = [(20, "CARD", "USD"), (20_000, "WIRE", "EUR")][
            account_id % 2
        ]
        amount = -round(Decimal(base_amount * rng.uniform(0.5, 2)), 2)
        defaults = {
            "account_id": account_id,
            "amount": amount,
            "channel": channel,
            "currency": currency,
        }
        return posting(posting_id, **{**defaults, **overrides})

    # Each anomaly would be normal for the other account type, so no static rule detects it.
    injected_anomalies = {
        "amount": make_posting(-1, 0, amount=Decimal(-20_000)),
        "channel": make_posting(-2, 2, channel="WIRE"),
        "currency": make_posting(-3, 4, currency="EUR"),
        "direction": make_posting(-4, 6, amount=Decimal(20)),
    }
    normal_postings = [make_posting(n, n % 40) for n in range(4_000)]
    postings = make_dataframe(
        spark, POSTINGS, [*normal_postings, *injected_anomalies.values()]
    )
    accounts = [
        {"account_id": n, "product_code": product, "currency": currency}
        for n, (product, currency) in enumerate(
            [("CHECKING", "USD"), ("TREASURY", "EUR")] * 20
        )
    ]
    scores = anomalies.score(
        postings, anomalies.fit(postings, make_dataframe(spark, ACCOUNTS, accounts))
    )
    top_scores = scores.orderBy(desc("anomaly_score")).limit(len(injected_anomalies))
    expected = {
        reason: anomaly["posting_id"] for reason, anomaly in injected_anomalies.items()
    }
    assert collect_by_key(top_scores, "main_reason", "posting_id") == expected


def test_clustering_iterates_until_convergence(spark, monkeypatch):
    monkeypatch.setattr(behaviour, "_TOLERANCE", 1e-9)
    # With points evenly spaced on a line, centroids seeded at one end need ~30 iterations to converge.
    points = spark.range(0, 400, 1, 1).selectExpr(
        "if(id < 10 AND id % 10 > 2, 1e-3, 0) AS amber_share",
        "if(id < 6, 1e-3, 0) AS red_share",
        "id / 400 AS change_share",
    )
    cluster_sizes = behaviour.assign_clusters(points).groupBy("cluster_id").count()
    assert [size for _, size in cluster_sizes.collect()] == pytest.approx(
        [100] * 4, abs=3
    )
