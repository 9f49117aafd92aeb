"""Estimate the probability that a rule's next result is Red.

Examples are segmented by three bucketed features of the rule's history. The model is the Red rate
of each segment, smoothed towards its parent segment's rate when examples are sparse (hierarchical
smoothing). Fitting takes one aggregation, and there are at most 120 segments.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lag,
    lit,
    try_divide,
    try_element_at,
    width_bucket,
)

from amberline.functions.grades import RED, severity
from amberline.functions.text import constant_map
from amberline.operators.history import rule_day_window, daily_results
from amberline.sources.scratch import materialize

# Ordered from most to least predictive. Each is a small integer, with -1 for "unknown".
_FEATURES = ("previous_grade", "red_share_band", "nearness_band")
_LOOKBACK_RESULTS = 20
# Pseudo-count given to the parent segment's rate, keyed by the number of features in a segment.
_PRIOR_WEIGHTS = {1: 1, 2: 30, 3: 30}
_UNINFORMATIVE_PRIOR = 0.5


def build_examples(results: DataFrame) -> DataFrame:
    """Build the `is_red` label and lagged features for every daily result except a rule's first."""
    is_red = col("result_rag") == RED
    red_share = avg(is_red.cast("int")).over(
        rule_day_window().rowsBetween(-_LOOKBACK_RESULTS, -1)
    )
    # Ratio of the result to its red threshold, in buckets of width 0.5 from 0 to 2.
    ratio_bucket = width_bucket(
        try_divide("rule_result", "red_threshold"), lit(0.5), lit(2), 3
    )

    def lag_feature(feature: Column) -> Column:
        return lag(coalesce(feature, lit(-1))).over(rule_day_window())

    daily = daily_results(results, "result_rag", "rule_result", "red_threshold")
    return daily.select(
        "rule_id",
        "snapshot_date",
        is_red.alias("is_red"),
        lag_feature(severity(col("result_rag"))).alias("previous_grade"),
        ceil(red_share * 4).alias("red_share_band"),
        lag_feature(ratio_bucket).alias("nearness_band"),
    ).filter("previous_grade IS NOT NULL")


@dataclass(frozen=True)
class RedRiskModel:
    """Smoothed Red rate per observed segment, keyed by its leading feature values joined by "/"."""

    rates: dict[str, float]

    @classmethod
    def fit(cls, training: DataFrame) -> "RedRiskModel":
        segment_stats = training.rollup(*_FEATURES).agg(count_if("is_red"), count("*"))
        counts = {
            tuple(str(feature) for feature in features if feature is not None): (
                red_count,
                total_count,
            )
            for *features, red_count, total_count in segment_stats.collect()
        }
        rates = {(): _UNINFORMATIVE_PRIOR}
        for segment in sorted(filter(None, counts), key=len):
            (red_count, total_count), weight = (
                counts[segment],
                _PRIOR_WEIGHTS[len(segment)],
            )
            rates[segment] = (red_count + weight * rates[segment[:-1]]) / (
                total_count + weight
            )
        return cls({"/".join(segment): rate for segment, rate in rates.items()})

    def probability(self) -> Column:
        """Return the rate of the most specific trained segment for each `build_examples` row."""
        rates = constant_map(self.rates, "double")
        segment_keys = [
            concat_ws("/", *_FEATURES[:n]) for n in range(len(_FEATURES), -1, -1)
        ]
        return coalesce(*(try_element_at(rates, key) for key in segment_keys))


def backtest(results: DataFrame, cutoff: date) -> DataFrame:
    """Fit on the examples before `cutoff` and predict `red_probability` for the rest."""
    examples = materialize(build_examples(results), "risk-examples")
    is_training = col("snapshot_date") < cutoff
    model = RedRiskModel.fit(examples.filter(is_training))
    return examples.filter(~is_training).select(
        "rule_id",
        "snapshot_date",
        "is_red",
        model.probability().alias("red_probability"),
    )
