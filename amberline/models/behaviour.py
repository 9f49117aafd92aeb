"""Cluster rules by grade history: mostly Green, often Amber, flapping or persistently Red."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    expr,
    lag,
)

from amberline.functions.grades import AMBER, RED
from amberline.operators.history import rule_day_window, daily_results
from amberline.sources.scratch import materialize

SHARE_COLUMNS = ("amber_share", "red_share", "change_share")

# Convergence threshold for centroid movement. Shares range from 0 to 1.
_TOLERANCE = 0.01

Centroid = Sequence[float]


def behaviour_shares(results: DataFrame, min_results: int = 5) -> DataFrame:
    """Compute each rule's shares of daily results that are Amber, Red, or a change of grade."""
    rag = col("result_rag")
    indicators = (rag == AMBER, rag == RED, rag != col("previous_rag"))
    return (
        daily_results(results, "result_rag")
        .withColumn("previous_rag", lag(rag).over(rule_day_window()))
        .groupBy("rule_id")
        .agg(
            count("*").alias("days"),
            *(
                avg(indicator.cast("int")).alias(name)
                for name, indicator in zip(SHARE_COLUMNS, indicators)
            ),
        )
        .filter(col("days") >= min_results)
        .drop("days")
    )


def assign_clusters(shares: DataFrame) -> DataFrame:
    """Add a `cluster_id` from 0 to 3 using k-means.

    Clusters are initialized by splitting on above-average Amber and Red shares. Unlike random
    initialization this is deterministic, and since no iteration worsens the fit, the final clusters
    are at least as compact as that split. Each iteration is one aggregation that collects up to
    four centroids, repeated until convergence.
    """
    shares = materialize(shares, "behaviour")
    mean_amber, mean_red = shares.agg(avg("amber_share"), avg("red_share")).first()
    is_often_amber = col("amber_share") > mean_amber
    is_often_red = col("red_share") > mean_red
    assignment = is_often_amber.cast("bigint") + 2 * is_often_red.cast("bigint")
    centroids: list[Centroid] = []
    while True:
        means = (
            shares.groupBy(assignment.alias("cluster_id")).avg(*SHARE_COLUMNS).collect()
        )
        previous_centroids = centroids
        centroids = [row[1:] for row in sorted(means)]
        if _has_converged(previous_centroids, centroids):
            return shares.withColumn("cluster_id", assignment)
        assignment = _nearest_centroid(centroids)


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    def squared_distance(centroid: Centroid) -> Column:
        return expr(
            " + ".join(
                f"pow({name} - {coord!r}D, 2)"
                for name, coord in zip(SHARE_COLUMNS, centroid)
            )
        )

    distances = array(*map(squared_distance, centroids))
    return array_position(distances, array_min(distances)) - 1


def _has_converged(
    previous_centroids: Sequence[Centroid], centroids: Sequence[Centroid]
) -> bool:
    deltas = (
        abs(a - b)
        for old, new in zip(previous_centroids, centroids)
        for a, b in zip(old, new)
    )
    return len(previous_centroids) == len(centroids) and all(
        delta < _TOLERANCE for delta in deltas
    )
