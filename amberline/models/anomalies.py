"""Anomaly scoring for postings, relative to their account and channel.

Each posting gets a surprisal for its amount, direction, currency and channel: the negative
log-likelihood given the account's *other* postings (leave-one-out). Estimates for accounts with
little history are smoothed towards their peers, the accounts with the same product. The anomaly
score is the sum of the four surprisals.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from amberline.functions.numbers import sum_or_zero
from amberline.operators.relational import null_safe_join, lookup
from amberline.sources.scratch import materialize

# Weight of the peer prior, as a pseudo-count of postings.
_PEER_WEIGHT = 10
# Variance floor, so a one-cent difference doesn't get a huge score when all other amounts are equal.
_MIN_VARIANCE = 0.01

_ACCOUNT_KEY = ["account_id", "channel"]
_PEER_KEY = ["product", "channel"]
_SUM_COLUMNS = ("postings", "amounts", "sizes", "squares", "debits", "foreign")


class PostingProfiles(NamedTuple):
    """Posting aggregates by account and channel (`own`) and by product and channel (`peers`)."""

    own: DataFrame
    peers: DataFrame


def _with_log_amount(postings: DataFrame) -> DataFrame:
    """Add the log-scaled absolute amount as `size`, since amounts span orders of magnitude."""
    return postings.withColumn("size", log1p(F.abs(col("amount").cast("double"))))


def _is_foreign() -> Column:
    return ~col("currency").eqNullSafe(col("home_currency"))


def fit(postings: DataFrame, accounts: DataFrame) -> PostingProfiles:
    """Build account and peer profiles from a single pre-aggregated pass over the postings."""
    account_attributes = accounts.groupBy("account_id").agg(
        F.min("product_code").alias("product"), F.min("currency").alias("home_currency")
    )
    by_currency = (
        _with_log_amount(postings)
        .groupBy(*_ACCOUNT_KEY, "currency")
        .agg(
            count("*").alias("postings"),
            count("amount").alias("amounts"),
            sum_or_zero("size").alias("sizes"),
            sum_or_zero(col("size") ** 2).alias("squares"),
            count_if(col("amount") < 0).alias("debits"),
        )
    )
    account_profiles = materialize(
        lookup(by_currency, account_attributes, ["account_id"], "left")
        .withColumn("foreign", when(_is_foreign(), col("postings")))
        .groupBy(*_ACCOUNT_KEY, "product", "home_currency")
        .agg(*(sum_or_zero(name).alias(name) for name in _SUM_COLUMNS)),
        "habits",
    )
    by_account = account_profiles.groupBy("account_id").agg(
        F.sum("postings").alias("account_postings")
    )
    by_product = account_profiles.groupBy("product").agg(
        F.sum("postings").alias("product_postings")
    )
    peer_profiles = account_profiles.groupBy(_PEER_KEY).agg(
        *(F.sum(name).alias(f"peer_{name}") for name in _SUM_COLUMNS)
    )
    return PostingProfiles(
        own=null_safe_join(account_profiles, by_account, ["account_id"]),
        peers=materialize(
            null_safe_join(peer_profiles, by_product, ["product"]), "peer-habits"
        ),
    )


def score(postings: DataFrame, profiles: PostingProfiles) -> DataFrame:
    """Compute surprisals and anomaly scores for the `postings` that `profiles` were fitted on."""
    enriched = null_safe_join(postings, profiles.own, _ACCOUNT_KEY, salted=True)
    enriched = _with_log_amount(
        null_safe_join(enriched, profiles.peers, _PEER_KEY, salted=True)
    )
    channel_share = _smoothed_mean(
        col("postings") - 1,
        col("account_postings") - 1,
        col("peer_postings") / col("product_postings"),
    )
    has_amount = isnotnull("amount")
    surprisals = {
        "amount": when(has_amount, _size_surprisal()),
        "direction": when(
            has_amount, _feature_surprisal(col("amount") < 0, "debits", "amounts")
        ),
        "currency": _feature_surprisal(_is_foreign(), "foreign", "postings"),
        "channel": log(1 / channel_share),
    }
    components = {reason: col(f"{reason}_surprise") for reason in surprisals}
    scored_reasons = [
        struct(component.alias("part"), lit(r).alias("reason"))
        for r, component in components.items()
    ]
    return enriched.select(
        "posting_id",
        *_ACCOUNT_KEY,
        "amount",
        "currency",
        *(
            zeroifnull(value).alias(f"{reason}_surprise")
            for reason, value in surprisals.items()
        ),
    ).withColumns(
        {
            "anomaly_score": sum(components.values()),
            "main_reason": greatest(*scored_reasons)["reason"],
        }
    )


def _smoothed_mean(
    account_sum: Column, account_count: Column, peer_mean: Column
) -> Column:
    """Return the account's mean, smoothed towards the peer mean."""
    return (account_sum + _PEER_WEIGHT * peer_mean) / (account_count + _PEER_WEIGHT)


def _size_surprisal() -> Column:
    """Return half the squared leave-one-out z-score of the posting's log amount."""
    log_amount = col("size")
    peer_mean = try_divide("peer_sizes", "peer_amounts")
    peer_variance = try_divide("peer_squares", "peer_amounts") - peer_mean**2
    other_count = col("amounts") - 1
    other_sum = col("sizes") - log_amount
    mean = _smoothed_mean(other_sum, other_count, peer_mean)
    squared_deviations = (
        col("squares") - log_amount**2 - 2 * mean * other_sum + other_count * mean**2
    )
    variance = greatest(
        _smoothed_mean(squared_deviations, other_count, peer_variance),
        lit(_MIN_VARIANCE),
    )
    return (log_amount - mean) ** 2 / (2 * variance)


def _feature_surprisal(
    has_feature: Column, count_column: str, total_column: str
) -> Column:
    """Return the surprisal of a binary feature's value, given its positive and total counts."""

    def count_matching(prefix: str) -> Column:
        positive_count = col(prefix + count_column)
        total_count = col(prefix + total_column)
        return when(has_feature, positive_count).otherwise(total_count - positive_count)

    peer_share = try_divide(count_matching("peer_"), f"peer_{total_column}")
    return log(
        1 / _smoothed_mean(count_matching("") - 1, col(total_column) - 1, peer_share)
    )
