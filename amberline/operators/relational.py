"""Join, union and ranking helpers that handle data skew."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    inline,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from amberline.functions.numbers import sum_or_zero
from amberline.functions.text import constant_map

# Approximate row count at which a key is considered hot. Keys outside the top 1,000 each hold
# under 0.1% of the rows and are left to adaptive query execution (AQE).
_HOT_KEY_ROWS = 20_000
_MAX_HOT_KEYS = 1_000
_MAX_SALTS = 4_096
_PROBE_FRACTION = 0.001
_PROBE_CACHE_SIZE = 16


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def one(name: str) -> Column:
    """Return a literal 1 aliased as `name`, for counting rows with `sum_by_key`."""
    return lit(1).alias(name)


def sum_by_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union `dfs` and sum each non-key column by key, returning 0 where there are no values.

    This combines counts from several tables in one shuffle with partial aggregation instead of a
    chain of outer joins. Null keys are grouped together.
    """
    combined = union_by_name(*dfs)
    sums = [
        sum_or_zero(column).alias(column)
        for column in combined.columns
        if column not in keys
    ]
    return combined.groupBy(*keys).agg(*sums)


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    also: Column | None = None,
    salted: bool = False,
) -> DataFrame:
    """Join on the shared `keys` using null-safe equality, plus the optional condition `also`.

    `salted` distributes the hot keys of `left` across tasks. Use it for raw data: AQE detects skew
    by size in bytes, so it misses large numbers of highly compressible duplicates. Detecting hot
    keys requires a scan, which is shared by joins on the same input and skipped for broadcast joins.
    """
    if salted and how in ("right", "full"):
        raise ValueError(f"A {how} join would return the copies that salting makes")
    if (
        salted
        and not _is_broadcastable(right)
        and (salt_counts := _hot_keys(left, keys))
    ):
        left, right = _add_salt(left, right, keys, salt_counts)
        return null_safe_join(left, right, [*keys, "_salt"], how, also=also).drop(
            "_salt"
        )
    aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    if also is not None:
        condition &= also
    joined = left.join(right.withColumnsRenamed(aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def _is_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's auto-broadcast threshold."""
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


@dataclass(frozen=True)
class _ProbeCacheKey:
    """Cache key wrapping a DataFrame of join keys, compared by the semantic hash of its plan."""

    plan: int
    rows: DataFrame = field(compare=False)


def _hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each hot key's hash to its salt count. This affects only the plan, not the result."""
    rows = rows.select(*keys)
    return _probe_hot_keys(_ProbeCacheKey(rows.semanticHash(), rows))


@lru_cache(_PROBE_CACHE_SIZE)
def _probe_hot_keys(keys: _ProbeCacheKey) -> dict[int, int]:
    threshold = _HOT_KEY_ROWS * _PROBE_FRACTION
    sample = keys.rows.sample(_PROBE_FRACTION, seed=0)
    hot_keys = (
        sample.groupBy(xxhash64(*sample.columns))
        .count()
        .filter(col("count") >= threshold)
    )
    top_keys = hot_keys.orderBy(desc("count")).limit(_MAX_HOT_KEYS).collect()
    return {
        key_hash: min(_MAX_SALTS, math.ceil(count / threshold))
        for key_hash, count in top_keys
    }


def _add_salt(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_counts: Mapping[int, int],
) -> tuple[DataFrame, DataFrame]:
    """Salt hot keys in `left` by input partition, and replicate their `right` rows per salt."""
    key_hash = xxhash64(*keys)
    hot_key_salt_count = constant_map(salt_counts, "int")[key_hash.cast("string")]
    num_salts = when(key_hash.isin(list(salt_counts)), hot_key_salt_count).otherwise(1)
    left_salt = spark_partition_id() % num_salts
    right_salts = sequence(lit(0), num_salts - 1)
    return left.withColumn("_salt", left_salt), right.withColumn(
        "_salt", explode(right_salts)
    )


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    salted: bool = False,
) -> DataFrame:
    """Join `rows`, which may be skewed, to `lookup_df`, which has few rows per key.

    Null keys never match. Spark broadcasts `lookup_df` if its estimated size is small enough.
    Otherwise AQE splits skewed partitions, but only if the join itself shuffles both sides, and a
    plain equi-join would reuse the partitioning of an aggregated `lookup_df`. A null-safe join
    hashes its keys differently, which forces that shuffle and keeps skew join optimization
    available. For `salted`, see `null_safe_join`.
    """
    return null_safe_join(
        rows, lookup_df.dropna(subset=list(keys)), keys, how, salted=salted
    )


def with_match_flag(
    rows: DataFrame, keys_df: DataFrame, flag_col: str, *, salted: bool = False
) -> DataFrame:
    """Add a boolean column `flag_col` indicating whether each row's key exists in `keys_df`.

    `keys_df` must contain only key columns and no duplicate keys.
    """
    lookup_df = keys_df.withColumn(flag_col, lit(True))
    flagged = lookup(rows, lookup_df, keys_df.columns, "left", salted=salted)
    return flagged.withColumn(flag_col, col(flag_col).isNotNull())


def top_n_per_key(
    rows: DataFrame, key: str, order_by: Sequence[Column], limit: Column, max_limit: int
) -> DataFrame:
    """Return the top `limit` rows per key, where `limit` may vary by key.

    Spark pushes a rank limit below the shuffle only if it is a small constant; `max_limit`
    supplies that constant. If it is too large, each key is first ranked within each input
    partition. Either way, only the top candidates for a key are shuffled to a single task.
    """

    def filter_top_n(df: DataFrame, *partition_columns: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_columns).orderBy(*order_by)
        )
        is_within_limit = (col("_place") <= max_limit) & (col("_place") <= limit)
        return (
            df.withColumn("_place", row_number).filter(is_within_limit).drop("_place")
        )

    threshold = rows.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if max_limit > int(threshold):
        rows = filter_top_n(
            rows.withColumn("_salt", spark_partition_id()), key, "_salt"
        )
    return filter_top_n(rows.drop("_salt"), key)


def aggregate_as_rows(
    rows: DataFrame, label_col: str, measures: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Compute all `measures` in one scan and return one row per label, even if `rows` is empty.

    `measures` maps each `label_col` value to its aggregates. All labels must use the same aliases.
    """
    structs = [
        struct(lit(label).alias(label_col), *aggs) for label, aggs in measures.items()
    ]
    return rows.agg(array(*structs).alias("records")).select(inline("records"))
