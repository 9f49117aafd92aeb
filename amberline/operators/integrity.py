"""Key uniqueness, referential integrity and source-to-target reconciliation checks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, when

from amberline.functions.grades import Thresholds
from amberline.functions.numbers import percent, sum_or_zero
from amberline.operators.relational import (
    aggregate_as_rows,
    lookup,
    one,
    union_by_name,
    sum_by_key,
)
from amberline.sources.scratch import materialize

MONEY_TYPE = "decimal(38,2)"


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicated non-null keys with their row count and number of distinct row `versions`.

    Duplicates are detected from the key column alone, so only their rows are compared in full.
    """
    counts = df.groupBy(key).count()
    duplicate_keys = materialize(
        counts.filter("count > 1").select(key), "repeated-keys"
    )
    return (
        lookup(df, duplicate_keys, [key], "left_semi", salted=True)
        .groupBy(df.columns)
        .agg(count("*").alias("_copies"))
        .groupBy(col(key).alias("key_value"))
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("versions"))
        .withColumn("is_conflict", col("versions") > 1)
    )


def check_referential_integrity(
    parent: DataFrame, children: Mapping[str, DataFrame], thresholds: Thresholds
) -> DataFrame:
    """Grade each named child column by the percentage of non-null values missing from the parent.

    Each DataFrame must have exactly one column. All are counted per key in a single aggregation,
    avoiding a join that hot keys could skew or duplicate parent keys could fan out.
    """
    count_cols = {name: f"child_{i}" for i, name in enumerate(children)}
    key_counts = sum_by_key(
        ["key"],
        parent.toDF("key").select("key", one("parents")),
        *(
            df.toDF("key").select("key", one(count_cols[name]))
            for name, df in children.items()
        ),
    ).filter("key IS NOT NULL")
    is_orphan = col("parents") == 0
    aggregations = {
        name: [
            sum_or_zero(count_col).alias("checked_rows"),
            sum_or_zero(when(is_orphan, col(count_col))).alias("orphan_rows"),
            count_if(is_orphan & (col(count_col) > 0)).alias("orphan_keys"),
        ]
        for name, count_col in count_cols.items()
    }
    by_child = aggregate_as_rows(key_counts, "child_column", aggregations)
    return by_child.withColumns(
        thresholds.verdict(percent("orphan_rows", "checked_rows"))
    )


def find_row_differences(
    source: DataFrame,
    target: DataFrame,
    key: str,
    compared: Sequence[str],
    loaded_at: str,
) -> DataFrame:
    """Return the non-null keys that are missing, extra, duplicated or mismatched in `target`.

    Values are compared with the latest `source` version of each key. Both sides are unioned and
    identical rows are grouped, so no join is needed.
    """
    combined = union_by_name(
        source.select(key, *compared, loaded_at, one("in_source")),
        target.select(key, *compared, one("in_target")),
    )
    versions = (
        combined.filter(isnotnull(key))
        .groupBy(key, *compared)
        .agg(
            count("in_source").alias("source_rows"),
            count("in_target").alias("target_rows"),
            F.max(loaded_at).alias("delivered"),
        )
    )
    latest_matched_load = F.max(when(col("target_rows") > 0, col("delivered")))
    key_stats = versions.groupBy(key).agg(
        F.sum("source_rows").alias("source_rows"),
        F.sum("target_rows").alias("target_rows"),
        latest_matched_load.eqNullSafe(F.max("delivered")).alias("is_current"),
    )
    problem = (
        when(col("target_rows") == 0, "not_booked")
        .when(col("source_rows") == 0, "no_source")
        .when(col("target_rows") > 1, "booked_twice")
        .when(~col("is_current"), "differs")
    )
    return (
        key_stats.withColumn("problem", problem)
        .drop("is_current")
        .filter("problem IS NOT NULL")
    )


def control_totals(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    amount: str,
    thresholds: Thresholds,
) -> DataFrame:
    """Compare row counts and exact sums per group, and grade the difference in row counts."""
    totals = sum_by_key(
        keys,
        source.select(*keys, one("source_rows"), col(amount).alias("source_amount")),
        target.select(*keys, one("target_rows"), col(amount).alias("target_amount")),
    )
    row_count_diff = F.abs(col("target_rows") - col("source_rows"))
    return totals.select(
        *keys,
        "source_rows",
        "target_rows",
        col("source_amount").cast(MONEY_TYPE),
        col("target_amount").cast(MONEY_TYPE),
        (col("target_amount") - col("source_amount"))
        .cast(MONEY_TYPE)
        .alias("amount_gap"),
    ).withColumns(thresholds.verdict(percent(row_count_diff, "source_rows")))
