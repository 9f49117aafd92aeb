"""Column-level checks and profiles for any table. Each processes all columns in a shared scan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    shiftrightunsigned,
    signum,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField

from amberline.functions.grades import GREEN, Thresholds, grade
from amberline.functions.numbers import percent
from amberline.operators.relational import aggregate_as_rows, lookup
from amberline.sources.scratch import materialize

# A HyperLogLog sketch with 2^14 buckets estimates distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14


def is_missing_sql(field: StructField) -> str:
    """Build a SQL predicate matching nulls and, for string columns, empty or space-only values."""
    name = quoted(field.name)
    is_string = isinstance(field.dataType, StringType)
    return f"{name} IS NULL OR trim({name}) = ''" if is_string else f"{name} IS NULL"


def quoted(name: str) -> str:
    """Quote and escape a column or table name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def check_completeness(df: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Grade each column by its percentage of missing values."""
    aggregates = {
        field.name: [
            count("*").alias("total_rows"),
            count_if(F.expr(is_missing_sql(field))).alias("missing_rows"),
        ]
        for field in df.schema
    }
    column_counts = aggregate_as_rows(df, "column_name", aggregates)
    return column_counts.withColumns(
        thresholds.verdict(percent("missing_rows", "total_rows"))
    )


def estimate_cardinality(df: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""
    # Hash the values first because the HLL sketch supports few types and ignores empty strings.
    hashed_df = df.select(
        [when(isnotnull(quoted(c)), xxhash64(quoted(c))).alias(c) for c in df.columns]
    )

    def build_aggs(column: str) -> list[Column]:
        count_sql = f"count({column})"
        sketch_sql = f"hll_sketch_agg({column}, {_SKETCH_BITS})"
        distinct_sql = f"least(hll_sketch_estimate({sketch_sql}), {count_sql})"
        return [
            F.expr(f"{count_sql} AS filled_rows"),
            F.expr(f"{distinct_sql} AS approx_distinct"),
        ]

    return aggregate_as_rows(
        hashed_df, "column_name", {c: build_aggs(quoted(c)) for c in df.columns}
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return values, as strings, that make up at least `min_share` of a column's non-null values.

    The first scan collects a bounded set of candidates per column (Misra-Gries), guaranteed to
    include every frequent value. The second scan counts only those candidates, so the result is
    exact without shuffling the column's long tail.
    """
    string_df = df.select(
        [col(quoted(column)).cast("string").alias(column) for column in columns]
    )
    candidates = string_df.freqItems(list(map(quoted, columns)), min_share / 2).first()
    unpivot_structs = [
        struct(
            lit(column).alias("column_name"),
            when(col(quoted(column)).isin(values), col(quoted(column))).alias(
                "column_value"
            ),
            isnotnull(quoted(column)).alias("is_filled"),
        )
        for column, values in zip(columns, candidates)
    ]
    return (
        string_df.select(inline(array(*unpivot_structs)))
        .groupBy("column_name", "column_value")
        .agg(count_if("is_filled").alias("value_rows"))
        .selectExpr(
            "*", "sum(value_rows) OVER (PARTITION BY column_name) AS filled_rows"
        )
        .filter("column_value IS NOT NULL")
        .filter(col("value_rows") >= min_share * col("filled_rows"))
    )


def check_drift(
    df: DataFrame,
    date_col: str,
    class_exprs: Mapping[str, Column],
    thresholds: Thresholds,
) -> DataFrame:
    """Grade each column's daily class distribution by its drift from all earlier days combined.

    The result is the total variation distance in percent: the share of the day's rows that would
    have to change class to match the baseline. Only classes whose share increased contribute, so
    classes absent on a day need no row. Null is its own class, rows with a null date are ignored,
    and the first day is graded Green with a null result.
    """
    unpivot_structs = [
        struct(lit(name).alias("column_name"), expr.cast("string").alias("class"))
        for name, expr in class_exprs.items()
    ]
    unpivoted = df.filter(isnotnull(date_col)).select(
        date_col, inline(array(*unpivot_structs))
    )
    counts = materialize(
        unpivoted.groupBy("column_name", date_col, "class").count(), "class-counts"
    )

    def sum_prior_days(count_col: str, *keys: str) -> Column:
        return F.sum(count_col).over(Window.partitionBy(*keys).orderBy(date_col)) - col(
            count_col
        )

    totals = counts.groupBy("column_name", date_col).agg(
        F.sum("count").alias("row_count")
    )
    totals = totals.withColumn(
        "baseline_rows", sum_prior_days("row_count", "column_name")
    )
    class_counts = counts.withColumn(
        "earlier", sum_prior_days("count", "column_name", "class")
    )
    share_delta = col("count") / col("row_count") - try_divide(
        "earlier", "baseline_rows"
    )
    # Round so that floating-point summation order cannot change the grade at a threshold.
    rag = coalesce(grade(F.round("rule_result", 10), *thresholds), lit(GREEN))
    return (
        lookup(class_counts, totals, ["column_name", date_col])
        .groupBy(totals.columns)
        .agg((50 * F.sum(share_delta + F.abs(share_delta))).alias("rule_result"))
        .withColumn("result_rag", rag)
    )


def magnitude_bucket(amount: Column) -> Column:
    """Return the signed digit count of an amount in whole cents, or 0 for a zero amount."""
    cents = F.abs(amount * 100).cast("decimal(38, 0)")
    return signum(amount).cast("int") * length(cents.cast("string"))


def sample_parquet_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample each row of a Parquet scan independently with probability `fraction`.

    Sampling is based on a hash of the row's position in its file. Unlike `DataFrame.sample`, it
    selects the same rows regardless of how the files are split into partitions.
    """
    position_columns = [
        "_metadata.file_name",
        "_metadata.file_size",
        "_metadata.row_index",
    ]
    normalized_hash = (
        shiftrightunsigned(xxhash64(lit(seed), *position_columns), 11) / 2**53
    )
    return df.filter(normalized_hash < fraction)


def check_null_rates(
    sample: DataFrame, columns: Sequence[str], thresholds: Thresholds
) -> DataFrame:
    """Grade `columns` by null percentage in `sample`. The result is an estimate, so not rounded."""
    aggregates = {
        column: [
            count("*").alias("sample_rows"),
            count_if(isnull(quoted(column))).alias("null_rows"),
        ]
        for column in columns
    }
    column_counts = aggregate_as_rows(sample, "column_name", aggregates)
    return column_counts.withColumns(
        thresholds.verdict(100 * try_divide("null_rows", "sample_rows"))
    )
