"""Tests that approximate results stay within their stated error bounds."""

import math
from random import Random

import pytest
from pyspark.sql.functions import col, expr, lit, nullif, when

from amberline.operators import monitor_reports, profiling
from amberline.queries import data_checks, learning, reports
from amberline.sources.monitored import BANK_TABLES
from amberline.sources.schemas import RULE_RESULTS
from tests.support.records import result
from tests.support.rows import make_dataframe, sorted_rows


def assert_is_quantile(estimate, values, quantile):
    assert estimate in values
    assert sum(value < estimate for value in values) <= (quantile + 0.01) * len(values)
    assert sum(value <= estimate for value in values) >= (quantile - 0.01) * len(values)


def assert_duration_percentiles(row, durations):
    assert (row.executions, row.max_seconds) == (len(durations), max(durations))
    for percentile in (50, 95, 99):
        assert_is_quantile(row[f"p{percentile}_seconds"], durations, percentile / 100)


def test_suggested_thresholds_are_just_above_upper_quantiles(spark, data_dir, duck):
    history = duck.db.sql(
        "SELECT rule_id, list(rule_result) FROM (SELECT DISTINCT * FROM rule_results)"
        " WHERE rule_result IS NOT NULL GROUP BY rule_id HAVING count(*) >= 10"
    )
    values_by_rule = dict(history.fetchall())
    suggestions = learning.suggest_thresholds(spark, data_dir).collect()
    assert sorted(row.rule_id for row in suggestions) == sorted(values_by_rule)
    for row in suggestions:
        assert row.results == len(values_by_rule[row.rule_id])
        assert_is_quantile(row.p90, values_by_rule[row.rule_id], 0.90)
        assert_is_quantile(row.p99, values_by_rule[row.rule_id], 0.99)
        assert (
            row.suggested_amber - 1
            <= row.p90
            < row.suggested_amber
            <= row.suggested_red
        )
        assert row.suggested_red - 1 <= row.p99 < row.suggested_red


def test_duration_percentiles(spark, data_dir, duck):
    groups = duck.db.sql(
        "SELECT (snapshot_date, rule_level), list(execution_duration_seconds)"
        " FROM rule_results GROUP BY snapshot_date, rule_level"
    )
    durations_by_group = dict(groups.fetchall())
    for row in reports.approx_duration_percentiles(spark, data_dir).collect():
        assert_duration_percentiles(
            row, durations_by_group.pop((row.snapshot_date, row.rule_level))
        )
    assert not durations_by_group


def test_duration_percentiles_for_large_group_across_partitions(spark):
    rng = Random(1)
    durations = [rng.lognormvariate(0, 2) for _ in range(30_000)]
    rows = [result("r", execution_duration_seconds=duration) for duration in durations]
    results = make_dataframe(spark, RULE_RESULTS, rows)
    [row] = monitor_reports.duration_percentiles(results.repartition(16)).collect()
    assert_duration_percentiles(row, durations)


def test_cardinalities_are_within_five_percent(spark, data_dir, duck):
    estimates = data_checks.approx_column_cardinality(spark, data_dir).collect()
    columns = [
        (name, column)
        for name, table in BANK_TABLES.items()
        for column in table.columns
    ]
    assert sorted(row[:2] for row in estimates) == sorted(columns)
    for table, column, non_null_count, estimate in estimates:
        counts = duck.db.sql(
            f"SELECT count({column}), count(DISTINCT {column}) FROM {table}"
        )
        [(expected_non_null_count, distinct_count)] = counts.fetchall()
        assert estimate <= non_null_count == expected_non_null_count
        assert abs(estimate - distinct_count) <= max(2, 0.05 * distinct_count)


@pytest.mark.parametrize("where", ["id < 40000", "id % 1000 = 0", "id >= 1960000"])
def test_finds_frequent_value_in_sparse_high_cardinality_column(spark, where):
    value = when(expr(where), "").otherwise(col("id").cast("string"))
    memo = when(col("id") % 20 == 0, value).alias("memo")
    df = spark.range(0, 2_000_000, 1, 7).select(memo)
    frequent_values = profiling.find_frequent_values(df, ["memo"], min_share=0.02)
    assert sorted_rows(frequent_values) == [("memo", "", 2_000, 100_000)]


def test_profiling_handles_special_characters_in_column_names(spark):
    name = "unit `price`.net"
    df = spark.range(4).select(nullif(col("id") % 2, lit(0)).alias(name))
    graded_df = profiling.check_completeness(df, data_checks.MISSING_VALUE_THRESHOLDS)
    assert sorted_rows(graded_df) == [(name, 4, 2, 50.0, "Red")]
    assert sorted_rows(profiling.estimate_cardinality(df)) == [(name, 2, 1)]
    assert sorted_rows(profiling.find_frequent_values(df, [name], 0.5)) == [
        (name, "1", 2, 2)
    ]


def test_sampled_null_rates_are_within_five_standard_errors(spark, data_dir, duck):
    [(total,)] = duck.db.sql("SELECT count(*) FROM postings").fetchall()
    estimates = data_checks.sampled_percent_check(spark, data_dir).collect()
    assert [row.column_name for row in estimates] == [
        "account_id",
        "amount",
        "currency",
        "memo",
    ]
    for column, sample_size, null_count, estimate, rag in estimates:
        assert abs(sample_size - total / 10) <= 1.5 * math.sqrt(total) + 1
        if not sample_size:
            assert (null_count, estimate, rag) == (0, None, None)
            continue
        [(null_rate,)] = duck.db.sql(
            f"SELECT avg(({column} IS NULL)::INT) FROM postings"
        ).fetchall()
        assert estimate == 100 * (null_count / sample_size)
        standard_error = 100 * math.sqrt(null_rate * (1 - null_rate) / sample_size)
        assert abs(estimate - 100 * null_rate) <= 5 * standard_error + 500 / sample_size
        assert rag == ("Green", "Amber", "Red")[(estimate >= 5) + (estimate >= 10)]


def test_sample_depends_on_seed_but_not_on_partitioning(spark, folder_of, configure):
    def run_sampled_check(seed):
        return sorted_rows(
            data_checks.sampled_percent_check(spark, folder_of("sf0.1"), seed=seed)
        )

    baseline = run_sampled_check(seed=1)
    configure({"spark.sql.files.maxPartitionBytes": "200k"})
    assert run_sampled_check(seed=1) == baseline != run_sampled_check(seed=2)
