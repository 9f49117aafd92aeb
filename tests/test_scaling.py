"""Tests for the physical plan properties that the jobs need to scale to large tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    spark_partition_id,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from amberline.operators import (
    accounts,
    baselines,
    catalog,
    graphs,
    history,
    monitor_reports,
    postings,
    relational,
)
from amberline.queries import audits, data_checks, reports
from amberline.queries.rules import variance_baseline
from amberline.sources.monitored import ACCOUNTS, POSTINGS, monitored_session
from amberline.sources.schemas import REFRESH_EVENTS, RULE_RESULTS, RULES
from tests.support.records import (
    utc_timestamp,
    notice,
    make_rule,
    make_result_series,
    variance_rule,
)
from tests.support.rows import assert_same_rows, collect_by_key, make_dataframe

# Simulate large tables: disable automatic broadcast joins and set the skew threshold to a few KB.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def final_plan(capsys):
    """Provide a function that executes a DataFrame and returns its final AQE physical plan."""

    def get_final_plan(df):
        df.collect()
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


def make_skewed_df(spark):
    """Return 90,000 rows, a third of which have the key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(0, 90_000, 1, 8).select(
        key.alias("key"), xxhash64("id").alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_distributes_hot_key_with_aggregated_lookup_table(spark, configure, how):
    configure(LARGE_DATA_SETTINGS)
    joined = relational.lookup(
        make_skewed_df(spark),
        make_skewed_df(spark).groupBy("key").count(),
        ["key"],
        how,
    )
    hot_rows = count_if(col("key") == 0).alias("hot_rows")
    partition_stats = joined.groupBy(spark_partition_id()).agg(hot_rows, F.max("value"))
    hot_row_counts = [row.hot_rows for row in partition_stats.collect()]
    assert sum(hot_row_counts) == 30_000
    assert max(hot_row_counts) < 5_000


@pytest.mark.parametrize("hot_key", [0, None])
def test_salting_distributes_duplicate_rows_without_aqe(spark, configure, hot_key):
    configure({**LARGE_DATA_SETTINGS, "spark.sql.adaptive.enabled": "false"})
    key = when(col("id") % 3 == 0, hot_key).otherwise(col("id")).alias("key")
    df = spark.range(0, 900_000, 1, 8).select(key)
    joined = relational.lookup(
        df, spark.range(9).toDF("key"), ["key"], "left", salted=True
    )
    partition_sizes = [
        size for _, size in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 900_000
    assert max(partition_sizes) < 150_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, configure, how):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # Many infrequent keys and four hot keys: one is null, one has no match and one has two matches.
    key = "if(id % 5 < 4, nullif(id % 5, 3), id % 1000)"
    df = spark.range(0, 400_000, 1, 8).selectExpr(f"{key} AS key")
    lookup_df = spark.range(1, 501).selectExpr(
        "if(id = 500, 1, id) AS key", "id AS entry"
    )
    unsalted = relational.lookup(df, lookup_df, ["key"], how)
    salted = relational.lookup(df, lookup_df, ["key"], how, salted=True)
    assert not salted.sameSemantics(unsalted)
    assert_same_rows(
        salted.groupBy(salted.columns).count(),
        unsalted.groupBy(unsalted.columns).count(),
    )


@pytest.mark.parametrize("largest_limit", [5, 10**12])
def test_top_n_per_key_handles_hot_key_across_partitions(spark, largest_limit):
    df = make_skewed_df(spark).filter("key < 3").withColumn("limit", 5 - 5 * col("key"))
    top_rows = relational.top_n_per_key(
        df, "key", [col("value")], col("limit"), largest_limit
    )
    expected = df.filter("key = 0").orderBy("value").limit(5)
    assert sorted(top_rows.collect()) == expected.collect()


def test_check_latency_avoids_join_fan_out_for_shared_rule_id(spark):
    tables = [f"t{n}" for n in range(5_000)]
    rules = make_dataframe(
        spark, RULES, [make_rule("shared", data_table=table) for table in tables]
    )
    events = [
        notice(n, table, utc_timestamp(seconds=n)) for n, table in enumerate(tables)
    ]
    # Joining these results to every table would produce five billion rows.
    start = timestamp_micros(
        unix_micros(lit(utc_timestamp(hours=2))) + col("id") * 50_000
    )
    columns = {"rule_id": lit("shared"), "execution_start": start}
    results = spark.range(1_000_000).withColumns(columns)
    latencies = monitor_reports.check_latency(
        make_dataframe(spark, REFRESH_EVENTS, events), rules, results
    )
    assert collect_by_key(latencies, "event_id", "wait_seconds") == {
        n: 7_200 - n for n in range(5_000)
    }


def test_daily_audit_uses_predicate_pushdown_and_column_pruning(
    spark, folder_of, configure, final_plan
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = final_plan(audits.reconciliation_by_table(spark, folder_of("sf0.001")))
    [scan] = [line for line in plan.splitlines() if "rule_results.parquet" in line]
    assert "EqualTo(snapshot_date,2024-01-30)" in scan
    assert "EqualTo(is_latest_snapshot_flag,Y)" in scan
    assert (
        "struct<rule_id:string,snapshot_date:date,is_latest_snapshot_flag:string>"
        in scan
    )


def test_invariant_audit_scans_each_history_table_once(spark, folder_of, final_plan):
    plan = final_plan(audits.grade_invariant_audit(spark, folder_of("sf0.001")))
    assert plan.count("FileScan") == 3


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (data_checks.source_target_row_diff, 2),
        (data_checks.source_target_control_totals, 1),
        (data_checks.referential_integrity, 3),
        (audits.status_result_mismatches, 1),
        (reports.red_incidents, 2),
    ],
)
def test_large_comparisons_avoid_joins(spark, folder_of, final_plan, query, shuffles):
    plan = final_plan(query(spark, folder_of("sf0.001")))
    assert "Join" not in plan
    assert plan.count("Exchange hashpartitioning") == shuffles


def test_daily_results_use_partial_aggregation_before_shuffle(
    spark, folder_of, final_plan
):
    results = RULE_RESULTS.read(spark, folder_of("sf0.001"))
    plan = final_plan(history.daily_results(results, "result_rag"))
    assert re.search(r"Exchange.*\n.*partial_max", plan)


def test_ranking_applies_window_group_limit_before_shuffle(
    spark, folder_of, final_plan
):
    plan = final_plan(reports.worst_tables(spark, folder_of("sf0.001")))
    assert re.search(r"WindowGroupLimit.* 10, Partial", plan)


def test_validation_does_not_shuffle_postings(spark, folder_of, final_plan):
    tables = [table.read(spark, folder_of("sf0.001")) for table in (POSTINGS, ACCOUNTS)]
    assert "Exchange hashpartitioning" not in final_plan(
        postings.with_violation_reasons(*tables)
    )


def test_variance_baseline_applies_window_group_limit_before_shuffle(
    spark, folder_of, final_plan
):
    plan = final_plan(variance_baseline(spark, folder_of("sf0.01")))
    assert re.search(r"WindowGroupLimit.*Partial", plan)


def test_very_long_variance_window_includes_all_results(spark):
    rules = make_dataframe(
        spark,
        RULES,
        [variance_rule("long", days=2**62), variance_rule("short", days=2)],
    )
    results = make_dataframe(
        spark,
        RULE_RESULTS,
        make_result_series("long", [1] * 1_500)
        + make_result_series("short", [1, 2, 4]),
    )
    baseline_inputs = baselines.get_baseline_inputs(catalog.validate(rules), results)
    totals = baseline_inputs.groupBy("rule_id", "warming_up").sum("numerator_result")
    assert sorted(totals.collect()) == [("long", True, 1_500), ("short", False, 6)]


def test_hot_key_probe_is_cached_and_skipped_for_broadcast_join(spark, configure):
    df = make_skewed_df(spark).filter("value <> 7")
    lookup_df = spark.range(9).toDF("key")
    initial_misses = relational._probe_hot_keys.cache_info().misses
    relational.lookup(df, lookup_df, ["key"], salted=True)
    assert relational._probe_hot_keys.cache_info().misses == initial_misses
    configure(LARGE_DATA_SETTINGS)
    for how in ("inner", "left"):
        relational.lookup(df.select("*"), lookup_df, ["key"], how, salted=True)
    assert relational._probe_hot_keys.cache_info().misses == initial_misses + 1


def test_rule_sql_uses_skew_join_for_hot_account(
    spark, configure, tmp_path, final_plan
):
    configure(LARGE_DATA_SETTINGS)
    input_dir = str(tmp_path)
    make_skewed_df(spark).toDF("account_id", "posting_id").write.parquet(
        POSTINGS.path(input_dir)
    )
    spark.range(90_000).toDF("account_id").write.parquet(ACCOUNTS.path(input_dir))
    # Grouping by the join key prevents skew join optimization unless it is forced.
    sql_text = """SELECT max(newest) FROM (
        SELECT max(posting_id) AS newest FROM postings JOIN accounts USING (account_id)
        GROUP BY account_id)"""
    session = monitored_session(spark, input_dir, ["postings", "accounts"])
    assert "skew=true" in final_plan(session.sql(sql_text))


@pytest.mark.parametrize("check", [accounts.hierarchy_outcomes, accounts.holder_groups])
def test_account_graph_joins_avoid_skew_on_high_degree_nodes(
    spark, configure, monkeypatch, check
):
    configure({**LARGE_DATA_SETTINGS, "spark.sql.adaptive.enabled": "false"})
    configure({"spark.sql.shuffle.partitions": "10"})
    monkeypatch.setattr(relational, "_HOT_KEY_ROWS", 500)
    monkeypatch.setattr(relational, "_PROBE_FRACTION", 0.1)
    max_partition_sizes = []

    def spy_lookup(*args, **kwargs):
        joined = relational.lookup(*args, **kwargs)
        partition_stats = joined.groupBy(spark_partition_id()).agg(
            count(F.hash("*") % 2).alias("rows")
        )
        max_partition_sizes.append(
            max((row.rows for row in partition_stats.collect()), default=0)
        )
        return joined

    for module in (accounts, graphs):
        monkeypatch.setattr(module, "lookup", spy_lookup)
    skewed_accounts = spark.range(0, 18_000, 1, 8).selectExpr(
        "id AS account_id",
        "if(id % 3 = 1, 0, NULL) AS parent_account_id",
        "if(id % 3 = 1, 'none', string(id)) AS holder_email",
        "string(NULL) AS tax_ref",
    )
    assert check(skewed_accounts).count() >= 6_000
    assert 0 < max(max_partition_sizes) < 4_500
