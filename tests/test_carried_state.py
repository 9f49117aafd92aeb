"""Test that state persisted between runs avoids rescanning data without changing results."""

from decimal import Decimal
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, udf

from amberline.operators import aggregates, baselines, catalog, metrics, relational
from amberline.operators.file_partials import get_incremental_table
from amberline.plans import archive, carried_results, maintenance, replay, reruns
from amberline.plans.carried_metrics import IncrementalMetrics
from amberline.plans.quality_run import RunOptions
from amberline.queries.defaults import RUN_DATE
from amberline.sources.monitored import (
    BANK_TABLES,
    POSTINGS,
    monitored_session,
    get_table_paths,
)
from amberline.sources.schemas import (
    CARRIED_RESULTS,
    FILE_PARTIALS,
    RULE_RESULTS,
    RULES,
)
from amberline.sources.store import Store
from tests.support.faults import unreadable
from tests.support.jobs import count_stages
from tests.support.records import (
    days_ago,
    posting,
    result,
    make_result_series,
    variance_rule,
    write_input_tables,
)
from tests.support.rows import (
    make_arrow_table,
    collect_by_key,
    append_rows,
    make_dataframe,
)

COUNT = "SELECT count(*) FROM postings"
LARGE_ID_SQL = f"{COUNT} WHERE postings.posting_id > 1 -- remark"
NUMERIC_MEMO_SQL = f"{COUNT} WHERE CAST(memo AS INT) > 0"


@pytest.fixture
def store(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path / "the input", [variance_rule("rows", COUNT, days=2)]
    )
    append_rows(
        input_dir,
        RULE_RESULTS,
        make_result_series("rows", [8, 1, 2, 4]) + make_result_series("other", [5, 7]),
    )
    return Store(spark, input_dir, str(tmp_path / "state"))


def list_table_files(store, table):
    return sorted(Path(table.path(store.input_dir)).iterdir())


def answers(store, texts, *, publish=True, names=("postings",)):
    """Run the queries incrementally and return each value, or its outcome if the value is null."""
    draft = store.begin()
    incremental = IncrementalMetrics(draft, get_table_paths(store.input_dir, names))
    results = incremental.run(
        monitored_session(store.spark, store.input_dir, names), texts, [RUN_DATE]
    )
    if publish:
        draft.publish()
    results_by_sql = {
        metric.sql: metric.outcome if metric.value is None else metric.value
        for metric in results
    }
    return [results_by_sql[sql] for sql in texts]


def build_expression_sql(spark, expressions, schema="main"):
    """Build the rule SQL for each aggregate expression over the postings table."""
    rule_df = spark.sql(
        "SELECT :schema AS data_schema, 'postings' AS data_table", {"schema": schema}
    )
    return list(
        rule_df.select(
            [aggregates.build_query_column(lit(expr)) for expr in expressions]
        ).first()
    )


def carried_baselines(store, **windows):
    """Refresh the cached results and return the baselines a run would use, keyed by rule ID."""
    rules_df = make_dataframe(
        store.spark, RULES, [variance_rule(r, days=n) for r, n in windows.items()]
    )
    with store.change() as draft:
        recent_df = carried_results.refresh(draft, rules_df)
    return collect_by_key(
        baselines.with_baselines(catalog.validate(rules_df), recent_df),
        "rule_id",
        "baseline",
    )


def test_second_run_skips_processed_files_and_result_history(spark, store):
    options = RunOptions(get_table_paths(store.input_dir))
    session_factory = partial(monitored_session, spark, store.input_dir)

    def run_checks(day):
        attempts_df = reruns.check_all_rules(store, session_factory, day, options)
        return collect_by_key(
            attempts_df, "rule_id", "numerator_result", "denominator_result"
        )

    assert run_checks(RUN_DATE) == {"rows": (3, 3)}
    with unreadable(
        list_table_files(store, POSTINGS) + list_table_files(store, RULE_RESULTS)
    ):
        append_rows(store.input_dir, POSTINGS, map(posting, range(4)))
        assert run_checks(days_ago(-1)) == {"rows": (7, 3.5)}
    assert store.read(RULE_RESULTS).count() == 8


def test_counts_handle_new_reprocessed_overwritten_and_deleted_files(store):
    assert answers(store, [COUNT, LARGE_ID_SQL]) == [3, 1]
    [first_file] = list_table_files(store, POSTINGS)
    append_rows(store.input_dir, POSTINGS, map(posting, [5, 5]))
    with unreadable([first_file]):
        assert answers(store, [COUNT], publish=False) == answers(store, [COUNT]) == [5]
        assert answers(store, [COUNT, LARGE_ID_SQL]) == [5, 3]
    pq.write_table(make_arrow_table(POSTINGS, []), first_file)
    assert answers(store, [COUNT, LARGE_ID_SQL, f"{COUNT} WHERE false"]) == [2, 2, 0]
    list_table_files(store, POSTINGS)[1].unlink()
    assert answers(store, [COUNT, LARGE_ID_SQL]) == [0, 0]
    assert store.read(FILE_PARTIALS).isEmpty()


def test_file_discovery_stage_count_does_not_scale_with_table_count(spark, tmp_path):
    store = Store(spark, str(tmp_path / "in"), str(tmp_path / "state"))

    def count_rerun_stages(names):
        run_counts = partial(
            answers, store, [f"SELECT count(*) FROM {n}" for n in names], names=names
        )
        run_counts()
        return count_stages(spark, run_counts)

    for table in BANK_TABLES.values():
        append_rows(store.input_dir, table, [{}])
    assert count_rerun_stages(list(BANK_TABLES)) <= count_rerun_stages(["postings"]) + 1


def test_emptied_tables_and_tables_sharing_files_keep_separate_partials(
    spark, store, tmp_path
):
    append_rows(tmp_path / "emptied", POSTINGS, [posting(9)])
    shared_dir = POSTINGS.path(store.input_dir)
    emptied_dir = POSTINGS.path(str(tmp_path / "emptied"))
    table_dirs = {
        "postings": shared_dir,
        "branches": shared_dir,
        "accounts": emptied_dir,
    }
    for name, table_dir in table_dirs.items():
        (tmp_path / f"{name}.parquet").symlink_to(table_dir)

    def count_rows(*names):
        queries = [f"SELECT count(*) FROM {name}" for name in names]
        with store.change() as draft:
            incremental = IncrementalMetrics(
                draft, get_table_paths(str(tmp_path), table_dirs)
            )
            results = incremental.run(
                monitored_session(spark, str(tmp_path), table_dirs), queries, [RUN_DATE]
            )
        return [
            {metric.sql: metric.value for metric in results}[sql] for sql in queries
        ]

    assert count_rows("postings", "accounts") == [3, 1]
    append_rows(store.input_dir, POSTINGS, [posting(None)] * 2)
    next(Path(emptied_dir).iterdir()).unlink()
    assert count_rows("branches", "accounts") == [5, 0]
    with unreadable(list_table_files(store, POSTINGS)[:1]):
        assert count_rows(*table_dirs) == [5, 5, 0]


def test_count_failure_is_isolated_and_clears_when_bad_file_is_replaced(store):
    queries = [
        COUNT,
        NUMERIC_MEMO_SQL,
        f"{COUNT} WHERE posting_id = 1) OR (posting_id = 2",
    ]
    assert answers(store, queries) == [3, 0, metrics.SQL_ERROR]
    append_rows(store.input_dir, POSTINGS, [posting(3, memo="three")])
    assert answers(store, queries) == [4, metrics.SQL_ERROR, metrics.SQL_ERROR]
    pq.write_table(
        make_arrow_table(POSTINGS, [posting(3, memo="3")]),
        list_table_files(store, POSTINGS)[1],
    )
    assert answers(store, queries) == [4, 1, metrics.SQL_ERROR]


def test_sum_min_max_read_only_new_files_and_preserve_precision(spark, store):
    expressions = [
        "sum(abs(amount))",
        "SUM(amount) FILTER (WHERE memo IS DISTINCT FROM ')')",
        "max(postings.posting_id)",
        "min(posting_id / 3)",
        "count(amount)",
        "count_if(posting_id > 1)",
    ]
    queries = build_expression_sql(spark, expressions) + build_expression_sql(
        spark, expressions[:1], "another schema"
    )
    initial_results = [
        metrics.NULL_VALUE,
        metrics.NULL_VALUE,
        2,
        0,
        0,
        1,
        metrics.NULL_VALUE,
    ]
    assert answers(store, queries) == initial_results
    initial_files = list_table_files(store, POSTINGS)
    for posting_id, amount in (
        (-1, "9000000000000000.10"),
        (7, "-9000000000000000.30"),
    ):
        with unreadable(list_table_files(store, POSTINGS)):
            append_rows(
                store.input_dir, POSTINGS, [posting(posting_id, amount=Decimal(amount))]
            )
            actual = answers(store, queries)
    assert actual == [1.8e16, -0.2, 7, -1 / 3, 2, 2, 1.8e16]
    for new_file in set(list_table_files(store, POSTINGS)) - set(initial_files):
        new_file.unlink()
    with unreadable(initial_files):
        assert answers(store, queries) == initial_results


def test_queries_and_arithmetic_read_only_new_files_and_match_full_recompute(
    spark, store
):
    queries = [
        "SELECT sum(amount) AS net FROM postings WHERE posting_id > 0;",
        "SELECT sum(amount) / count(amount) FROM postings WHERE posting_id <> 8",
        "SELECT max(amount) + min(amount) FROM postings",
        "SELECT coalesce(max(amount), -1) FROM postings WHERE posting_id < 0",
        "SELECT count(1) / count_if(posting_id = 8) FROM postings",
        *build_expression_sql(
            spark,
            ["round(100 * count(amount) / count(*), 1)", "max(float(amount)) * 3"],
        ),
    ]
    answers(store, queries)
    for posting_id, amount in enumerate(
        ["9000000000000000.10", "0.01", "-9000000000000000.30"], 7
    ):
        with unreadable(list_table_files(store, POSTINGS)):
            append_rows(
                store.input_dir, POSTINGS, [posting(posting_id, amount=Decimal(amount))]
            )
            actual = answers(store, queries)
        session = monitored_session(spark, store.input_dir, ["postings"])
        recomputed = [
            metrics.run_texts(session, [sql], [RUN_DATE])[0] for sql in queries
        ]
        assert actual == [
            metric.outcome if metric.value is None else metric.value
            for metric in recomputed
        ]
    assert actual[:6] == [-0.19, -0.1, -0.2, -1, 6, 50]


def test_partial_aggregate_shared_by_queries_is_stored_once(spark, store):
    derived_queries = build_expression_sql(
        spark, ["count(memo) / count(*)", "count(*) - COUNT(memo)"]
    )
    assert answers(store, [COUNT, *derived_queries]) == [3, 0, 3]
    assert store.read(FILE_PARTIALS).count() == 2


def test_edge_case_expressions_match_full_recompute(spark, store):
    expected = {
        "sum(posting_id) / sum(1)": 1.25,
        "max(posting_id) - min(posting_id)": 2,
        "count(*) FILTER (WHERE posting_id > 0) * count(*) FILTER (WHERE true)": 12,
        "count(DISTINCT posting_id)": 3,
        "max(size(array(struct(*))))": 1,
        "sum(posting_id / 2)": 2.5,
        "max(string(posting_id))": metrics.SQL_ERROR,
        "max(double('NaN'))": metrics.SQL_ERROR,
        "sum(3000000000000000000)": metrics.SQL_ERROR,
    }
    append_rows(store.input_dir, POSTINGS, [posting(2)])
    assert answers(store, build_expression_sql(spark, expected)) == list(
        expected.values()
    )


@pytest.mark.parametrize(
    "condition",
    [
        "business_date = :run_date",
        "loaded_at < now()",
        "account_id IN (SELECT account_id FROM accounts)",
        "account_id IN (TABLE closed_ids)",
        "business_date < DATE 'today'",
        "hash(*) > 0",
        "hash(1, postings.*) > 0",
    ],
)
def test_count_with_non_row_local_predicate_is_not_incremental(condition):
    assert (
        get_incremental_table(LARGE_ID_SQL)
        == get_incremental_table(f"{COUNT} WHERE memo RLIKE 'a.*'")
        == "postings"
    )
    assert get_incremental_table(f"{COUNT} WHERE {condition}") is None


def test_query_reading_external_data_is_recomputed(store, tmp_path):
    external_table = f"parquet.`{POSTINGS.path(str(tmp_path))}`"
    sql = f"SELECT count(*) FROM postings SEMI JOIN {external_table} USING (posting_id)"
    for row_count in (1, 2):
        append_rows(tmp_path, POSTINGS, [posting(row_count)])
        assert answers(store, [sql]) == [row_count]


def test_history_is_read_only_for_larger_window_or_new_rule(spark, store):
    assert carried_baselines(store, rows=2, none=3) == {"rows": 3, "none": None}
    with unreadable(list_table_files(store, RULE_RESULTS)):
        late_results = [result("rows", days_ago(9), 100), result("rows", RUN_DATE, 6)]
        maintenance.load_results(
            store, make_dataframe(spark, RULE_RESULTS, late_results)
        )
        assert carried_baselines(store, rows=2, none=3) == {"rows": 5, "none": None}
        assert store.read(CARRIED_RESULTS).count() == 2
    assert carried_baselines(store, rows=1, other=2) == {"rows": 6, "other": 6}
    assert carried_baselines(store, rows=5, other=2) == {"rows": 4.2, "other": 6}


def test_larger_window_reads_history_without_hot_key_detection(store, monkeypatch):
    assert carried_baselines(store, rows=2, other=2) == {"rows": 3, "other": 6}
    hot_key_calls = []
    monkeypatch.setattr(
        relational, "_hot_keys", lambda df, keys: hot_key_calls.append(keys)
    )
    rules = [variance_rule("rows", days=4), variance_rule("other", days=2)]
    with store.change() as draft:
        assert (
            carried_results.refresh(
                draft, make_dataframe(store.spark, RULES, rules)
            ).count()
            == 6
        )
    assert not hot_key_calls


def test_refreshing_cached_results_reads_catalog_once(spark, store):
    carried_baselines(store, rows=2)
    read_count = spark.sparkContext.accumulator(0)

    def record_read(rule_id):
        read_count.add(1)
        return rule_id

    rules_df = make_dataframe(spark, RULES, [variance_rule("rows", days=4)])
    rules_df = rules_df.withColumn(
        "rule_id", udf(record_read).asNondeterministic()("rule_id")
    )
    with store.change() as draft:
        assert carried_results.refresh(draft, rules_df).count() == 4
    assert read_count.value == 1


def test_results_are_not_cached_for_null_duplicate_or_invalid_rules(spark, store):
    invalid_rules = [
        variance_rule(None),
        variance_rule("other"),
        variance_rule("other"),
    ]
    invalid_rules += [
        variance_rule("no window", days=None),
        variance_rule("none", days=0),
    ]
    for rules, expected_count in [
        ([], 0),
        (invalid_rules, 0),
        ([*invalid_rules, variance_rule("rows")], 3),
        ([], 0),
    ]:
        with store.change() as draft:
            assert (
                carried_results.refresh(
                    draft, make_dataframe(spark, RULES, rules)
                ).count()
                == expected_count
            )


def test_cached_results_are_rebuilt_after_replay_and_from_archive(spark, store):
    assert carried_baselines(store, rows=2) == {"rows": 3}
    replay.replay(
        store, monitored_session(spark, store.input_dir), days_ago(1), days_ago(1)
    )
    assert carried_baselines(store, rows=2) == {"rows": 2.5}
    archive.archive_before(store, RUN_DATE)
    assert store.read(RULE_RESULTS).count() == 2
    with unreadable(Path(store.state_dir).glob("rule_results*/**/*.parquet")):
        assert carried_baselines(store, rows=2) == {"rows": 2.5}
    assert carried_baselines(store, rows=4) == {"rows": 3.5}
