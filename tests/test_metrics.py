from concurrent.futures import ThreadPoolExecutor, wait

import pytest
from pyspark.sql.functions import lit

from amberline.operators import metrics
from amberline.operators.metrics import EMPTY_RESULT, NULL_VALUE, SQL_ERROR
from amberline.queries.defaults import RUN_DATE
from amberline.sources.monitored import POSTINGS, monitored_session
from tests.support.records import days_ago, posting
from tests.support.rows import append_rows

COUNT = "SELECT count(*) FROM postings"


@pytest.fixture
def session(spark, tmp_path):
    rows = [
        posting(1, business_date=RUN_DATE, memo="a;b"),
        posting(2, business_date=RUN_DATE, memo="7"),
        posting(3, business_date=days_ago(1)),
    ]
    append_rows(tmp_path, POSTINGS, rows)
    return monitored_session(spark, str(tmp_path), ["postings"])


def answers(session, texts):
    """Run the queries and map each to its metric value, or to its outcome if it has no value."""
    results = metrics.run_texts(session, list(texts), [RUN_DATE])
    return {
        metric.sql: metric.outcome if metric.value is None else metric.value
        for metric in results
    }


def test_metric_is_first_column_of_first_row(session):
    expected = {
        "SELECT posting_id, memo FROM postings ORDER BY posting_id DESC": 3,
        "WITH p AS (SELECT * FROM postings) SELECT count(*) FROM p JOIN p q USING (memo)": 2,
        "/* ; */ SELECT 1.25, 1.25; -- the end": 1.25,
        "(SELECT count(*) FROM postings WHERE business_date < :run_date)": 1,
        "SELECT length(':run_date')": 9,
        "SELECT count(*), make_ym_interval(1, 2) FROM postings": 3,
        "SELECT count(*), make_date(12000, 1, 1) FROM postings": 3,
        "SELECT CAST(NULL AS INTERVAL YEAR)": NULL_VALUE,
        "SELECT posting_id FROM postings WHERE false": EMPTY_RESULT,
        "SELECT max(channel) FROM postings": NULL_VALUE,
    }
    assert answers(session, expected) == expected


@pytest.mark.parametrize(
    "cell",
    [
        "'7'",
        "true",
        "DATE '2024-01-30'",
        "array(1)",
        "double('NaN')",
        "INTERVAL 1 YEAR",
    ],
)
def test_non_numeric_or_non_finite_value_is_sql_error(session, cell):
    assert answers(session, [f"SELECT {cell}"]) == {f"SELECT {cell}": SQL_ERROR}


def test_non_query_statements_are_never_executed(session, tmp_path):
    output_dir = tmp_path / "written"
    insert_sql = f"INSERT OVERWRITE DIRECTORY '{output_dir}' USING parquet SELECT 1"
    statements = [
        "DROP VIEW postings",
        "SET spark.sql.ansi.enabled = false",
        insert_sql,
        f"WITH p AS (SELECT 1) {insert_sql}",
        "SELECT 1; DROP VIEW postings",
        "BEGIN DROP VIEW postings; END",
        "EXECUTE IMMEDIATE 'DROP VIEW postings'",
        "SELECT 1) UNION (SELECT 2",
    ]
    assert answers(session, statements) == dict.fromkeys(statements, SQL_ERROR)
    assert session.catalog.tableExists("postings")
    assert session.conf.get("spark.sql.ansi.enabled") == "true"
    assert not output_dir.exists()


def test_simple_counts_on_same_table_share_one_scan(session):
    queries = [
        COUNT,
        f"{COUNT} WHERE memo LIKE '%;%';",
        f"-- why\n{COUNT} where memo IS NULL -- how",
    ]
    assert metrics.group_by_scan(queries) == [tuple(queries)]
    plan = session.sql(f"EXPLAIN {metrics.shared_scan_sql(queries)}").first()[0]
    assert plan.count("FileScan") == 1
    assert answers(session, queries) == dict(zip(queries, [3, 1, 1]))


def test_shared_scan_pushes_down_date_predicate(session):
    dated_queries = [
        f"{COUNT} WHERE business_date = :run_date{suffix}"
        for suffix in ("", " AND memo = '7'")
    ]
    assert metrics.group_by_scan([COUNT, *dated_queries]) == [
        (COUNT,),
        tuple(dated_queries),
    ]
    explain_sql = f"EXPLAIN FORMATTED {metrics.shared_scan_sql(dated_queries)}"
    plan = session.sql(explain_sql, args={"run_date": RUN_DATE}).first()[0]
    assert "EqualTo(business_date,2024-01-30)" in plan


def test_shared_scan_matches_individual_query_results(session):
    queries = [
        COUNT,
        f"{COUNT} WHERE CAST(memo AS INT) > 0",
        f"{COUNT} WHERE no_such_column > 0",
        f"{COUNT} WHERE posting_id = 1) OR (posting_id = 2",
        f"{COUNT} WHERE posting_id > 9 GROUP BY memo",
        f"{COUNT} WHERE posting_id > 1 EXCEPT VALUES (2)",
        f"{COUNT} WHERE posting_id > 1 OFFSET 1",
        f"{COUNT} WHERE postings.posting_id > 1; -- closed",
        f"{COUNT} WHERE rand() < 2",
        f"-- note\rSELECT 5 EXCEPT\n{COUNT}",
    ]
    individual_results = {query: answers(session, [query])[query] for query in queries}
    assert answers(session, queries) == individual_results
    assert list(individual_results.values()) == [
        3,
        *[SQL_ERROR] * 3,
        *[EMPTY_RESULT] * 3,
        2,
        3,
        5,
    ]


def test_sums_averages_and_ratios_share_scan_with_counts(session):
    expected = {
        COUNT: 3,
        "SELECT SUM(posting_id) AS total FROM postings WHERE memo IS NOT NULL;": 3,
        "SELECT sum(posting_id) / count(*) FROM postings WHERE posting_id > 1 -- mean": 2.5,
        "SELECT floor(avg(posting_id)) FROM postings WHERE posting_id = 1 OR posting_id = 2": 1,
        "SELECT max(posting_id) FILTER (WHERE memo <> ') FROM x') FROM postings WHERE true": 2,
        "SELECT sum(CAST(memo AS INT)) FROM postings WHERE memo RLIKE '^[0-9]+$'": 7,
        "SELECT max(extract(DAY FROM business_date)) FROM postings WHERE memo IS NULL": 29,
        "SELECT coalesce(min(posting_id), -1) FROM postings WHERE false": -1,
        "SELECT min(posting_id) FROM postings WHERE false": NULL_VALUE,
    }
    [scan_group] = metrics.group_by_scan(expected)
    plan = session.sql(f"EXPLAIN {metrics.shared_scan_sql(scan_group)}").first()[0]
    assert plan.count("FileScan") == 1
    assert answers(session, expected) == expected


@pytest.mark.parametrize(
    "selection",
    [
        "1",
        "count(*), max(posting_id)",
        "sum(posting_id) OVER ()",
        "sum(posting_id) + median(posting_id)",
        "count(*) + size(collect_list(1))",
        "count(DISTINCT memo)",
        "sum(1 /* ( */) + try_sum(1 /* ) */)",
        "sum(1 -- (\n) + try_sum(1 -- )\n)",
        r"count('\'(') + mode(length(')\''))",
    ],
)
def test_query_is_not_rewritten_when_filter_cannot_be_pushed_into_aggregates(selection):
    query = f"SELECT {selection} FROM postings WHERE posting_id > 1"
    assert metrics.group_by_scan([COUNT, query]) == [(COUNT,), [query]]


def test_runtime_failure_reruns_valid_queries_in_one_extra_scan(session, monkeypatch):
    valid_results = {f"{COUNT} WHERE posting_id > {-n}": 3 for n in range(15)}
    failing_query = "SELECT sum(CAST(memo AS INT)) FROM postings"
    shared_scan_sql = metrics.shared_scan_sql
    group_sizes = []
    monkeypatch.setattr(
        metrics,
        "shared_scan_sql",
        lambda texts: group_sizes.append(len(texts)) or shared_scan_sql(texts),
    )
    assert answers(session, [*valid_results, failing_query]) == valid_results | {
        failing_query: SQL_ERROR
    }
    assert group_sizes == [16, 1, 15]


def test_only_queries_using_run_date_are_rerun_per_date(session):
    dated_query = f"{COUNT} WHERE business_date = :run_date"
    results = metrics.run_texts(session, [COUNT, dated_query], [days_ago(1), RUN_DATE])
    assert {(metric.sql, metric.run_date): metric.value for metric in results} == {
        (COUNT, days_ago(1)): 3,
        (COUNT, RUN_DATE): 3,
        (dated_query, days_ago(1)): 1,
        (dated_query, RUN_DATE): 2,
    }
    assert len({metric.start for metric in results if metric.sql == COUNT}) == 1


def test_rules_can_call_session_temporary_functions(session):
    session.sql("CREATE TEMPORARY FUNCTION twice(x BIGINT) RETURNS BIGINT RETURN 2 * x")
    query = "SELECT max(twice(posting_id)) FROM postings"
    assert answers(session, [query]) == {query: 6}


def test_monitored_session_uses_ansi_mode_and_is_isolated_from_caller(
    spark, configure, tmp_path
):
    configure({"spark.sql.ansi.enabled": "false", "spark.sql.shuffle.partitions": "3"})
    append_rows(tmp_path, POSTINGS, [])
    spark.range(1).createOrReplaceTempView("private")
    session = monitored_session(spark, str(tmp_path), ["postings"])
    queries = ["SELECT 1 / 0", "SELECT count(*) FROM private"]
    assert answers(session, queries) == dict.fromkeys(queries, SQL_ERROR)
    assert session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert not spark.catalog.tableExists("postings")


def fail_first_jobs(monkeypatch, session, messages):
    """Simulate cluster failures by patching `DataFrame.first` to raise once per message."""
    dataframe_class = type(session.range(1))
    original_first = dataframe_class.first
    pending_errors = list(messages)

    def flaky_first(self):
        if pending_errors:
            raise RuntimeError(pending_errors.pop())
        return original_first(self)

    monkeypatch.setattr(dataframe_class, "first", flaky_first)


def test_executor_loss_does_not_fail_valid_rule(session, monkeypatch):
    fail_first_jobs(
        monkeypatch, session, ["ExecutorLostFailure (executor 3 exited)"] * 2
    )
    assert answers(session, [COUNT]) == {COUNT: 3}


def test_job_cancellation_aborts_run_instead_of_failing_rules(session):
    slow_query = "SELECT max(xxhash64(id)) FROM range(0, 1000000000000, 1, 1)"
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(answers, session, [slow_query])
        while wait([future], timeout=0.3).not_done:
            session.sparkContext.cancelAllJobs()
    with pytest.raises(Exception, match="cancelled"):
        future.result()


@pytest.mark.parametrize(
    "value", ["[SPARK_JOB_CANCELLED]", "SparkContext was shut down"]
)
def test_error_quoting_cancellation_message_does_not_abort_run(session, value):
    queries = [
        f"SELECT CAST('{value}' AS INT) FROM postings",
        f"SELECT raise_error('{value}')",
    ]
    assert answers(session, [COUNT, *queries]) == {
        COUNT: 3,
        **dict.fromkeys(queries, SQL_ERROR),
    }


def test_deduplicates_queries_across_rules(spark, session):
    rules = spark.range(50_000).withColumns(
        {"numerator_sql": lit(COUNT), "denominator_sql": lit(COUNT)}
    )
    assert metrics.measure(rules, session, RUN_DATE).count() == 1
