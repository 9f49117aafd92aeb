"""Tests for rules defined by an aggregate expression over their table instead of a full query."""

from uuid import uuid4

import pytest

from amberline.operators import aggregates, catalog, checks, metrics
from amberline.queries.defaults import RUN_DATE
from amberline.sources.monitored import POSTINGS, monitored_session
from amberline.sources.schemas import RULES_WITH_OPTIONS
from tests.support.records import days_ago, posting, make_rule
from tests.support.rows import collect_by_key, append_rows, make_dataframe

COUNT = "SELECT count(*) FROM postings WHERE memo IS NULL"


@pytest.fixture(scope="module")
def session(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("monitored")
    rows = [
        posting(1, business_date=RUN_DATE, memo="x"),
        posting(2, memo="7"),
        posting(2),
    ]
    append_rows(input_dir, POSTINGS, rows)
    return monitored_session(spark, str(input_dir), ["postings"])


def stated(expression, **changes):
    defaults = {
        "rule_id": expression,
        "data_table": "postings",
        "numerator_expr": expression,
    }
    return make_rule(None, None) | defaults | changes


def get_rule_outcomes(session, rules):
    graded_df = checks.check_catalog(
        make_dataframe(session, RULES_WITH_OPTIONS, rules), session, RUN_DATE
    )
    results_by_rule = collect_by_key(graded_df, "rule_id", "error_code", "rule_result")
    return {
        rule_id: error_code or value
        for rule_id, (error_code, value) in results_by_rule.items()
    }


def test_evaluates_aggregates_and_isolates_invalid_expressions(session):
    expected = {
        "sum(posting_id) -- all of them": 5,
        "max(postings.posting_id) / min(posting_id)": 2,
        "count(*) - count(DISTINCT posting_id)": 1,
        "count_if(business_date = :run_date) + length(':run_date')": 10,
        "count(*) FILTER (WHERE memo LIKE '%x%')": 1,
        "4": 4,
        "sum(amount)": "NULL_NUMERATOR",
        "explode(collect_list(amount))": "EMPTY_RESULT",
        "sum(no_such_column)": "SQL_ERROR",
        "sum(CAST(memo AS INT))": "SQL_ERROR",
        "max(memo)": "SQL_ERROR",
        "posting_id": "SQL_ERROR",
        "1), (2": "SQL_ERROR",
        "1 FROM postings UNION SELECT 1, 1": "SQL_ERROR",
    }
    rules = [*map(stated, expected), make_rule("query", COUNT)]
    assert get_rule_outcomes(session, rules) == expected | {"query": 1}


def test_expressions_resolve_rule_table_and_combine_with_queries(session, tmp_path):
    database = f"sales_{uuid4().hex}"
    session.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}'")
    session.sql(f"CREATE VIEW {database}.postings AS SELECT * FROM range(9)")
    rules = [
        stated("count(*)", rule_id="namesake", data_schema=database),
        stated("count(*)", rule_id="no schema", data_schema=None),
        stated("count(*)", rule_id="odd schema", data_schema="a `b`.c"),
        stated("count(*)", rule_id="no table", data_table=None),
        stated("count(*)", rule_id="unknown table", data_table="postings` --"),
        stated("count(*)", rule_id="both", numerator_sql="SELECT 8"),
        stated("count(*)", rule_id="no share", threshold_type="Percent"),
        make_rule(
            "share",
            COUNT,
            data_table="postings",
            threshold_type="%",
            denominator_expr="4",
        ),
    ]
    assert get_rule_outcomes(session, rules) == {
        "namesake": 9,
        "no schema": 3,
        "odd schema": 3,
        "no table": "SQL_ERROR",
        "unknown table": "SQL_ERROR",
        "both": 8,
        "no share": "NULL_DENOMINATOR_SQL",
        "share": 25,
    }


def test_aggregates_on_same_table_share_one_scan(session):
    expressions = [
        "sum(amount)",
        "max(posting_id)",
        "count_if(business_date = :run_date)",
    ]
    rules = make_dataframe(
        session,
        RULES_WITH_OPTIONS,
        [*map(stated, expressions), make_rule("query", COUNT)],
    )
    queries = [
        row.numerator_sql for row in catalog.with_expression_queries(rules).collect()
    ]
    [scan_group] = aggregates.group_by_scan(
        aggregates.resolve_table_names(session, queries).values()
    )
    explain_sql = f"EXPLAIN {aggregates.shared_scan_sql(scan_group)}"
    assert (
        session.sql(explain_sql, args={"run_date": RUN_DATE})
        .first()[0]
        .count("FileScan")
        == 1
    )

    results = metrics.run_texts(session, queries, [days_ago(1), RUN_DATE])
    assert [metric.value for metric in results] == [None, None, 2, 2, 0, 1, 1, 1]
