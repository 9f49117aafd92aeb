"""Parity tests for every query that has a reference SQL implementation."""

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from amberline import queries
from amberline.cli import QUERIES
from amberline.queries import streams
from tests.support.rows import assert_same_rows

QUERIES_WITH_SQL = {
    name: function
    for name, function in QUERIES.items()
    if files(queries).joinpath("sql", f"{name}.sql").is_file()
}


@pytest.fixture(scope="module")
def answers(request, spark, data_dir):
    """Return a completed future per selected query. Tables are small, so queries run concurrently."""
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def run_query(name):
        return QUERIES_WITH_SQL[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as batch_pool, ThreadPoolExecutor(1) as stream_pool:
        return {
            name: (stream_pool if hasattr(streams, name) else batch_pool).submit(
                run_query, name
            )
            for name in QUERIES_WITH_SQL
            if name in selected_names
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(answers, duck, name):
    actual = answers[name].result()
    if name == "log_rule_statuses":
        has_failed = [flag == "N" for flag in actual["is_successful"].to_pylist()]
        assert list(map(bool, actual["error_message"].to_pylist())) == has_failed
        actual = actual.drop_columns("error_message")
    assert_same_rows(actual, duck.expected(name))
